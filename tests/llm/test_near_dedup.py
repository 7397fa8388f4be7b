"""Test near-duplicate groups against an all-pairs baseline, and check sketch accuracy."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from anaquel.functions.relational import create_literal_df
from anaquel.llm import linking
from anaquel.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from anaquel.llm.prefix_filter import group_by_rare_elements
from anaquel.llm.set_sketch import estimate_similarity, merge, build_sketches
from anaquel.session import write_out
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def reference_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return (id, shingle count, component, kept) per row. IDs must be unique and ascending."""
    shingle_sets, inverted_index, components = {}, defaultdict(list), {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles = shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        matched = {
            components[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= 80 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        }
        components[doc_id] = min(matched, default=doc_id)
        components |= {
            n: min(matched) for n, label in components.items() if label in matched
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (n, len(shingle_sets[n]), components[n], components[n] == n)
        for n in shingle_sets
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, 3_000, np.uint64)
    first, second, union = build_sketches([elements[:3], elements[2:], elements], 160)
    assert (merge(first, second) == union).all()


@pytest.mark.parametrize(
    ("only_a", "common", "only_b"), [(1, 4, 0), (50, 400, 50), (900, 300, 0)]
)
def test_estimates_are_unbiased_and_collision_rate_matches_minhash(
    only_a, common, only_b
):
    union_size = only_a + common + only_b
    unions = np.random.default_rng(2).integers(0, 2**64, (200, union_size), np.uint64)
    a = build_sketches([*unions[:, : only_a + common]], 160)
    b = build_sketches([*unions[:, only_a:]], 160)
    estimates = estimate_similarity(
        a, b, np.full(200, only_a + common), np.full(200, common + only_b)
    )
    similarity = common / union_size
    assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.std() < 1.2 * (similarity * (1 - similarity) / 160) ** 0.5
    assert (a == b).reshape(-1, 5).all(axis=1).mean() == pytest.approx(
        similarity**5, abs=0.02
    )


def test_groups_match_reference_when_clusters_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(linking, "MAX_BLOCK_WEIGHT", 10)
    rng = Random(3)
    boundary_words = [f"u{n}" for n in range(104)]
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randrange(7), rng)
        for _ in range(120)
    ]
    texts.append(generate_text(2, 100))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [" ".join(boundary_words[:83]), " ".join(boundary_words[:103])]
    texts += ["x ".join(boundary_words[:83]), "x ".join(boundary_words)]
    texts += ["Two Words", "two\twords\n", "two", "É", "é", "", None, ""]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        make_documents(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted(groups.drop("key", "n_rows")) == reference_duplicate_groups(
        rows, 4
    )


def test_prefix_filter_keeps_similar_sets_in_same_group(spark):
    rng = Random(4)
    sets = [set(rng.sample(range(n, n + 12), rng.randint(7, 12))) for n in range(150)]
    sets += [
        set(range(1_000, 1_008)),
        set(range(1_000, 1_010)),
        {*range(2_000, 2_008), -1},
    ]
    sets += [{*range(2_000, 2_008), -2}, {*range(2_000, 2_008), -3, -4}, set()]
    sets_df = create_literal_df(
        spark, enumerate(map(list, sets)), "node long, elements array<long>"
    )
    group_by_node = dict(
        collect_sorted(group_by_rare_elements(sets_df, 80, write_out), "node", "group")
    )
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(sets), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    assert len(similar_pairs) > 5 and {(150, 151), (152, 153)} <= set(similar_pairs)
    assert all(group_by_node[m] == group_by_node[n] for m, n in similar_pairs)
    assert 154 not in group_by_node and 155 not in group_by_node


def test_templated_pages_avoid_pairwise_block_comparison(spark, monkeypatch):
    def make_page(template: str, page_id: int, num_unique_words: int) -> str:
        unique_words = (f"{template}{page_id}x{n}" for n in range(num_unique_words))
        return " ".join([*(f"{template}{n}" for n in range(100)), *unique_words])

    def spy_block_pairs(marked_df, layout):
        pairs_df = original_block_pairs(marked_df, layout)
        row_counts.append(pairs_df.count() if "text" in pairs_df.columns else 0)
        return pairs_df

    original_block_pairs = linking._block_pairs
    row_counts = []
    monkeypatch.setattr(linking, "_block_pairs", spy_block_pairs)
    monkeypatch.setattr(linking, "MAX_BLOCK_WEIGHT", 10)
    monkeypatch.setattr(linking, "MAX_OUTER_BLOCKS", 1)
    texts = [make_page("a", page_id, 6 + page_id % 20) for page_id in range(200)]
    texts += [make_page("b", page_id, 50) for page_id in range(200)]
    texts += [f"{text} again" for text in texts[::7]]
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(make_documents(spark, rows))
    assert collect_sorted(groups.drop("key", "n_rows")) == reference_duplicate_groups(
        rows, 5
    )
    assert sum(row_counts) < len(rows)


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    edge_cases = edge_case_rows(10)
    rows = [
        *edge_cases,
        (20, apply_random_edits(edge_cases[3][1], 50, Random(1))),
        (21, edge_cases[4][1]),
        (22, "a"),
        (22, "b"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")] == [
        None,
        None,
        10,
        11,
        12,
        13,
        14,
        22,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
