"""Test that q-gram decontamination finds every window that a full alignment would match."""

import re
from random import Random

import numpy as np
import pytest

from anaquel.functions.relational import create_literal_df
from anaquel.llm import qgram_index
from anaquel.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from anaquel.llm.qgram_index import MatchRule, QGramIndex
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

ITEM = generate_text(101, 40, "lé")
OTHER_ITEM = generate_text(102, 30, "gr")


def make_benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id long, text string")


def substring_edit_distance(window: str, text: str) -> int:
    """Return the window's minimum edit distance to any substring of the text, using full DP."""
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in window:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (code_points != ord(character))
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def reference_contamination(
    text: str, items: list[str], rule: MatchRule
) -> dict[int, int]:
    def normalise(raw: str) -> str:
        return "".join(word + " " for word in re.findall(r"[^\W_]+", raw.lower()))

    edits_by_item = {}
    for item_index, item in enumerate(normalise(item)[:-1] for item in items):
        width = min(len(item), rule.window)
        starts = [*range(0, len(item) - width, rule.stride), len(item) - width]
        edits = min(
            substring_edit_distance(item[start : start + width], normalise(text))
            for start in starts
        )
        if len(item) >= rule.min_length and edits <= rule.edit_budget(width):
            edits_by_item[item_index] = edits
    return edits_by_item


@pytest.mark.parametrize(
    ("rule", "alphabet"),
    [
        (MatchRule(), "abcdeÉ ,"),
        (MatchRule(stride=16), "abcdeÉ ,"),
        (MatchRule(window=20, stride=7, error_rate=0.2, q=3, min_length=6), "ab "),
        (MatchRule(window=12, stride=1, error_rate=0, q=4, min_length=4), "ab"),
    ],
)
def test_search_matches_full_alignment(monkeypatch, rule, alphabet):
    monkeypatch.setattr(qgram_index, "_HITS_AT_ONCE", 500)
    rng = Random(5)

    def generate_noise(length_limit: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(length_limit)))

    def apply_random_edits(item: str) -> str:
        for _ in range(rng.randrange(len(item) // 4 + 1)):
            position = rng.randrange(len(item) + 1)
            item = (
                item[:position]
                + generate_noise(2)
                + item[position + rng.randrange(2) :]
            )
        return item

    items = [generate_noise(2 * rule.window) for _ in range(6)] + [""]
    texts = [
        generate_noise(20) + apply_random_edits(rng.choice(items)) + generate_noise(3)
        for _ in range(60)
    ]
    expected = [reference_contamination(text, items, rule) for text in texts]
    actual = [
        {p.item: min(q.edits for q in passages if q.item == p.item) for p in passages}
        for passages in QGramIndex(items, rule).search(texts)
    ]
    assert actual == expected and 10 < sum(map(bool, actual)) < 60


def test_finds_partial_match_at_every_item_offset():
    # The item and the edits to its substrings are synthetic.
    item = "".join(Random(6).choices("abcdefghijklmnop", k=160))
    index = QGramIndex([OTHER_ITEM, item, ITEM], MatchRule())

    def get_substrings(length: int) -> list[str]:
        return [item[start : start + length] for start in range(len(item) - length + 1)]

    edited = [re.sub("(.{9}).", r"\1x", substring) for substring in get_substrings(64)]
    for passages in index.search(get_substrings(58) + edited):
        assert [(passage.item, passage.edits) for passage in passages] == [(1, 6)]
    assert not any(index.search(get_substrings(57)))


def test_match_does_not_span_two_texts():
    assert QGramIndex([ITEM[:64]], MatchRule()).search([ITEM[:32], ITEM[32:64]]) == [
        [],
        [],
    ]


def test_finds_leaks_in_edge_case_rows_with_multiple_blocks(spark):
    prefix = generate_text(1, 60_000) + "\n"
    rows = [
        (1, prefix + ITEM + " " + generate_text(2, 9)),
        (2, "!! ".join(OTHER_ITEM.upper().split())),
        (3, ITEM[20:60] + "xx" + ITEM[61:110]),
        (4, " ".join(reversed(ITEM.split()))),
        *[(5, OTHER_ITEM)] * 2,
        (None, ITEM),
        *edge_case_rows(10),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    items = make_benchmark(
        spark, [(7, ITEM), (7, ITEM), (None, OTHER_ITEM), (8, None), (9, "ka")]
    )
    leaks = find_leaks(docs, items, block_chars=2 * len(ITEM) + 9)
    actual = collect_sorted(leaks, "doc_id", "item_id")
    assert actual == [(None, 7), (1, 7), (2, None), (3, 7), (5, None)]
    exact_match = (len(prefix), len(prefix + ITEM), 0)
    assert collect_sorted(leaks.filter("doc_id = 1"), "start", "end", "edits") == [
        exact_match
    ]

    flags = collect_sorted(flag_contaminated(docs, leaks), "doc_id", "contaminated")
    assert len(flags) == len(rows) and [doc_id for doc_id, flag in flags if flag] == [
        None,
        1,
        2,
        3,
        5,
        5,
    ]
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns
    assert collect_sorted(clean_docs, "doc_id") == [
        (doc_id,) for doc_id, flag in flags if not flag
    ]


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, [(1, ITEM)])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, [(1, ITEM)]), make_benchmark(spark, [])
    ).isEmpty()
