"""Test the suffix array, LCP values and line deduplication against brute-force references."""

from collections import Counter
from random import Random

from anaquel.functions.relational import create_literal_df
from anaquel.llm.line_dedup import remove_repeated_lines
from anaquel.llm.suffix_array import suffix_array, with_earlier_matches
from anaquel.session import scratch_tables
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted


def common_length(first: list, second: list) -> int:
    return next(
        (i for i, (a, b) in enumerate(zip([*first, 0.1], [*second, 0.2])) if a != b)
    )


def reference_line_dedup(rows: list[tuple], min_chars: int) -> list[tuple]:
    """Deduplicate lines in pure Python. Rows must have unique ids in ascending order."""
    suffixes_by_line, result = {}, []
    doc_frequency = Counter(
        line for _, text, *_ in rows for line in set((text or "").split("\n"))
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        positions = [
            position for position, line in enumerate(lines) if split_words(line)
        ]
        non_blank_lines, deleted = [lines[position] for position in positions], set()
        for start, line in enumerate(non_blank_lines):
            suffix, earlier_suffixes = non_blank_lines[
                start:
            ], suffixes_by_line.setdefault(line, [])
            match_length = max(
                (common_length(suffix, other) for other in earlier_suffixes), default=0
            )
            if match_length and sum(map(len, suffix[:match_length])) >= min_chars:
                deleted.update(
                    range(positions[start], positions[start + match_length - 1] + 1)
                )
            if match_length and len(line) * (doc_frequency[line] - 1) >= min_chars:
                deleted.add(positions[start])
            earlier_suffixes.append(suffix)
        remaining_text = "\n".join(
            line for position, line in enumerate(lines) if position not in deleted
        )
        if split_words(remaining_text) or not deleted:
            result.append((doc_id, remaining_text if deleted else text))
    return result


def test_suffix_array_lcp_and_earlier_matches_across_many_slices(spark, tiny_tasks):
    rng = Random(4)
    sequences = [rng.choices([1, 1, 1, 2, 3], k=rng.randint(1, 16)) for _ in range(40)]
    sequences += [[1] * 16, sequences[0], sequences[1][1:], sequences[2][:-1] + [3]]
    rows = [
        (doc_id, 0, position, symbol, len(sequence) - position, len(sequence))
        for doc_id, sequence in enumerate(sequences)
        for position, symbol in enumerate(sequence)
    ]
    schema = "doc long, key long, position int, symbol long, remaining int, span int"
    with scratch_tables(spark) as materialise:
        suffix_df = materialise(
            suffix_array(create_literal_df(spark, rows, schema), materialise)
        )
        lcps = [lcp for _, lcp in collect_sorted(suffix_df, "rank", "lcp")]
        result = sorted(
            with_earlier_matches(suffix_df, materialise).collect(),
            key=lambda row: row.rank,
        )

    suffixes = [sequences[row.doc][row.position :] for row in result]
    assert [row.rank for row in result] == list(
        range(1, len(rows) + 1)
    ) and suffixes == sorted(suffixes)
    assert lcps == list(map(common_length, suffixes, [[], *suffixes]))
    for row, suffix in zip(result, suffixes):
        earlier_suffixes = [
            s
            for r, s in zip(result, suffixes)
            if (r.doc, r.position) < (row.doc, row.position)
        ]
        assert row.match == max(
            (common_length(suffix, other) for other in earlier_suffixes), default=0
        )


def test_duplicate_span_removal_matches_reference(spark):
    rng = Random(8)
    lines = ["}", "ok", "ñandú", "a longer line", "", " "]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(9))))
        for n in range(80)
    ]
    expected = reference_line_dedup(rows, 8)
    assert 10 < len(set(expected) - set(rows)) and len(expected) < len(rows)
    cleaned = remove_repeated_lines(make_documents(spark, rows), min_chars=8)
    assert_same_rows(cleaned.select("doc_id", "text").collect(), expected)


def test_preserves_first_occurrences_short_lines_and_edge_case_rows(spark):
    footer = "A footer that is long enough to count as a run by itself."
    rows = [
        (None, f"No id.\n{footer}"),
        (1, f"One.\n{footer}\nBye."),
        (2, f"Bye.\nTwo.\n{footer}\n\nBye.\nThe end."),
        (3, footer),
        *edge_case_rows(10),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    cleaned = remove_repeated_lines(docs)
    expected = [
        (None, "No id."),
        rows[1],
        (2, "Bye.\nTwo.\nThe end."),
        *edge_case_rows(10),
    ]
    assert cleaned.columns == docs.columns
    assert_same_rows(
        [row[:2] for row in cleaned.collect()], [row[:2] for row in expected]
    )


def test_removes_short_lines_with_high_document_frequency(spark):
    # The footer and the notice are synthetic.
    footer = "All rights reserved."
    notice = "A notice that two of the documents hold."
    repetitive_row = (5, "\n".join(f"Verse {n}.\nA refrain." for n in range(30)))
    rows = [
        (0, f"Top.\n{footer}\n{notice}\nZero.\n{footer}\nBye."),
        (1, f"One.\nTop.\n{footer}\n{notice}"),
        (2, f"Two.\n{footer}\nBye."),
        (3, footer),
        (None, f"No id.\n{footer}\nThe end."),
        *[repetitive_row] * 9,
    ]
    expected = [
        (0, f"Top.\n{footer}\n{notice}\nZero.\nBye."),
        (1, "One."),
        (2, "Two.\nBye."),
        (None, "No id.\nThe end."),
        *[repetitive_row] * 9,
    ]
    cleaned = remove_repeated_lines(make_documents(spark, rows))
    assert_same_rows(cleaned.select("doc_id", "text").collect(), expected)


def test_dedup_of_mixed_rare_and_frequent_lines_matches_reference(spark):
    rng = Random(3)
    lines = ["", *map(str, range(10, 70))]
    weights = [1 / n for n in range(1, 62)]
    passages = ["\n".join(rng.choices(lines, weights, k=n % 14 + 1)) for n in range(50)]
    rows = [(n, f"\nown {n}\n".join(rng.sample(passages, 2))) for n in range(40)]
    cleaned = remove_repeated_lines(make_documents(spark, rows), min_chars=16)
    assert_same_rows(
        cleaned.select("doc_id", "text").collect(), reference_line_dedup(rows, 16)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
