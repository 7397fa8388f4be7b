"""Test text metrics against a Python reference, and host blocking by smoothed failure rate."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from anaquel.functions.relational import create_literal_df
from anaquel.llm.host_rules import apply_host_rules
from anaquel.llm.measures import MEASURES, measure
from anaquel.llm.shrinkage import MAX_STRENGTH, estimate_prior_strength
from anaquel.llm.texts import iter_chunks
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def measured_by_hand(text: str | None) -> tuple:
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum("A" <= character <= "Z" for character in text),
        sum("0" <= character <= "9" for character in text),
    )


FRAGMENTS = [
    "a ",
    "a ",
    "b ",
    "a b a b a ",
    "\n",
    "\r",
    "É",
    "😀#",
    "\x00",
    "\xa0",
    "\x1c",
    "X9" * 9,
]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
)
def test_metrics_match_reference(texts):
    rows = [
        row
        for chunk in iter_chunks(pa.array(texts, pa.string()))
        for row in measure(chunk).tolist()
    ]
    assert [tuple(row.values()) for row in rows] == list(map(measured_by_hand, texts))


def test_blocks_spam_host_but_not_host_with_one_bad_page(spark):
    def make_host_pages(host: str, num_good: int, num_bad: int) -> list[tuple]:
        return [(generate_text(n, 30), host) for n in range(num_good)] + [
            ("buy $$$ now", host)
        ] * num_bad

    pages = (
        make_host_pages("spam", 6, 54)
        + make_host_pages("unlucky", 0, 1)
        + make_host_pages(None, 1, 9)
    )
    pages += [
        page
        for n in range(30)
        for page in make_host_pages(f"site{n}", 18 + n % 3, n % 3)
    ]
    rows = [(doc_id, text, None, host) for doc_id, (text, host) in enumerate(pages)]
    result = apply_host_rules(make_documents(spark, rows)).collect()

    assert {row.host for row in result if row.host_blocked} == {"spam"}
    rates = {row.host: row.host_failure_rate for row in result}
    assert (
        0.8 < rates["spam"] < 0.9
        and 0.1 < rates["unlucky"] < 0.5
        and rates[None] is None
    )
    assert {row.doc_id for row in result if row.kept} == {
        doc_id for doc_id, text, _, host in rows if "$" not in text and host != "spam"
    }
    assert {row.failed_rules for row in result} == {"", "too_short,symbols"}


def test_prior_strength_reflects_variance_between_hosts(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 3_000)

    def estimate_strength(event_counts) -> float:
        groups = create_literal_df(
            spark, zip(event_counts.tolist(), sizes.tolist()), "events long, size long"
        )
        return estimate_prior_strength(groups, col("events"), col("size"), lit(0.25))

    assert estimate_strength(
        rng.binomial(sizes, rng.beta(5, 15, 3_000))
    ) == pytest.approx(20, rel=0.15)
    assert estimate_strength(sizes // 4) == MAX_STRENGTH


def test_computes_metrics_for_every_edge_case_row(spark):
    rows = edge_case_rows(1)
    result = apply_host_rules(with_conflicting_columns(make_documents(spark, rows)))
    expected = [
        (doc_id, *measured_by_hand(text), bool(split_words(text)))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(result.select("doc_id", *MEASURES, "kept").collect(), expected)


def test_host_at_failure_rate_threshold_is_not_blocked(spark):
    result = apply_host_rules(
        make_documents(
            spark, [(1, "", None, "a"), (2, generate_text(1, 20), None, "a")]
        )
    )
    assert {(row.host_failure_rate, row.host_blocked) for row in result.collect()} == {
        (0.5, False)
    }


def test_empty_input_returns_no_rows(spark):
    assert apply_host_rules(make_documents(spark, [])).collect() == []
