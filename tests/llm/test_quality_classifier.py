"""Test that the text score determines clear cases and the site prior resolves borderline ones."""

import pytest

from anaquel.functions.relational import create_literal_df
from anaquel.llm.quality_classifier import score_quality
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

BORDERLINE_TEXT = generate_text(1, 30) + " " + generate_text(2, 30).upper()


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def scores(spark) -> dict:
    """Return the scores of unlabeled test documents, keyed by (text type, host, path)."""

    def make_examples(host: str, path: str, num_good: int, num_bad: int) -> list[tuple]:
        return [(quality, path, host) for quality in [1] * num_good + [0] * num_bad]

    labeled = (
        make_examples("good", "a", 30, 0)
        + make_examples("good", "b", 30, 0)
        + make_examples("tiny", "a", 0, 1)
    )
    labeled += make_examples("spam", "a", 0, 30) + make_examples("spam", "b", 0, 30)
    labeled += make_examples("mixed", "blog", 30, 0) + make_examples(
        "mixed", "tags", 0, 30
    )
    rows = [
        (
            n,
            generate_text(n, 60) if quality else generate_text(n, 60).upper(),
            path,
            host,
        )
        for n, (quality, path, host) in enumerate(labeled)
    ]
    texts = {"doubtful": BORDERLINE_TEXT, "clean": generate_text(999, 60)}
    cases = [
        ("doubtful", host, "new") for host in ("good", "spam", "tiny", "unseen", None)
    ]
    cases += [
        ("doubtful", "mixed", "blog"),
        ("doubtful", "mixed", "tags"),
        ("clean", "tiny", "a"),
    ]
    rows += [
        (-1 - n, texts[text_type], path, host)
        for n, (text_type, host, path) in enumerate(cases)
    ]
    labels = make_labels(
        spark, [(n, quality) for n, (quality, *_) in enumerate(labeled)]
    )
    scored = score_quality(
        make_documents(spark, rows), labels, "source", "lang", max_training_rows=150
    )
    return {
        cases[-1 - row.doc_id]: row for row in scored.filter("doc_id < 0").collect()
    }


def test_host_prior_resolves_borderline_text(scores):
    good = scores["doubtful", "good", "new"]
    spam = scores["doubtful", "spam", "new"]
    assert 0.3 < good.text_score == spam.text_score < 0.7
    assert good.kept and good.score > 0.9 and not spam.kept and spam.score < 0.1


def test_path_prior_resolves_borderline_text_on_mixed_host(scores):
    assert (
        scores["doubtful", "mixed", "blog"].kept
        and not scores["doubtful", "mixed", "tags"].kept
    )


def test_sparse_sites_stay_near_the_corpus_prior(scores):
    corpus_prior = scores["doubtful", None, "new"].site_prior
    assert scores["doubtful", "unseen", "new"].site_prior == pytest.approx(corpus_prior)
    assert 0.2 < scores["clean", "tiny", "a"].site_prior < corpus_prior
    assert scores["clean", "tiny", "a"].kept


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(make_documents(spark, edge_case_rows(1)))
    labels = make_labels(spark, [(None, 0), (1, 1), (4, None), (5, 1), (5, 1), (77, 0)])
    assert collect_sorted(
        score_quality(docs, labels, "source", "lang"), "doc_id", "kept"
    ) == [
        *[(None, False), (None, True), (1, False), (2, False), (3, False)],
        *[(4, True), (5, True), (5, True)],
    ]


def test_documents_get_neutral_score_and_are_kept_without_labels(spark):
    docs = make_documents(spark, [(1, generate_text(1, 20), "ka", "a")])
    assert collect_sorted(
        score_quality(docs, make_labels(spark, []), "source", "lang")
    ) == [(1, 0.5, 0.5, 0.5, True)]


def test_empty_input_returns_no_rows(spark):
    assert (
        score_quality(
            make_documents(spark, []), make_labels(spark, []), "source", "lang"
        ).collect()
        == []
    )
