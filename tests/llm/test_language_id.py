"""Test that language identification trains on a bounded sample and rejects ambiguous texts."""

import pytest

from anaquel.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted

TRAINING_ROWS = [
    (n, generate_text(n, 120, lang), lang) for n, lang in enumerate([*SYLLABLES] * 30)
]


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    invalid_rows = [
        (900, "123 !", "digits"),
        (901, None, "none"),
        (902, generate_text(1, 50), None),
    ]
    return fit_dictionaries(
        with_conflicting_columns(make_documents(spark, TRAINING_ROWS + invalid_rows))
    )


def test_identifies_unseen_texts_regardless_of_case_and_label(spark, dictionaries):
    texts = [
        (generate_text(500 + n, 30, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    texts += [("!! ".join(text.upper().split()), lang) for text, lang in texts]
    docs = make_documents(
        spark, [(n, text, "wrong") for n, (text, _) in enumerate(texts)]
    )
    predictions = collect_sorted(identify_languages(docs, dictionaries))
    assert set(dictionaries) == set(SYLLABLES)
    assert [(row[1], row[3]) for row in predictions] == [
        (lang, False) for _, lang in texts
    ]
    assert all(0 < row[2] < 1 for row in predictions)


def test_scores_full_text_and_rejects_unknown_script(spark, dictionaries):
    mixed_text = generate_text(1, 3_000, "ka") + " " + generate_text(2, 20_000, "gr")
    docs = make_documents(spark, [(1, mixed_text), (2, "Привет это выдуманный текст")])
    predictions = collect_sorted(
        identify_languages(docs, dictionaries), "doc_id", "lang_pred", "rejected"
    )
    assert predictions == [(1, "gr", False), (2, min(dictionaries), True)]


def test_sampling_is_balanced_across_languages_and_independent_of_row_order(spark):
    rows = TRAINING_ROWS + [(n, generate_text(n, 40), "ka") for n in range(100, 2_000)]
    forward_fit, reversed_fit = (
        fit_dictionaries(make_documents(spark, data), 5, 100)
        for data in (rows, rows[::-1])
    )
    assert forward_fit == reversed_fit
    assert all(400 < len(content.decode()) <= 505 for content in forward_fit.values())


def test_returns_prediction_for_every_edge_case_row(spark, dictionaries):
    docs = with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(1), (9, "12 + 3")])
    )
    assert collect_sorted(
        identify_languages(docs, dictionaries), "doc_id", "lang_pred"
    ) == [
        *[(None, "ka"), (None, "und"), (1, "und"), (2, "und"), (3, "und")],
        *[(4, "ka"), (5, "ka"), (5, "ka"), (9, "und")],
    ]
    identified = drop_unidentified(docs, dictionaries)
    assert identified.columns == docs.columns and collect_sorted(
        identified, "doc_id"
    ) == [(None,), (4,), (5,), (5,)]


def test_handles_zero_or_one_dictionary(spark, dictionaries):
    docs = make_documents(spark, [(1, generate_text(700, 40))])
    predictions = identify_languages(docs, {"ka": dictionaries["ka"]})
    assert collect_sorted(predictions, "lang_pred", "rejected") == [("ka", False)]
    assert collect_sorted(identify_languages(docs, {})) == [(1, "und", 0.0, True)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, fit_dictionaries(empty_df)).collect() == []
