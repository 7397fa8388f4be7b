"""Document quality scoring that combines a text classifier with a site-level prior."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from anaquel.functions.relational import lookup_join, alias_columns, filter_not_null
from anaquel.functions.scalars import ColumnOrName, as_column, safe_divide
from anaquel.llm.measures import text_measures
from anaquel.llm.sampling import sample_by_hash
from anaquel.llm.shrinkage import overall_rate, estimate_prior_strength, shrunk_rate
from anaquel.session import write_out

_RIDGE = 0.1
_NEWTON_STEPS = 25
# Clip log-odds to cap the confidence in any one text and keep probabilities away from 0 and 1.
_MAX_LOG_ODDS = 15.0


def features() -> dict[str, Column]:
    """Return language-independent feature expressions derived from ``text_measures``."""
    return {
        "length": log1p("n_words") / 10,
        "word_length": log1p(safe_divide("word_chars", "n_words")),
        "symbols": sqrt(safe_divide("n_symbols", "word_chars")),
        "capitals": safe_divide("n_capitals", "word_chars"),
        "digits": safe_divide("n_digits", "word_chars"),
        "repeated_words": safe_divide("n_repeat_words", "n_words"),
        "repeated_lines": safe_divide("n_dup_lines", "n_lines"),
    }


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on ``features``."""

    intercept: float
    weights: tuple[float, ...]
    # Prior log-odds of quality in the training set, replaced by the site prior when scoring.
    base_log_odds: float

    def log_odds(self) -> Column:
        """Return the clipped log-odds that a text is high quality, without the site prior."""
        terms = (
            weight * value for weight, value in zip(self.weights, features().values())
        )
        raw_log_odds = sum(terms, lit(self.intercept))
        return greatest(least(raw_log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_training_rows: int = 50_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``site_prior``, final ``score`` and ``kept`` per row.

    A classifier is trained on at most ``max_training_rows`` of the ``labels`` (``doc_id``,
    ``quality`` 0 or 1) and scores every text. Scores are aggregated by ``path`` (a section of a
    site) and by ``host``. Host rates shrink towards the corpus rate and path rates towards their
    host's, with prior strengths estimated from the data. Each document uses the leave-one-out
    posterior of its path as a prior, which is then updated with its text's likelihood ratio.

    A text without words scores 0. Rows with a null host use the corpus prior; rows with a null
    path form one section of their host. Null labels are skipped, and with no labels every text
    with words scores 0.5. Duplicate rows and rows with a null id are scored too. ``threshold`` is
    inclusive. Empty input returns an empty result. Other columns are ignored.
    """
    section = coalesce(as_column(path).cast("string"), lit(""))
    doc_measures = write_out(
        docs.select(
            "doc_id",
            *alias_columns(
                host=as_column(host), path=section, measures=text_measures()
            ),
        ).select("doc_id", "host", "path", "measures.*")
    )
    classifier = fit_classifier(doc_measures, labels, max_training_rows)
    has_words = col("n_words") > 0
    scored = doc_measures.withColumn(
        "log_odds", when(has_words, classifier.log_odds())
    ).select(
        "doc_id",
        "host",
        "path",
        "log_odds",
        _sigmoid(col("log_odds")).alias("text_score"),
    )
    prior = col("site_prior")
    log_likelihood_ratio = col("log_odds") - classifier.base_log_odds
    score = zeroifnull(_sigmoid(log_likelihood_ratio + log(prior / (1 - prior))))
    return _with_site_priors(scored).select(
        "doc_id",
        zeroifnull("text_score").alias("text_score"),
        "site_prior",
        *alias_columns(score=score, kept=score >= threshold),
    )


def fit_classifier(
    doc_measures: DataFrame, labels: DataFrame, max_rows: int
) -> TextClassifier:
    """Fit with Newton's method on a hash-based sample of up to ``max_rows`` labelled documents."""
    targets = (
        filter_not_null(labels, "quality")
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    labelled = lookup_join(
        doc_measures.filter(col("n_words") > 0), targets, "doc_id", "inner"
    )
    examples = write_out(
        labelled.select("doc_id", "target", *alias_columns(**features()))
    )
    sample = sample_by_hash(examples, xxhash64(*examples.columns), max_rows).toArrow()
    target = sample["target"].to_numpy()
    design = np.column_stack(
        [np.ones(len(target)), *(sample[name] for name in features())]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (predicted - target) + _RIDGE * weights
        hessian = (design.T * (predicted * (1 - predicted))) @ design
        weights -= np.linalg.solve(hessian + _RIDGE * np.eye(len(weights)), gradient)
    base_log_odds = math.log((target.sum() + 0.5) / (len(target) - target.sum() + 0.5))
    return TextClassifier(float(weights[0]), tuple(weights[1:].tolist()), base_log_odds)


def _with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``site_prior``, the smoothed leave-one-out quality rate of each row's host and path."""
    score_sum, size = col("good"), col("size")
    host_sum = col("host_good")
    host_size = col("host_size")
    sections = write_out(
        filter_not_null(scored, "text_score")
        .groupBy("host", "path")
        .agg(*alias_columns(good=F.sum("text_score"), size=count("*")))
    )
    hosts = write_out(
        sections.groupBy("host").agg(
            *alias_columns(host_good=F.sum(score_sum), host_size=F.sum(size))
        )
    )
    paths = write_out(lookup_join(sections, hosts, "host", "inner"))

    corpus_rate = lit(overall_rate(hosts, host_sum / host_size, lit(1)))
    host_strength = estimate_prior_strength(hosts, host_sum, host_size, corpus_rate)
    host_rate = shrunk_rate(host_sum, host_size, corpus_rate, host_strength)
    path_strength = estimate_prior_strength(
        paths.filter(size < host_size), score_sum, size, host_rate
    )

    doc_score = zeroifnull("text_score")
    doc_count = isnotnull("text_score").cast("int")
    host_prior = shrunk_rate(
        host_sum - doc_score, host_size - doc_count, corpus_rate, host_strength
    )
    path_prior = shrunk_rate(
        score_sum - doc_score, size - doc_count, host_prior, path_strength
    )
    return lookup_join(scored, paths, ["host", "path"]).withColumn(
        "site_prior", coalesce(path_prior, corpus_rate)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
