"""Rule-based quality filtering at the document and host level."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from anaquel.functions.relational import lookup_join, filter_not_null
from anaquel.functions.scalars import (
    ColumnOrName,
    as_column,
    null_as_false,
    concat_matching_names,
)
from anaquel.llm.measures import MEASURES, text_measures
from anaquel.llm.shrinkage import overall_rate, estimate_prior_strength, shrunk_rate
from anaquel.session import write_out


def base_rules() -> dict[str, Column]:
    """Return predicates over ``text_measures`` that flag too-short or repetitive text."""
    n_words = col("n_words")
    return {
        "too_short": n_words < 10,
        "repetitive": 100 * col("n_repeat_words") > 20 * n_words,
    }


def default_rules() -> dict[str, Column]:
    """Return the base rules plus rules for symbol spam and duplicate lines."""
    return base_rules() | {
        "symbols": 4 * col("n_symbols") > col("n_words"),
        "repeated_lines": 2 * col("n_dup_lines") > col("n_lines"),
    }


def apply_host_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Mapping[str, Column] | None = None,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, text metrics, ``failed_rules`` and the host's status for each row.

    A host is blocked if its smoothed failure rate is strictly greater than ``max_failure_rate``.
    A document is ``kept`` if it passes every rule and its host is not blocked, so pages from a
    spam site are excluded even if they pass the rules individually.

    Null text has zero words. Rows with a null host are evaluated on their text only and get a null
    ``host_failure_rate``. Every row is counted and returned, including duplicates and rows with a
    null id. Empty input yields empty output. Other columns are ignored.
    """
    rules = default_rules() if rules is None else rules
    doc_metrics = write_out(
        docs.select(
            "doc_id", as_column(host).alias("host"), text_measures().alias("measures")
        )
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", concat_matching_names(rules))
    )
    is_blocked = null_as_false(col("host_failure_rate") > max_failure_rate)
    return lookup_join(doc_metrics, host_failure_rates(doc_metrics), "host").select(
        "doc_id",
        *MEASURES,
        "failed_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        ((col("failed_rules") == "") & ~is_blocked).alias("kept"),
    )


def host_failure_rates(doc_metrics: DataFrame) -> DataFrame:
    """Compute each host's share of documents with ``failed_rules``, with empirical Bayes smoothing.

    The prior mean is the average rate across hosts rather than across documents, so one large
    spam site does not inflate the estimate for every small host.
    """
    failures = col("failures")
    doc_count = col("size")
    host_stats = write_out(
        filter_not_null(doc_metrics, "host")
        .groupBy("host")
        .agg(
            count_if(col("failed_rules") != "").alias("failures"),
            count("*").alias("size"),
        )
    )
    prior_mean = lit(overall_rate(host_stats, failures / doc_count, lit(1)))
    prior_strength = estimate_prior_strength(
        host_stats, failures, doc_count, prior_mean
    )
    smoothed_rate = shrunk_rate(failures, doc_count, prior_mean, prior_strength)
    return host_stats.select("host", smoothed_rate.alias("host_failure_rate"))
