"""Document row keys, and helpers for joining small per-document results back to large texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform, xxhash64


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are null or duplicated."""
    return xxhash64("doc_id", "text")


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join ``findings``, which have at most one row per ``doc_id`` and ``key``, onto ``docs``.

    Each document is nested in a ``doc`` struct to avoid column name collisions. A shuffle hash
    join with ``findings`` as the build side shuffles the texts once and never sorts them.
    """
    keyed_docs = docs.select(struct("*").alias("doc"), row_key().alias("doc_key"))
    return keyed_docs.join(
        findings.hint("shuffle_hash"), _row_join_condition(), how
    ).drop("doc_key")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``doc_id`` and ``key`` to ``excluded_keys``, which may be broadcast."""
    keyed_docs = docs.select(struct("*").alias("doc"), row_key().alias("doc_key"))
    return keyed_docs.join(excluded_keys, _row_join_condition(), "left_anti").select(
        "doc.*"
    )


def _row_join_condition() -> Column:
    return col("doc.doc_id").eqNullSafe(col("doc_id")) & (col("doc_key") == col("key"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return transform(array(value), lambda bound: body(bound))[0]
