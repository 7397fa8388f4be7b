"""Key-level comparison of two versions of a table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    split_by_candidate_keys,
    union_by_name,
)
from anaquel.functions.scalars import null_as_false

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
SAME = "same"
# Relative tolerance for comparing doubles, to allow for differences caused by summation order.
_TOLERANCE = 1e-9


def compare_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``rows_old``, ``rows_new`` and ``outcome`` per ``key``, with the key as a struct.

    A key is unchanged if both versions have the same multiset of rows; null equals null and NaN
    equals NaN. Rows are grouped by their non-double columns rather than joined, so keys need not be
    unique. If several rows differ only in double columns, the minimum and maximum are compared.
    """
    double_columns = [name for name, dtype in old.dtypes if dtype == "double"]
    is_new = col("version") == "new"

    def is_close(before: Column, after: Column) -> Column:
        relative_diff = try_divide(
            F.abs(before - after), greatest(F.abs(before), F.abs(after))
        )
        return before.eqNullSafe(after) | null_as_false(relative_diff <= _TOLERANCE)

    counts = {"rows_old": count_if(~is_new), "rows_new": count_if(is_new)}
    tolerance_checks = [
        is_close(agg_func(when(~is_new, col(name))), agg_func(when(is_new, col(name))))
        for name in double_columns
        for agg_func in (F.min, F.max)
    ]
    is_match = reduce(and_, tolerance_checks, counts["rows_old"] == counts["rows_new"])
    outcome = (
        when(col("rows_old") == 0, ADDED)
        .when(col("rows_new") == 0, REMOVED)
        .when(col("alike"), SAME)
        .otherwise(CHANGED)
    )
    return (
        _union_versions(old, new, key)
        .groupBy(
            *key, *[name for name in old.columns if name not in (*key, *double_columns)]
        )
        .agg(*alias_columns(**counts, alike=is_match))
        .groupBy(*key)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            bool_and("alike").alias("alike")
        )
        .select(struct(*key).alias("key"), *counts, outcome.alias("outcome"))
    )


def restated_rows(
    old: DataFrame, new: DataFrame, key: Sequence[str], outcomes: DataFrame
) -> DataFrame:
    """Return the rows of added, removed or changed keys, with their ``version`` and ``outcome``."""
    restated_keys = outcomes.filter(col("outcome") != SAME).select("key", "outcome")
    candidates, _ = split_by_candidate_keys(
        _union_versions(old, new, key), restated_keys, "key"
    )
    return lookup_join(candidates, restated_keys, "key", "inner").drop("key")


def _union_versions(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    versions = [
        old.withColumn("version", lit("old")),
        new.withColumn("version", lit("new")),
    ]
    return union_by_name(versions).withColumn("key", struct(*key))
