"""Deterministic hash-based sampling for training sets of bounded size.

A plain limit sends the top rows of every task to a single partition, so its cost grows with the
corpus. To avoid that, rows are counted first and then pre-filtered by a threshold on their hash.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from anaquel.functions.relational import lookup_join
from anaquel.session import write_out


def sample_by_hash(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``row_hash``, or all rows if there are fewer."""
    return (
        df.filter(_is_below_sampling_threshold(row_hash, size, lit(df.count())))
        .orderBy(row_hash)
        .limit(size)
    )


def sample_by_hash_per_group(
    df: DataFrame, group_key: str, row_hash: Column, size: int
) -> DataFrame:
    """Sample each group like ``sample_by_hash``, adding the rank within the group as ``place``."""
    with_counts = lookup_join(
        df, write_out(df.groupBy(group_key).count()), group_key, "inner"
    )
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(row_hash))
    return (
        with_counts.filter(_is_below_sampling_threshold(row_hash, size, col("count")))
        .select(*df.columns, row_number.alias("place"))
        .filter(col("place") <= size)
    )


def _is_below_sampling_threshold(
    row_hash: Column, size: int, row_count: Column
) -> Column:
    """Build a filter that oversamples ``size`` by over 2x, so a short sample is very unlikely."""
    return (row_hash / 2.0**64 + 0.5) * row_count <= 2 * size + 50
