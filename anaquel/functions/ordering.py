"""Exact ranks, running sums, lag/lead and quantiles for groups too large for one task.

A standard window sends each group to a single task. Here the rows are counted first, and oversized
groups are range-partitioned into contiguous slices of the sort order. The window runs per slice,
and one partial aggregate per slice carries values across slice boundaries. Slicing only balances
the load; it never affects the result.

The key and order columns together must uniquely identify a row. Sorting is ascending with nulls
first. Inputs are scanned more than once, so persist or materialise any that are costly to compute.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from anaquel.functions.partitioning import TASK_ROWS, repartition_by_row_count
from anaquel.functions.relational import union_by_name
from anaquel.functions.scalars import ColumnOrName, as_column, null_as_false
from anaquel.session import run_in_parallel, write_out

# One task may sort a whole group up to the average row count per core, clamped to these bounds.
MIN_TASK_ROWS = 200_000
MAX_TASK_ROWS = TASK_ROWS
# Slices are hash-partitioned across tasks, which only balances with several slices per task.
SLICES_PER_TASK = 8
MAX_SLICES = 65_536

_MIN_HASH_BUCKETS = 64
_SLICE, _TASK = "_slice", "_task"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowMeasure(ABC):
    """A window function that can be computed slice by slice."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def summarise(self, sort_key: Column) -> Column:
        """Return the partial aggregate of one slice, for use by the other slices."""

    @abstractmethod
    def carry(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        """Combine the group's partial aggregates into the carry-over value for a slice."""

    @abstractmethod
    def finish(self, carry_over: Column, rows: WindowSpec) -> Column:
        """Return the final value for a row; ``carry_over`` is null if no other slice contributes."""


class RunningSum(WindowMeasure):
    """Cumulative sum within the group, including the current row and treating nulls as 0."""

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(slice_window.rowsBetween(_FIRST, -1))

    def finish(self, carry_over: Column, rows: WindowSpec) -> Column:
        local_sum = F.sum(self.value).over(rows.rowsBetween(_FIRST, 0))
        return coalesce(carry_over, lit(0)) + coalesce(local_sum, lit(0))


class RowNumber(RunningSum):
    """1-based row number within the group, as a 64-bit integer."""

    def __init__(self):
        super().__init__(lit(1))


class GroupSum(WindowMeasure):
    """Sum over the entire group."""

    def summarise(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(slice_window.rowsBetween(_FIRST, _LAST))

    def finish(self, carry_over: Column, rows: WindowSpec) -> Column:
        return coalesce(
            carry_over, F.sum(self.value).over(rows.rowsBetween(_FIRST, _LAST))
        )


class Lag(WindowMeasure):
    """Value of the previous row; null for the group's first row."""

    def summarise(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return lag(partial_agg).over(slice_window)

    def finish(self, carry_over: Column, rows: WindowSpec) -> Column:
        has_previous = lag(lit(True)).over(rows)
        return when(has_previous, lag(self.value).over(rows)).otherwise(carry_over)


class Lead(WindowMeasure):
    """Value of the next row; null for the group's last row."""

    def summarise(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return lead(partial_agg).over(slice_window)

    def finish(self, carry_over: Column, rows: WindowSpec) -> Column:
        has_next = lead(lit(True)).over(rows)
        return when(has_next, lead(self.value).over(rows)).otherwise(carry_over)


def with_window_measures(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add a column per measure, partitioned by ``keys`` (global if empty), sorted by ``order``."""
    total_rows, is_skewed = _detect_skew(df, keys) if keys else (None, lit(True))
    if is_skewed is None:
        row_window = Window.partitionBy(*keys).orderBy(*order)
        measure_cols = {
            name: m.finish(lit(None), row_window) for name, m in measures.items()
        }
        return repartition_by_row_count(df, total_rows, *keys).withColumns(measure_cols)

    sliced = _assign_range_slices(df.filter(is_skewed), [*keys, *order])
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    slice_key = struct(*keys, _SLICE)
    # At most 2 * MAX_SLICES rows: only a slice's first and last groups can span multiple slices.
    carry_overs = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[m.summarise(struct(*order)).alias(name) for name, m in measures.items()])
        .select(
            slice_key.alias("_address"),
            count("*").over(slice_window.rowsBetween(_FIRST, _LAST)).alias("_slices"),
            *[
                m.carry(col(name), slice_window).alias(f"_{name}")
                for name, m in measures.items()
            ],
        )
        .filter(col("_slices") > 1)
    )
    joined = sliced.join(broadcast(carry_overs), slice_key == col("_address"), "left")
    row_window = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    combined = union_by_name([joined, df.filter(~is_skewed)])
    return repartition_by_row_count(
        combined, total_rows or sliced.count(), *keys, _SLICE
    ).select(
        *df.columns,
        *[
            m.finish(col(f"_{name}"), row_window).alias(name)
            for name, m in measures.items()
        ],
    )


def with_quantile_buckets(
    df: DataFrame,
    period: str,
    tiebreaker: str,
    measures: Mapping[str, str],
    num_buckets: int,
) -> DataFrame:
    """Add a per-period quantile bucket column for each ``{output column: measure}`` entry.

    Rows are ranked by measure, then ``tiebreaker``, and ranks 1 to n are split at evenly spaced
    boundaries (see ``bucket_of_rank``). ``period`` is a date column, so its cardinality is low.
    """
    row_counts = dict(df.groupBy(unix_date(period)).count().collect())
    total_rows = sum(row_counts.values())
    if max(row_counts.values(), default=0) > _target_rows_per_task(df, total_rows):
        return _buckets_by_selection(df, period, tiebreaker, measures, num_buckets)

    input_df, partition_cols = df, [period]
    if total_rows > MAX_TASK_ROWS:
        # Hash partitioning would put several periods in one task, which sorts them all per measure.
        epoch_days = lit(sorted(row_counts.keys() - {None}))
        task_id = zeroifnull(array_position(epoch_days, unix_date(period))).cast("int")
        input_df = df.withColumn(_TASK, task_id).repartitionById(
            len(row_counts) + 1, col(_TASK)
        )
        partition_cols = [_TASK, period]

    def assign_bucket(measure: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(measure, tiebreaker)
        size = count("*").over(window.rowsBetween(_FIRST, _LAST))
        return bucket_of_rank(row_number().over(window), size, num_buckets)

    bucketed = input_df.withColumns(
        {name: assign_bucket(measure) for name, measure in measures.items()}
    )
    return bucketed.drop(_TASK)


def bucket_of_rank(rank: Column, size: Column, num_buckets: int) -> Column:
    """Compute ``max(1, ceil(num_buckets * (rank - 1) / (size - 1)))`` in exact integer arithmetic.

    This spreads the remainder over both ends, whereas ``ntile`` assigns it to the first buckets.
    """
    divisor = greatest(size - 1, lit(1))
    ceiling = call_function("div", (rank - 1) * num_buckets + divisor - 1, divisor)
    return greatest(ceiling, lit(1)).cast("int")


def _buckets_by_selection(
    df: DataFrame,
    period: str,
    tiebreaker: str,
    measures: Mapping[str, str],
    num_buckets: int,
) -> DataFrame:
    """Assign buckets by comparing rows with the bucket boundaries, avoiding a full ranking."""
    staged_df = write_out(df)

    def find_boundaries(name: str) -> DataFrame:
        return _find_bucket_boundaries(
            staged_df, period, [measures[name], tiebreaker], num_buckets
        )

    bucketed = staged_df
    for name, boundaries in run_in_parallel(
        df.sparkSession, find_boundaries, measures
    ).items():
        sort_key = struct(measures[name], tiebreaker)
        boundary_flags = [
            null_as_false(sort_key >= col("_starts")[i]) for i in range(num_buckets - 1)
        ]
        # Safe to broadcast: one row per period, so the size is bounded by the number of dates.
        bucketed = (
            bucketed.join(broadcast(boundaries), period, "left")
            .withColumn(
                name, sum((flag.cast("int") for flag in boundary_flags), lit(1))
            )
            .drop("_starts")
        )
    return bucketed.select(*df.columns, *measures)


def _find_bucket_boundaries(
    df: DataFrame, period: str, order: Sequence[str], num_buckets: int
) -> DataFrame:
    """Return ``_starts`` per period: the lowest sort key of each bucket after the first.

    Slice row counts identify the slices that contain a boundary, and only those are sorted.
    """
    sliced = _assign_range_slices(df.select(period, *order), [period, *order])
    slice_window = Window.partitionBy(period).orderBy(_SLICE)
    offset, size = col("_before"), col("_size")
    last_bucket = bucket_of_rank(offset + col("count"), size, num_buckets)
    # Fewer than ``num_buckets`` rows per period.
    boundary_slices = (
        sliced.groupBy(period, _SLICE)
        .count()
        .withColumn("_before", F.sum("count").over(slice_window) - col("count"))
        .withColumn(
            "_size", F.sum("count").over(slice_window.rowsBetween(_FIRST, _LAST))
        )
        .filter(last_bucket > bucket_of_rank(offset, size, num_buckets))
    )
    rank = offset + row_number().over(
        Window.partitionBy(period, _SLICE).orderBy(*order)
    )
    boundaries = [
        F.min(when(col("_bucket") >= bucket, struct(*order)))
        for bucket in range(2, num_buckets + 1)
    ]
    return (
        sliced.join(broadcast(boundary_slices), [period, _SLICE])
        .withColumn("_rank", rank)
        .withColumn("_bucket", bucket_of_rank(col("_rank"), size, num_buckets))
        .filter(col("_bucket") > bucket_of_rank(col("_rank") - 1, size, num_buckets))
        .groupBy(period)
        .agg(array(*boundaries).alias("_starts"))
    )


def _assign_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows and add a slice ID that is non-decreasing in ``order``.

    Spark resamples the range boundaries on every action, so the result is written to storage.
    """
    num_rows = df.count()
    num_tasks = min(
        num_rows / max(_target_rows_per_task(df, num_rows), 1),
        _get_shuffle_partitions(df),
    )
    num_slices = min(int(num_tasks * SLICES_PER_TASK) + 1, MAX_SLICES)
    partitioned = df.repartitionByRange(num_slices, *order)
    return write_out(partitioned.withColumn(_SLICE, spark_partition_id()))


def _detect_skew(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column | None]:
    """Return the row count and a predicate for possibly oversized groups (None if there are none).

    Rows are counted per hash bucket of their key. This bounds the size of every group in a bucket
    while collecting only one count per shuffle partition.
    """
    num_buckets = max(_get_shuffle_partitions(df), _MIN_HASH_BUCKETS)
    hash_bucket = pmod(xxhash64(*keys), lit(num_buckets))
    row_counts = dict(df.groupBy(hash_bucket).count().collect())
    total_rows = sum(row_counts.values())
    threshold = max(_target_rows_per_task(df, total_rows), 2 * total_rows / num_buckets)
    skewed_buckets = [
        bucket_id for bucket_id, size in row_counts.items() if size > threshold
    ]
    return total_rows, hash_bucket.isin(skewed_buckets) if skewed_buckets else None


def _target_rows_per_task(df: DataFrame, total_rows: int) -> float:
    rows_per_core = total_rows / df.sparkSession.sparkContext.defaultParallelism
    return min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
