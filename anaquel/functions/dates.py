"""Date helpers. Lookback windows are relative to the latest date in the data, not to today."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    extract,
    format_string,
    lead,
    lit,
    sequence,
    trunc,
    unix_date,
    weekofyear,
    when,
)

from anaquel.functions.scalars import ColumnOrName


def latest_date(df: DataFrame, column: str) -> Column:
    """Eagerly compute the maximum date (null if there is none), reading only ``column``.

    Returns a literal rather than a subquery, so filters on it are pushed down to the file scan,
    which prunes old partitions and row groups.
    """
    return _collect_date_literal(df, F.max(column))


def earliest_date(df: DataFrame, column: str) -> Column:
    """Eagerly compute the minimum date as a literal. See ``latest_date``."""
    return _collect_date_literal(df, F.min(column))


def _collect_date_literal(df: DataFrame, agg_expr: Column) -> Column:
    (epoch_day,) = df.agg(unix_date(agg_expr)).first()
    return date_from_unix_date(lit(epoch_day))


def filter_trailing_window(df: DataFrame, column: str, days: int) -> DataFrame:
    """Keep rows on or after the latest date minus ``days``, a window of ``days`` + 1 dates."""
    return df.filter(col(column) >= latest_date(df, column) - days)


def filter_latest_date(df: DataFrame, column: str) -> DataFrame:
    """Keep only the rows with the latest date in the table."""
    return df.filter(col(column) == latest_date(df, column))


def month_start(date: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def iso_week(date: ColumnOrName) -> Column:
    """Format the date as an ISO week. Uses the ISO year, so 2024-12-31 is ``2025-W01``."""
    return format_string(
        "%04d-W%02d", extract(lit("YEAROFWEEK"), date), weekofyear(date)
    )


def fill_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, through: Column
) -> DataFrame:
    """Densify each series to one row per time step, from its first step to ``through`` inclusive.

    ``df`` must have one row per key and ``time_col``, a date or integer column. Added rows are null
    in all other columns. Each row is exploded over the gap after it, avoiding a calendar join.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    measures = [name for name in df.columns if name not in (*keys, time_col)]
    return (
        df.withColumn("_gap_end", coalesce(lead(time_col).over(window) - 1, through))
        .withColumn("_step", explode(sequence(time_col, "_gap_end")))
        .select(
            *keys,
            col("_step").alias(time_col),
            *[
                when(col("_step") == col(time_col), col(name)).alias(name)
                for name in measures
            ],
        )
    )
