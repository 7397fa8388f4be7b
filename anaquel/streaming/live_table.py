"""Shared infrastructure for live tables: file sources, checkpointing and deduplication.

Late rows must never be dropped, so Spark's built-in state could never expire, and it would shuffle
every duplicate of a hot row to one task. Each micro-batch is instead processed as a static table:
it is pre-aggregated before any shuffle and compared against persisted deduplicated logs, reading
only the relevant week partitions.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    isnotnull,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from anaquel.functions.relational import union_by_name
from anaquel.plans.inputs import Inputs
from anaquel.schemas import SCHEMAS
from anaquel.sources.batch_log import BatchLog
from anaquel.sources.filesystem import read_json, write_json
from anaquel.sources.lakehouse import GOLD, Lakehouse
from anaquel.sources.upsert_table import UpsertTable

_DAYS_PER_WEEK = 7
# Sentinel week for rows with a null date, far earlier than any real week.
_NULL_DATE_PARTITION = -(2**31)


@dataclass(frozen=True)
class FileStreamSource:
    """Streams source tables from the Parquet files that land in ``folder/<table>``.

    ``bytes_per_batch`` limits the micro-batch size, so a backlog is processed incrementally.
    """

    spark: SparkSession
    folder: str
    bytes_per_batch: int = 64 * 2**30

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the table's incoming files."""
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", self.bytes_per_batch
        )
        return reader.schema(SCHEMAS[table]).parquet(f"{self.folder}/{table}")


def week_partition(date: Column | str) -> Column:
    """Return the date's week number, used as the log partition key. Never null."""
    return coalesce(floor(unix_date(date) / _DAYS_PER_WEEK), lit(_NULL_DATE_PARTITION))


def append_new_rows(
    log: BatchLog, df: DataFrame, partitions: Iterable[int], batch_id: int
) -> DataFrame:
    """Append and return the distinct rows of ``df`` not already in the log's ``partitions``.

    A replayed batch returns the rows it originally wrote.
    """
    if not log.has_batch(batch_id):
        new_df = df.distinct()
        if log.exists():
            # Stored rows are the join's streamed side, so a small batch does not shuffle them.
            stored_df = log.read(partitions=set(partitions))
            join_condition = [
                stored_df[name].eqNullSafe(new_df[name]) for name in df.columns
            ]
            duplicates_df = stored_df.join(
                new_df, join_condition, "left_semi"
            ).withColumn("_seen", lit(True))
            # This groupBy also deduplicates within the batch. Reusing the distinct rows would hold
            # them in two hash tables, in the few tasks that Spark allots alongside the join's.
            grouped = union_by_name([df, duplicates_df]).groupBy(*df.columns)
            new_df = (
                grouped.agg(count("_seen").alias("_seen"))
                .filter("_seen = 0")
                .drop("_seen")
            )
        log.append(new_df, batch_id)
    return log.read_batch(batch_id)


class BatchSummary(NamedTuple):
    """A micro-batch's new rows and dates. Dates are epoch days, with None for a missing date."""

    new_rows: DataFrame
    days: list[int | None]
    latest_before: int | None
    latest: int | None

    def days_around(self, before: int, after: int) -> set[int]:
        """Return the batch's dates, each extended ``before`` days back and ``after`` days ahead."""
        non_null_days = [day for day in self.days if day is not None]
        return {
            d for day in non_null_days for d in range(day - before, day + after + 1)
        }


class DeduplicatedLog:
    """The distinct rows received from a stream, partitioned by the week of ``date_column``."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.log = BatchLog(spark, path, week_partition(date_column))
        self._date = date_column

    def add(self, df: DataFrame, batch_id: int) -> BatchSummary:
        """Append a batch's new rows and return its summary. Idempotent on replay after a crash."""
        # Safe to collect: at most one row per calendar date.
        days = [row[0] for row in df.select(unix_date(self._date)).distinct().collect()]
        latest_before = read_json(self.log.spark, self._latest_day_path(batch_id - 1))
        latest = max({latest_before, *days} - {None}, default=None)
        write_json(self.log.spark, self._latest_day_path(batch_id), latest)
        return BatchSummary(
            append_new_rows(self.log, df, _week_partitions(days), batch_id),
            days,
            latest_before,
            latest,
        )

    def on_days(self, days: Iterable[int], as_of_batch: int | None = None) -> DataFrame:
        """Read the rows for the given epoch days, scanning only their week partitions."""
        days = sorted(days)
        date_filter = (
            f"unix_date({self._date}) IN ({', '.join(map(str, days)) or 'NULL'})"
        )
        return self.log.read(as_of_batch, _week_partitions(days)).filter(date_filter)

    def stored_days(self) -> set[int]:
        """Return every epoch day in the non-empty week partitions."""
        weeks = self.log.partitions() - {_NULL_DATE_PARTITION}
        return {
            week * _DAYS_PER_WEEK + day
            for week in weeks
            for day in range(_DAYS_PER_WEEK)
        }

    def _latest_day_path(self, batch_id: int) -> str:
        return f"{self.log.path}/_latest_day/{batch_id}.json"


def _week_partitions(days: Iterable[int | None]) -> set[int]:
    return {
        _NULL_DATE_PARTITION if day is None else day // _DAYS_PER_WEEK for day in days
    }


class LiveTable(ABC):
    """A table maintained from streams. A restart on the same root resumes from its checkpoint.

    ``master_data`` provides the products, stores and suppliers, which are reloaded for every batch.
    """

    name: str
    layer = GOLD
    #: Names of the source tables to stream from.
    sources: Sequence[str]

    def __init__(self, lake: Lakehouse, master_data: Inputs):
        self.spark = lake.spark
        self.masters = master_data
        self.state_path = f"{lake.root}/_streams/{self.name}"
        self.table = self.open_table(lake.path(self.layer, self.name))

    def start(
        self, source: FileStreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Process the available files and stop, or poll at an ``interval`` like ``5 minutes``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            source_dfs = [
                batch_df.filter(isnotnull(name)).select(f"{name}.*")
                for name in self.sources
            ]
            self.apply_batch(batch_id, *source_dfs)

        # Read all sources in one query so that a single checkpoint keeps their offsets in sync.
        stream_df = union_by_name(
            source.stream(name).select(struct("*").alias(name)) for name in self.sources
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.trigger(**trigger).foreachBatch(process_batch)
        return writer.option(
            "checkpointLocation", f"{self.state_path}/checkpoint"
        ).start()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def open_table(self, path: str) -> BatchLog:
        """Open the output table, which is append-only by default."""
        return BatchLog(self.spark, path)

    def ledger(self, name: str, date_column: str) -> DeduplicatedLog:
        """Open the named deduplicated log in this table's state directory."""
        return DeduplicatedLog(self.spark, f"{self.state_path}/{name}", date_column)

    @abstractmethod
    def apply_batch(self, batch_id: int, *source_dfs: DataFrame) -> None:
        """Process one micro-batch per source. Spark replays an uncommitted batch after a crash."""


class UpsertLiveTable(LiveTable):
    """A live table that upserts each batch's results by ``key``."""

    key: Sequence[str]
    #: A date column in the key, used to partition and compact the table by week.
    key_date: str | None = None
    table: UpsertTable

    def open_table(self, path: str) -> UpsertTable:
        partition = week_partition(self.key_date) if self.key_date else None
        return UpsertTable(self.spark, path, self.key, partition=partition)
