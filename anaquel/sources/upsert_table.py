"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from collections.abc import Collection, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
)

from anaquel.functions.partitioning import prevent_large_broadcast
from anaquel.functions.relational import (
    latest_per_key,
    lookup_join,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import null_as_false
from anaquel.session import materialise
from anaquel.sources.batch_log import BatchLog, PartitionPaths
from anaquel.sources.filesystem import read_json, write_json

DELETED = "is_deleted"
_KEYS_FILE = "_keys.json"


class UpsertTable(BatchLog):
    """A batch log that resolves each key to its rows in the latest batch containing that key.

    With ``version`` columns, a change applies only if its version is greater than that of the
    stored row or tombstone, so batches may arrive out of order or be replayed. Any change
    supersedes a row with a null version. Without ``version`` columns, the last merge wins and may
    write multiple rows per key.

    Keys must not be null. Large tables need either a ``partition`` expression derived from the key
    or range partitioning via ``split_by_key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int | None = None,
        partition: Column | None = None,
    ):
        super().__init__(spark, path, partition, compact_after)
        self.key = list(key)
        self.version = list(version)
        self._load_ranges()

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at ``path`` with its saved key and version columns, or return None."""
        metadata = read_json(spark, f"{path}/{_KEYS_FILE}")
        table = (
            cls(spark, path, metadata["key"], metadata["version"]) if metadata else None
        )
        return table if table and table.exists() else None

    def split_by_key(self, representative_df: DataFrame, num_ranges: int) -> None:
        """Range-partition the table evenly on its first key column, which must be an integer.

        Call this before the first write. Merges, compactions and reads then join and rewrite only
        the changed ranges. Increasing keys fill the last range; once it is full, compaction adds
        a new range above it.
        """
        percentages = lit([i / num_ranges for i in range(1, num_ranges)])
        quantiles = percentile_approx(self.key[0], percentages, 10 * num_ranges)
        bounds, row_count = representative_df.agg(quantiles, count("*")).first()
        self._range_rows = row_count // num_ranges
        self._use_bounds(sorted(set(bounds or [])))

    def read(
        self, as_of_batch: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        return super().read(as_of_batch, partitions).filter(~col(DELETED)).drop(DELETED)

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes_df`` by key. A row with ``is_deleted`` set to true deletes its key."""
        if self.version:
            changes_df = latest_per_key(changes_df, self.key, self.version)
            if self.exists():
                changes_df = self._newer_than_stored(changes_df)
        self.append(changes_df, batch_id)

    def compact(self) -> None:
        self._load_ranges()
        super().compact()
        if self._bounds:
            self._close_full_range()

    def _close_full_range(self) -> None:
        """Cap a full last range at its max key, including tombstones, so no stored row moves."""
        last_range = len(self._bounds)
        row_count, max_key = (
            self._stored_in({last_range}).agg(count("*"), F.max(self.key[0])).first()
        )
        if row_count > self._range_rows:
            write_json(self.spark, self._bound_file(last_range), max_key)

    def _bound_file(self, index: int) -> str:
        """Return an added bound's path. One file each keeps earlier bounds safe on failure."""
        return f"{self.path}/_bound_{index}.json"

    def _load_ranges(self) -> None:
        metadata = read_json(self.spark, f"{self.path}/{_KEYS_FILE}") or {}
        bounds, self._range_rows = metadata.get("bounds", []), metadata.get(
            "range_rows", 0
        )
        while (
            next_bound := read_json(self.spark, self._bound_file(len(bounds)))
        ) is not None:
            bounds.append(next_bound)
        self._use_bounds(bounds)

    def _stored_in(self, partitions: set[int]) -> DataFrame:
        """Read all row versions and tombstones in the given partitions."""
        segment_paths = map(self._folders, self._parts())
        return self._scan(
            paths[n] for paths in segment_paths for n in partitions & paths.keys()
        )

    def _use_bounds(self, bounds: list[int]) -> None:
        self._bounds = bounds
        if bounds:
            self.partition = _count_bounds_below(col(self.key[0]), bounds)

    def _newer_than_stored(self, changes_df: DataFrame) -> DataFrame:
        self._load_ranges()
        changed_partitions = {0}
        if self.partition is not None:
            changes_df = materialise(changes_df)
            changed_partitions = {
                row[0] for row in changes_df.select(self.partition).distinct().collect()
            }
        stored_df = self._stored_in(changed_partitions)
        version = struct(*self.version)
        versioned_df = filter_not_null(stored_df, *self.version)
        max_versions_df = (
            lookup_join(
                versioned_df, changes_df.select(*self.key), self.key, "left_semi"
            )
            .groupBy(*self.key)
            .agg(F.max(version).alias("_stored"))
        )
        is_newer = isnull("_stored") | (version > col("_stored"))
        return (
            changes_df.join(max_versions_df, self.key, "left")
            .filter(is_newer)
            .select(*changes_df.columns)
        )

    def _combine(self, segment_paths: list[PartitionPaths]) -> DataFrame:
        """Return each key's latest rows, including tombstones. Only changed keys are aggregated."""
        segment_dfs = [self._scan(paths.values()) for paths in segment_paths]
        if len(segment_dfs) == 1:
            return segment_dfs[0]
        numbered_dfs = [
            df.withColumn("_part", lit(i)) for i, df in enumerate(segment_dfs)
        ]
        changes_df = union_by_name(numbered_dfs[1:])
        latest_segment_df = changes_df.groupBy(*self.key).agg(
            F.max("_part").alias("_newest")
        )
        changed_keys_df = prevent_large_broadcast(latest_segment_df, changes_df.count())
        is_latest = isnull("_newest") | (col("_part") == col("_newest"))
        return (
            lookup_join(union_by_name(numbered_dfs), changed_keys_df, self.key)
            .filter(is_latest)
            .drop("_part", "_newest")
        )

    def _worth_keeping(self, rows: DataFrame) -> DataFrame:
        """Drop tombstones, except in versioned tables, which need them to reject stale changes."""
        return rows if self.version else rows.filter(~col(DELETED))

    def _write_next(self, rows: DataFrame, batch_id: int | None, kind: str) -> None:
        if self.exists():
            self._load_ranges()
        else:
            key_metadata = {"key": self.key, "version": self.version}
            range_metadata = {"bounds": self._bounds, "range_rows": self._range_rows}
            write_json(
                self.spark, f"{self.path}/{_KEYS_FILE}", key_metadata | range_metadata
            )
        is_deleted = (
            null_as_false(col(DELETED)) if DELETED in rows.columns else lit(False)
        )
        super()._write_next(rows.withColumn(DELETED, is_deleted), batch_id, kind)


def _count_bounds_below(value: Column, bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search expression that counts the sorted ``bounds`` less than ``value``."""
    if not bounds:
        return lit(offset)
    middle = len(bounds) // 2
    upper_half = _count_bounds_below(value, bounds[middle + 1 :], offset + middle + 1)
    return when(value > bounds[middle], upper_half).otherwise(
        _count_bounds_below(value, bounds[:middle], offset)
    )
