"""An append-only Parquet table with one directory per batch and exactly-once writes."""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from anaquel.functions.relational import union_by_name
from anaquel.sources.filesystem import is_complete, list_names, read_json, write_json
from anaquel.sources.parquet import write_schema, read_schema

COMPACT_AFTER = 12

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_PARTITION = "partition_no"


class _LogSegment(NamedTuple):
    number: int
    name: str


# A segment's directories by partition, relative to the log root. Unpartitioned logs use only 0.
PartitionPaths = dict[int, str]


class BatchLog:
    """A log of segments: a snapshot plus one numbered directory for each later batch.

    A segment is visible only once Spark has written its success marker, so a partial write leaves
    the table unchanged. An already committed ``batch_id`` is skipped, so a stream can safely replay
    its last batch. Every ``compact_after`` batches, the log is compacted into a new snapshot. The
    table's owner is responsible for expiring older segments. Concurrent writers are not supported.

    ``partition`` is a non-null integer expression that must not change for the life of the log.
    It enables partition pruning on read, and lets compaction rewrite only the changed partitions.
    The new snapshot references unchanged partitions at their existing paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        compact_after: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition = partition
        self.compact_after = compact_after or COMPACT_AFTER

    def exists(self) -> bool:
        """Return whether the log has any committed segments."""
        return bool(self._parts())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch has been committed."""
        return batch_id < self._next_number()

    def partitions(self) -> set[int]:
        """Return the partitions that contain rows."""
        return set().union(*map(self._folders, self._parts()))

    def read(
        self, as_of_batch: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as of a micro-batch or limited to ``partitions``."""
        if not self.exists():
            raise LookupError(f"Nothing has been stored at {self.path}")
        segment_paths = [
            self._folders(segment) for segment in self._parts(as_of_batch)
        ] or [{}]
        if partitions is not None:
            segment_paths = [
                {n: paths[n] for n in partitions if n in paths}
                for paths in segment_paths
            ]
        unchanged, changed = _split_by_change(segment_paths)
        return union_by_name([self._scan(unchanged.values()), self._combine(changed)])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows added by the given micro-batch."""
        segment = _LogSegment(
            batch_id, _segment_name(batch_id, _CHANGES if batch_id else _SNAPSHOT)
        )
        return self._scan(self._folders(segment).values())

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as the next batch."""
        segment_count = len(self._parts())
        self._write_next(rows, batch_id, _CHANGES if segment_count else _SNAPSHOT)
        if segment_count >= self.compact_after:
            self.compact()

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write_next(rows, batch_id, _SNAPSHOT)

    def compact(self) -> None:
        """Compact the segments into a new snapshot to keep reads cheap."""
        segments = self._parts()
        if len(segments) > 1:
            unchanged, changed = _split_by_change(
                [self._folders(segment) for segment in segments]
            )
            name = _segment_name(segments[-1].number, _SNAPSHOT)
            self._write(self._worth_keeping(self._combine(changed)), name, unchanged)

    def _combine(self, segment_paths: list[PartitionPaths]) -> DataFrame:
        """Return the union of the snapshot and its later batches."""
        return self._scan(path for paths in segment_paths for path in paths.values())

    def _worth_keeping(self, rows: DataFrame) -> DataFrame:
        return rows

    def _scan(self, relative_paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(read_schema(self.spark, self.path))
        paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
        return reader.parquet(*paths) if paths else reader.parquet().limit(0)

    def _folders(self, segment: _LogSegment) -> PartitionPaths:
        inherited_paths = read_json(self.spark, f"{self.path}/_{segment.name}.json")
        if inherited_paths is None:
            return {0: segment.name}
        entries = (
            name.partition("=")
            for name in list_names(self.spark, f"{self.path}/{segment.name}")
        )
        written_paths = {
            int(n): f"{segment.name}/{column}={n}"
            for column, _, n in entries
            if column == _PARTITION
        }
        return dict(inherited_paths) | written_paths

    def _parts(self, as_of_batch: int | None = None) -> list[_LogSegment]:
        """List the latest committed snapshot and the committed batches after it, oldest first."""
        segments = []
        for name in reversed(list_names(self.spark, self.path)):
            number, _, kind = name.partition("-")
            if kind not in (_SNAPSHOT, _CHANGES) or (
                as_of_batch is not None and int(number) > as_of_batch
            ):
                continue
            if is_complete(self.spark, f"{self.path}/{name}"):
                segments.insert(0, _LogSegment(int(number), name))
                if kind == _SNAPSHOT:
                    break
        return segments

    def _next_number(self) -> int:
        segments = self._parts()
        return segments[-1].number + 1 if segments else 0

    def _write_next(self, rows: DataFrame, batch_id: int | None, kind: str) -> None:
        next_number = self._next_number()
        number = next_number if batch_id is None else batch_id
        if not next_number:
            write_schema(self.spark, self.path, rows.schema)
        if number >= next_number:
            self._write(rows, _segment_name(number, kind), {})

    def _write(self, rows: DataFrame, name: str, kept: PartitionPaths) -> None:
        if self.partition is None:
            rows.write.parquet(f"{self.path}/{name}", mode="overwrite")
            return
        write_json(self.spark, f"{self.path}/_{name}.json", list(kept.items()))
        rebalanced_df = rows.withColumn(_PARTITION, self.partition).hint(
            "rebalance", _PARTITION
        )
        writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.path}/{name}", mode="overwrite", partitionBy=_PARTITION)


def _segment_name(number: int, kind: str) -> str:
    return f"{number:010d}-{kind}"


def _split_by_change(
    segment_paths: list[PartitionPaths],
) -> tuple[PartitionPaths, list[PartitionPaths]]:
    """Return the snapshot's unchanged partitions, and each segment's changed partitions."""
    snapshot, *batches = segment_paths
    changed = set().union(*batches)
    unchanged = {
        number: path for number, path in snapshot.items() if number not in changed
    }
    return unchanged, [
        {number: snapshot[number] for number in changed & snapshot.keys()},
        *batches,
    ]
