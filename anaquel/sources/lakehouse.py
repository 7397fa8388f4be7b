"""The medallion layers under one root: Bronze (raw), Silver (clean) and Gold (analytics)."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from anaquel.schemas import DATE_COLUMNS
from anaquel.session import new_work_dir
from anaquel.sources.batch_log import BatchLog
from anaquel.sources.filesystem import (
    exists,
    is_complete,
    list_names,
    read_json,
    write_json,
)
from anaquel.sources.parquet import read_schema, read_table, write_table
from anaquel.sources.upsert_table import UpsertTable

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
LAYER_FOLDERS = {
    BRONZE: "bronze/raw",
    SILVER: "silver/clean",
    GOLD: "gold/analytics",
    QUARANTINE: "silver/quarantine",
}
ACCEPTED, QUARANTINED = "accepted", "quarantined"

# Writes alternate between these directories. The version file is written last, as the commit.
VERSION_FOLDERS = ("even", "odd")
_VERSION_FILE = "_version.json"

# Date columns of the large tables that reports filter by date.
_DATE_COLUMNS_BY_TABLE = {
    **{(SILVER, table): column for table, column in DATE_COLUMNS.items()},
    (GOLD, "fact_ventas"): "fec_trans",
}


class IncompleteTableError(LookupError):
    """Raised when a table is missing or only partially written."""


class _Version(NamedTuple):
    number: int
    location: str
    schema: StructType | None


class Lakehouse:
    """Parquet tables addressed by layer and name. The root defaults to a new shared work directory.

    Each overwrite goes to a separate directory, and readers see the current version until the new
    one is committed. A failed write therefore has no effect, and a running query stays valid until
    the second overwrite after it started. Concurrent writers to a table are not supported.

    With ``partition_by_day``, large fact tables are partitioned by date, so the 14-day and 90-day
    windows list and scan only the dates they need. This pays off once a day fills whole files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        partition_by_day: bool = False,
    ):
        self.spark = spark
        self.root = (root or new_work_dir(spark)).rstrip("/")
        self.partition_by_day = partition_by_day

    def path(self, layer: str, table: str) -> str:
        """Return a table's base directory."""
        return f"{self.root}/{LAYER_FOLDERS[layer]}/{table}"

    def model_path(self, model: str) -> str:
        """Return a trained model's directory."""
        return f"{self.root}/models/{model}"

    def has_layer(self, *layers: str) -> bool:
        """Return whether any of the given layers has a directory under the root."""
        return any(
            exists(self.spark, f"{self.root}/{LAYER_FOLDERS[layer]}")
            for layer in layers
        )

    def has(self, layer: str, table: str) -> bool:
        """Return whether the table has a committed version."""
        return self._current(layer, table) is not None

    def location(self, layer: str, table: str) -> str:
        """Return the current version's plain Parquet directory, for other engines to read."""
        return self._published(layer, table).location

    def read(self, layer: str, table: str) -> DataFrame:
        """Read the latest committed version of a table."""
        _, location, schema = self._published(layer, table)
        return read_table(self.spark, location, schema)

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """Return a layer's committed tables by name, including upsert and live tables."""
        tables_by_name = {}
        for table in list_names(self.spark, f"{self.root}/{LAYER_FOLDERS[layer]}"):
            path = self.path(layer, table)
            batch_log = UpsertTable.find(self.spark, path) or BatchLog(self.spark, path)
            if self.has(layer, table):
                tables_by_name[table] = self.read(layer, table)
            elif batch_log.exists():
                tables_by_name[table] = batch_log.read()
        return tables_by_name

    def create_views(self, layer: str = GOLD) -> list[str]:
        """Register a layer's ``tables`` as temporary views and return their names."""
        views = self.tables(layer)
        for table, df in views.items():
            df.createOrReplaceTempView(table)
        return list(views)

    def store(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        in_place: bool = False,
    ) -> None:
        """Overwrite a table. For ``partition_by`` and ``in_place``, see ``write_table``."""
        if partition_by is None and self.partition_by_day:
            # The sales fact is a projection of Silver, so its rows are already clustered by date.
            partition_by = _DATE_COLUMNS_BY_TABLE.get((layer, table))
            in_place = layer == GOLD
        version_number, location = self.next_version(layer, table)
        write_table(df, location, partition_by, in_place)
        metadata = {"number": version_number, "schema": df.schema.jsonValue()}
        write_json(self.spark, f"{location}/{_VERSION_FILE}", metadata)
        log.info("Stored %s table %s", layer, table)

    def next_version(self, layer: str, table: str) -> tuple[int, str]:
        """Return the number and directory of the table's next version."""
        current = self._current(layer, table)
        number = current.number + 1 if current else 0
        return (
            number,
            f"{self.path(layer, table)}/{VERSION_FOLDERS[number % len(VERSION_FOLDERS)]}",
        )

    def write(
        self, layer: str, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        self.store(layer, table, df, partition_by)
        return self.read(layer, table)

    def write_screened(
        self, table: str, df: DataFrame, is_accepted: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Store a Silver table as ``verdict=accepted`` and ``verdict=quarantined``, in one pass.

        Returns the stored rows of the two folders, in that order.
        """
        labeled_df = df.withColumn(
            "verdict", when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
        )
        self.store(SILVER, table, labeled_df, "verdict", in_place=True)
        stored_df = self.read(SILVER, table)
        accepted = col("verdict") == ACCEPTED
        return stored_df.filter(accepted).drop("verdict"), stored_df.filter(
            ~accepted
        ).drop("verdict")

    def _published(self, layer: str, table: str) -> _Version:
        if current := self._current(layer, table):
            return current
        path = self.path(layer, table)
        raise IncompleteTableError(f"{path} is missing or was not written to its end")

    def _current(self, layer: str, table: str) -> _Version | None:
        path, versions = self.path(layer, table), []
        for location in (f"{path}/{directory}" for directory in VERSION_FOLDERS):
            if metadata := read_json(self.spark, f"{location}/{_VERSION_FILE}"):
                schema = StructType.fromJson(metadata["schema"])
                versions.append(_Version(metadata["number"], location, schema))
        if not versions and is_complete(self.spark, path):
            # Tables overwritten by date partition are unversioned and stored in the base directory.
            return _Version(-1, path, read_schema(self.spark, path))
        return max(versions, default=None)
