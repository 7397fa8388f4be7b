"""Parquet I/O: source table discovery, full overwrites and partition overwrites."""

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import NumericType, StructField, StructType

from anaquel.schemas import SCHEMAS, SOURCE_TABLES
from anaquel.session import run_in_parallel, materialise
from anaquel.sources.filesystem import (
    SUCCESS_MARKER,
    is_complete,
    list_names,
    read_json,
    write_json,
    write_text,
)

# Stored alongside a table's data files. It avoids a schema inference job, preserves the partition
# column's position, and makes a table readable before it has any partitions.
_SCHEMA_FILE = "_schema.json"
# Relative error allowed when casting floating-point amounts before the cast counts as lossy.
_ROUNDING_TOLERANCE = 1e-7
# Facts are stored in several layers and versions, so file size matters more than write speed.
_COMPRESSION = "zstd"


def find_tables(
    spark: SparkSession, directory: str, suffix: str = ".parquet"
) -> dict[str, str]:
    """Return the paths of known tables in ``directory``, matching name + suffix in any case."""
    entries = {entry.lower(): entry for entry in list_names(spark, directory)}
    return {
        table: f"{directory}/{entries[table + suffix]}"
        for table in SCHEMAS
        if table + suffix in entries
    }


def find_source_tables(
    spark: SparkSession,
    directory: str,
    suffix: str = ".parquet",
    tables: Collection[str] = SOURCE_TABLES,
) -> dict[str, str]:
    """Return the paths of ``tables``, raising if any is missing. Other files are ignored."""
    table_paths = find_tables(spark, directory, suffix)
    if missing := [table + suffix for table in tables if table not in table_paths]:
        raise FileNotFoundError(f"{directory} has no {', '.join(missing)}")
    return {table: table_paths[table] for table in tables}


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. A schema skips inference and preserves the partition column's position."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Save a table's schema in its directory."""
    write_json(spark, f"{path}/{_SCHEMA_FILE}", schema.jsonValue())


def read_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema saved in a table's directory, or None if there is none."""
    schema_json = read_json(spark, f"{path}/{_SCHEMA_FILE}")
    return StructType.fromJson(schema_json) if schema_json else None


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a source table to its declared schema without data loss.

    Source types vary: money may arrive as floating point, and dates and numbers as strings. Fails
    if a column is missing or undeclared, or if a cast would round a value or turn it into null.
    """
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    if undeclared := sorted(source_types.keys() - set(schema.names)):
        raise ValueError(f"Undeclared columns would be lost: {', '.join(undeclared)}")

    def cast_field(field: StructField) -> Column:
        value = col(field.name)
        if source_types.get(field.name) == field.dataType:
            return value
        converted = value.try_cast(field.dataType)
        is_lossy = converted.isNull() & (value.cast("string") != "")
        if isinstance(field.dataType, NumericType):
            as_double = value.try_cast("double")
            is_rounded = F.abs(converted - as_double) > _ROUNDING_TOLERANCE * F.abs(
                as_double
            )
            is_lossy |= (converted != as_double) & is_rounded
        message = f"A value of {field.name} cannot be stored as {field.dataType.simpleString()}"
        return when(is_lossy, raise_error(message)).otherwise(converted)

    return df.select(*[cast_field(field).alias(field.name) for field in schema])


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, in_place: bool = False
) -> None:
    """Overwrite the table at ``path``. An empty table is still written, with its schema.

    Rows are shuffled by ``partition_by``. Set ``in_place`` to skip the shuffle when ``df`` is read
    directly from a table with the same partitioning.
    """
    if partition_by is None:
        df.write.parquet(path, mode="overwrite", compression=_COMPRESSION)
        return
    output_df = df if in_place else _rebalance(df, partition_by)
    _write_partitions(output_df, path, partition_by, "static")
    if not any("=" in name for name in list_names(df.sparkSession, path)):
        write_table(df.limit(0), path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    _write_partitions(_rebalance(df, partition_by), path, partition_by, "dynamic")
    return read_table(df.sparkSession, path, df.schema)


def write_daily_summary(df: DataFrame, path: str, date_column: str) -> None:
    """Overwrite a table that has few rows per date, partitioning it by date."""
    _write_partitions(
        _repartition_across_cores(df, date_column), path, date_column, "static"
    )


def replace_dates(
    df: DataFrame, path: str, date_column: str, dates: Collection[datetime.date]
) -> DataFrame:
    """Overwrite a daily summary's ``dates``, clearing any without rows; return the full table."""
    df = materialise(df)
    dates_with_rows = {row[0] for row in df.select(date_column).distinct().collect()}
    empty_df = df.drop(date_column).limit(0)

    def clear_partition(date: datetime.date) -> None:
        write_table(empty_df, f"{path}/{date_column}={date.isoformat()}")

    run_in_parallel(df.sparkSession, clear_partition, set(dates) - dates_with_rows)
    _write_partitions(
        _repartition_across_cores(df, date_column), path, date_column, "dynamic"
    )
    return read_table(df.sparkSession, path, df.schema)


def _rebalance(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` to avoid small files while splitting skewed partitions."""
    return df.hint("rebalance", column)


def _repartition_across_cores(df: DataFrame, column: str) -> DataFrame:
    """Spread tiny partitions across all cores; rebalancing would coalesce them into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)


def _write_partitions(
    df: DataFrame, path: str, column: str, overwrite_mode: str
) -> None:
    writer = df.write.option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(path, mode="overwrite", partitionBy=column, compression=_COMPRESSION)
    write_schema(df.sparkSession, path, df.schema)
    # Spark writes no success marker after a dynamic overwrite, but readers require one.
    if not is_complete(df.sparkSession, path):
        write_text(df.sparkSession, f"{path}/{SUCCESS_MARKER}", "")
