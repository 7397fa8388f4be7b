"""Helpers for building small test tables and comparing Spark results with reference SQL."""

import datetime
import math
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from anaquel.schemas import SCHEMAS, id_column

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from rows, using the declared schema of ``table``.

    IDs default to the 1-based row number, and other omitted columns are null. Dates and timestamps
    may be ISO strings, and monetary values may be any numeric type.
    """
    schema = to_arrow_schema(SCHEMAS[table])

    def convert(value, data_type: pa.DataType):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_date(data_type):
            return day(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.datetime.fromisoformat(value)
        return value

    records = [
        {id_column(table): row_id}
        | {k: convert(v, schema.field(k).type) for k, v in row.items()}
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all declared tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, selecting only ``columns`` if given."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        columns = list(zip(relation.columns, map(_SPARK_TYPE_NAMES.get, types, types)))
        assert df.dtypes == columns, f"{df.dtypes} != {columns}"
        assert_same_rows(df.collect(), relation.fetchall())


def executed_plan_nodes(df: DataFrame, node_name: str) -> list:
    """Execute ``df`` and return the nodes named ``node_name`` in its final physical plan."""

    def walk_plan(plan) -> Iterator:
        yield plan
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk_plan(plan.plan())
        for index in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(index))

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk_plan(plan) if node.nodeName() == node_name]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the rows written by shuffles that include ``column``."""
    return sum(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in executed_plan_nodes(df, "Exchange")
        if column in exchange.schema().fieldNames()
    )


def file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (0,) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return exact_values, [f"{v:.6e}" for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)
