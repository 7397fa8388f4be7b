"""Tests for the daily medallion pipeline: outputs, failure handling and recovery."""

import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from anaquel.plans.audits.jobs import gold_sales_reconciliation
from anaquel.plans.medallion.silver import silver_build
from anaquel.schemas import MEMBERS, SALES, SCHEMAS, SOURCE_TABLES, string_columns
from anaquel.sources.lakehouse import Lakehouse
from anaquel.sources.parquet import conform_to_schema
from tests.support import (
    day,
    query,
    collect_sorted,
)


class FailingInventoryLakehouse(Lakehouse):
    """Lakehouse that fails after a partial, unpublished write of the inventory fact table."""

    def store(self, layer, table, df, *layout):
        if table != "fact_inventario":
            return super().store(layer, table, df, *layout)
        df.limit(3).write.parquet(self.next_version(layer, table)[1])
        raise OSError("disk full")


@pytest.mark.parametrize(
    ("delivered", "complaint"),
    [
        (["'dos' AS units"], "units cannot be stored"),
        (["2.5D AS units"], "units cannot be stored"),
        (["2 AS units", "'a' AS remark"], "would be lost: remark"),
    ],
)
def test_bronze_rejects_lossy_casts_and_unexpected_columns(spark, delivered, complaint):
    with pytest.raises(Exception, match=complaint):
        conform_to_schema(
            spark.range(1).selectExpr(*delivered), StructType.fromDDL("units long")
        ).collect()


@pytest.mark.parametrize("data", ["odd_dir", "empty_dir"])
def test_silver_reports_deduplication_and_null_fill_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for table in sorted(SOURCE_TABLES):
        schema, rows = SCHEMAS[table], query(
            data_dir, f"SELECT DISTINCT * FROM {table}"
        )
        nulls = [
            name
            for row in rows
            for name, value in zip(schema.names, row)
            if value is None
        ]
        filled_count = sum(name in string_columns(schema) for name in nulls)
        source_count = len(query(data_dir, f"FROM {table}"))
        column_count = len(schema) + 2 * (table == MEMBERS)
        expected.append(
            (
                table,
                source_count,
                len(rows),
                filled_count,
                len(nulls) - filled_count,
                column_count,
            )
        )
    assert collect_sorted(silver_build(spark, data_dir)) == expected
