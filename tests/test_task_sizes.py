"""Task count scales with the number of input rows while task size stays bounded."""

import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    nullif,
    spark_partition_id,
)

from anaquel.functions import ordering, partitioning
from anaquel.operators.returns import return_rate_by_sale_month
from anaquel.operators.sales import sales_fact
from anaquel.operators.sales_reports import sales_cube
from anaquel.schemas import PRODUCTS, RETURNS, SALES, STORES
from anaquel.sources.batch_log import BatchLog
from anaquel.sources.upsert_table import UpsertTable
from anaquel.streaming.live_table import append_new_rows
from tests.support import executed_plan_nodes, make_df, collect_sorted

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(partitioning, "TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr(ordering, "MAX_TASK_ROWS", TASK_ROWS)


def max_task_size(df: DataFrame, column: str) -> int:
    counts_df = df.groupBy(spark_partition_id()).agg(count_if(col(column) > 0))
    return max(row_count for _, row_count in counts_df.collect())


@pytest.mark.parametrize(("size", "hot_rows"), [(4_000, 0), (8_000, 2_000)])
def test_window_task_size_is_bounded_as_table_grows(spark, size, hot_rows):
    df = spark.range(size).withColumn("key", greatest("id", lit(hot_rows)))
    ranked_df = ordering.with_window_measures(
        df, ["key"], ["id"], place=ordering.RowNumber()
    )
    assert max_task_size(ranked_df, "place") < 2 * TASK_ROWS


def test_quantile_buckets_rank_one_period_per_task(spark):
    week = nullif((col("id") % 20).cast("int"), lit(0))
    df = spark.range(2_000).withColumn(
        "period", lit(datetime.date(2024, 1, 7)) + week * 7
    )
    ranked_df = ordering.with_quantile_buckets(df, "period", "id", {"fifth": "id"}, 5)
    assert max_task_size(ranked_df, "fifth") == 100
    assert ranked_df.columns == ["id", "period", "fifth"]
    assert ranked_df.filter("fifth = id DIV 400 + 1").count() == 2_000


def test_cube_partition_count_accounts_for_all_grouping_sets(spark):
    sale = {"art_id": 1, "id_tienda": 1, "fec_trans": "2024-05-01"}
    sales_df = sales_fact(
        make_df(spark, SALES, *[sale | {"id_miembro": n} for n in range(400)])
    )
    cube_df = sales_cube(
        sales_df, make_df(spark, PRODUCTS, {}), make_df(spark, STORES, {})
    )
    num_partitions = max(
        node.numPartitions() for node in executed_plan_nodes(cube_df, "Exchange")
    )
    assert num_partitions >= 400 * 16 / TASK_ROWS
    assert collect_sorted(cube_df, "level_mask", "buyers") == [
        (level, 400) for level in range(16)
    ]


@pytest.mark.parametrize(
    ("changes", "is_broadcast"), [(TASK_ROWS, True), (TASK_ROWS + 1, False)]
)
def test_changed_keys_are_broadcast_only_within_threshold(
    spark, root, changes, is_broadcast
):
    table = UpsertTable(spark, root, ["id"])
    table.merge(spark.range(300).withColumn("is_changed", lit(False)))
    table.merge(spark.range(changes).withColumn("is_changed", lit(True)))
    assert bool(executed_plan_nodes(table.read(), "BroadcastExchange")) == is_broadcast
    assert collect_sorted(table.read()) == [(n, n < changes) for n in range(300)]


def test_append_new_rows_aggregates_batch_only_once(spark, root, monkeypatch):
    log, appended_dfs = BatchLog(spark, root), []
    log.append(spark.range(2), 0)
    monkeypatch.setattr(log, "append", lambda df, _: appended_dfs.append(df))
    monkeypatch.setattr(log, "read_batch", lambda _: appended_dfs[0])
    new_rows_df = append_new_rows(
        log, spark.range(8).selectExpr("id % 4 AS id"), [0], 1
    )
    (union,) = executed_plan_nodes(new_rows_df, "Union")
    assert "Aggregate" not in union.children().head().toString()
    assert collect_sorted(new_rows_df) == [(2,), (3,)]


def test_returns_join_does_not_sort_or_double_count_sales(spark):
    sale = {"art_id": 1, "fec_trans": "2024-05-01", "qty_vendida": 5}
    sale |= {"precio_unitario_venta": 10, "descuento_aplicado": 0}
    return_row = {"id_trans_origen": 1, "qty_devuelta": 1, "vr_reembolso": 10}
    return_row |= {"estado_devolucion": "Aprobada"}
    return_dates = [None, "2024-05-02", "2024-05-20", "2024-07-01"]
    rates_df = return_rate_by_sale_month(
        sales_fact(make_df(spark, SALES, sale, sale)),
        make_df(
            spark,
            RETURNS,
            *[return_row | {"fec_devolucion": date} for date in return_dates],
        ),
        make_df(spark, PRODUCTS, {}),
    )
    groupings = [
        node.groupingExpressions()
        for node in executed_plan_nodes(rates_df, "HashAggregate")
    ]
    assert not any("qty_vendida" in keys.toString() for keys in groupings)
    assert not any(
        "qty_vendida" in node.schema().fieldNames()
        for node in executed_plan_nodes(rates_df, "Sort")
    )
    assert [row[2:] for row in rates_df.collect()] == [(10, 100, 4, 1, 2, 40, 60, 0.4)]
