"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, xxhash64

from anaquel.functions import relational
from anaquel.functions.relational import lookup_join, skew_safe_left_join
from anaquel.operators import rfm
from anaquel.plans.catalogue import JOBS
from anaquel.plans.inputs import open_inputs
from anaquel.plans.medallion.gold import gold_build_stages
from anaquel.schemas import PRODUCTS, SALES, SOURCE_TABLES, VISITS
from anaquel.session import session_settings

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
UNSCALABLE_OPERATOR_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BroadcastHashJoin|EvalPython|InPandas"
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_gold_needs_no_broadcasts_cross_joins_or_python_udfs(spark, odd_dir, plan_of):
    inputs = open_inputs(spark, odd_dir)
    tables = {name: inputs.clean(name) for name in SOURCE_TABLES}
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        for table in (table for stage in gold_build_stages() for table in stage):
            tables[table.name] = table.operator(
                *[tables[name] for name in table.inputs]
            )
            assert not re.search(
                UNSCALABLE_OPERATOR_PATTERN, plan_of(tables[table.name])
            ), table.name


def test_skewed_join_key_is_split_between_aggregations_on_same_key(spark, plan_of):
    skewed_df = spark.range(50_000, numPartitions=8).select(
        greatest(col("id") - 45_000, lit(0)).alias("key"), xxhash64("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        result = joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        assert len(result.collect()) == 5_000
        assert "skew=true" in plan_of(result)


def test_skewed_join_key_is_split_on_right_side_of_left_join(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(relational, "materialise", lambda df: df)
    skewed_df = spark.range(50_000, numPartitions=8).select(
        greatest(col("id") - 45_000, lit(0)).alias("key"), xxhash64("id").alias("value")
    )
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        joined_df = skew_safe_left_join(
            spark.range(-3, 10).toDF("key"), skewed_df, "key"
        )
        result = joined_df.agg(count("*"), count("value"), F.max("value"))
        assert result.collect()[0][:2] == (45_013, 45_010)
        assert "skew=true" in plan_of(result)


@pytest.mark.parametrize(
    "name",
    [
        "conversion_within_7_days",
        "approx_unique_visitors",
        "approx_channel_conversion",
        "product_recommendations",
        "daily_sales_incremental_refresh",
    ],
)
def test_raw_fact_tables_are_aggregated_before_joins(
    spark, empty_dir, monkeypatch, name
):
    df_class = type(spark.range(0))
    join_input_plans = []
    original_join = df_class.join

    def spy_join(left, right, *args):
        join_input_plans.extend(
            df._jdf.queryExecution().sparkPlan() for df in (left, right)
        )
        return original_join(left, right, *args)

    def scans_raw_facts(plan) -> bool:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
        if not children:
            return bool(re.search(rf"/({SALES}|{VISITS})\.parquet", plan.toString()))
        return "Aggregate" not in plan.nodeName() and any(
            map(scans_raw_facts, children)
        )

    monkeypatch.setattr(df_class, "join", spy_join)
    full_path_settings = {"spark.sql.maxMetadataStringLength": "1000"}
    with session_settings(spark, NO_BROADCAST_SETTINGS | full_path_settings):
        JOBS[name](spark, empty_dir)
        assert join_input_plans and not any(map(scans_raw_facts, join_input_plans))


def test_trailing_window_filter_is_pushed_down_to_file_scan(spark, odd_dir, plan_of):
    measures = rfm.rfm_measures(open_inputs(spark, odd_dir).sales())
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(fec_trans", plan_of(measures)
    )


def test_cleaning_prunes_unused_columns(spark, odd_dir, plan_of):
    products = open_inputs(spark, odd_dir).clean(PRODUCTS, "id_categ_n1")
    assert "ReadSchema: struct<art_id:bigint,id_categ_n1:string>" in plan_of(products)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("stockout_episodes", 2), ("stock_shrinkage", 3), ("hourly_sales_profile", 3)],
)
def test_windows_and_aggregations_share_shuffles(
    spark, odd_dir, plan_of, name, shuffles
):
    assert plan_of(JOBS[name](spark, odd_dir)).count("hashpartitioning(") == shuffles
