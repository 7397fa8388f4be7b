"""Erase deleted members from all layers, retaining their sales and visits as anonymised rows."""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from anaquel.functions.relational import (
    latest_per_key,
    create_literal_df,
    lookup_join,
    split_by_candidate_keys,
)
from anaquel.operators.changes import CHANGE_ORDER, is_deletion
from anaquel.plans.dimensions.jobs import YEAR_CLOSE
from anaquel.plans.inputs import open_inputs
from anaquel.plans.medallion.curation import Curation, silver_tables
from anaquel.plans.medallion.daily_run import measure_tables, run_daily
from anaquel.plans.medallion.gold import (
    control_total,
    gold_tables,
    gold_build_stages,
    publish_table,
)
from anaquel.plans.medallion.journal import last_run
from anaquel.schemas import MEMBER_CHANGES, MEMBERS, SCHEMAS, SOURCE_TABLES
from anaquel.session import run_in_parallel, scratch_tables
from anaquel.sources.lakehouse import BRONZE, GOLD, LAYER_FOLDERS, SILVER, Lakehouse

MEMBER_ID = "id_miembro"


class ErasureError(RuntimeError):
    """Raised when stored tables still contain members that should have been erased."""


def member_erasure(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime.date | None = YEAR_CLOSE,
) -> DataFrame:
    """Erase members whose latest change is a deletion, and return metrics per pipeline table.

    Runs the daily pipeline on ``data_dir`` first if ``root`` has no previous run.
    """
    lake = Lakehouse(spark, root)
    if not last_run(lake):
        run_daily(data_dir, lake, as_of)
    tables = [(layer, table) for layer in (BRONZE, SILVER) for table in SOURCE_TABLES]
    tables += [(GOLD, table.name) for table in gold_tables()]
    pii_tables = [table for table in tables if MEMBER_ID in lake.read(*table).columns]

    def build_metrics(layer: str, table: str) -> list[Column]:
        member_count = (
            count_distinct(MEMBER_ID) if (layer, table) in pii_tables else lit(None)
        )
        return [count("*"), member_count, control_total(layer, table)]

    with scratch_tables(spark) as materialise:
        feed = open_inputs(spark, data_dir).raw(MEMBER_CHANGES)
        latest_changes = latest_per_key(feed, [MEMBER_ID], CHANGE_ORDER)
        deleted_ids = materialise(
            latest_changes.filter(is_deletion()).select(MEMBER_ID)
        )
        counts_before = measure_tables(lake, tables, lambda layer, table: [count("*")])
        affected_counts = run_in_parallel(
            spark,
            lambda t: _filter_member_rows(lake.read(*t), deleted_ids).count(),
            pii_tables,
        )
        erase_members(lake, deleted_ids)
    return create_literal_df(
        spark,
        [
            (
                *table,
                *counts_before[table],
                row_count,
                affected_counts.get(table),
                member_count,
                total,
            )
            for table, (row_count, member_count, total) in measure_tables(
                lake, tables, build_metrics
            ).items()
        ],
        "layer string, table_name string, rows_before bigint, rows_after bigint,"
        " rows_affected bigint, members_after bigint, control_total decimal(38,2)",
    )


def erase_members(lake: Lakehouse, member_ids: DataFrame) -> None:
    """Erase members from Bronze and rebuild downstream tables with the last run's settings.

    ``member_ids`` must contain distinct ``id_miembro`` values. Every table under the root is then
    checked for these ids. Tables owned by other jobs, such as upsert or streaming tables, are not
    rewritten; an ``ErasureError`` lists any tables that still contain an erased member.
    Rerun an interrupted erasure to complete it.
    """
    run, spark = last_run(lake), lake.spark
    as_of = datetime.date.fromisoformat(run["request"]["as_of"] or run["started_on"])
    curation = Curation(**run["request"]["curation"])
    lake = _PurgingLakehouse(spark, lake.root, run["request"]["by_day"])

    def erase_from_bronze(table: str) -> None:
        lake.store(
            BRONZE,
            table,
            _remove_member_data(table, lake.read(BRONZE, table), member_ids),
        )

    stale_tables = {
        table for table in curation.tables if MEMBER_ID in SCHEMAS[table].names
    }
    run_in_parallel(spark, erase_from_bronze, stale_tables)
    with scratch_tables(spark) as materialise:
        silver_dfs = silver_tables(
            lake, partial(lake.read, BRONZE), curation, materialise
        )
        # Member rows help determine the canonical channel labels, so erasure can change them.
        stale_tables = (
            set(silver_dfs)
            if curation.standard_labels
            else stale_tables & set(silver_dfs)
        )
        run_in_parallel(
            spark,
            lambda table: lake.store(SILVER, table, silver_dfs[table]),
            stale_tables,
        )
    for stage in gold_build_stages(as_of):
        tables_to_rebuild = [
            table for table in stage if stale_tables.intersection(table.inputs)
        ]
        run_in_parallel(spark, partial(publish_table, lake), tables_to_rebuild)
        stale_tables.update(table.name for table in tables_to_rebuild)

    pii_dfs = {
        f"{layer}.{table}": df
        for layer in LAYER_FOLDERS
        for table, df in lake.tables(layer).items()
        if MEMBER_ID in df.columns
    }
    erasure_status = run_in_parallel(
        spark,
        lambda name: _filter_member_rows(pii_dfs[name], member_ids).isEmpty(),
        pii_dfs,
    )
    if failed_tables := [
        name for name, is_erased in erasure_status.items() if not is_erased
    ]:
        raise ErasureError(f"Erased members are still in {', '.join(failed_tables)}")


class _PurgingLakehouse(Lakehouse):
    """Publishes tables with member ids twice, to also purge the retained previous version."""

    def store(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        in_place: bool = False,
    ) -> None:
        super().store(layer, table, df, partition_by, in_place)
        if MEMBER_ID in df.columns:
            super().store(layer, table, self.read(layer, table), partition_by, in_place)


def _filter_member_rows(df: DataFrame, member_ids: DataFrame) -> DataFrame:
    candidates, _ = split_by_candidate_keys(df, member_ids, MEMBER_ID)
    return lookup_join(candidates, member_ids, MEMBER_ID, "left_semi")


def _remove_member_data(table: str, df: DataFrame, member_ids: DataFrame) -> DataFrame:
    """Drop matching rows from member tables; null out the member id in sales and visits."""
    if table in (MEMBERS, MEMBER_CHANGES):
        return lookup_join(df, member_ids, MEMBER_ID, "left_anti")
    candidates, unaffected_df = split_by_candidate_keys(df, member_ids, MEMBER_ID)
    flagged_df = lookup_join(
        candidates, member_ids.withColumn("erased", lit(True)), MEMBER_ID
    )
    masked_id = when(isnull("erased"), col(MEMBER_ID))
    return unaffected_df.union(
        flagged_df.withColumn(MEMBER_ID, masked_id).drop("erased")
    )
