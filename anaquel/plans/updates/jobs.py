"""Jobs that apply changes to stored tables.

Each job creates its table from the source on the first run. Later runs with the same ``root``
merge into the existing table; already applied or stale changes have no effect.
"""

import datetime
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, lit, percentile_approx

from anaquel.functions.dates import latest_date
from anaquel.functions.relational import lookup_join, filter_not_null, union_by_name
from anaquel.operators import changes, cleaning, dimensions, sales
from anaquel.operators.changes import CHANGE_ORDER
from anaquel.operators.inventory import PRODUCT_STORE_KEY, available_stock
from anaquel.plans.dimensions.jobs import YEAR_CLOSE
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import (
    MEMBER_CHANGES,
    MEMBERS,
    PRODUCTS,
    SALE_CHANGES,
    SALES,
    STOCK,
    STORES,
)
from anaquel.sources.lakehouse import GOLD, SILVER, Lakehouse
from anaquel.sources.parquet import replace_dates, write_daily_summary
from anaquel.sources.upsert_table import DELETED, UpsertTable

# Number of merge batches for a backlog of changes. Each batch is committed separately.
NUM_BATCHES = 3
# The sales fact is range-partitioned by id, one range per shuffle partition, within these bounds.
MIN_RANGES, MAX_RANGES = 8, 1_024


def sales_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Merge late-arriving sales, corrections and cancellations into Gold's ``fact_ventas_current``.

    Returns the merged fact table, where ``id_cambio`` identifies the change that produced each row.
    The table is range-partitioned by id; ranges without changes are neither joined nor rewritten.
    """
    inputs = open_inputs(spark, data_dir)
    path = _gold_path(spark, root, "fact_ventas_current")
    feed = inputs.filled(SALE_CHANGES).withColumn(DELETED, changes.is_deletion())
    table = UpsertTable(spark, path, ["id_trans"], CHANGE_ORDER)
    if not table.exists():
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        table.split_by_key(
            inputs.raw(SALES), min(max(num_partitions, MIN_RANGES), MAX_RANGES)
        )
    updates_df = sales.sales_fact(feed, *CHANGE_ORDER, DELETED)
    return _apply_feed(table, inputs.sales(), updates_df, batches)


def customer_dimension_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: datetime.date | None = YEAR_CLOSE,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Merge member inserts, updates and deletes into Gold's ``dim_clientes_current``.

    Tenure is recomputed on read so that rows written on different days use the same ``as_of``.
    """
    inputs = open_inputs(spark, data_dir)
    path = _gold_path(spark, root, "dim_clientes_current")
    feed = (
        inputs.raw(MEMBER_CHANGES)
        .withColumn(DELETED, changes.is_deletion())
        .drop("operacion")
    )
    merged_df = _apply_feed(
        UpsertTable(spark, path, ["id_miembro"], CHANGE_ORDER),
        dimensions.customer_dimension(inputs.clean(MEMBERS), as_of),
        dimensions.customer_dimension(cleaning.standardise(MEMBERS, feed), as_of),
        batches,
    )
    return dimensions.customer_dimension(merged_df, as_of)


def current_stock_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    batches: int = NUM_BATCHES,
) -> DataFrame:
    """Upsert the latest snapshot per product and store into Gold's ``current_stock``.

    The latest snapshot is retained regardless of its age.
    """
    path = _gold_path(spark, root, "current_stock")
    table = UpsertTable(spark, path, PRODUCT_STORE_KEY, ["fec_snapshot", "id_snapshot"])
    snapshots = filter_not_null(
        open_inputs(spark, data_dir).raw(STOCK), *PRODUCT_STORE_KEY, "fec_snapshot"
    )
    for batch in split_into_batches(snapshots, "id_snapshot", batches):
        table.merge(batch.withColumn("stock_disponible", available_stock()))
    stock = table.read()
    age_days = datediff(latest_date(stock, "fec_snapshot"), "fec_snapshot")
    return stock.withColumn("age_days", age_days)


def daily_sales_incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recompute only the dates in Gold's ``kpi_ventas_diarias_by_date`` affected by sale changes.

    Returns the full table, with ``refreshed`` true for the rewritten dates. The latest change per
    sale is stored in Silver's ``winning_sale_changes``, so changes from earlier feeds still apply.
    """
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    fact_df = inputs.sales()
    feed = inputs.raw(SALE_CHANGES)
    table = "kpi_ventas_diarias_by_date"
    dim_dfs = inputs.clean(PRODUCTS, "id_categ_n1"), inputs.clean(STORES, "id_pais")
    if not lake.has(GOLD, table):
        write_daily_summary(
            sales.daily_sales(fact_df, *dim_dfs), lake.path(GOLD, table), "fec_trans"
        )

    latest_changes_path = lake.path(SILVER, "winning_sale_changes")
    latest_changes = UpsertTable(spark, latest_changes_path, ["id_trans"], CHANGE_ORDER)
    applied_changes = (
        latest_changes.read() if latest_changes.exists() else feed.limit(0)
    )

    # Safe to collect: at most one row per date. Date literals also let Spark prune the sales scan.
    affected_dates_df = changes.dates_touched(
        inputs.filled(SALES), applied_changes, feed
    )
    affected_dates = [row.fec_trans for row in affected_dates_df.collect()]
    is_affected = col("fec_trans").isin(affected_dates)
    corrected_df = changes.corrected_sales(
        fact_df, union_by_name([applied_changes, feed])
    ).filter(is_affected)
    recomputed_df = sales.daily_sales(corrected_df, *dim_dfs)
    daily_sales_df = replace_dates(
        recomputed_df, lake.path(GOLD, table), "fec_trans", affected_dates
    )
    # Merge last, so a retry after an earlier failure can still find the sales' previous dates.
    latest_changes.merge(feed)
    return daily_sales_df.withColumn("refreshed", is_affected)


def customer_history(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 2
) -> DataFrame:
    """Maintain the SCD Type 2 history of member profiles in Gold's ``customer_history``.

    Silver's ``member_profile_log`` retains every change, including no-ops, because a late-arriving
    change can make them take effect. Versions are recomputed only for the members in each batch.
    """
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse(spark, root)
    log_path = lake.path(SILVER, "member_profile_log")
    profile_log = UpsertTable(
        spark, log_path, ["id_miembro", "ts_cambio"], ["id_cambio"]
    )
    history = UpsertTable(spark, lake.path(GOLD, "customer_history"), ["id_miembro"])
    initial_profiles = changes.starting_profiles(
        inputs.clean(MEMBERS, *changes.PROFILE)
    )

    for batch in split_into_batches(inputs.raw(MEMBER_CHANGES), "id_cambio", batches):
        profile_log.merge(changes.profile_changes(batch))
        profiles = union_by_name([initial_profiles, profile_log.read()])
        if history.exists():
            member_ids = batch.select("id_miembro").distinct()
            periods = changes.profile_periods(
                lookup_join(profiles, member_ids, "id_miembro", "left_semi")
            )
            # Tombstones remove members that no longer have any profile version.
            history.merge(
                union_by_name([periods, member_ids.withColumn(DELETED, lit(True))])
            )
        else:
            history.replace(changes.profile_periods(profiles))
    return history.read()


def sales_by_member_profile_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the buyer's age band and preferred channel as of the sale date."""
    inputs = open_inputs(spark, data_dir)
    return changes.sales_by_member_profile_at_sale(
        inputs.sales(),
        inputs.clean(MEMBERS, *changes.PROFILE),
        inputs.raw(MEMBER_CHANGES),
    )


def split_into_batches(
    feed: DataFrame, sequence_col: str, batches: int
) -> Iterator[DataFrame]:
    """Split a feed into roughly equal batches by contiguous ranges of ``sequence_col``."""
    quantiles = [i / batches for i in range(1, batches)]
    boundaries = (
        feed.agg(percentile_approx(sequence_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for low, high in pairwise([None, *sorted(set(boundaries or [])), None]):
        batch = feed if low is None else feed.filter(col(sequence_col) > low)
        yield batch if high is None else batch.filter(col(sequence_col) <= high)


def _apply_feed(
    table: UpsertTable, base_df: DataFrame, feed: DataFrame, batches: int
) -> DataFrame:
    if not table.exists():
        table.replace(union_by_name([base_df, feed.limit(0)]))
    for batch in split_into_batches(feed, "id_cambio", batches):
        table.merge(batch)
    return table.read().select(*base_df.columns, "id_cambio")


def _gold_path(spark: SparkSession, root: str | None, table: str) -> str:
    return Lakehouse(spark, root).path(GOLD, table)
