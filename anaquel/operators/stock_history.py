"""Inventory history: past alerts, stockouts, stock valuation and shrinkage.

Snapshots and sales are first aggregated to one row per product, store and date. Every window is
partitioned by product-store pair or by store, so its size is bounded by the number of dates.
All functions accept raw ``stock``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    unix_date,
    when,
    zeroifnull,
)

from anaquel.functions.dates import fill_gaps, latest_date
from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import clip_lower, money_or_zero, safe_divide, total
from anaquel.operators.dimensions import (
    product_sourcing,
    with_category,
    with_list_price,
)
from anaquel.operators.inventory import (
    HORIZON_DAYS,
    LOOKBACK_DAYS,
    PRODUCT_STORE_KEY,
    deduplicate_snapshots,
    with_days_of_cover,
)

SNAPSHOT_COLUMNS = ("id_snapshot", "stock_fisico", "stock_transito", "stock_reservado")


def inventory_events(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Union stock snapshots and ``units`` sold into one table, by product, store and ``day``."""
    snapshots = stock.select(
        *PRODUCT_STORE_KEY, col("fec_snapshot").alias("day"), *SNAPSHOT_COLUMNS
    )
    sale_events = sales.select(
        *PRODUCT_STORE_KEY,
        *alias_columns(day=col("fec_trans"), units=col("qty_vendida")),
    )
    return filter_not_null(
        union_by_name([snapshots, sale_events]), *PRODUCT_STORE_KEY, "day"
    )


def aggregate_daily_events(events: DataFrame) -> DataFrame:
    """Aggregate ``inventory_events`` to daily units sold and latest snapshot per product-store."""
    return events.groupBy(*PRODUCT_STORE_KEY, "day").agg(
        F.sum("units").alias("units"),
        *[max_by(name, "id_snapshot").alias(name) for name in SNAPSHOT_COLUMNS],
    )


def snapshots_with_demand(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one snapshot per product, store and date, with the demand up to that date.

    ``units_14d`` is the rolling sum of units sold and ``units_so_far`` is the cumulative sum.
    """
    date_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(unix_date("day"))

    def sum_units_since(start_offset: int) -> Column:
        return zeroifnull(
            F.sum("units").over(date_window.rangeBetween(start_offset, 0))
        )

    with_demand = aggregate_daily_events(inventory_events(stock, sales)).withColumns(
        {
            "units_14d": sum_units_since(-LOOKBACK_DAYS),
            "units_so_far": sum_units_since(Window.unboundedPreceding),
        }
    )
    return filter_not_null(with_demand, "id_snapshot").withColumnRenamed(
        "day", "fec_snapshot"
    )


def inventory_cover_history(
    stock: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute point-in-time days of cover and the stockout alert for every snapshot."""
    snapshots = snapshots_with_demand(stock, sales)
    return with_days_of_cover(
        lookup_join(snapshots, product_sourcing(products, suppliers), "art_id")
    ).select(
        *PRODUCT_STORE_KEY,
        "fec_snapshot",
        "units_14d",
        "stock_disponible",
        "cobertura_dias",
        "dias_umbral_riesgo",
        "alerta_quiebre",
    )


def stockout_alert_backtest(
    stock: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Measure how well past alerts predicted a stockout in the following week, per category.

    A snapshot is evaluated only if it shows stock on hand and the same product and store have
    another snapshot within that week.
    """
    date_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(
        unix_date("fec_snapshot")
    )
    min_future_stock = F.min("stock_fisico").over(
        date_window.rangeBetween(1, HORIZON_DAYS)
    )
    labelled = (
        snapshots_with_demand(stock, sales)
        .withColumn("ran_out", min_future_stock <= 0)
        .filter((col("stock_fisico") > 0) & isnotnull("ran_out"))
    )
    has_alert = col("alerta_quiebre")
    has_stockout = col("ran_out")
    true_positives = col("hits")
    return (
        with_days_of_cover(
            lookup_join(
                labelled, product_sourcing(products, suppliers), "art_id", "inner"
            )
        )
        .groupBy("id_categ_n1")
        .agg(
            count_if(has_alert & has_stockout).alias("hits"),
            count_if(has_alert & ~has_stockout).alias("false_alarms"),
            count_if(~has_alert & has_stockout).alias("misses"),
            count_if(~has_alert & ~has_stockout).alias("quiet"),
        )
        .withColumn(
            "alert_precision",
            safe_divide(true_positives, true_positives + col("false_alarms")),
        )
        .withColumn(
            "alert_recall", safe_divide(true_positives, true_positives + col("misses"))
        )
    )


def stockout_episodes(stock: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock snapshots per product and store, with restock dates."""
    return _aggregate_episodes(deduplicate_snapshots(stock))


def stockout_lost_sales(
    stock: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate the units and list value lost to stockouts, per store and category.

    Demand is assumed to continue at the consumption rate seen when the stockout began. Snapshots
    are sparse and may miss a restock, so units sold after the first out-of-stock snapshot, up to
    the snapshot that ends the episode, are not counted as lost.
    """
    cumulative_units = col("units_so_far")
    date_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("fec_snapshot")
    snapshots = filter_not_null(
        snapshots_with_demand(stock, sales), "stock_fisico"
    ).withColumn(
        "sold_until_next", lead(cumulative_units).over(date_window) - cumulative_units
    )
    baseline_demand = greatest(min_by("units_14d", "fec_snapshot"), lit(0))
    units_sold = greatest(F.sum("sold_until_next"), lit(0))
    episodes = _aggregate_episodes(
        snapshots, *alias_columns(units_14d=baseline_demand, sold=units_sold)
    )
    scaled_unmet_demand = (
        col("units_14d") * col("days_out") - col("sold") * LOOKBACK_DAYS
    )
    scaled_lost_units = greatest(scaled_unmet_demand, lit(0))
    scaled_lost_value = total(scaled_lost_units * col("precio_lista")).cast("double")
    return (
        with_list_price(episodes, products)
        .groupBy("id_tienda", "id_categ_n1")
        .agg(
            count("*").alias("episodes"),
            F.sum("days_out").alias("days_out"),
            (F.sum(scaled_lost_units) / LOOKBACK_DAYS).alias("lost_units"),
            (scaled_lost_value / LOOKBACK_DAYS).alias("lost_list_value"),
        )
    )


def _aggregate_episodes(snapshots: DataFrame, *measures: Column) -> DataFrame:
    """Group consecutive out-of-stock snapshots into episodes by their shared next in-stock date."""
    in_stock = col("stock_fisico") > 0
    date_desc_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(
        desc("fec_snapshot")
    )
    next_in_stock = F.min(when(in_stock, col("fec_snapshot"))).over(date_desc_window)
    end_date = coalesce("restocked_on", col("last_empty") + 1)
    return (
        snapshots.withColumn("run", next_in_stock)
        .filter(~in_stock)
        .groupBy(*PRODUCT_STORE_KEY, "run")
        .agg(
            F.min("fec_snapshot").alias("first_empty"),
            F.max("fec_snapshot").alias("last_empty"),
            count("*").alias("readings"),
            col("run").alias("restocked_on"),
            *measures,
        )
        .drop("run")
        .withColumn("days_out", datediff(end_date, "first_empty"))
    )


def inventory_turnover(
    stock: DataFrame, sales: DataFrame, products: DataFrame, days: int = 28
) -> DataFrame:
    """Compute inventory turnover (units sold / mean stock) per store and category.

    The period covers ``days`` days, ending on the latest snapshot date. Only product-store pairs
    with a stock count in that period contribute to either sales or stock.
    """
    end_date = latest_date(stock, "fec_snapshot")
    events = inventory_events(stock, sales).filter(
        col("day").between(end_date - days + 1, end_date)
    )
    mean_stock = avg(clip_lower(col("stock_fisico"), 0)).alias("mean_stock")
    product_store_metrics = (
        aggregate_daily_events(events)
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(mean_stock, F.sum("units").alias("units"))
    )
    return (
        with_category(filter_not_null(product_store_metrics, "mean_stock"), products)
        .groupBy("id_tienda", "id_categ_n1")
        .agg(
            count("*").alias("shelves"),
            F.sum("mean_stock").alias("mean_stock"),
            total("units").alias("units_sold"),
        )
        .withColumn("turns", safe_divide("units_sold", "mean_stock", None))
        .withColumn(
            "days_of_stock", safe_divide(col("mean_stock") * days, "units_sold", None)
        )
    )


def daily_stock_value(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Compute stock value at list price per store and calendar day, forward-filling snapshots.

    To avoid expanding every product-store pair to every day, each snapshot is converted to a delta
    from the pair's previous snapshot. Store totals are the running sums of those deltas.
    """
    level = col("level")
    prev_level = col("before")
    deltas = (
        filter_not_null(deduplicate_snapshots(stock), "stock_fisico")
        .withColumn("level", greatest("stock_fisico", lit(0)))
        .withColumn(
            "before",
            lag(level).over(
                Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("fec_snapshot")
            ),
        )
        .withColumn("change", level - zeroifnull(prev_level))
    )
    daily_deltas = (
        lookup_join(deltas, products.select("art_id", "precio_lista"), "art_id")
        .groupBy("id_tienda", col("fec_snapshot").alias("calendar_date"))
        .agg(
            count_if(prev_level.isNull()).alias("new_products"),
            count("*").alias("read_today"),
            (count_if(level == 0) - count_if(prev_level == 0)).alias("emptied"),
            F.sum("change").alias("units_added"),
            F.sum(col("change") * col("precio_lista")).alias("value_added"),
        )
    )

    def running_sum(column: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy("id_tienda").orderBy("calendar_date")
        )

    end_date = latest_date(stock, "fec_snapshot")
    return fill_gaps(daily_deltas, ["id_tienda"], "calendar_date", end_date).select(
        "id_tienda",
        "calendar_date",
        running_sum("new_products").alias("product_count"),
        zeroifnull("read_today").alias("read_today"),
        running_sum("emptied").alias("empty_products"),
        running_sum("units_added").alias("units"),
        money_or_zero(running_sum("value_added")).alias("list_value"),
    )


def stock_shrinkage(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum the stock changes between snapshots that sales do not explain, per product and store.

    Stock on hand plus cumulative units sold is constant when sales account for every change. A
    decrease is counted as missing units and an increase as received units.
    """
    date_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy("day")
    cumulative_sold = col("sold_so_far")
    accounted_units = col("sold_so_far") + col("stock_fisico")
    intervals = (
        aggregate_daily_events(inventory_events(stock, sales))
        .withColumn("sold_so_far", zeroifnull(F.sum("units").over(date_window)))
        .filter(col("stock_fisico") >= 0)
        .withColumn("sold", cumulative_sold - lag(cumulative_sold).over(date_window))
        .withColumn("gap", lag(accounted_units).over(date_window) - accounted_units)
    )
    return (
        filter_not_null(intervals, "gap")
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(
            count("*").alias("interval_count"),
            F.sum("sold").alias("units_sold"),
            F.sum(greatest("gap", lit(0))).alias("units_missing"),
            F.sum(greatest(-col("gap"), lit(0))).alias("units_received"),
        )
    )
