"""Replenishment planning: purchase orders, stock transfers, dead stock and demand forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    row_number,
    when,
)

from anaquel.functions.dates import earliest_date, latest_date, filter_latest_date
from anaquel.functions.relational import latest_per_key, lookup_join, filter_not_null
from anaquel.functions.scalars import money_total, safe_divide
from anaquel.operators.dimensions import with_country
from anaquel.operators.inventory import (
    PRODUCT_STORE_KEY,
    available_stock,
    deduplicate_snapshots,
)
from anaquel.schemas import MONEY_TOTAL


def order_lines(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Build order lines that restock each product-store pair with an alert to its maximum level.

    A recount supersedes the earlier snapshot in the inventory fact. Rows without a known supplier
    (null ``razon_social``) cannot be ordered and are excluded.
    """
    lines = (
        latest_per_key(inventory, PRODUCT_STORE_KEY, ["id_snapshot"])
        .withColumn("order_units", col("stock_maximo_config") - col("stock_disponible"))
        .filter(
            col("alerta_quiebre") & isnotnull("razon_social") & (col("order_units") > 0)
        )
    )
    return lookup_join(
        lines, products.select("art_id", "precio_lista"), "art_id"
    ).select(
        "id_proveedor",
        "id_tienda",
        "art_id",
        "order_units",
        (col("order_units") * col("precio_lista"))
        .cast(MONEY_TOTAL)
        .alias("list_value"),
        "cobertura_dias",
        date_add("fec_snapshot", col("tiempo_repo_dias").cast("int")).alias(
            "expected_on"
        ),
        (col("cobertura_dias") < col("tiempo_repo_dias")).alias("arrives_late"),
    )


def purchase_orders(lines: DataFrame) -> DataFrame:
    """Aggregate ``order_lines`` into one proposed purchase order per supplier and store."""
    return lines.groupBy("id_proveedor", "id_tienda").agg(
        count("*").alias("line_count"),
        F.sum("order_units").alias("order_units"),
        money_total("list_value").alias("list_value"),
        F.min("cobertura_dias").alias("min_cover_days"),
        F.max("expected_on").alias("expected_on"),
        count_if("arrives_late").alias("late_lines"),
    )


def stock_transfers(stock: DataFrame, stores: DataFrame) -> DataFrame:
    """Propose transfers from stores above their minimum stock to stores below it, within a country.

    Surpluses and deficits are accumulated separately, largest first. Each interval between
    consecutive running totals maps to one source and one destination store and becomes a transfer.
    This takes one pass over a product's stores and avoids a cross join of sources and destinations.
    Stores with a null ``id_pais`` are excluded.
    """
    partition_keys = ["art_id", "id_pais"]
    balance = col("balance")
    has_surplus = col("gives")
    interval_end = col("end")
    balance_window = Window.partitionBy(*partition_keys, has_surplus).orderBy(
        F.abs(balance).desc(), "id_tienda"
    )
    interval_window = Window.partitionBy(*partition_keys).orderBy(interval_end.desc())

    def get_interval_store(condition: Column) -> Column:
        return last(when(condition, col("id_tienda")), ignorenulls=True).over(
            interval_window
        )

    snapshots = deduplicate_snapshots(filter_latest_date(stock, "fec_snapshot"))
    intervals = (
        with_country(snapshots, filter_not_null(stores, "id_pais"))
        .withColumn("balance", available_stock() - col("stock_minimo_config"))
        .filter(balance != 0)
        .repartition(*partition_keys)
        .withColumn("gives", balance > 0)
        .withColumn("end", F.sum(F.abs(balance)).over(balance_window))
        .select(
            "art_id",
            get_interval_store(has_surplus).alias("from_store"),
            get_interval_store(~has_surplus).alias("to_store"),
            "id_pais",
            (interval_end - lead(interval_end, default=0).over(interval_window)).alias(
                "units"
            ),
        )
    )
    return filter_not_null(intervals, "from_store", "to_store").filter(col("units") > 0)


def dead_stock(
    stock: DataFrame, sales: DataFrame, products: DataFrame, idle_days: int = 90
) -> DataFrame:
    """Return product-store pairs in stock at the latest snapshot and unsold for over ``idle_days``.

    Duplicate rows do not affect the result, so ``stock`` and ``sales`` may be raw.
    """
    snapshot_date = latest_date(stock, "fec_snapshot")
    snapshots = deduplicate_snapshots(
        stock.filter(col("fec_snapshot") == snapshot_date)
    )
    last_sales = (
        sales.filter((col("qty_vendida") > 0) & (col("fec_trans") <= snapshot_date))
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(F.max("fec_trans").alias("last_sale"))
    )
    idle_stock = (
        snapshots.filter(col("stock_fisico") > 0)
        .join(last_sales, list(PRODUCT_STORE_KEY), "left")
        .withColumn("idle_days", datediff("fec_snapshot", "last_sale"))
        .filter(isnull("last_sale") | (col("idle_days") > idle_days))
    )
    list_value = (col("stock_fisico") * col("precio_lista")).cast(MONEY_TOTAL)
    return lookup_join(
        idle_stock, products.select("art_id", "precio_lista"), "art_id"
    ).select(
        *PRODUCT_STORE_KEY,
        "stock_fisico",
        "last_sale",
        "idle_days",
        list_value.alias("list_value")
    )


def filter_demand_sales(sales: DataFrame) -> DataFrame:
    """Keep sales that count as demand: non-null product, store and date, and a positive quantity."""
    return filter_not_null(sales, *PRODUCT_STORE_KEY, "fec_trans").filter(
        col("qty_vendida") > 0
    )


def smoothed_demand(sales: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Estimate daily demand per product and store using Croston's method for intermittent demand.

    Applies exponential smoothing to the units per demand day and the interval between demand days.
    The recursion is unrolled into one weight per day, so both can be computed as weighted sums.
    """
    demand_sales = filter_demand_sales(sales)
    date_desc_window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(desc("fec_trans"))
    previous_date = lead("fec_trans").over(date_desc_window)
    decay = F.pow(lit(1 - smoothing), row_number().over(date_desc_window) - 1)
    return (
        demand_sales.groupBy(*PRODUCT_STORE_KEY, "fec_trans")
        .agg(F.sum("qty_vendida").alias("units"))
        .withColumn("eve", earliest_date(demand_sales, "fec_trans") - 1)
        .withColumn("gap", datediff("fec_trans", coalesce(previous_date, "eve")))
        .withColumn(
            "weight", when(previous_date.isNull(), decay).otherwise(decay * smoothing)
        )
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(
            count("*").alias("demand_days"),
            F.sum(col("weight") * col("units")).alias("smoothed_size"),
            F.sum(col("weight") * col("gap")).alias("smoothed_gap"),
        )
        .withColumn("daily_demand", safe_divide("smoothed_size", "smoothed_gap"))
    )
