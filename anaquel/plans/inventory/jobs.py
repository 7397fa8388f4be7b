"""Inventory analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import inventory, replenishment, stock_history
from anaquel.plans.inputs import Inputs, open_inputs
from anaquel.schemas import PRODUCTS, SALES, STOCK, STORES
from anaquel.sources.lakehouse import GOLD, Lakehouse


def current_inventory(inputs: Inputs) -> DataFrame:
    """Build the inventory fact without writing it."""
    return inventory.inventory_fact(
        inputs.clean(STOCK), inputs.sales(), *inputs.sourcing()
    )


def inventory_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``fact_inventario``: current stock, consumption, days of cover and stockout alert."""
    fact = current_inventory(open_inputs(spark, data_dir))
    return Lakehouse(spark, root).write(GOLD, "fact_inventario", fact)


def stockout_risk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``referencias_riesgo_quiebre_7d``: items at risk of a stockout before replenishment.

    The table is sorted by descending urgency, and the returned rows also include the urgency rank.
    """
    at_risk = inventory.stockout_risk(current_inventory(open_inputs(spark, data_dir)))
    stored = Lakehouse(spark, root).write(
        GOLD, "referencias_riesgo_quiebre_7d", at_risk
    )
    return inventory.with_urgency_rank(stored)


def inventory_cover_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill days of cover and stockout alerts for every snapshot, partitioned by its date."""
    inputs = open_inputs(spark, data_dir)
    history = stock_history.inventory_cover_history(
        inputs.raw(STOCK), inputs.sales(), *inputs.sourcing()
    )
    return Lakehouse(spark, root).write(
        GOLD, "inventory_cover_history", history, "fec_snapshot"
    )


def stockout_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of past stockout alerts per category."""
    inputs = open_inputs(spark, data_dir)
    return stock_history.stockout_alert_backtest(
        inputs.raw(STOCK), inputs.sales(), *inputs.sourcing()
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-stock periods for each product and store."""
    return stock_history.stockout_episodes(open_inputs(spark, data_dir).raw(STOCK))


def stockout_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales lost to stockouts per store and category."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1", "precio_lista")
    return stock_history.stockout_lost_sales(
        inputs.raw(STOCK), inputs.sales(), products
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover per store and category over the last four weeks."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    return stock_history.inventory_turnover(inputs.raw(STOCK), inputs.sales(), products)


def daily_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock value per store and calendar day."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "precio_lista")
    return stock_history.daily_stock_value(inputs.raw(STOCK), products)


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock losses between snapshots that recorded sales do not explain."""
    inputs = open_inputs(spark, data_dir)
    return stock_history.stock_shrinkage(inputs.raw(STOCK), inputs.sales())


def replenishment_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Propose purchase orders for current alerts, writing their lines to Gold's ``order_lines``."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "precio_lista")
    lines = replenishment.order_lines(current_inventory(inputs), products)
    return replenishment.purchase_orders(
        Lakehouse(spark, root).write(GOLD, "order_lines", lines)
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers from stores above their minimum stock to stores below it."""
    inputs = open_inputs(spark, data_dir)
    return replenishment.stock_transfers(
        inputs.raw(STOCK), inputs.distinct(STORES, "id_pais")
    )


def dead_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock on hand that has not sold in its store for 90 days, and compute its value."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "precio_lista")
    return replenishment.dead_stock(inputs.raw(STOCK), inputs.raw(SALES), products)


def smoothed_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand per product and store, smoothed over the full sales history."""
    return replenishment.smoothed_demand(open_inputs(spark, data_dir).sales())
