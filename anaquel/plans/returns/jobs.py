"""Returns and supplier analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import returns, suppliers
from anaquel.plans.inputs import open_inputs
from anaquel.plans.inventory.jobs import current_inventory
from anaquel.schemas import PRODUCTS, RETURNS
from anaquel.sources.lakehouse import GOLD, Lakehouse


def returns_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``fact_devoluciones``: returns with sale price, supplier, reason and value."""
    inputs = open_inputs(spark, data_dir)
    fact_df = returns.returns_fact(
        inputs.clean(RETURNS), inputs.sales(), *inputs.sourcing()
    )
    return Lakehouse(spark, root).write(GOLD, "fact_devoluciones", fact_df)


def return_patterns(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``kpi_devoluciones_patrones``: returns by reason, category, supplier and channel."""
    inputs = open_inputs(spark, data_dir)
    products, suppliers_df = inputs.sourcing()
    sales = inputs.reusable_sales(
        "id_trans",
        "art_id",
        "canal_venta",
        "qty_vendida",
        "precio_unitario_venta",
        "vr_venta_neto",
    )
    fact_df = returns.returns_fact(inputs.clean(RETURNS), sales, products, suppliers_df)
    patterns_df = returns.return_patterns(fact_df, sales, products)
    return Lakehouse(spark, root).write(GOLD, "kpi_devoluciones_patrones", patterns_df)


def return_rate_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate, time to return and sales net of refunds, by month of sale."""
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    return returns.return_rate_by_sale_month(
        inputs.sales(), inputs.clean(RETURNS), products
    )


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each supplier's sales, returns, defects and current stock-out alerts."""
    inputs = open_inputs(spark, data_dir)
    products, suppliers_df = inputs.sourcing()
    returns_df = inputs.clean(RETURNS, "art_id", "qty_devuelta", "motivo_cod")
    return suppliers.supplier_scorecard(
        suppliers_df, products, inputs.sales(), returns_df, current_inventory(inputs)
    )
