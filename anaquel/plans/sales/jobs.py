"""Sales and pricing analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import estimates, pricing, sales, sales_reports
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import PRODUCTS, SALES, STORES
from anaquel.sources.lakehouse import GOLD, Lakehouse


def sales_fact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``fact_ventas``: every sale with its net value and discount flag."""
    fact_df = sales.sales_fact(open_inputs(spark, data_dir).clean(SALES))
    return Lakehouse(spark, root).write(GOLD, "fact_ventas", fact_df)


def daily_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``kpi_ventas_diarias``: sales per day, country, channel and category."""
    daily_sales_df = sales.daily_sales(*_load_sales_and_dimensions(spark, data_dir))
    return Lakehouse(spark, root).write(GOLD, "kpi_ventas_diarias", daily_sales_df)


def executive_dashboard(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``vista_dashboard_ejecutivo``.

    Reports sales and ticket size per day, store, channel and category.
    """
    dashboard_df = sales.executive_dashboard(
        *_load_sales_and_dimensions(spark, data_dir)
    )
    return Lakehouse(spark, root).write(GOLD, "vista_dashboard_ejecutivo", dashboard_df)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales and distinct buyers by month, country, channel and category."""
    return sales_reports.sales_cube(*_load_sales_and_dimensions(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month, country and category."""
    return sales_reports.top_products(*_load_sales_and_dimensions(spark, data_dir))


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily sales with rolling totals and week-over-week change."""
    inputs = open_inputs(spark, data_dir)
    return sales_reports.store_sales_trend(
        inputs.sales(), inputs.clean(STORES, "id_tienda")
    )


def store_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each store's 90-day net sales per square metre against comparable stores."""
    inputs = open_inputs(spark, data_dir)
    return sales_reports.store_productivity(inputs.sales(), inputs.clean(STORES))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of net sales."""
    inputs = open_inputs(spark, data_dir)
    return sales_reports.product_abc_classes(
        inputs.sales(), inputs.clean(PRODUCTS, "art_id")
    )


def hourly_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's sales by weekday and hour, and identify its peak hours."""
    return sales_reports.hourly_sales_profile(open_inputs(spark, data_dir).sales())


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale value per store and channel."""
    columns = "id_tienda", "canal_venta", "vr_venta_neto"
    return estimates.ticket_quantiles(
        open_inputs(spark, data_dir).reusable_sales(*columns)
    )


def discount_and_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure list margin erosion from markdowns and discounts."""
    return pricing.discount_and_margin(*_load_sales_and_price_list(spark, data_dir))


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose unit price is an outlier relative to the product's median price."""
    columns = ("id_trans", "art_id", "fec_trans", "precio_unitario_venta")
    return pricing.sale_price_outliers(
        open_inputs(spark, data_dir).reusable_sales(*columns)
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of units per sale to deviations from list price, per category."""
    return pricing.price_elasticity(*_load_sales_and_price_list(spark, data_dir))


def _load_sales_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    products = inputs.clean(PRODUCTS, "id_categ_n1")
    return inputs.sales(), products, inputs.clean(STORES, "id_pais", "nom_tienda")


def _load_sales_and_price_list(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    return inputs.sales(), inputs.clean(PRODUCTS, "id_categ_n1", "precio_lista")
