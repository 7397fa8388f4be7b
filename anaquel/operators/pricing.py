"""Analysis of selling and list prices: margins, outliers and price elasticity of demand."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from anaquel.functions.dates import month_start
from anaquel.functions.ordering import GroupSum, RunningSum, with_window_measures
from anaquel.functions.relational import lookup_join, filter_not_null
from anaquel.functions.scalars import money_total, safe_divide
from anaquel.operators.dimensions import LIST_MARGIN, with_list_price
from anaquel.session import materialise


def discount_and_margin(
    sales: DataFrame, products: DataFrame, margin: Decimal = LIST_MARGIN
) -> DataFrame:
    """Estimate the margin after markdowns and discounts per month, category and channel.

    Cost is assumed to be the list price times ``1 - margin``. Sales without a date, net value or
    list price are excluded.
    """
    units = col("qty_vendida")
    cost = col("list_value") * (1 - margin)
    return (
        filter_not_null(
            with_list_price(sales, products),
            "fec_trans",
            "vr_venta_neto",
            "precio_lista",
        )
        .groupBy(
            month_start("fec_trans").alias("month_start"), "id_categ_n1", "canal_venta"
        )
        .agg(
            count("*").alias("sale_count"),
            count_if("ind_descuento").alias("discounted_count"),
            money_total(units * col("precio_lista")).alias("list_value"),
            money_total(units * col("precio_unitario_venta")).alias("gross_sales"),
            money_total("vr_venta_neto").alias("net_sales"),
        )
        .withColumn("estimated_margin", (col("net_sales") - cost).cast("decimal(32,4)"))
        .withColumn("price_realisation", safe_divide("net_sales", "list_value"))
    )


def median_prices(priced_sales: DataFrame) -> DataFrame:
    """Compute the sale count and exact median unit price per product.

    The median is derived from cumulative counts per price, so no task holds a product's prices in memory.
    """
    price = col("precio_unitario_venta")
    running_count = col("through")
    total_count = col("size")
    price_counts = with_window_measures(
        materialise(priced_sales.groupBy("art_id", price).count()),
        keys=["art_id"],
        order=["precio_unitario_venta"],
        through=RunningSum("count"),
        size=GroupSum("count"),
    )
    is_median_row = (2 * running_count >= total_count) & (
        2 * (running_count - col("count")) <= total_count
    )
    return (
        price_counts.filter(is_median_row)
        .groupBy("art_id")
        .agg(
            F.max(total_count).alias("priced_sales"),
            ((F.min(price) + F.max(price)) / 2)
            .cast("decimal(19,3)")
            .alias("median_price"),
        )
    )


def sale_price_outliers(
    sales: DataFrame, factor: int = 3, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below their product's median price."""
    price = col("precio_unitario_venta")
    median = col("median_price")
    priced_sales = filter_not_null(sales, "art_id", "precio_unitario_venta").select(
        "id_trans", "art_id", "fec_trans", price
    )
    medians = median_prices(priced_sales).filter(
        (col("priced_sales") >= min_sales) & (median > 0)
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    classified = lookup_join(priced_sales, medians, "art_id", "inner").withColumn(
        "direction", direction
    )
    return filter_not_null(classified, "direction")


def price_elasticity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(units) on ln(unit price / list price) per category.

    Prices below half or above twice the list price are treated as data errors and excluded.
    """
    price = col("precio_unitario_venta")
    list_price = col("precio_lista")
    is_valid_price = (
        (list_price > 0) & (price * 2 >= list_price) & (price <= list_price * 2)
    )
    # Whole cents are exact as doubles, so equal price ratios give exactly equal values of x.
    price_ratio = (price * 100).cast("double") / (list_price * 100).cast("double")

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    return (
        with_list_price(sales, products)
        .filter((col("qty_vendida") > 0) & is_valid_price)
        .withColumns({"x": log(price_ratio), "y": log("qty_vendida")})
        .groupBy("id_categ_n1")
        .agg(
            count("*").alias("sale_count"),
            when(has_variance("x"), regr_slope("y", "x")).alias("elasticity"),
            when(has_variance("x"), regr_intercept("y", "x")).alias("intercept"),
            when(has_variance("x") & has_variance("y"), regr_r2("y", "x")).alias(
                "r_squared"
            ),
        )
    )
