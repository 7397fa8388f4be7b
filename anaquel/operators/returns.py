"""Product returns: valuation, return patterns and return rates by month of sale."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, row_number, when

from anaquel.functions.dates import month_start
from anaquel.functions.relational import (
    lookup_join,
    skew_safe_left_join,
    filter_not_null,
)
from anaquel.functions.scalars import map_code_to_label, money_total, safe_divide, total
from anaquel.operators.dimensions import NOT_REPORTED, product_sourcing, with_category
from anaquel.operators.sales import sales_with_unique_id
from anaquel.schemas import MONEY, MONEY_TOTAL

# Return reason codes mapped to the labels shown in reports.
RETURN_REASONS = {
    "DEFECTO": "Producto defectuoso",
    "TALLA": "Problema de talla",
    "GARANTIA": "Garantia",
    "CLIENTE": "Decision del cliente",
    "OTRO": "Otro motivo",
}
DEFECT = "DEFECTO"
APPROVED = "Aprobada"

# Number of days after a sale within which a return is expected.
RETURN_PERIOD_DAYS = 30


def returned_value() -> Column:
    """Compute units returned * the sale's unit price, ignoring the discount and refund amount."""
    return (col("qty_devuelta") * col("precio_unitario_venta")).cast(MONEY)


def returns_fact(
    returns: DataFrame, sales: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Enrich each return with the original sale's price and channel, the supplier and its value.

    A return whose sale id matches several distinct rows appears once per match. A return with no
    matching sale appears once, with a null value.
    """
    original_sales = sales.select(
        col("id_trans").alias("id_trans_origen"), "precio_unitario_venta", "canal_venta"
    )
    priced_returns = skew_safe_left_join(returns, original_sales, "id_trans_origen")
    reason = coalesce(
        map_code_to_label("motivo_cod", RETURN_REASONS), lit(NOT_REPORTED)
    )
    return lookup_join(
        priced_returns, product_sourcing(products, suppliers), "art_id"
    ).select(
        *priced_returns.columns,
        "id_categ_n1",
        "id_proveedor",
        "razon_social",
        reason.alias("motivo_desc"),
        returned_value().alias("vr_devolucion_estimado"),
    )


def return_patterns(
    valued_returns: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the returns fact by reason, category, supplier and channel, with unit return rates.

    Sales measures are at the category, supplier and channel grain, so they repeat for every
    reason and must not be summed. Returns of unknown products or suppliers are excluded.
    """
    segment_keys = ["id_categ_n1", "id_proveedor", "canal_devolucion"]
    group_keys = [
        "motivo_desc",
        "id_categ_n1",
        "id_proveedor",
        "razon_social",
        "canal_devolucion",
    ]
    return_totals = (
        filter_not_null(valued_returns, *group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("devoluciones"),
            total("qty_devuelta").alias("unidades_devueltas"),
            money_total("vr_devolucion_estimado").alias("valor_devolucion"),
        )
    )
    sales_totals = (
        lookup_join(
            sales,
            products.select("art_id", "id_categ_n1", "id_proveedor"),
            "art_id",
            "inner",
        )
        .withColumnRenamed("canal_venta", "canal_devolucion")
        .groupBy(*segment_keys)
        .agg(
            count("*").alias("transacciones_venta"),
            total("qty_vendida").alias("unidades_vendidas"),
            money_total("vr_venta_neto").alias("ventas_netas"),
        )
    )
    return lookup_join(return_totals, sales_totals, segment_keys).withColumn(
        "tasa_devolucion_unidades",
        safe_divide("unidades_devueltas", "unidades_vendidas"),
    )


def return_rate_by_sale_month(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute return rates, attributing approved returns to the original sale's month and category."""
    return_date_window = Window.partitionBy("id_trans").orderBy("fec_devolucion")
    daily_returns = (
        returns.filter(col("estado_devolucion") == APPROVED)
        .groupBy(col("id_trans_origen").alias("id_trans"), "fec_devolucion")
        .agg(
            F.sum("qty_devuelta").alias("units"),
            money_total("vr_reembolso").alias("refund"),
        )
        .withColumn("day_no", row_number().over(return_date_window))
    )
    unique_sales = sales_with_unique_id(
        sales.select("id_trans", "art_id", "fec_trans", "qty_vendida", "vr_venta_neto")
    )
    days_to_return = datediff("fec_devolucion", "fec_trans")
    # A shuffle hash join streams the sales without sorting or regrouping them by id. The join
    # yields one row per return date, so count sales measures only on each sale's first row.
    joined = filter_not_null(unique_sales, "fec_trans").join(
        daily_returns.hint("shuffle_hash"), "id_trans", "left"
    )
    is_first = coalesce("day_no", lit(1)) == 1
    return (
        with_category(joined, products)
        .groupBy(month_start("fec_trans").alias("month_start"), "id_categ_n1")
        .agg(
            total(when(is_first, col("qty_vendida"))).alias("units_sold"),
            money_total(when(is_first, col("vr_venta_neto"))).alias("net_sales"),
            total("units").alias("units_returned"),
            total(when(days_to_return.between(0, 7), col("units"))).alias(
                "units_returned_7d"
            ),
            total(when(days_to_return.between(0, 30), col("units"))).alias(
                "units_returned_30d"
            ),
            money_total("refund").alias("refunds"),
        )
        .withColumn(
            "net_after_refunds", (col("net_sales") - col("refunds")).cast(MONEY_TOTAL)
        )
        .withColumn("return_rate", safe_divide("units_returned", "units_sold"))
    )
