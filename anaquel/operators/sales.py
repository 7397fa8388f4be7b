"""The sales fact table and the two daily summaries used by the dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, when

from anaquel.functions.relational import lookup_join
from anaquel.functions.scalars import (
    null_as_false,
    map_code_to_label,
    money_total,
    safe_divide,
    total,
)
from anaquel.operators.dimensions import COUNTRY_NAMES, with_category, with_country
from anaquel.schemas import MONEY

DAILY_SALES_KEY = ("fec_trans", "id_pais", "canal_venta", "id_categ_n1")


def net_value() -> Column:
    """Return units * unit price - row discount, floored at 0, or null if any input is null."""
    units = col("qty_vendida")
    price = col("precio_unitario_venta")
    discount = col("descuento_aplicado")
    has_all_inputs = units.isNotNull() & price.isNotNull() & discount.isNotNull()
    return when(has_all_inputs, greatest(units * price - discount, lit(0)).cast(MONEY))


def sales_fact(sales: DataFrame, *passed_through: str) -> DataFrame:
    """Add net value and a discount flag to Silver sales, followed by any ``passed_through`` columns."""
    return sales.select(
        "id_trans",
        "id_miembro",
        "id_tienda",
        "art_id",
        "fec_trans",
        "hra_trans",
        "qty_vendida",
        "precio_unitario_venta",
        "descuento_aplicado",
        net_value().alias("vr_venta_neto"),
        "tipo_pago",
        "canal_venta",
        null_as_false(col("descuento_aplicado") > 0).alias("ind_descuento"),
        *passed_through,
    )


def reportable_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return sales with a date and a known product and store, adding category and country code."""
    return with_country(
        with_category(sales.filter(isnotnull("fec_trans")), products), stores
    )


def sales_with_unique_id(sales: DataFrame) -> DataFrame:
    """Keep sales whose ``id_trans`` occurs exactly once, so returns join to them unambiguously."""
    aggregates = [
        F.max(name).alias(name) for name in sales.columns if name != "id_trans"
    ]
    return (
        sales.groupBy("id_trans")
        .agg(count("*").alias("versions"), *aggregates)
        .filter(col("versions") == 1)
        .drop("versions")
    )


def daily_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate daily net sales, units, transactions and mean discount by country, channel and category."""
    mean_discount = safe_divide(
        F.sum("descuento_aplicado"), count("descuento_aplicado"), None
    )
    return (
        reportable_sales(sales, products, stores)
        .groupBy(*DAILY_SALES_KEY)
        .agg(
            money_total("vr_venta_neto").alias("ventas_netas"),
            total("qty_vendida").alias("unidades_vendidas"),
            count("*").alias("transacciones"),
            mean_discount.alias("descuento_promedio"),
        )
    )


def executive_dashboard(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate daily sales and average ticket by store, channel and category, for the chain's countries."""
    store_lookup = stores.select(
        "id_tienda",
        "nom_tienda",
        map_code_to_label("id_pais", COUNTRY_NAMES).alias("pais"),
    ).filter(isnotnull("pais"))
    totals = (
        with_category(sales.filter(isnotnull("fec_trans")), products)
        .groupBy(
            "fec_trans",
            "id_tienda",
            "canal_venta",
            col("id_categ_n1").alias("categoria"),
        )
        .agg(
            money_total("vr_venta_neto").alias("ventas_totales"),
            count("*").alias("cantidad_ventas"),
            total("qty_vendida").alias("unidades_vendidas"),
        )
    )
    return lookup_join(totals, store_lookup, "id_tienda", "inner").select(
        "fec_trans",
        "pais",
        "id_tienda",
        "nom_tienda",
        "canal_venta",
        "categoria",
        "ventas_totales",
        "cantidad_ventas",
        "unidades_vendidas",
        safe_divide("ventas_totales", "cantidad_ventas").alias("ticket_promedio"),
    )
