"""Supplier performance metrics, aggregated from product-level facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from anaquel.functions.relational import alias_columns, union_by_name
from anaquel.functions.scalars import money_or_zero, safe_divide
from anaquel.operators.returns import DEFECT

_MEASURES = (
    "units_sold",
    "net_sales",
    "units_returned",
    "defect_units",
    "stock_readings",
    "stock_alerts",
)


def supplier_scorecard(
    suppliers: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    returns: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Summarise products, sales, returns, defects and inventory fact alerts for every supplier.

    The facts are unioned and aggregated per product to avoid row-level joins.
    """
    returned_units = col("qty_devuelta")
    defect_units = when(col("motivo_cod") == DEFECT, returned_units)
    alert_flag = col("alerta_quiebre").cast("int")
    facts = [
        products.select("art_id", "id_proveedor"),
        sales.selectExpr(
            "art_id", "qty_vendida AS units_sold", "vr_venta_neto AS net_sales"
        ),
        returns.select(
            "art_id",
            *alias_columns(units_returned=returned_units, defect_units=defect_units)
        ),
        inventory.select(
            "art_id", *alias_columns(stock_readings=lit(1), stock_alerts=alert_flag)
        ),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in _MEASURES]
    supplier_totals = (
        union_by_name(facts)
        .groupBy("art_id")
        .agg(F.max("id_proveedor").alias("id_proveedor"), *sum_exprs)
        .groupBy("id_proveedor")
        .agg(count("*").alias("product_count"), *sum_exprs)
    )
    return (
        suppliers.join(supplier_totals, "id_proveedor", "left")
        .fillna(0, ["product_count", *_MEASURES])
        .select(
            "id_proveedor",
            "razon_social",
            "tiempo_repo_dias",
            "product_count",
            "units_sold",
            money_or_zero("net_sales").alias("net_sales"),
            "units_returned",
            "defect_units",
            safe_divide("units_returned", "units_sold").alias("return_rate"),
            "stock_readings",
            "stock_alerts",
        )
    )
