"""Days of cover and stock-out alerts, based on current stock and recent demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from anaquel.functions.dates import filter_latest_date, filter_trailing_window
from anaquel.functions.ordering import RowNumber, with_window_measures
from anaquel.functions.relational import (
    latest_per_key,
    lookup_join,
    alias_columns,
    filter_not_null,
)
from anaquel.functions.scalars import clip_lower, null_as_false, safe_divide
from anaquel.operators.dimensions import product_sourcing

# Days of sales used to compute the consumption rate, and days of demand that stock must cover.
LOOKBACK_DAYS = 14
HORIZON_DAYS = 7
# Days of cover reported for stock with no demand. This is a sentinel value, not a cap.
NO_DEMAND_COVER_DAYS = 999.0

# Composite key identifying one product in one store.
PRODUCT_STORE_KEY = ("art_id", "id_tienda")
URGENCY_ORDER = ("cobertura_dias", "stock_proyectado_7dias", "id_snapshot")


def available_stock() -> Column:
    """Return on hand + in transit - reserved, floored at 0, or null if any input is null."""
    return clip_lower(
        col("stock_fisico") + col("stock_transito") - col("stock_reservado"), 0
    )


def deduplicate_snapshots(stock: DataFrame) -> DataFrame:
    """Keep the latest snapshot (highest id) per product, store and date, so recounts take precedence.

    Duplicate rows do not affect the result, so ``stock`` may be raw.
    """
    key = [*PRODUCT_STORE_KEY, "fec_snapshot"]
    return latest_per_key(filter_not_null(stock, *key), key, ["id_snapshot"])


def with_days_of_cover(
    snapshots: DataFrame, lookback: int = LOOKBACK_DAYS, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Add days of cover and the stock-out alert. Requires ``units_14d`` and ``tiempo_repo_dias``.

    A product-store pair is flagged if it has demand and its cover is at most the greater of the
    horizon and the supplier's lead time. This rule is shared by the snapshot, the backfill and the
    live alert list.
    """
    consumption = col("promedio_consumo_14dias")
    at_risk = (consumption > 0) & (col("cobertura_dias") <= col("dias_umbral_riesgo"))
    return (
        snapshots.withColumns(
            {
                "promedio_consumo_14dias": zeroifnull("units_14d") / lookback,
                "stock_disponible": available_stock(),
                "dias_umbral_riesgo": greatest("tiempo_repo_dias", lit(horizon)),
            }
        )
        .withColumn(
            "cobertura_dias",
            safe_divide("stock_disponible", consumption, NO_DEMAND_COVER_DAYS),
        )
        .withColumn("alerta_quiebre", null_as_false(at_risk))
    )


def inventory_fact(
    stock: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    lookback: int = LOOKBACK_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Enrich every row of the latest snapshot date with consumption, days of cover and alerts.

    Consumption is the units sold per product and store since the latest sale date minus ``lookback``
    days, divided by ``lookback``. Product-store pairs missing from the latest snapshot are omitted.
    """
    recent_units = (
        filter_not_null(
            filter_trailing_window(sales, "fec_trans", lookback), *PRODUCT_STORE_KEY
        )
        .groupBy(*PRODUCT_STORE_KEY)
        .agg(F.sum("qty_vendida").alias("units_14d"))
    )
    snapshots = filter_latest_date(stock, "fec_snapshot").join(
        recent_units, list(PRODUCT_STORE_KEY), "left"
    )
    enriched = lookup_join(snapshots, product_sourcing(products, suppliers), "art_id")

    consumption = col("promedio_consumo_14dias")
    available = col("stock_disponible")
    lead_time = zeroifnull("tiempo_repo_dias")
    return with_days_of_cover(enriched, lookback, horizon).select(
        *stock.columns,
        consumption,
        "id_proveedor",
        "id_categ_n1",
        lead_time.alias("tiempo_repo_dias"),
        "razon_social",
        available,
        "cobertura_dias",
        *alias_columns(
            demanda_estimada_7dias=consumption * horizon,
            demanda_durante_reabastecimiento=consumption * lead_time,
            stock_proyectado_7dias=available - consumption * horizon,
        ),
        "dias_umbral_riesgo",
        col("alerta_quiebre").alias("alerta_quiebre_7dias"),
        "alerta_quiebre",
        (available - col("stock_minimo_config")).alias("diferencia_stock_minimo"),
    )


def stockout_risk(inventory: DataFrame) -> DataFrame:
    """Return the inventory fact rows with a stock-out alert, most urgent first."""
    return inventory.filter("alerta_quiebre_7dias").orderBy(*URGENCY_ORDER)


def with_urgency_rank(risks: DataFrame) -> DataFrame:
    """Rank stock-out risks by urgency, where 1 is the most urgent."""
    return with_window_measures(risks, [], URGENCY_ORDER, urgency_rank=RowNumber())
