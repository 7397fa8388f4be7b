"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    element_at,
    explode,
    format_string,
    isnotnull,
    lit,
    when,
)

from anaquel.functions.dates import iso_week, latest_date, week_start
from anaquel.functions.ordering import with_quantile_buckets
from anaquel.functions.partitioning import repartition_by_row_count
from anaquel.functions.relational import filter_not_null
from anaquel.functions.scalars import money_total
from anaquel.session import materialise, write_out

# Days of sales in the scoring window, and days a member remains active after a purchase.
WINDOW_DAYS = 90
ACTIVE_DAYS = 180

# Value segments, from the lowest quintile of total score to the highest.
SEGMENTS = ("Bajo valor", "En riesgo", "Potencial", "Alto valor", "Champions")
INACTIVE = "Inactivo"

AS_OF_DATE_COLUMN = "fecha_actualizacion"


def purchase_aggregates() -> list[Column]:
    """Return aggregate expressions for the latest sale date, sale count and total net value."""
    return [
        F.max("fec_trans").alias("ultima_transaccion"),
        count("*").alias("frecuencia"),
        money_total("vr_venta_neto").alias("monto"),
    ]


def purchase_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of ``purchase_aggregates``."""
    return [
        F.max("ultima_transaccion").alias("ultima_transaccion"),
        F.sum("frecuencia").alias("frecuencia"),
        money_total("monto").alias("monto"),
    ]


def rfm_measures(sales: DataFrame, window: int = WINDOW_DAYS) -> DataFrame:
    """Compute RFM measures for members with a purchase within ``window`` days of the latest sale."""
    as_of_date = latest_date(sales, "fec_trans")
    return (
        filter_not_null(sales, "id_miembro")
        .filter(col("fec_trans") >= as_of_date - window)
        .groupBy("id_miembro")
        .agg(*purchase_aggregates())
        .withColumn(AS_OF_DATE_COLUMN, as_of_date)
        .withColumn("recency", datediff(AS_OF_DATE_COLUMN, "ultima_transaccion"))
    )


def score_members(measures: DataFrame) -> DataFrame:
    """Score members from 1 to 5 on each measure, within each as-of date.

    Scores are equal-sized quintiles, with ties broken by member id. The sum of the three scores is
    bucketed into quintiles in the same way to assign the value segment.
    """
    num_buckets = len(SEGMENTS)
    bucket_columns = {
        "staleness": "recency",
        "score_f": "frecuencia",
        "score_m": "monto",
    }
    scored = (
        with_quantile_buckets(
            materialise(measures),
            AS_OF_DATE_COLUMN,
            "id_miembro",
            bucket_columns,
            num_buckets,
        )
        .withColumn("score_r", num_buckets + 1 - col("staleness"))
        .withColumn("puntaje_rfm", col("score_r") + col("score_f") + col("score_m"))
    )
    tiered = with_quantile_buckets(
        scored, AS_OF_DATE_COLUMN, "id_miembro", {"tier": "puntaje_rfm"}, num_buckets
    )
    return tiered.select(
        "id_miembro",
        "ultima_transaccion",
        "frecuencia",
        "monto",
        "recency",
        "score_r",
        "score_f",
        "score_m",
        format_string("R%d-F%d-M%d", "score_r", "score_f", "score_m").alias(
            "segmento_rfm"
        ),
        "puntaje_rfm",
        element_at(lit(list(SEGMENTS)), col("tier")).alias("segmento_cliente"),
        AS_OF_DATE_COLUMN,
        iso_week(AS_OF_DATE_COLUMN).alias("semana_actualizacion"),
    )


def rfm_scores(
    sales: DataFrame, window: int = WINDOW_DAYS, active: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute each active member's RFM measures, scores and value segment as of the latest sale."""
    return score_members(rfm_measures(sales, window).filter(col("recency") <= active))


def rfm_segment_summary(scores: DataFrame) -> DataFrame:
    """Aggregate member count, mean recency, mean frequency and total spend per week and segment."""
    return scores.groupBy("semana_actualizacion", "segmento_cliente").agg(
        count("*").alias("clientes"),
        avg("recency").alias("recency_promedio"),
        avg("frecuencia").alias("frecuencia_promedio"),
        money_total("monto").alias("monto_total"),
    )


def rfm_weekly_history(
    sales: DataFrame, since: datetime.date | None = None
) -> DataFrame:
    """Compute RFM scores as of each Sunday and the latest sale date, starting at ``since`` if given.

    Each Sunday's window is exactly 13 calendar weeks, so sales are pre-aggregated per member and
    week, and only those totals are exploded to the Sundays whose windows include them.
    """
    latest_sale_date = latest_date(sales, "fec_trans")
    in_last_window = col("fec_trans") >= latest_sale_date - WINDOW_DAYS
    valid_sales = filter_not_null(sales, "id_miembro", "fec_trans")
    if since is not None:
        valid_sales = valid_sales.filter(
            col("fec_trans") >= since - datetime.timedelta(WINDOW_DAYS)
        )
    weekly_totals = (
        valid_sales.withColumns(
            {"sunday": week_start("fec_trans") + 6, "is_recent": in_last_window}
        )
        .groupBy("id_miembro", "sunday", "is_recent")
        .agg(*purchase_aggregates())
    )
    sundays = [col("sunday") + days for days in range(0, WINDOW_DAYS, 7)]
    as_of_dates = [when(sunday < latest_sale_date, sunday) for sunday in sundays]
    measures = _measures_per_as_of_date(
        weekly_totals, [*as_of_dates, when(col("is_recent"), latest_sale_date)]
    )
    if since is not None:
        measures = measures.filter(col(AS_OF_DATE_COLUMN) >= since)
    return score_members(measures).select(
        AS_OF_DATE_COLUMN,
        "id_miembro",
        "semana_actualizacion",
        "recency",
        "frecuencia",
        "monto",
        "score_r",
        "score_f",
        "score_m",
        "segmento_cliente",
    )


def rfm_segment_migration(sales: DataFrame) -> DataFrame:
    """Count member transitions between segments over the last window, including to and from inactive."""
    sale_date = col("fec_trans")
    previous_as_of = latest_date(sales, "fec_trans") - WINDOW_DAYS
    period_totals = (
        filter_not_null(sales, "id_miembro")
        .filter(sale_date >= previous_as_of - WINDOW_DAYS)
        .withColumn("then", when(sale_date <= previous_as_of, previous_as_of))
        .withColumn(
            "now", when(sale_date >= previous_as_of, previous_as_of + WINDOW_DAYS)
        )
        .groupBy("id_miembro", "then", "now")
        .agg(*purchase_aggregates())
    )
    scores = score_members(
        _measures_per_as_of_date(period_totals, [col("then"), col("now")])
    )

    def get_period_value(is_current: bool, column: str) -> Column:
        return F.max(when(col("is_current") == is_current, col(column)))

    from_segment_window = Window.partitionBy("from_segment")
    return (
        scores.withColumn("is_current", col(AS_OF_DATE_COLUMN) > previous_as_of)
        .groupBy("id_miembro")
        .agg(
            coalesce(get_period_value(False, "segmento_cliente"), lit(INACTIVE)).alias(
                "from_segment"
            ),
            coalesce(get_period_value(True, "segmento_cliente"), lit(INACTIVE)).alias(
                "to_segment"
            ),
            get_period_value(False, "monto").alias("before"),
            get_period_value(True, "monto").alias("after"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("members"),
            money_total("before").alias("monto_before"),
            money_total("after").alias("monto_after"),
        )
        .withColumn(
            "share", col("members") / F.sum("members").over(from_segment_window)
        )
    )


def _measures_per_as_of_date(
    period_totals: DataFrame, as_of_dates: list[Column]
) -> DataFrame:
    """Explode period totals to each non-null as-of date and compute RFM measures per member and date.

    Each member has few periods. Repartitioning by member before the explode keeps the aggregation
    local, so the exploded rows are never shuffled. Partitions are sized for the exploded row count.
    """
    materialised = write_out(period_totals)
    return (
        repartition_by_row_count(
            materialised, materialised.count() * len(as_of_dates), "id_miembro"
        )
        .withColumn(AS_OF_DATE_COLUMN, explode(array(*as_of_dates)))
        .filter(isnotnull(AS_OF_DATE_COLUMN))
        .groupBy("id_miembro", AS_OF_DATE_COLUMN)
        .agg(*purchase_merge_aggregates())
        .withColumn("recency", datediff(AS_OF_DATE_COLUMN, "ultima_transaccion"))
    )
