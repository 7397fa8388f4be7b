"""Analytics jobs for loyalty members."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from anaquel.operators import customers, estimates, rfm
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import MEMBERS, RETURNS, VISITS
from anaquel.sources.lakehouse import GOLD, Lakehouse
from anaquel.sources.parquet import replace_partitions


def rfm_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``fact_rfm_clientes``: recency, frequency, spend, scores and segment per member."""
    scores = rfm.rfm_scores(open_inputs(spark, data_dir).sales())
    return Lakehouse(spark, root).write(GOLD, "fact_rfm_clientes", scores)


def rfm_segment_summary(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish ``kpi_segmentos_rfm``: size, recency, frequency and spend of each value segment."""
    summary = rfm.rfm_segment_summary(
        rfm.rfm_scores(open_inputs(spark, data_dir).sales())
    )
    return Lakehouse(spark, root).write(GOLD, "kpi_segmentos_rfm", summary)


def rfm_weekly_history(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    since: datetime.date | None = None,
) -> DataFrame:
    """Backfill weekly RFM scores into Gold, partitioned by week, and return the full history.

    If ``since`` is set, only weeks ending on or after that date are computed and overwritten.
    """
    weekly_scores = rfm.rfm_weekly_history(open_inputs(spark, data_dir).sales(), since)
    path = Lakehouse(spark, root).path(GOLD, "rfm_weekly_history")
    return replace_partitions(weekly_scores, path, "semana_actualizacion")


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise member migration between value segments over the last 90 days."""
    return rfm.rfm_segment_migration(open_inputs(spark, data_dir).sales())


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, so tied members get equal scores."""
    return estimates.rfm_scores(open_inputs(spark, data_dir).sales())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(open_inputs(spark, data_dir).sales())


def lapsed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose last purchase was 91 to 180 days ago, for a win-back campaign."""
    inputs = open_inputs(spark, data_dir)
    visits = inputs.clean(VISITS, "id_miembro", "fec_visita")
    return customers.lapsed_members(inputs.sales(), visits)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per member from purchases, visits and returns."""
    inputs = open_inputs(spark, data_dir)
    return customers.customer_360(
        inputs.clean(MEMBERS, "id_miembro"),
        inputs.sales(),
        inputs.clean(VISITS, "id_miembro", "fec_visita"),
        inputs.clean(RETURNS, "id_trans_origen", "vr_reembolso"),
    )
