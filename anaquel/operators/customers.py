"""Customer lifecycle analytics: cohort retention, lapsed members and customer 360 profiles.

A shared loyalty card can account for a large share of sales. To limit skew, facts are aggregated
by member and date (or month) before any per-member join or sort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    lag,
    months_between,
    struct,
    when,
    zeroifnull,
)

from anaquel.functions.dates import fill_gaps, latest_date, month_start
from anaquel.functions.relational import lookup_join, filter_not_null
from anaquel.functions.scalars import money_or_zero, money_total, safe_divide, total
from anaquel.operators.rfm import ACTIVE_DAYS, WINDOW_DAYS


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and net sales for cohorts defined by first purchase month."""
    valid_sales = filter_not_null(sales, "id_miembro", "fec_trans")
    cohort_activity = (
        valid_sales.groupBy("id_miembro", month_start("fec_trans").alias("month"))
        .agg(F.sum("vr_venta_neto").alias("net"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("id_miembro"))
        )
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("buyers"), F.sum("net").alias("net"))
    )
    last_month = month_start(latest_date(valid_sales, "fec_trans"))
    cohort_age = months_between(last_month, "cohort_month").cast("int")
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        fill_gaps(cohort_activity, ["cohort_month"], "months_since", cohort_age)
        .withColumn("buyers", zeroifnull("buyers"))
        .withColumn("cohort_size", first("buyers").over(cohort_window))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            safe_divide("buyers", "cohort_size").alias("retention"),
            money_or_zero("net").alias("net_sales"),
            money_or_zero(F.sum("net").over(cohort_window)).alias("cumulative_net"),
        )
    )


def lapsed_members(
    sales: DataFrame,
    visits: DataFrame,
    window_days: int = WINDOW_DAYS,
    active_days: int = ACTIVE_DAYS,
) -> DataFrame:
    """Return members who bought within ``active_days`` but not ``window_days``, with later visits.

    These members fall outside the RFM segmentation and are the audience for win-back campaigns.
    """
    reference_date = latest_date(sales, "fec_trans")
    lapsed = (
        filter_not_null(sales, "id_miembro")
        .filter(col("fec_trans") >= reference_date - active_days)
        .groupBy("id_miembro")
        .agg(
            F.max("fec_trans").alias("last_sale"),
            count("*").alias("sale_count"),
            money_total("vr_venta_neto").alias("net_sales"),
        )
        .withColumn("idle_days", datediff(reference_date, "last_sale"))
        .filter(col("idle_days") > window_days)
    )
    daily_visits = (
        visits.filter(col("fec_visita") > reference_date - active_days)
        .groupBy("id_miembro", "fec_visita")
        .count()
    )
    is_after_last_sale = col("fec_visita") > col("last_sale")
    return (
        lapsed.join(daily_visits, "id_miembro", "left")
        .groupBy("id_miembro", "last_sale", "idle_days", "sale_count", "net_sales")
        .agg(
            total(when(is_after_last_sale, col("count"))).alias("visits_since"),
            F.max(when(is_after_last_sale, col("fec_visita"))).alias("last_visit"),
        )
    )


def customer_360(
    members: DataFrame, sales: DataFrame, visits: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build one profile per registered member from their purchases, visits and returns."""
    member_sales = filter_not_null(sales, "id_miembro")
    visit_stats = visits.groupBy("id_miembro").agg(
        count("*").alias("visit_count"), F.max("fec_visita").alias("last_visit")
    )
    return (
        members.select("id_miembro")
        .join(_purchase_frequency_stats(member_sales), "id_miembro", "left")
        .join(_main_channel(member_sales), "id_miembro", "left")
        .join(visit_stats, "id_miembro", "left")
        .join(_returns_per_member(member_sales, returns), "id_miembro", "left")
        .fillna(0, ["sale_count", "purchase_days", "visit_count", "return_count"])
        .withColumns({name: money_or_zero(name) for name in ("net_sales", "refunds")})
    )


def _purchase_frequency_stats(sales: DataFrame) -> DataFrame:
    previous_date = lag("fec_trans").over(
        Window.partitionBy("id_miembro").orderBy("fec_trans")
    )
    return (
        sales.groupBy("id_miembro", "fec_trans")
        .agg(count("*").alias("sales"), F.sum("vr_venta_neto").alias("net"))
        .withColumn("gap", datediff("fec_trans", previous_date))
        .groupBy("id_miembro")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum("net").alias("net_sales"),
            F.min("fec_trans").alias("first_sale"),
            F.max("fec_trans").alias("last_sale"),
            count("fec_trans").alias("purchase_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )


def _main_channel(sales: DataFrame) -> DataFrame:
    most_frequent_channel = F.min(struct(-col("count"), "canal_venta"))["canal_venta"]
    return (
        sales.groupBy("id_miembro", "canal_venta")
        .count()
        .groupBy("id_miembro")
        .agg(most_frequent_channel.alias("main_channel"))
    )


def _returns_per_member(sales: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate returns per member, counting each once even if its sale id is duplicated."""
    returns_per_sale = returns.groupBy(col("id_trans_origen").alias("id_trans")).agg(
        count("*").alias("returns"), F.sum("vr_reembolso").alias("refund")
    )
    return (
        lookup_join(
            sales.select("id_trans", "id_miembro"),
            returns_per_sale,
            "id_trans",
            "inner",
        )
        .distinct()
        .groupBy("id_miembro")
        .agg(F.sum("returns").alias("return_count"), F.sum("refund").alias("refunds"))
    )
