"""Approximate aggregations using fixed-size sketches, to avoid shuffling every member."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from anaquel.functions.relational import (
    explode_records,
    lookup_join,
    alias_columns,
    filter_not_null,
)
from anaquel.functions.scalars import safe_divide
from anaquel.operators.conversion import MARKET_KEYS
from anaquel.operators.dimensions import with_category
from anaquel.operators.rfm import rfm_measures
from anaquel.session import materialise, write_out

# Log2 of the number of HyperLogLog buckets. The standard error is about 0.8%.
HLL_LG_CONFIG_K = 14
# Target number of sampled visitors per group. The standard error is about 0.4%.
THETA_NOMINAL_ENTRIES = 65_536
# The rank error of a quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000
# Counters per frequent-items sketch. The count error is below 0.05% of the rows.
MAX_ITEMS_TRACKED = 10_000

TRAFFIC_KEYS = ("id_miembro", "art_id", "id_tienda")


def daily_visitor_sketches(visits: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of visiting members per day, channel and category."""
    valid_visits = filter_not_null(visits, "id_miembro", "fec_visita")
    distinct_visits = valid_visits.select(
        "id_miembro", "art_id", "fec_visita", "canal_visita"
    ).distinct()
    return (
        with_category(distinct_visits, products)
        .groupBy(
            "fec_visita",
            *alias_columns(canal=col("canal_visita"), categoria=col("id_categ_n1")),
        )
        .agg(hll_sketch_agg("id_miembro", HLL_LG_CONFIG_K).alias("sketch"))
    )


def unique_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Merge ``daily_visitor_sketches`` to estimate distinct visitors per day, week, month and year."""
    day = col("fec_visita")
    period_starts = {
        "day": day,
        **{grain: trunc(day, grain) for grain in ("week", "month", "year")},
    }
    periods = explode_records(
        {"grain": lit(grain), "period_start": s} for grain, s in period_starts.items()
    )
    return (
        daily_sketches.select(periods, *MARKET_KEYS, "sketch")
        .groupBy("grain", "period_start", *MARKET_KEYS)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"))
    )


def channel_conversion(
    visits: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate visitors and converted visitors per channel and category using theta sampling.

    Each group samples the visitors whose hash is below a threshold derived from its cardinality.
    Every sale is checked against that sample, so the error depends only on the visitors, not on
    the number of buyers. Results are exact for groups where every visitor is sampled.
    """

    def select_market_members(facts: DataFrame, channel_column: str) -> DataFrame:
        events = facts.select(
            "id_miembro", "art_id", col(channel_column).alias("canal")
        )
        return with_category(
            filter_not_null(events, "id_miembro").distinct(), products
        ).select("canal", col("id_categ_n1").alias("categoria"), "id_miembro")

    visitors = write_out(select_market_members(visits, "canal_visita"))
    approx_visitor_count = hll_sketch_estimate(
        hll_sketch_agg("id_miembro", HLL_LG_CONFIG_K)
    )
    theta = least(THETA_NOMINAL_ENTRIES / approx_visitor_count, lit(1.0)).alias("theta")
    thresholds = write_out(visitors.groupBy(*MARKET_KEYS).agg(theta))

    def sample_members(members: DataFrame) -> DataFrame:
        uniform_hash = shiftrightunsigned(xxhash64("id_miembro"), 11) / 2.0**53
        return lookup_join(members, thresholds, MARKET_KEYS, "inner").filter(
            uniform_hash < col("theta")
        )

    sampled_visitors = write_out(sample_members(visitors).distinct())
    sampled_buyers = sample_members(select_market_members(sales, "canal_venta"))
    converted = lookup_join(
        sampled_buyers, sampled_visitors, [*MARKET_KEYS, "id_miembro"], "left_semi"
    ).distinct()

    def estimate_count(sample: DataFrame, output_column: str) -> DataFrame:
        estimate = F.round(count("*") / F.max("theta")).cast("long")
        return sample.groupBy(*MARKET_KEYS).agg(estimate.alias(output_column))

    return (
        estimate_count(sampled_visitors, "visitors")
        .join(estimate_count(converted, "converted"), list(MARKET_KEYS), "left")
        .withColumn("converted", zeroifnull("converted"))
        .withColumn("conversion_rate", safe_divide("converted", "visitors"))
    )


def ticket_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of net sale value per store and channel.

    The sketch uses doubles, which lose cent precision on very large amounts. ``sales`` is
    therefore scanned again to replace each estimate with an actual net value from the data.
    """
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_keys = ["id_tienda", "canal_venta"]
    tickets = filter_not_null(sales, "id_tienda", "vr_venta_neto")
    net = col("vr_venta_neto")
    quantiles = percentile_approx(
        net.cast("double"), list(percentiles.values()), QUANTILE_ACCURACY
    )

    def get_observed_net(index: int) -> Column:
        return F.max(when(net.cast("double") <= col("estimates")[index], net))

    return (
        lookup_join(
            tickets,
            tickets.groupBy(*group_keys).agg(quantiles.alias("estimates")),
            group_keys,
            "inner",
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sale_count"),
            *[
                get_observed_net(index).alias(name)
                for index, name in enumerate(percentiles)
            ],
        )
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, so tied members get equal scores."""
    measure_columns = ("recency", "frecuencia", "monto")
    percentiles = [0.2, 0.4, 0.6, 0.8]
    measures = materialise(rfm_measures(sales).select("id_miembro", *measure_columns))
    quintiles = [
        percentile_approx(name, percentiles, QUANTILE_ACCURACY).alias(name)
        for name in measure_columns
    ]

    def assign_quintile(name: str) -> Column:
        exceeds_boundary = (
            col("limits")[name][index] < col(name) for index in range(len(percentiles))
        )
        return reduce(add, (flag.cast("int") for flag in exceeds_boundary), lit(1))

    return measures.withColumn(
        "limits", measures.agg(struct(*quintiles)).scalar()
    ).select(
        *measures.columns,
        (6 - assign_quintile("recency")).alias("score_r"),
        assign_quintile("frecuencia").alias("score_f"),
        assign_quintile("monto").alias("score_m"),
    )


def heavy_hitters(visits: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the members, products and stores that account for at least ``min_share`` of visits.

    Builds one frequent-items sketch per column in a single pass. The threshold is 10% below
    ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = lit(int(1 / threshold) + 1)
    summaries = [
        struct(
            lit(key).alias("key_column"),
            count(key).alias("total_rows"),
            call_function(
                "approx_top_k", col(key), top_k, lit(MAX_ITEMS_TRACKED)
            ).alias("leaders"),
        )
        for key in TRAFFIC_KEYS
    ]
    top_items = inline("leaders").alias("key_value", "estimated_rows")
    return (
        visits.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select("key_column", top_items, "total_rows")
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("total_rows") * threshold)
        )
    )
