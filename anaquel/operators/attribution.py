"""Last-touch and Markov chain attribution of sales to visit channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    lit,
    max_by,
    struct,
    when,
)

from anaquel.functions.matrices import compute_inverse_entries
from anaquel.functions.ordering import Lag, RowNumber, with_window_measures
from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import null_as_false, money_total, safe_divide, total
from anaquel.session import write_out

# Default channel for sales with no attributable visit.
DIRECT = "Directo"

# The conversion state of the Markov chain; channel states are numbered from 1.
_SALE = 0


def last_touch_attribution(
    sales: DataFrame, visits: DataFrame, lookback_days: int = 14
) -> DataFrame:
    """Aggregate sales by sales channel and the channel of the buyer's last visit to the product.

    The visit must be within ``lookback_days`` of the sale. Both inputs are aggregated by day and
    unioned into one timeline per member and product, so each sale is matched to at most one visit.
    """
    journey_keys = ["id_miembro", "art_id"]
    touches = (
        filter_not_null(visits, *journey_keys, "fec_visita")
        .groupBy(*journey_keys, col("fec_visita").alias("day"))
        .agg(max_by("canal_visita", "id_visita").alias("canal_visita"))
    )
    purchases = sales.groupBy(
        *journey_keys, col("fec_trans").alias("day"), "canal_venta"
    ).agg(count("*").alias("sales"), F.sum("vr_venta_neto").alias("net"))
    is_sale = isnotnull("sales")
    window = Window.partitionBy(*journey_keys).orderBy("day", is_sale)
    last_touch = last(
        when(~is_sale, struct("day", "canal_visita")), ignorenulls=True
    ).over(window)
    lag_days = datediff("day", "touch.day")
    is_attributed = null_as_false(lag_days <= lookback_days)
    channel = when(is_attributed, col("touch.canal_visita")).otherwise(DIRECT)
    total_lag_days = F.sum(when(is_attributed, lag_days * col("sales")))
    return (
        union_by_name([touches, purchases])
        .withColumn("touch", last_touch)
        .filter(is_sale)
        .groupBy(
            is_attributed.alias("attributed"),
            channel.alias("touch_channel"),
            "canal_venta",
        )
        .agg(
            F.sum("sales").alias("sale_count"),
            money_total("net").alias("net_sales"),
            safe_divide(total_lag_days, F.sum("sales")).alias("mean_lag_days"),
        )
    )


def channel_transitions(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from each ``origin`` to ``target`` channel in members' paths.

    A path is a member's visits up to and including the date of their next sale. A null origin marks
    the start of a path and a null target the sale. Non-converting paths end at their last visit.
    """
    visit_events = visits.select(
        "id_miembro",
        col("fec_visita").alias("day"),
        lit(False).alias("is_sale"),
        "id_visita",
        col("canal_visita").alias("target"),
    )
    sale_days = sales.select("id_miembro", col("fec_trans").alias("day")).distinct()
    events = filter_not_null(
        union_by_name([visit_events, sale_days.withColumn("is_sale", lit(True))]),
        "id_miembro",
        "day",
    )
    sort_cols = ["day", "is_sale", "id_visita"]
    return (
        with_window_measures(
            write_out(events), ["id_miembro"], sort_cols, origin=Lag("target")
        )
        .filter(isnotnull("origin") | isnotnull("target"))
        .groupBy("origin", "target")
        .agg(count("*").alias("steps"))
    )


def markov_channel_attribution(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each channel's removal effect: the share of conversions lost if paths ended there.

    Removing a channel loses the paths that reach it and would have converted. The chain's
    fundamental matrix N gives both quantities for all channels at once: visits / N[c, c] paths
    reach channel c, and a fraction N[c, sale] of those convert. N is computed by block matrix
    inversion, which supports any number of channels at a cost cubic in that number.
    """
    transitions = write_out(channel_transitions(visits, sales))
    visit_counts = (
        filter_not_null(transitions, "target")
        .groupBy("target")
        .agg(F.sum("steps").alias("visits"))
    )
    channels = write_out(
        with_window_measures(visit_counts, [], ["target"], row=RowNumber())
    )
    num_states = channels.count() + 1

    origins = channels.withColumnRenamed("target", "origin")
    targets = channels.select("target", col("row").alias("column"))
    negated_probs = lookup_join(
        lookup_join(transitions, origins, "origin", "inner"), targets, "target"
    ).select(
        "row",
        *alias_columns(
            column=coalesce("column", lit(_SALE)), value=-col("steps") / col("visits")
        ),
    )
    identity = visits.sparkSession.range(num_states).select(
        *alias_columns(row=col("id"), column=col("id"), value=lit(1.0))
    )
    entry_indices = channels.select(
        "row", explode(array("row", lit(_SALE))).alias("column")
    )
    is_sale = col("column") == _SALE
    value = col("value")
    sales_per_visit = F.max(when(is_sale, value)) / F.max(when(~is_sale, value))
    conversion_rates = (
        compute_inverse_entries(
            union_by_name([identity, negated_probs]), num_states, entry_indices
        )
        .groupBy("row")
        .agg(sales_per_visit.alias("sales_per_visit"))
    )

    (conversions,) = transitions.filter(isnull("target")).agg(total("steps")).first()
    effect = safe_divide(col("visits") * col("sales_per_visit"), lit(conversions))
    effects = channels.join(conversion_rates, "row").select(
        col("target").alias("canal_visita"),
        "visits",
        least(greatest(effect, lit(0.0)), lit(1.0)).alias("removal_effect"),
    )
    (total_effect,) = effects.agg(total("removal_effect")).first()
    return effects.withColumn(
        "credit_share", safe_divide("removal_effect", lit(total_effect))
    )
