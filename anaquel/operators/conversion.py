"""Visit-to-purchase conversion metrics.

Visits and sales are never joined at row level, which would fan out on a shared loyalty card. They
are unioned and aggregated per member, so windows run over at most one row per date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
)

from anaquel.functions.dates import week_start
from anaquel.functions.relational import filter_not_null, union_by_name
from anaquel.functions.scalars import money_total, safe_divide, total
from anaquel.operators.dimensions import with_category

# Interaction types for the first two steps of the purchase funnel.
PRODUCT_VIEW = "Vista producto"
CART = "Carrito"

MARKET_KEYS = ("canal", "categoria")


def channel_activity(
    visits: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Union visits and sales of known products into one event table with an ``is_sale`` flag."""
    events = union_by_name(
        [
            visits.withColumnsRenamed(
                {"canal_visita": "canal", "fec_visita": "day"}
            ).withColumn("is_sale", lit(False)),
            sales.withColumnsRenamed(
                {"canal_venta": "canal", "fec_trans": "day"}
            ).withColumn("is_sale", lit(True)),
        ]
    )
    return with_category(events, products).withColumnRenamed("id_categ_n1", "categoria")


def channel_conversion(
    visits: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the visitor-to-buyer conversion rate within each channel and category with visits.

    Dates are ignored. Purchase counts and average ticket value include sales to non-visitors.

    Distinct members are tracked in bitmaps of 64 consecutive ids. Counts are exact for any ids,
    and dense id ranges shuffle up to 64 times fewer rows.
    """
    is_sale = col("is_sale")
    member_bit = expr("shiftleft(1L, int(id_miembro & 63))")
    bitmap_buckets = (
        channel_activity(visits, sales, products)
        .groupBy(*MARKET_KEYS, shiftright("id_miembro", 6))
        .agg(
            count_if(~is_sale).alias("visits"),
            count_if(is_sale).alias("purchases"),
            F.sum("vr_venta_neto").alias("net"),
            bit_or(when(~is_sale, member_bit)).alias("visitors"),
            bit_or(when(is_sale, member_bit)).alias("buyers"),
        )
    )
    converted_bitmap = col("visitors").bitwiseAND(col("buyers"))
    return (
        bitmap_buckets.groupBy(*MARKET_KEYS)
        .agg(
            F.sum("visits").alias("visitas"),
            total(bit_count("visitors")).alias("clientes_visitantes"),
            F.sum("purchases").alias("compras"),
            money_total("net").alias("ventas_netas"),
            total(bit_count(converted_bitmap)).alias("clientes_compradores"),
        )
        .filter(col("visitas") > 0)
        .withColumn(
            "tasa_conversion",
            safe_divide("clientes_compradores", "clientes_visitantes"),
        )
        .withColumn("ticket_promedio", safe_divide("ventas_netas", "compras"))
    )


def conversion_within_days(
    visits: DataFrame, sales: DataFrame, products: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute weekly conversion, where a visit converts if a sale follows within ``window_days``.

    The sale must match on member, channel and category. Duplicate sales do not affect the result.
    """
    purchases = sales.select(
        "id_miembro", "art_id", "fec_trans", "canal_venta"
    ).distinct()
    partition_keys = [*MARKET_KEYS, "id_miembro"]
    date_desc_window = Window.partitionBy(*partition_keys).orderBy(desc("day"))
    next_sale_date = F.min(when(col("bought"), col("day"))).over(date_desc_window)
    is_converted = datediff("next_sale", "day") <= window_days
    return (
        filter_not_null(
            channel_activity(visits, purchases, products), "id_miembro", "day"
        )
        .groupBy(*partition_keys, "day")
        .agg(
            count_if(~col("is_sale")).alias("visits"), F.max("is_sale").alias("bought")
        )
        .withColumn("next_sale", next_sale_date)
        .filter(col("visits") > 0)
        .groupBy(*partition_keys, week_start("day").alias("week_start"))
        .agg(
            F.sum("visits").alias("visits"),
            total(when(is_converted, col("visits"))).alias("converted"),
        )
        .groupBy("week_start", *MARKET_KEYS)
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("converted").alias("converted_visits"),
            count("*").alias("visitors"),
            count_if(col("converted") > 0).alias("converted_visitors"),
        )
        .withColumn("conversion_rate", safe_divide("converted_visitors", "visitors"))
    )


def visit_funnel(visits: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Count journeys per category at each funnel step: product view, cart and purchase.

    A journey is a member-product pair. Each step is the first event of its type on or after the
    previous step's date. Duplicate rows do not affect the result, so visits and sales may be raw.
    """
    journey_keys = ["id_miembro", "art_id"]
    interaction_type = col("tipo_interaccion")
    visit_events = visits.filter(interaction_type.isin(PRODUCT_VIEW, CART)).select(
        *journey_keys,
        col("fec_visita").alias("day"),
        (interaction_type == CART).cast("int").alias("step")
    )
    purchase_events = sales.select(
        *journey_keys, col("fec_trans").alias("day"), lit(2).alias("step")
    )
    events = filter_not_null(
        union_by_name([visit_events, purchase_events]), *journey_keys, "day"
    ).distinct()

    day, step = col("day"), col("step")
    journey_window = Window.partitionBy(*journey_keys).orderBy(day, step)
    purchase_date = F.min(when(col("in_cart") & (step == 2), day))
    journeys = (
        events.withColumn("viewed_on", F.min(when(step == 0, day)).over(journey_window))
        .filter(isnotnull("viewed_on"))
        .withColumn("in_cart", F.max(step == 1).over(journey_window))
        .groupBy(*journey_keys)
        .agg(
            F.max("in_cart").alias("carted"),
            datediff(purchase_date, F.min(day)).alias("days"),
        )
    )
    return (
        with_category(journeys, products)
        .groupBy("id_categ_n1")
        .agg(
            count("*").alias("viewed"),
            count_if("carted").alias("carted"),
            count("days").alias("bought"),
            safe_divide(count("days"), count("*")).alias("buy_rate"),
            avg("days").alias("mean_days_to_buy"),
        )
    )
