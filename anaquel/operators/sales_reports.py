"""Reports built on the sales fact: subtotals, top products, trends and hourly sales."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    desc,
    explode,
    getbit,
    lag,
    lit,
    row_number,
    sequence,
    weekday,
    when,
)

from anaquel.functions.dates import (
    earliest_date,
    latest_date,
    month_start,
    filter_trailing_window,
)
from anaquel.functions.ordering import (
    GroupSum,
    RowNumber,
    RunningSum,
    with_window_measures,
)
from anaquel.functions.partitioning import repartition_by_row_count
from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import money_or_zero, money_total, safe_divide, total
from anaquel.operators.dimensions import store_dimension
from anaquel.operators.sales import reportable_sales
from anaquel.schemas import MONEY_TOTAL
from anaquel.session import materialise, write_out

CUBE_DIMENSIONS = ("sale_month", "id_pais", "canal_venta", "id_categ_n1")
ALL_VALUES = "ALL"
_CUBE_LEVELS = 2 ** len(CUBE_DIMENSIONS)

UNKNOWN_HOUR = -1
_TIME_OF_DAY = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def sales_cube(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct buyers by month, country, channel and category.

    A rolled-up dimension shows ``ALL`` and sets its bit in ``level_mask``, with month as the most
    significant bit. ``cube`` with a distinct count would shuffle each sale 16 times, so sums are
    rolled up from the finest grain instead. To count buyers, each member's few aggregated rows are
    shuffled once, then expanded and deduplicated locally to one row per member and subtotal.
    """
    group_keys = ["level_mask", *CUBE_DIMENSIONS]
    sum_exprs = alias_columns(
        sale_count=F.sum("sale_count"),
        units=total("units"),
        net_sales=money_total("net_sales"),
    )
    base_totals = write_out(
        reportable_sales(sales, products, stores)
        .withColumn("sale_month", month_start("fec_trans"))
        .groupBy("id_miembro", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("sale_count"),
            F.sum("qty_vendida").alias("units"),
            F.sum("vr_venta_neto").alias("net_sales"),
        )
    )
    totals = _expand_cube_levels(base_totals.groupBy(*CUBE_DIMENSIONS).agg(*sum_exprs))
    member_totals = filter_not_null(base_totals, "id_miembro")
    buyer_counts = (
        _expand_cube_levels(
            repartition_by_row_count(
                member_totals, base_totals.count() * _CUBE_LEVELS, "id_miembro"
            )
        )
        .select("id_miembro", *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .count()
    )
    month = date_format("sale_month", "yyyy-MM")
    return (
        union_by_name([totals, buyer_counts])
        .groupBy(*group_keys)
        .agg(*sum_exprs, total("count").alias("buyers"))
        .withColumn("sale_month", month)
        .fillna(ALL_VALUES, list(CUBE_DIMENSIONS))
    )


def _expand_cube_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``level_mask``, setting rolled-up dimensions to null."""
    levels = sequence(lit(0), lit(_CUBE_LEVELS - 1))
    masked_dimensions = {
        name: when(getbit("level_mask", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(CUBE_DIMENSIONS))
    }
    return df.withColumn("level_mask", explode(levels)).withColumns(masked_dimensions)


def top_products(
    sales: DataFrame, products: DataFrame, stores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by net sales per month, country and category, with their share."""
    market_keys = ["month_start", "id_pais", "id_categ_n1"]
    product_totals = materialise(
        reportable_sales(sales, products, stores)
        .withColumn("month_start", month_start("fec_trans"))
        .groupBy(*market_keys, "art_id")
        .agg(
            money_total("vr_venta_neto").alias("net_sales"),
            total("qty_vendida").alias("units"),
        )
    )
    # Use this window only for ranking, so each task shuffles just its local top N rows.
    rank_window = Window.partitionBy(*market_keys).orderBy(desc("net_sales"), "art_id")
    top_ranked = product_totals.withColumn(
        "sales_rank", row_number().over(rank_window)
    ).filter(col("sales_rank") <= top_n)
    market_totals = product_totals.groupBy(*market_keys).agg(
        F.sum("net_sales").alias("market_net")
    )
    return top_ranked.join(market_totals, market_keys).select(
        *market_keys,
        "sales_rank",
        "art_id",
        "net_sales",
        "units",
        safe_divide("net_sales", "market_net").alias("share"),
    )


def store_sales_trend(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute net sales per store and calendar day, with rolling and month-to-date totals.

    ``week_change`` compares the last seven days with the previous seven.
    """
    calendar = sequence(
        earliest_date(sales, "fec_trans"), latest_date(sales, "fec_trans")
    )
    store_days = stores.select("id_tienda", explode(calendar).alias("calendar_date"))
    daily_sales = sales.groupBy(
        "id_tienda", col("fec_trans").alias("calendar_date")
    ).agg(F.sum("vr_venta_neto").alias("net_sales"))
    store_window = Window.partitionBy("id_tienda").orderBy("calendar_date")
    month_window = Window.partitionBy(
        "id_tienda", month_start("calendar_date")
    ).orderBy("calendar_date")

    def rolling_sum(days: int) -> Column:
        return (
            F.sum("net_sales")
            .over(store_window.rowsBetween(1 - days, 0))
            .cast(MONEY_TOTAL)
        )

    prev_week = lag("net_7d", 7).over(store_window)
    return (
        store_days.join(daily_sales, ["id_tienda", "calendar_date"], "left")
        .withColumn("net_sales", money_or_zero("net_sales"))
        .withColumns({"net_7d": rolling_sum(7), "net_28d": rolling_sum(28)})
        .withColumn(
            "month_to_date", F.sum("net_sales").over(month_window).cast(MONEY_TOTAL)
        )
        .withColumn(
            "week_change", safe_divide(col("net_7d") - prev_week, prev_week, None)
        )
    )


def store_productivity(
    sales: DataFrame, stores: DataFrame, lookback_days: int = 90
) -> DataFrame:
    """Compare each store's recent net sales per square metre with stores of the same type and zone.

    The period starts ``lookback_days`` before the latest sale. Stores without a floor area are
    excluded. A ``peer_index`` of 1 matches the overall peer group, which includes the store itself.
    """
    peer_keys = ["tipo_tienda", "zona_distribucion"]
    area = col("metros_cuadrados")
    recent_sales = filter_trailing_window(sales, "fec_trans", lookback_days)
    store_totals = recent_sales.groupBy("id_tienda").agg(
        F.sum("vr_venta_neto").alias("net_sales")
    )
    store_metrics = materialise(
        store_dimension(stores.filter(area > 0))
        .join(store_totals, "id_tienda", "left")
        .select(
            "id_tienda", *peer_keys, area, money_or_zero("net_sales").alias("net_sales")
        )
        .withColumn("net_per_m2", safe_divide("net_sales", area))
    )
    peer_baseline = safe_divide(F.sum("net_sales"), F.sum(area)).alias(
        "peer_net_per_m2"
    )
    joined = lookup_join(
        store_metrics, store_metrics.groupBy(*peer_keys).agg(peer_baseline), peer_keys
    )
    return joined.withColumn(
        "peer_index", safe_divide("net_per_m2", "peer_net_per_m2", None)
    )


def product_abc_classes(
    sales: DataFrame,
    products: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank all products by net sales and assign ABC classes by the preceding cumulative share."""
    sales_totals = sales.groupBy("art_id").agg(
        F.sum("vr_venta_neto").alias("net_sales")
    )
    product_totals = (
        products.select("art_id")
        .join(sales_totals, "art_id", "left")
        .withColumn("net_sales", money_or_zero("net_sales"))
        .withColumn("largest_first", -col("net_sales"))
    )
    ranked = with_window_measures(
        materialise(product_totals),
        keys=[],
        order=["largest_first", "art_id"],
        sales_rank=RowNumber(),
        cumulative=RunningSum("net_sales"),
        overall=GroupSum("net_sales"),
    )
    preceding_total = col("cumulative").cast(MONEY_TOTAL) - col("net_sales")
    grand_total = col("overall").cast(MONEY_TOTAL)
    abc_class = when(preceding_total < grand_total * a_share, "A").when(
        preceding_total < grand_total * b_share, "B"
    )
    return ranked.select(
        "art_id",
        "net_sales",
        "sales_rank",
        safe_divide("cumulative", "overall").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store, weekday (Monday is 1) and hour, flagging each weekday's peak hour.

    Sales without a valid HH:MM:SS time are assigned hour -1, which is never flagged as the peak.
    """
    time = col("hra_trans")
    hour = when(time.rlike(_TIME_OF_DAY), time.substr(1, 2).cast("int")).otherwise(
        UNKNOWN_HOUR
    )
    has_valid_hour = col("hour_no") != UNKNOWN_HOUR
    store_sale_count = F.sum("sale_count").over(Window.partitionBy("id_tienda"))
    peak_window = Window.partitionBy("id_tienda", "weekday_no").orderBy(
        has_valid_hour.desc(), desc("sale_count"), "hour_no"
    )
    return (
        filter_not_null(sales, "id_tienda", "fec_trans")
        .groupBy(
            "id_tienda",
            *alias_columns(weekday_no=weekday("fec_trans") + 1, hour_no=hour),
        )
        .agg(
            count("*").alias("sale_count"),
            money_total("vr_venta_neto").alias("net_sales"),
        )
        .withColumn("store_share", col("sale_count") / store_sale_count)
        .withColumn("is_peak", has_valid_hour & (row_number().over(peak_window) == 1))
    )
