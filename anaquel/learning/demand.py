"""Next-week demand forecasting per product and store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    datediff,
    explode,
    expm1,
    floor,
    greatest,
    lag,
    least,
    lit,
    log1p,
    sequence,
    when,
    zeroifnull,
)

from anaquel.functions.dates import latest_date
from anaquel.functions.relational import lookup_join, alias_columns
from anaquel.learning.training import report_metrics, train_regression
from anaquel.operators.inventory import HORIZON_DAYS, LOOKBACK_DAYS, PRODUCT_STORE_KEY
from anaquel.operators.replenishment import filter_demand_sales
from anaquel.session import scratch_tables, write_out

# A product-store pair is forecast if it had sales within this many weeks, which cover the 90 days
# before the last date.
HISTORY_WEEKS = 13
_WINDOW_WEEKS = (1, 4, HISTORY_WEEKS)
_SALES_RATE_COLUMN = f"pace_{HISTORY_WEEKS}w"


def forecast_demand(
    sales: DataFrame, products: DataFrame, stores: DataFrame, model_dir: str
) -> DataFrame:
    """Return the last week's actual, baseline and forecast units per active product-store pair.

    The baseline is the 14-day rule. The model is trained on all earlier weeks and predicts
    ln(1 + units), so that a few fast-moving products do not dominate the many slow-moving ones.
    """

    def log_scale(name: str) -> Column:
        return log1p(greatest(col(name), lit(0)))

    attributes = {
        "art_id": products.select("art_id", log_scale("precio_lista").alias("price")),
        "id_tienda": stores.select(
            "id_tienda", log_scale("metros_cuadrados").alias("area")
        ),
    }
    features = [
        f"{prefix}_{weeks}w" for prefix in ("pace", "rhythm") for weeks in _WINDOW_WEEKS
    ]
    features += [*(f"{key}_pace" for key in PRODUCT_STORE_KEY), "price", "area"]
    with scratch_tables(sales.sparkSession) as materialise:
        examples = snapshots = materialise(
            _build_weekly_snapshots(materialise(_weekly_totals(sales)))
        )
        # Per-pair history is sparse, so add the mean sales rate of the product and of the store.
        for key in PRODUCT_STORE_KEY:
            mean_rates = snapshots.groupBy(key, "weeks_back").agg(
                avg(_SALES_RATE_COLUMN).alias(f"{key}_pace")
            )
            dimension_features = materialise(
                lookup_join(mean_rates, attributes[key], key).fillna(0.0)
            )
            examples = lookup_join(examples, dimension_features, [key, "weeks_back"])
        # Fitting and scoring scan the examples repeatedly; materialise to avoid rerunning the joins.
        examples = materialise(examples)

        is_training = col("weeks_back") > 1
        model = train_regression(examples.filter(is_training), model_dir, features)
        forecast = expm1(greatest("prediction", lit(0.0))).alias("forecast_units")
        scored = model.transform(examples.filter(~is_training))
        result = write_out(
            scored.select(
                *PRODUCT_STORE_KEY, "actual_units", "baseline_units", forecast
            )
        )

    errors = alias_columns(
        forecast_error=_mean_squared_log_error("forecast_units"),
        baseline_error=_mean_squared_log_error("baseline_units"),
    )
    report_metrics(
        sales.sparkSession, model_dir, **result.agg(*errors).first().asDict()
    )
    return result


def _mean_squared_log_error(prediction_col: str) -> Column:
    return avg(F.pow(log1p(prediction_col) - log1p("actual_units"), 2))


def _weekly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales by product, store and week; ``weeks_back`` 0 ends on the latest date."""
    days_ago = datediff(latest_date(sales, "fec_trans"), "fec_trans")
    day_in_week = days_ago % HORIZON_DAYS
    units = col("qty_vendida")
    return (
        filter_demand_sales(sales)
        .groupBy(*PRODUCT_STORE_KEY, floor(days_ago / HORIZON_DAYS).alias("weeks_back"))
        .agg(
            F.sum(units).alias("units"),
            F.sum(when(day_in_week == 0, units)).alias("last_day_units"),
            bit_count(bit_or(F.pow(2, day_in_week).cast("int"))).alias("selling_days"),
        )
    )


def _build_weekly_snapshots(totals: DataFrame) -> DataFrame:
    """Build features as of 1, 2, ... ``weeks_back``, labelled with the following week's sales.

    A product-store pair gets one row for each week in which it had recent sales, and range
    windows compute rolling sums over those rows.
    """
    week = col("weeks_back")
    window = Window.partitionBy(*PRODUCT_STORE_KEY).orderBy(week)
    (max_weeks_back,) = totals.agg(F.max(week)).first()

    def rolling_sum(name: str, start: int, end: int) -> Column:
        return zeroifnull(F.sum(name).over(window.rangeBetween(start, end)))

    def log_weekly_mean(name: str, weeks: int) -> Column:
        observed_weeks = least(lit(weeks), lit(max_weeks_back) - week + 1)
        return log1p(rolling_sum(name, 0, weeks - 1) / observed_weeks)

    # The 14-day rule's window is inclusive at both ends, so it covers one day of a third week.
    lookback_units = rolling_sum("units", 0, 1) + rolling_sum("last_day_units", 2, 2)
    gap_fill_start = greatest(
        lag(week).over(window) + 1, week - HISTORY_WEEKS + 1, lit(0)
    )
    measures = [
        name
        for name in totals.columns
        if name not in (*PRODUCT_STORE_KEY, "weeks_back")
    ]
    return (
        totals.withColumn("quiet_until", gap_fill_start)
        .withColumn("filled", explode(sequence("quiet_until", week)))
        .select(
            *PRODUCT_STORE_KEY,
            col("filled").alias("weeks_back"),
            *[when(col("filled") == week, col(name)).alias(name) for name in measures],
        )
        .select(
            *PRODUCT_STORE_KEY,
            week,
            *[
                log_weekly_mean("units", weeks).alias(f"pace_{weeks}w")
                for weeks in _WINDOW_WEEKS
            ],
            *[
                log_weekly_mean("selling_days", weeks).alias(f"rhythm_{weeks}w")
                for weeks in _WINDOW_WEEKS
            ],
            rolling_sum("units", -1, -1).alias("actual_units"),
            (lookback_units * HORIZON_DAYS / LOOKBACK_DAYS).alias("baseline_units"),
        )
        .filter(week > 0)
        .withColumn("label", log1p("actual_units"))
    )
