"""Churn prediction for active members."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from anaquel.functions.dates import latest_date
from anaquel.functions.relational import alias_columns, filter_not_null, union_by_name
from anaquel.learning.training import (
    area_under_roc,
    positive_probability,
    report_metrics,
    train_classifier,
)
from anaquel.operators.rfm import ACTIVE_DAYS
from anaquel.session import materialise

# A member with no purchases for this many days is considered churned.
CHURN_INACTIVITY_DAYS = 90


def predict_churn(
    sales: DataFrame, visits: DataFrame, members: DataFrame, model_dir: str
) -> DataFrame:
    """Return the churn probability and actual outcome for each member active at the cutoff.

    The cutoff is 90 days before the latest sale. The model is trained on a snapshot from another
    90 days earlier, whose labels were known by the cutoff. Features count distinct days rather than
    rows, so sales and visits may be raw.
    """
    features = _feature_columns()
    snapshots = materialise(_build_snapshots(sales, visits, members, features))
    is_training = col("days_back") > CHURN_INACTIVITY_DAYS
    model = train_classifier(snapshots.filter(is_training), model_dir, list(features))
    predictions = model.transform(snapshots.filter(~is_training))
    report_metrics(
        sales.sparkSession, model_dir, area_under_roc=area_under_roc(predictions)
    )
    return predictions.select(
        "id_miembro",
        *alias_columns(
            churned=col("label") == 1, churn_probability=positive_probability()
        ),
    )


def _feature_columns() -> dict[str, Column]:
    """Build features from daily activity, excluding days after the snapshot (``age`` < 0)."""
    age, features = col("age"), {}
    for activity in ("bought", "visited"):
        is_past_activity = col(activity) & age.between(0, ACTIVE_DAYS)
        recency_days = coalesce(F.min(when(is_past_activity, age)), lit(ACTIVE_DAYS))
        features[f"{activity}_ago"] = sqrt(recency_days / ACTIVE_DAYS)
        for days in (30, 90, ACTIVE_DAYS):
            features[f"{activity}_{days}d"] = log1p(
                count_if(is_past_activity & (age <= days))
            )
    return features | {"is_registered": F.max(isnotnull("registered")).cast("double")}


def _build_snapshots(
    sales: DataFrame, visits: DataFrame, members: DataFrame, features: dict[str, Column]
) -> DataFrame:
    """Build features and labels for active members as of 90 and 180 days before the latest sale."""
    events = union_by_name(
        [
            sales.select(
                "id_miembro", *alias_columns(day=col("fec_trans"), is_sale=lit(True))
            ),
            visits.select(
                "id_miembro", *alias_columns(day=col("fec_visita"), is_sale=lit(False))
            ),
        ]
    )
    age = col("age")
    bought = col("bought")
    last_sale_date = latest_date(sales, "fec_trans")
    return (
        filter_not_null(events, "id_miembro")
        .filter(
            col("day") >= last_sale_date - (2 * CHURN_INACTIVITY_DAYS + ACTIVE_DAYS)
        )
        .groupBy("id_miembro", "day")
        .agg(F.max("is_sale").alias("bought"), (~F.min("is_sale")).alias("visited"))
        .join(
            members.select("id_miembro", lit(True).alias("registered")),
            "id_miembro",
            "left",
        )
        .withColumn(
            "days_back",
            explode(lit([CHURN_INACTIVITY_DAYS, 2 * CHURN_INACTIVITY_DAYS])),
        )
        .withColumn("age", datediff(last_sale_date, "day") - col("days_back"))
        .groupBy("id_miembro", "days_back")
        .agg(
            *alias_columns(**features),
            F.max(bought & age.between(0, ACTIVE_DAYS)).alias("is_active"),
            (~F.max(bought & age.between(-CHURN_INACTIVITY_DAYS, -1)))
            .cast("double")
            .alias("label"),
        )
        .filter("is_active")
    )
