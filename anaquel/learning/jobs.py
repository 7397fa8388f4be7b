"""Jobs that train a model, save it under ``root/models``, and score with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from anaquel.functions.dates import latest_date
from anaquel.functions.relational import lookup_join, filter_not_null
from anaquel.learning.churn import predict_churn
from anaquel.learning.clusters import MemberClusters
from anaquel.learning.demand import forecast_demand
from anaquel.learning.recommendations import (
    Recommender,
    tune_min_confidence,
    count_hits,
)
from anaquel.learning.returns import predict_returns
from anaquel.learning.training import report_metrics
from anaquel.operators.baskets import BASKET_KEYS
from anaquel.operators.rfm import rfm_measures
from anaquel.plans.inputs import open_inputs
from anaquel.schemas import MEMBERS, PRODUCTS, RETURNS, SALES, STORES, SUPPLIERS, VISITS
from anaquel.session import materialise, write_out
from anaquel.sources.lakehouse import GOLD, Lakehouse


def member_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster members into five segments by RFM measures, numbered by ascending mean spend."""
    model_dir = Lakehouse(spark, root).model_path("member_clusters")
    measures = rfm_measures(open_inputs(spark, data_dir).sales())
    members = materialise(
        measures.select("id_miembro", "recency", "frecuencia", "monto")
    )
    MemberClusters.fit(members).save(spark, model_dir)
    return MemberClusters.load(spark, model_dir).assign(members)


def churn_prediction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict each active member's churn probability, evaluated on the last 90 days."""
    inputs = open_inputs(spark, data_dir)
    return predict_churn(
        inputs.raw(SALES),
        inputs.raw(VISITS),
        inputs.clean(MEMBERS, "id_miembro"),
        Lakehouse(spark, root).model_path("churn"),
    )


def return_prediction(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict the probability that a sale is returned within 30 days, evaluated on later sales."""
    inputs = open_inputs(spark, data_dir)
    return predict_returns(
        inputs.sales(),
        inputs.raw(RETURNS),
        inputs.clean(PRODUCTS, "id_categ_n1", "id_proveedor"),
        inputs.clean(SUPPLIERS, "calificacion_calidad"),
        Lakehouse(spark, root).model_path("returns"),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Forecast seven-day demand per product and store, with the alert's 14-day rule as baseline."""
    inputs = open_inputs(spark, data_dir)
    return forecast_demand(
        inputs.sales(),
        inputs.clean(PRODUCTS, "precio_lista"),
        inputs.clean(STORES, "metros_cuadrados"),
        Lakehouse(spark, root).model_path("demand"),
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, root: str | None = None, held_out_days: int = 30
) -> DataFrame:
    """Write each member's top ten unpurchased products to the Gold ``recommendations`` table.

    The last ``held_out_days`` are held out to compare the model's hits with a best-seller baseline.
    Minimum confidence is tuned on a validation period of the same length just before the holdout.
    """
    inputs = open_inputs(spark, data_dir)
    lakehouse = Lakehouse(spark, root)
    sales = inputs.filled(SALES)
    products = inputs.clean(PRODUCTS, "art_id")
    lines = (
        filter_not_null(sales, "id_miembro", "fec_trans")
        .select(*BASKET_KEYS, "art_id")
        .distinct()
    )
    purchases = write_out(
        lookup_join(lines, products, "art_id", "inner").select(*lines.columns)
    )
    cutoff = latest_date(sales, "fec_trans") - held_out_days
    history = purchases.filter(col("fec_trans") <= cutoff)
    min_confidence = tune_min_confidence(history, cutoff - held_out_days)
    recommender = Recommender(history)
    recommendations = lakehouse.write(
        GOLD, "recommendations", recommender.personal_lists(min_confidence)
    )

    holdout = purchases.filter(col("fec_trans") > cutoff)
    report_metrics(
        spark,
        lakehouse.model_path("recommendations"),
        hits=count_hits(recommendations, holdout),
        best_seller_hits=count_hits(recommender.best_seller_lists(), holdout),
    )
    return recommendations
