"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

import json
from dataclasses import asdict, dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from anaquel.sources.filesystem import read_text, write_text


@dataclass(frozen=True)
class MemberClusters:
    """RFM scaling parameters and cluster centres, with centres sorted by ascending spend."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, rfm_df: DataFrame, num_clusters: int = 5, seed: int = 7
    ) -> "MemberClusters":
        """Fit on materialised RFM measures. Too few distinct points yield fewer clusters."""
        means = array(*[zeroifnull(avg(feature)) for feature in _feature_columns()])
        scales = [
            when(F.min(c) < F.max(c), 1 / stddev_pop(c)).otherwise(0.0)
            for c in _feature_columns()
        ]
        model = cls(
            *rfm_df.agg(means, array(*scales)).first(), centres=[[0.0, 0.0, 0.0]]
        )
        if not any(model.scales):
            return model

        features_df = rfm_df.select(
            array_to_vector(array(*model._point())).alias("features")
        )
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-2).fit(
            features_df
        )
        model = replace(
            model, centres=[centre.tolist() for centre in kmeans.clusterCenters()]
        )
        avg_spend = (
            model.assign(rfm_df).groupBy("cluster_no").agg(avg("monto").alias("spend"))
        )
        sorted_clusters = sorted(
            avg_spend.collect(), key=lambda row: (row.spend, row.cluster_no)
        )
        return replace(
            model,
            centres=[model.centres[row.cluster_no - 1] for row in sorted_clusters],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "MemberClusters":
        """Load a saved model from ``model_dir``."""
        return cls(**json.loads(read_text(spark, f"{model_dir}/clusters.json")))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaling parameters and centres as JSON for scoring new members."""
        write_text(spark, f"{model_dir}/clusters.json", json.dumps(asdict(self)))

    def assign(self, rfm_df: DataFrame) -> DataFrame:
        """Add ``cluster_no``, the 1-based index of each member's nearest centre."""
        features = self._point()
        distances = array(
            *[
                sum((x - c) * (x - c) for x, c in zip(features, centre))
                for centre in self.centres
            ]
        )
        nearest_cluster = array_position(distances, array_min(distances))
        return rfm_df.withColumn("cluster_no", nearest_cluster.cast("int"))

    def _point(self) -> list[Column]:
        scaling = zip(_feature_columns(), self.means, self.scales)
        return [(feature - mean) * scale for feature, mean, scale in scaling]


def _feature_columns() -> list[Column]:
    """Return the RFM features, log-transforming frequency and spend because of their long tails."""
    return [col("recency").cast("double"), log1p("frecuencia"), log1p("monto")]
