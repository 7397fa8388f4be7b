"""Product ranking based on members' browsing transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, nullif, when

from anaquel.functions.graphs import page_rank
from anaquel.functions.ordering import Lag, with_window_measures
from anaquel.functions.relational import filter_not_null
from anaquel.functions.scalars import total
from anaquel.session import write_out


def product_browse_rank(
    visits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank visited products by PageRank over the product transition graph.

    A transition is two consecutive visits to different products by one member on the same date.
    """
    partition_keys = ["id_miembro", "fec_visita"]
    valid_visits = filter_not_null(visits, *partition_keys, "art_id").select(
        *partition_keys, "id_visita", "art_id"
    )
    visits_with_previous = with_window_measures(
        write_out(valid_visits), partition_keys, ["id_visita"], before=Lag("art_id")
    )
    # Keep non-transition visits with a null source so their products are still ranked.
    transition_counts = write_out(
        visits_with_previous.groupBy(
            nullif("before", "art_id").alias("source"), col("art_id").alias("target")
        ).agg(count("*").alias("weight"))
    )
    edges = filter_not_null(transition_counts, "source")
    in_degrees = transition_counts.groupBy(col("target").alias("node")).agg(
        total(when(isnotnull("source"), col("weight"))).alias("moves_in")
    )
    out_degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        in_degrees.join(out_degrees, "node", "left")
        .fillna(0, ["moves_out"])
        .join(page_rank(in_degrees.select("node"), edges, iterations, damping), "node")
        .withColumnRenamed("node", "art_id")
    )
