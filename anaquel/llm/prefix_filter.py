"""Prefix filtering to separate texts that only share a template, without losing true matches.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008), adapted to produce candidate groups rather than pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, row_number, struct

from anaquel.functions.graphs import connected_components
from anaquel.functions.relational import lookup_join
from anaquel.session import Materializer


def group_by_rare_elements(
    sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Assign each ``node`` a ``group`` shared by all sets at least ``percent`` similar to it.

    ``sets`` must be a materialized table of unique nodes and their distinct ``elements``. Nodes
    with no possible match are omitted. Empty input returns an empty result.

    Each set's elements are ranked by descending frequency. The rank (``reach``) of the rarest
    element two sets share is an upper bound on their overlap. Sets are therefore joined only on
    elements whose rank allows a match with the smallest set containing that element in its
    prefix, which excludes template elements.
    """
    size, max_overlap = col("size"), col("reach")
    exploded = sets.withColumn("size", F.size("elements").cast("long")).select(
        "node", "size", explode("elements").alias("element")
    )
    shared_elements = exploded.groupBy("element").count().filter(col("count") > 1)
    rank_window = Window.partitionBy("node").orderBy(desc("count"), "element")
    prefixes = materialize(
        lookup_join(exploded, shared_elements, "element", "inner")
        .select(
            *exploded.columns,
            row_number().over(rank_window).cast("long").alias("reach")
        )
        .filter(100 * max_overlap >= percent * size)
    )
    smallest_sets = prefixes.groupBy("element").agg(
        F.min(struct("size", "node")).alias("smallest")
    )
    candidate_edges = (
        lookup_join(prefixes, smallest_sets, "element", "inner")
        .filter(
            (100 + percent) * max_overlap >= percent * (size + col("smallest.size"))
        )
        .select("node", col("smallest.node").alias("met"))
        .filter(col("node") != col("met"))
    )
    groups = connected_components(
        materialize(candidate_edges.distinct()), "node", "met"
    )
    return groups.withColumnRenamed("component", "group")
