"""Connected components and PageRank as iterative joins, truncating lineage after each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from anaquel.functions.relational import (
    explode_records,
    lookup_join,
    alias_columns,
    union_by_name,
)
from anaquel.functions.scalars import total
from anaquel.session import materialise, write_out

EDGES_PER_SHARD = 100_000


def symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Expand each undirected edge into two ``(node, neighbour)`` rows, one per direction."""
    a, b = col(src), col(dst)
    return edges.select(
        explode_records([{"node": a, "neighbour": b}, {"node": b, "neighbour": a}])
    )


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``(node, component)`` for each node with an edge, labelled by the minimum node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which shorten paths geometrically and never add edges, until
    every component is a star around its smallest node.
    """
    links = edges.select(*alias_columns(high=greatest(src, dst), low=least(src, dst)))
    while True:
        links = write_out(_small_star(_large_star(links)))
        if _is_star_forest(links):
            return (
                symmetrize_edges(links, "high", "low")
                .groupBy("node")
                .agg(least("node", F.min("neighbour")).alias("component"))
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, min_neighbours.withColumnRenamed("high", "low"), "low")
    return joined.select("high", coalesce("smallest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, "high", "inner")
    return joined.select(node.alias("high"), col("smallest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    return (
        symmetrize_edges(edges, "high", "low")
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
        .filter((col("smallest") < col("node")) & (col("degree") > 1))
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``(source, target, weight)`` edges.

    Mass lost to damping or dangling nodes restarts from the uniform distribution, so scores sum
    to 1. Every restart propagates identically, so one uniform distribution is propagated and the
    scores are a weighted sum of its steps. This avoids a global aggregation in each iteration.
    """
    steps = _propagate_uniform_distribution(
        nodes, edges, iterations, damping, edges_per_shard
    )
    mass_by_step = dict(steps.groupBy("step").agg(F.sum("share")).collect())
    restart_masses = [1.0]
    for _ in range(iterations):
        retained = (
            mass * mass_by_step.get(step, 0)
            for step, mass in enumerate(restart_masses, start=1)
        )
        restart_masses.insert(0, 1 - sum(retained))
    weight = lit(restart_masses)[col("step")]
    return steps.groupBy("node").agg(F.sum(weight * col("share")).alias("score"))


def _propagate_uniform_distribution(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int,
) -> DataFrame:
    """Propagate a uniform distribution and return each node's ``share`` at every ``step``.

    Edges are partitioned once and cached, so only the shares are shuffled. The edges of a
    high-degree node are split into shards, and the node's share is replicated to each shard.
    """
    fan_out = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        ceil(count("*") / edges_per_shard).alias("shards"),
    )
    nodes = materialise(nodes.join(fan_out, "node", "left"))
    transitions = (
        lookup_join(edges.withColumnRenamed("source", "node"), nodes, "node", "inner")
        .select(
            "node",
            pmod(xxhash64("target"), "shards").alias("shard"),
            "target",
            (damping * col("weight") / col("out_weight")).alias("fraction"),
        )
        .repartition("node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )

    def propagate(shares: DataFrame) -> DataFrame:
        sharded = shares.withColumn(
            "shard", explode(sequence(lit(0), col("shards") - 1))
        )
        contributions = transitions.join(sharded, ["node", "shard"]).select(
            col("target").alias("node"), (col("share") * col("fraction")).alias("share")
        )
        return (
            union_by_name([contributions, nodes])
            .groupBy("node")
            .agg(F.max("shards").alias("shards"), total("share").alias("share"))
        )

    steps = [nodes.withColumn("share", lit(1 / max(nodes.count(), 1)))]
    try:
        for _ in range(iterations):
            steps.append(materialise(propagate(steps[-1])))
    finally:
        transitions.unpersist()
    return union_by_name(
        shares.withColumn("step", lit(step)) for step, shares in enumerate(steps)
    )
