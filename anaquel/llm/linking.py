"""Similarity linking within groups of any size, without materializing all candidate pairs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from anaquel.functions.relational import lookup_join, alias_columns, union_by_name
from anaquel.functions.scalars import null_as_false, total
from anaquel.session import Materializer

# Takes two arrays of row indices; returns a mask of rows in the second that match any in the first.
MatchPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
MatcherFactory = Callable[[pa.RecordBatch], MatchPredicate]
# Takes all members of a set of groups and returns their edges.
Linker = Callable[[DataFrame], DataFrame]

# The target block weight is the total weight divided by the task count, clamped to these bounds.
MIN_BLOCK_WEIGHT, MAX_BLOCK_WEIGHT = 64, 1_024
# A group with more than this many non-core blocks is considered sparse.
MAX_OUTER_BLOCKS = 8
_NUM_ANCHORS = 8
_TILE_KEYS = ("group", "low_block", "high_block")
_LINK_SCHEMA = "group long, node long, linked long"


def link_within_groups(
    members: DataFrame,
    make_matcher: MatcherFactory,
    materialize: Materializer,
    fallback_linker: Linker | None = None,
) -> DataFrame:
    """Return edges (``node``, ``linked``) giving the same components as all-pairs matching per group.

    ``members`` is a materialized table with ``group``, ``node``, ``n_shingles``, a ``weight`` of at
    least 1 and any columns the matcher needs. A task never holds more than two blocks of a group.

    Most groups fit in one block. Larger groups are hash-partitioned into blocks, with a few anchor
    members replicated to every block. Members connected to the anchor with the most edges form the
    group's core, so a large cluster of near-duplicates is linked in linear time. Only non-core
    members are then compared with the whole group, one block pair at a time. This would take
    quadratic time for sparse groups, so those are passed to ``fallback_linker`` if provided.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_task = members.agg(total("weight")).first()[0] / num_partitions
    block_weight = min(max(weight_per_task, MIN_BLOCK_WEIGHT), MAX_BLOCK_WEIGHT)

    def count_blocks(condition: Column) -> Column:
        blocks_by_weight = ceil(total(when(condition, col("weight"))) / block_weight)
        return least(blocks_by_weight, count_if(condition))

    anchors = [
        min_by("node", xxhash64("node", lit(seed))) for seed in range(_NUM_ANCHORS)
    ]
    # Also anchor on the shortest text: texts that each extend one original may match only that one.
    anchors.append(min_by("node", struct("n_shingles", "node")))
    large_groups = materialize(
        members.groupBy("group")
        .agg(*alias_columns(blocks=count_blocks(lit(True)), anchors=array(*anchors)))
        .filter(col("blocks") > 1)
    )
    edges = materialize(
        _link_tiles(
            _assign_anchored_blocks(members, large_groups), make_matcher, num_partitions
        )
    )
    if large_groups.isEmpty():
        return edges.select("node", "linked")

    flagged_members = materialize(
        _with_core_flag(
            _filter_by_groups(members, large_groups),
            _filter_by_groups(edges, large_groups),
        )
    )
    layout = materialize(
        flagged_members.groupBy("group").agg(
            *alias_columns(
                outer=count_blocks(~col("joined")), inner=count_blocks(col("joined"))
            )
        )
    )
    edge_dfs = [edges]
    is_sparse = col("outer") > MAX_OUTER_BLOCKS
    if fallback_linker and not layout.filter(is_sparse).isEmpty():
        edge_dfs.append(
            fallback_linker(_filter_by_groups(members, layout.filter(is_sparse)))
        )
        layout = layout.filter(~is_sparse)
    edge_dfs.append(
        materialize(
            _link_tiles(
                _block_pairs(flagged_members, layout), make_matcher, num_partitions
            )
        )
    )
    return union_by_name(edge_dfs).select("node", "linked")


def _filter_by_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup_join(rows, groups.select("group"), "group", "left_semi")


def _assign_anchored_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    num_blocks = coalesce("blocks", lit(1))
    is_anchor = null_as_false(array_contains("anchors", col("node")))
    hashed_block = array(pmod(xxhash64("node"), num_blocks))
    block_ids = when(is_anchor, sequence(lit(0), num_blocks - 1)).otherwise(
        hashed_block
    )
    return (
        lookup_join(members, large_groups, "group")
        .select(
            *members.columns,
            is_anchor.alias("leads"),
            explode(block_ids).alias("low_block"),
        )
        .withColumns({"high_block": col("low_block"), "joined": lit(False)})
    )


def _with_core_flag(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``joined`` flag for members linked to the highest in-degree node of their group."""
    hub_nodes = (
        edges.groupBy("group", "linked")
        .count()
        .groupBy("group")
        .agg(F.max(struct("count", "linked"))["linked"].alias("linked"))
    )
    core = (
        lookup_join(edges, hub_nodes, ["group", "linked"], "left_semi")
        .drop("linked")
        .distinct()
    )
    flagged_members = members.join(
        core.withColumn("joined", lit(True)), ["group", "node"], "left"
    )
    return flagged_members.withColumn("joined", null_as_false(col("joined")))


def _block_pairs(marked: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate members to each of their block pairs, except pairs of two ``inner`` (core) blocks."""
    num_outer = col("outer")
    num_inner = col("inner")
    is_core = col("joined")
    node_hash = xxhash64("node")
    block_id = when(is_core, num_outer + pmod(node_hash, num_inner)).otherwise(
        pmod(node_hash, num_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, num_outer).otherwise(num_outer + num_inner) - 1
    )
    return (
        lookup_join(marked, layout.filter(num_outer > 0), "group", "inner")
        .select(
            *marked.columns,
            block_id.alias("own"),
            explode(paired_blocks).alias("partner"),
        )
        .select(
            *marked.columns,
            is_core.alias("leads"),
            *alias_columns(
                low_block=least("own", "partner"), high_block=greatest("own", "partner")
            ),
        )
    )


def _link_tiles(
    tiled_members: DataFrame, make_matcher: MatcherFactory, num_partitions: int
) -> DataFrame:
    """Link each row to the first row of its component in the tile; ``leads`` rows sort first."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _rebatch_by_tile(batches):
            is_core = rows["joined"].to_numpy(zero_copy_only=False)
            roots = np.concatenate(
                [
                    start
                    + _find_component_roots(
                        make_matcher(rows[start:end]), is_core[start:end]
                    )
                    for start, end in pairwise(bounds)
                ]
            )
            root_nodes = rows["node"].take(roots)
            edges = rows.select(["group", "node"]).append_column("linked", root_nodes)
            yield edges.filter(roots != np.arange(len(roots)))

    return (
        tiled_members.repartition(num_partitions, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, desc("leads"), "n_shingles", "node")
        .mapInArrow(link_partition, _LINK_SCHEMA)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted input so no tile spans batches, yielding each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.logical_or.reduce(
            [np.diff(rows[name].to_numpy()) != 0 for name in _TILE_KEYS]
        )
        bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
        pending = rows[bounds[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _find_component_roots(matcher: MatchPredicate, joined: np.ndarray) -> np.ndarray:
    """Find each row's component root by BFS, never comparing rows already known to be connected."""
    roots = np.arange(len(joined))
    unvisited = np.arange(len(joined))
    num_seeds = max(joined.sum(), 1)
    while len(unvisited) > num_seeds:
        frontier = unvisited[:num_seeds]
        unvisited = unvisited[num_seeds:]
        root, num_seeds = frontier[0], 1
        while len(frontier) and len(unvisited):
            is_match = matcher(frontier, unvisited)
            frontier = unvisited[is_match]
            unvisited = unvisited[~is_match]
            roots[frontier] = root
    return roots
