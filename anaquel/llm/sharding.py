"""Weighted rendezvous hashing: changing one shard moves records only into or out of that shard."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    log,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from anaquel.functions.relational import alias_columns

# Hash ranges per shuffle partition used for row numbering, to balance the load across tasks.
_RANGES_PER_PARTITION = 16
_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the index in ``weights`` of the shard with the highest score for ``key``.

    A shard scores -weight / ln(u), where u is a hash of the key and shard index scaled to (0, 1).
    Shards are therefore selected in proportion to their weights (Schindelhauer and Schomaker,
    "Weighted Distributed Hash Tables", 2005). Use weight 0 to retire a shard without renumbering.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and not all zero."
        )

    def score_shard(shard: int, weight: float) -> Column:
        bits = shiftrightunsigned(xxhash64(key, lit(shard)), 64 - _FRACTION_BITS)
        uniform = (bits + 0.5) / float(2**_FRACTION_BITS)
        return struct(
            *alias_columns(bid=-float(weight) / log(uniform), shard=lit(shard))
        )

    scores = [
        score_shard(shard, weight) for shard, weight in enumerate(weights) if weight
    ]
    return array_max(array(*scores))["shard"]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each record a ``shard`` based on ``key``, and a ``slot`` within that shard.

    Slots are consecutive from 0, ordered by a hash of ``id_cols``. This shuffles each shard
    deterministically and lets multiple tasks number it in parallel, even when a single hot key
    such as a host fills the shard.

    All null keys go to one shard. Duplicate rows get the same shard and adjacent slots, in
    arbitrary order if they differ only outside ``id_cols``. Text is passed through unchanged.
    Empty input returns an empty result. Existing ``shard`` and ``slot`` columns are replaced.
    """
    shard = rendezvous_shard(col(key), weights)
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges_per_shard = math.ceil(
        _RANGES_PER_PARTITION * partitions * max(weights) / sum(weights)
    )
    sort_hash = xxhash64(*id_cols)
    bucketed = records.select(
        *alias_columns(
            record=struct("*"),
            shard=shard,
            order=sort_hash,
            hash_range=shiftright(sort_hash, 64 - ranges_per_shard.bit_length()),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("hash_range")
    )
    range_offsets = (
        bucketed.groupBy("shard", "hash_range")
        .count()
        .select(
            "shard", "hash_range", (running_count - col("count")).alias("first_slot")
        )
    )
    tiebreakers = [col("record")[name] for name in id_cols]
    rank = row_number().over(
        Window.partitionBy("shard", "hash_range").orderBy("order", *tiebreakers)
    )
    joined = bucketed.join(range_offsets, ["shard", "hash_range"])
    input_cols = [
        col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    ]
    return joined.select(
        *input_cols, "shard", (col("first_slot") + rank - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks; each file contains consecutive slots in order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
