"""Bin packing of document pieces into as few fixed-length training sequences as possible."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from anaquel.functions.relational import alias_columns, union_by_name
from anaquel.llm.bin_search import Bin, best_fit_decreasing, improve_by_exchanges
from anaquel.session import write_out

_PIECE_KEYS = ("doc_id", "key", "piece")
_SEQUENCES_PER_POOL = 1 << 32


def pack_sequences(
    pieces: DataFrame, capacity: int, pool_size: int = 4_096
) -> DataFrame:
    """Assign each piece from ``tokenize`` a ``sequence_id`` and an ``offset`` in that sequence.

    Pieces are hash-partitioned into pools of about ``pool_size``, so each pool reflects the
    corpus's length distribution and fits in one task. Each pool is packed with best-fit decreasing
    and improved by local search. Underfull sequences are redistributed intact to new pools and
    repacked until they all share one pool, their total free space is less than one sequence, or a
    pass reduces neither the sequence count nor the pool count. Pieces are never split, and the
    result does not depend on the input partitioning.

    Only ``doc_id``, ``key``, ``piece`` and ``length`` are read. Other columns are passed through,
    except ``sequence_id`` and ``offset``, which are overwritten. Pieces from duplicate rows are
    packed once, and pieces with a null id are packed normally. Length ties are broken by id. Empty
    input returns an empty result. A length that is null or outside 1 to ``capacity`` is an error.
    """
    unique_pieces = write_out(
        pieces.drop("sequence_id", "offset").dropDuplicates(list(_PIECE_KEYS))
    )
    n_pools = max(math.ceil(unique_pieces.count() / pool_size), 1)
    packed = _pack_pools(unique_pieces, capacity, range(n_pools))
    completed = []
    first_pool = 0
    prev_free_space = None
    while n_pools > 1:
        packed = write_out(packed)
        underfull = (
            packed.groupBy("sequence_id")
            .agg(*alias_columns(room=capacity - F.sum("length"), pieces=count("*")))
            .filter(col("room") > 0)
        )
        free_space, n_to_repack = (
            total or 0 for total in underfull.groupBy().sum("room", "pieces").first()
        )
        required_pools = math.ceil(n_to_repack / pool_size)
        if free_space < capacity or (free_space, required_pools) == (
            prev_free_space,
            n_pools,
        ):
            break
        first_pool = first_pool + n_pools
        n_pools = required_pools
        prev_free_space = free_space
        completed.append(packed.join(underfull, "sequence_id", "left_anti"))
        to_repack = packed.join(underfull, "sequence_id", "left_semi")
        packed = _pack_pools(
            to_repack, capacity, range(first_pool, first_pool + n_pools)
        )
    return union_by_name([packed, *completed])


def _pack_pools(pieces: DataFrame, capacity: int, pool_ids: range) -> DataFrame:
    """Run one packing pass over ``pool_ids``, keeping each existing sequence in a single pool."""
    is_packed = "sequence_id" in pieces.columns
    pool_hash = xxhash64("sequence_id") if is_packed else xxhash64(*_PIECE_KEYS)
    pooled = pieces.select(
        *alias_columns(pool=pmod(pool_hash, len(pool_ids)), row=struct("*"))
    )
    base_schema = pieces.drop("sequence_id", "offset").schema
    schema = (
        StructType(list(base_schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(pool["row"]).sort_by(
            [(c, "ascending") for c in _PIECE_KEYS]
        )
        initial_sequence_ids = rows["sequence_id"].to_pylist() if is_packed else None
        sequence_ids, offsets = place_pieces(
            rows["length"].to_pylist(), capacity, initial_sequence_ids
        )
        sequence_ids += pool_ids[pool["pool"][0].as_py()] * _SEQUENCES_PER_POOL
        rows = rows.select(base_schema.names)
        return rows.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    # Rows are small but expensive to pack, so partitions must not be coalesced by size.
    n_partitions = min(
        len(pool_ids), int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        pooled.repartition(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def place_pieces(
    lengths: list[int], capacity: int, initial_sequence_ids: list[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return the sequence id and offset of each piece.

    If given, ``initial_sequence_ids`` is the starting assignment for the local search, which never
    increases the number of sequences.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    existing_bins: dict[int, Bin] = {}
    for item, sequence_id in enumerate(initial_sequence_ids or []):
        existing_bins.setdefault(sequence_id, []).append(item)
    initial_bins = list(existing_bins.values()) or best_fit_decreasing(
        lengths, capacity
    )
    bins = improve_by_exchanges(initial_bins, lengths, capacity)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_idx, items in enumerate(bins):
        offset = 0
        for item in sorted(items):
            sequence_ids[item], offsets[item] = bin_idx, offset
            offset += lengths[item]
    return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            *alias_columns(
                ids=token_ids, doc_ids=col("parts.doc_id"), offsets=col("parts.offset")
            ),
        )
    )
