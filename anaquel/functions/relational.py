"""Joins and aggregations that stay parallel under key skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from anaquel.session import materialise

# Caps the ``split_by_candidate_keys`` bitmap at 2 ** _SIEVE_BITS 64-bit words for any key count.
_SIEVE_BITS = 20


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` on identically named join keys. Null keys never match.

    Spark broadcasts ``table`` if it is small enough. Otherwise it shuffles both sides, and adaptive
    query execution (AQE) splits a hot key across tasks, but only if neither shuffle is shared with
    another operator. Joining on an expression ensures this: without it, an adjacent aggregation
    on the same key would reuse a shuffle and pin the hot key to one task.

    AQE detects skew by compressed size, so it misses skew from exact duplicates. Deduplicate first.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        _opaque_key(key) == _opaque_key(alias) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_safe_left_join(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join ``rows`` to a ``table`` that may be heavily skewed on the join key.

    AQE cannot split the right side of a left join, but it can split either side of an inner join.
    This therefore runs an inner join first, then unions in the unmatched rows.
    """
    matched = materialise(lookup_join(rows, table, on, "inner"))
    return union_by_name(
        [matched, lookup_join(rows, matched.select(on).distinct(), on, "left_anti")]
    )


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling it, into candidate matches for ``keys`` and the rest.

    A join or aggregation that affects few keys then only has to shuffle the candidates. The keys
    are hashed into a bounded bitmap, which is broadcast. As with a Bloom filter, false positives
    increase as it fills, but there are no false negatives. Null counts as a key. Each output
    rescans ``rows``.
    """
    key = keys[on].cast(rows.schema[on].dataType)

    def word_index(value: Column | str) -> Column:
        return shiftrightunsigned(xxhash64(value), 64 - _SIEVE_BITS)

    def bit_mask(value: Column | str) -> Column:
        bit_index = xxhash64(value).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    bitmap = keys.groupBy(word_index(key).alias("_word")).agg(
        bit_or(bit_mask(key)).alias("_bits")
    )
    probed = rows.join(broadcast(bitmap), word_index(on) == col("_word"), "left")
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask(on)) != 0
    candidates, unmatched = (
        probed.filter(cond).drop("_word", "_bits")
        for cond in (is_candidate, ~is_candidate)
    )
    return candidates, unmatched


def _opaque_key(key: str) -> Column:
    """Wrap the key in an identity expression that the optimizer does not simplify away."""
    return greatest(key, key)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows with no nulls in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(reduce(and_, map(isnotnull, columns)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``. Tied rows must be exact duplicates.

    Uses an aggregation rather than a window, so hot keys are reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order) > 1:
        latest_row = max_by(struct(*value_cols), struct(*order)).alias("_winner")
        return (
            df.groupBy(*keys)
            .agg(latest_row)
            .select(*keys, "_winner.*")
            .select(*df.columns)
        )
    # Avoiding structs lets numeric and date columns use hash rather than sort aggregation.
    latest_values = [max_by(name, order[0]).alias(name) for name in value_cols]
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that explodes each input row into one row per record."""
    return inline(array(*[struct(*alias_columns(**record)) for record in records]))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
