"""A distributed suffix array with its longest-common-prefix (LCP) array.

The input has one row per symbol: its location (``POSITION_KEYS``), the ``symbol`` as a long, the
length of the suffix starting there (``remaining``), and the full string length (``span``). A
document may contain several strings, each at consecutive positions. Other columns pass through.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from anaquel.functions.ordering import Lag, RowNumber, with_window_measures
from anaquel.functions.relational import lookup_join, alias_columns, union_by_name
from anaquel.functions.scalars import null_as_false
from anaquel.session import Materializer

DOCUMENT_KEYS = ("doc", "key")
POSITION_KEYS = (*DOCUMENT_KEYS, "position")
_ROWS_PER_BATCH = 10_000


def document_window() -> WindowSpec:
    """Return a window partitioned by document and ordered by position."""
    return Window.partitionBy(*DOCUMENT_KEYS).orderBy("position")


def with_ordered_ids(
    distinct_rows: DataFrame, sort_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Add an id that increases with ``sort_cols``. Ids may have gaps, which avoids a count."""
    ordered = distinct_rows.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return ordered.withColumn(id_col, monotonically_increasing_id())


def suffix_array(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Add each suffix's global ``rank`` and its ``lcp`` with the previous suffix in rank order."""
    ranked = with_window_measures(
        _with_prefix_ranks(symbols, materialize),
        [],
        ["names", *POSITION_KEYS],
        rank=RowNumber(),
        before=Lag(struct(*POSITION_KEYS, "remaining", "names")),
    )
    return _with_lcp(ranked, symbols, materialize).select(
        *symbols.columns, "rank", "lcp"
    )


def _with_prefix_ranks(symbols: DataFrame, materialize: Materializer) -> DataFrame:
    """Rank suffixes by prefix doubling; ``names[k]`` orders them by their first 2^k symbols.

    Each iteration sorts only distinct rank pairs, so even a very common prefix is one row and does
    not skew the sort. Fully ranked strings drop out, which keeps later iterations small.
    """
    max_span = symbols.agg(F.max("span")).first()[0] or 0
    suffixes = symbols.withColumns({"name": col("symbol"), "names": array("symbol")})
    finished, prefix_len = [], 1
    while prefix_len < max_span:
        next_rank = when(
            col("remaining") > prefix_len,
            lead("name", prefix_len).over(document_window()),
        )
        paired = materialize(suffixes.withColumn("next_name", next_rank.otherwise(-1)))
        finished.append(paired.where(col("span") <= prefix_len))
        active = paired.where(col("span") > prefix_len)
        pair_keys = ["name", "next_name"]
        pair_ranks = with_ordered_ids(
            active.select(*pair_keys).distinct(), pair_keys, "pair_name"
        )
        suffixes = lookup_join(active, pair_ranks, pair_keys, "inner").select(
            *symbols.columns,
            *alias_columns(
                name=col("pair_name"), names=array_append("names", col("pair_name"))
            ),
        )
        prefix_len *= 2
    return union_by_name([*finished, materialize(suffixes)]).select(
        *symbols.columns, "names"
    )


def _with_lcp(
    ranked: DataFrame, symbols: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add ``lcp`` by bounding it within a factor of two from prefix ranks, then comparing symbols.

    If a pair of suffixes is the previous pair with the first symbols removed, its LCP is one less
    and needs no comparison. The remaining (irreducible) LCPs sum to O(n log n) (Kärkkäinen,
    Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    position = col("position")
    previous = col("before")
    equal_ranks = F.filter(
        zip_with("names", "before.names", lambda a, b: a == b), lambda x: x
    )
    first_unequal_length = F.pow(2, zeroifnull(array_size(equal_ranks))).cast("long")
    min_remaining = least("remaining", "before.remaining")
    min_lcp = least(shiftright(first_unequal_length, 1), min_remaining)
    alignment = array(
        *[previous[name] for name in DOCUMENT_KEYS], previous["position"] - position
    )
    is_reducible = (lag(alignment).over(document_window()) == alignment) & (
        lag(min_lcp).over(document_window()) > 1
    )
    bounds = materialize(
        ranked.select(
            *symbols.columns,
            "rank",
            previous.dropFields("names", "remaining").alias("before"),
            *alias_columns(
                at_least=min_lcp, at_most=least(first_unequal_length - 1, min_remaining)
            ),
            null_as_false(is_reducible).alias("continues"),
        )
    )

    def with_symbol(probes: DataFrame, side: str) -> DataFrame:
        join_keys = {name: col(side)[name] for name in DOCUMENT_KEYS}
        join_keys["position"] = col(side)["position"] + col("offset")
        symbol_lookup = symbols.select(
            *POSITION_KEYS, col("symbol").alias(f"{side}_symbol")
        )
        return lookup_join(
            probes.withColumns(join_keys), symbol_lookup, POSITION_KEYS, "inner"
        )

    probes = bounds.where(
        ~col("continues") & (col("at_least") < col("at_most"))
    ).select(
        struct(*POSITION_KEYS).alias("own"),
        "before",
        explode(sequence("at_least", col("at_most") - 1)).alias("offset"),
    )
    mismatches = (
        with_symbol(with_symbol(probes, "own"), "before")
        .where(col("own_symbol") != col("before_symbol"))
        .groupBy(*[col("own")[name].alias(name) for name in POSITION_KEYS])
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = when(~col("continues"), position + coalesce("mismatch", "at_most"))
    lcp = last(match_end, ignorenulls=True).over(document_window()) - position
    return bounds.join(mismatches, list(POSITION_KEYS), "left").withColumn(
        "lcp", lcp.cast("int")
    )


def with_earlier_matches(suffixes: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace ``lcp`` with ``match``, the length of the longest match at an earlier position.

    This is the depth of the smallest LCP interval containing the suffix and an earlier one. Each
    task scans a range of ranks. Only suffixes that occur before all others on one side of them (a
    logarithmic number per range) can have a better match outside it. A second pass resolves those.
    """
    initial = suffixes.withColumns({"match": lit(0), "settled": lit(False)})
    schema = to_arrow_schema(initial.schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _match_earlier_neighbours(
            row for batch in batches for row in batch.to_pylist()
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    def scan_partitions(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions("rank").mapInArrow(
            scan_batches, initial.schema
        )

    first_pass = materialize(scan_partitions(initial.repartitionByRange("rank")))
    second_pass = scan_partitions(
        first_pass.where(~col("settled")).repartition("symbol")
    )
    return union_by_name([first_pass.where("settled"), second_pass]).drop(
        "settled", "lcp"
    )


def _match_earlier_neighbours(suffixes: Iterable[dict]) -> Iterator[dict]:
    """Match each suffix with its nearest earlier neighbour on each side, using a monotonic stack.

    Suffixes missing either neighbour are yielded with ``settled`` false, and with ``lcp`` updated
    to refer to the previous unresolved suffix.
    """
    stack: list[tuple[list, dict]] = []
    for suffix in suffixes:
        position = [suffix[name] for name in POSITION_KEYS]
        if stack and stack[-1][1]["symbol"] != suffix["symbol"]:
            suffix["lcp"] = 0
        while stack and stack[-1][0] > position:
            _, later_suffix = stack.pop()
            later_suffix["match"] = max(later_suffix["match"], suffix["lcp"])
            if stack:
                later_suffix["settled"] = True
                suffix["lcp"] = min(suffix["lcp"], later_suffix["lcp"])
            yield later_suffix
        if stack:
            suffix["match"] = max(suffix["match"], suffix["lcp"])
        if stack and suffix["lcp"] == suffix["remaining"]:
            # An exact duplicate is fully matched and offers no better match than its original.
            # Pushing duplicates would send every copy of a frequent line to the second pass.
            suffix["settled"] = True
            yield suffix
        else:
            stack.append((position, suffix))
    yield from (suffix for _, suffix in stack)
