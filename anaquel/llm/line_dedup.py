"""Corpus-wide deduplication of repeated runs of lines, such as footers and quoted passages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from anaquel.functions.relational import lookup_join, alias_columns
from anaquel.llm.documents import let, row_key, join_findings
from anaquel.llm.suffix_array import (
    DOCUMENT_KEYS,
    document_window,
    with_ordered_ids,
    suffix_array,
    with_earlier_matches,
)
from anaquel.session import Materializer, scratch_tables, write_out

MIN_RUN_CHARS = 50
# Sentinel for null ids, chosen so that those documents sort last.
_NULL_DOC_ID = 2**63 - 1


def find_repeated_runs(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``runs`` for each document with duplicate runs of lines.

    A run (zero-based ``first_line`` and ``last_line``, plus its length ``chars``) is a maximal
    sequence of consecutive lines that also starts at an earlier position, either in a document
    with a smaller id or in the same document. Lines must match exactly. Blank lines are skipped
    and do not break a run.

    A match shorter than ``min_chars`` may be coincidental unless many documents share it. A later
    occurrence of a short line therefore forms its own run if its length times the number of other
    documents containing it is at least ``min_chars``. By default this requires four documents for
    a 20-character footer and 14 for a four-character greeting.

    Null and empty texts have no lines. Duplicate rows count as one document. Null ids sort last,
    and different texts with the same id are ordered by hash. Empty input yields empty output.
    Other columns are ignored.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        symbols = materialize(_find_repeated_lines(docs, materialize))
        matches = with_earlier_matches(suffix_array(symbols, materialize), materialize)
        line_struct = struct("line", "match", "chars", "chars_so_far", "widespread")
        sorted_lines = sort_array(collect_list(line_struct))
        runs = (
            lookup_join(
                matches.filter(col("match") > 0),
                _find_frequent_short_lines(symbols, min_chars),
                "symbol",
            )
            .groupBy("doc_id", "key")
            .agg(
                let(sorted_lines, lambda lines: _extract_runs(lines, min_chars)).alias(
                    "runs"
                )
            )
        )
        return write_out(_drop_nested_runs(runs))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """Remove the runs found by ``find_repeated_runs`` from ``text``.

    The first occurrence of each line is kept. Rows that lose all their words are dropped. All
    other rows, including those with null or blank text, are returned with other columns unchanged.
    """
    text, runs = col("doc.text"), col("runs")
    deduped_text = let(
        split(text, "\n"),
        lambda lines: array_join(_lines_outside_runs(lines, runs), "\n"),
    )
    doc = col("doc").withField(
        "text", when(runs.isNull(), text).otherwise(deduped_text)
    )
    deduped_docs = join_findings(docs, find_repeated_runs(docs, min_chars)).withColumn(
        "doc", doc
    )
    return deduped_docs.filter(runs.isNull() | text.rlike(r"\S")).select("doc.*")


def _find_repeated_lines(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the lines that occur more than once, in the input schema of ``suffix_array``.

    No match can span a unique line, so each segment between unique lines is a separate string.
    """

    def to_line_struct(line: Column, index: Column) -> Column:
        record = struct(
            *alias_columns(line=index, chars=length(line), digest=unhex(md5(line)))
        )
        return when(line.rlike(r"\S"), record)

    doc_lines = docs.select(
        "doc_id",
        row_key().alias("key"),
        array_compact(transform(split("text", "\n"), to_line_struct)).alias("lines"),
    )
    lines = (
        materialize(doc_lines.dropDuplicates(["doc_id", "key"]))
        .select("doc_id", "key", posexplode("lines").alias("position", "content"))
        .select("doc_id", "key", "position", "content.*")
        .withColumn("doc", coalesce("doc_id", lit(_NULL_DOC_ID)))
    )
    duplicate_digests = (
        lines.groupBy("digest").count().filter(col("count") > 1).drop("count")
    )
    position = col("position")
    segment_window = Window.partitionBy(*DOCUMENT_KEYS, "stretch")
    return (
        lookup_join(
            lines,
            with_ordered_ids(duplicate_digests, ["digest"], "symbol"),
            "digest",
            "inner",
        )
        .withColumn("stretch", position - row_number().over(document_window()))
        .withColumn("chars_so_far", F.sum("chars").over(document_window()))
        .withColumn("span", count("*").over(segment_window).cast("int"))
        .withColumn("remaining", F.max(position).over(segment_window) - position + 1)
        .drop("digest", "stretch")
    )


def _find_frequent_short_lines(symbols: DataFrame, min_chars: int) -> DataFrame:
    """Return the symbols of short lines whose document frequency is too high to be coincidental."""
    return (
        symbols.filter(col("chars") < min_chars)
        .groupBy("symbol", "chars")
        .agg(count_distinct(*DOCUMENT_KEYS).alias("documents"))
        .filter(col("chars") * (col("documents") - 1) >= min_chars)
        .select("symbol", lit(True).alias("widespread"))
    )


def _extract_runs(lines: Column, min_chars: int) -> Column:
    """Return runs of at least ``min_chars`` that are not suffixes of others, plus frequent lines."""

    def build_run(first: Column, index: Column) -> Column:
        last = lines[index + first["match"] - 1]
        chars = last["chars_so_far"] - first["chars_so_far"] + first["chars"]
        is_suffix = get(lines, index - 1)["match"].eqNullSafe(first["match"] + 1)
        run = struct(
            *alias_columns(
                first_line=first["line"], last_line=last["line"], chars=chars
            )
        )
        single_line = struct(
            *alias_columns(
                first_line=first["line"], last_line=first["line"], chars=first["chars"]
            )
        )
        return when(~is_suffix & (chars >= min_chars), run).when(
            first["widespread"], single_line
        )

    return array_compact(transform(lines, build_run))


def _drop_nested_runs(runs: DataFrame) -> DataFrame:
    """Drop runs contained in another run, and documents that have no runs."""
    run_window = Window.partitionBy("doc_id", "key").orderBy("run.first_line")
    max_prev_end = F.max("run.last_line").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.select("doc_id", "key", explode("runs").alias("run"))
        .withColumn("reached", coalesce(max_prev_end, lit(-1)))
        .filter(col("run.last_line") > col("reached"))
        .groupBy("doc_id", "key")
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    """Return the lines not covered by any run. Runs must be sorted but may overlap."""
    starts = array_prepend(transform(runs, lambda run: run["last_line"] + 1), 0)
    ends = array_append(runs["first_line"], size(lines))

    def slice_lines(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, greatest(end - start, lit(0)))

    return flatten(zip_with(starts, ends, slice_lines))
