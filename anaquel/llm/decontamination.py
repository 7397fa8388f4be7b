"""Benchmark decontamination: find documents with exact or fuzzy matches of benchmark items."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
)

from anaquel.functions.relational import alias_columns, filter_not_null, union_by_name
from anaquel.llm.documents import row_key, exclude_documents
from anaquel.llm.qgram_index import MatchRule, QGramIndex
from anaquel.llm.texts import TextFunction, map_texts
from anaquel.session import write_out

DEFAULT_RULE = MatchRule()
_LEAK_FIELDS = ("item_id", "start", "end", "edits")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = DEFAULT_RULE,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per leak: ``doc_id``, ``key``, ``item_id``, ``start``, ``end``, ``edits``.

    ``benchmark`` has ``item_id`` and ``text`` columns. It is sent to tasks in blocks of
    ``block_chars`` characters (or one longer item). Each block requires one full scan of the
    document texts, which are never shuffled.

    Null or empty texts and items match nothing, and neither does an empty table. Duplicate rows
    or items are reported once, and a passage that matches two items is reported for both. Null
    ids are reported like any other id. Other columns are ignored.
    """
    block_leaks = [
        write_out(_find_block_leaks(docs, block, rule))
        for block in _iter_benchmark_blocks(benchmark, block_chars)
    ]
    return union_by_name(block_leaks).distinct()


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and a ``leaks`` array for each row of ``docs``."""
    leaks_by_doc = leaks.groupBy(struct("doc_id", "key").alias("row")).agg(
        sort_array(collect_list(struct(*_LEAK_FIELDS))).alias("leaks")
    )
    doc_keys = docs.select(struct("doc_id", row_key().alias("key")).alias("row"))
    return doc_keys.join(leaks_by_doc, "row", "left").select(
        "row.doc_id",
        *alias_columns(
            contaminated=isnotnull("leaks"), leaks=coalesce("leaks", array())
        ),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that have no leaks, unchanged."""
    return exclude_documents(docs, leaks.select("doc_id", "key").distinct())


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    """Yield benchmark items in blocks; an empty benchmark yields one empty block."""
    block, char_count = [], 0
    for item in (
        filter_not_null(benchmark, "text").select("item_id", "text").toLocalIterator()
    ):
        if block and char_count + len(item.text) >= block_chars:
            yield block
            block, char_count = [], 0
        block.append(item)
        char_count += len(item.text) + 1
    yield block


def _find_block_leaks(docs: DataFrame, block: list[Row], rule: MatchRule) -> DataFrame:
    item_ids = [item.item_id for item in block]
    item_texts = [item.text for item in block]
    leaks_type = pa.list_(pa.struct([(name, pa.int64()) for name in _LEAK_FIELDS]))

    def make_search_fn() -> TextFunction:
        index = QGramIndex(item_texts, rule)

        def search(texts: pa.LargeStringArray) -> pa.Array:
            matches_by_text = index.search(texts.to_pylist())
            leaks = [
                [(item_ids[i], *details) for i, *details in matches]
                for matches in matches_by_text
            ]
            return pa.array(leaks, leaks_type)

        return search

    fields = ", ".join(f"{name}: long" for name in _LEAK_FIELDS)
    leaks = map_texts(make_search_fn, f"array<struct<{fields}>>")
    return docs.select("doc_id", *alias_columns(key=row_key(), leaks=leaks)).select(
        "doc_id", "key", inline("leaks")
    )
