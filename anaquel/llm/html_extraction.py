"""Main content extraction from web pages, using boosted trees to classify DOM nodes."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from anaquel.functions.relational import filter_not_null, union_by_name
from anaquel.llm.boosted_trees import BoostedTrees, fit_trees
from anaquel.llm.dom import parse_page
from anaquel.llm.node_features import (
    BOILERPLATE_TAGS,
    BOILERPLATE_WORDS,
    LANDMARK_TAGS,
    Forest,
    is_header,
)
from anaquel.llm.page_layouts import layout_page
from anaquel.llm.sampling import sample_by_hash
from anaquel.llm.texts import iter_chunks, map_texts
from anaquel.session import scratch_tables

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Extract the main content of each row's full ``html`` into ``text``, without a shuffle.

    The model scores every node, and decoding finds the most likely labelling in which no kept node
    has a dropped ancestor. Kept blocks are concatenated in page order, separated by blank lines.

    Null, empty and boilerplate-only pages yield an empty string. A node whose subtree scores
    exactly zero is dropped. Every row is returned, including duplicates and rows with nulls. Empty
    input yields empty output. Other columns are preserved, but an existing ``text`` is overwritten.
    """

    def extract_batch(htmls: pa.LargeStringArray) -> pa.Array:
        forest = Forest([parse_page(html) for html in htmls.to_pylist()])
        mask = forest.decode(model.log_odds(forest.features()))
        blocks = [
            node.text if keep else "" for node, keep in zip(forest.nodes, mask.tolist())
        ]
        bounds = pairwise(forest.page_offsets)
        return pa.array(
            [BLOCK_SEPARATOR.join(filter(None, blocks[a:b])) for a, b in bounds]
        )

    return pages.withColumn(
        "text", map_texts(lambda: extract_batch, "string", text="html")
    )


def fit_extractor(labelled_pages: DataFrame, max_nodes: int = 150_000) -> BoostedTrees:
    """Train on up to ``max_nodes`` nodes from pages with ``html`` and ground-truth main ``text``.

    A node is a positive example if it is, or contains, a block of the main text.
    """
    examples = filter_not_null(labelled_pages, "html", "text").select("html", "text")
    with scratch_tables(labelled_pages.sparkSession) as materialize:
        nodes = materialize(
            examples.mapInArrow(
                _extract_node_examples, "features binary, label boolean"
            )
        )
        sample = sample_by_hash(
            nodes, xxhash64("features", "label"), max_nodes
        ).toArrow()
    features = np.array(
        [np.frombuffer(row, np.float32) for row in sample["features"].to_pylist()]
    )
    return fit_trees(features, sample["label"].to_numpy())


def build_training_pages(
    pages: DataFrame, max_pages: int = 300, layouts: int = 1_000
) -> DataFrame:
    """Build a training set for ``fit_extractor`` from unlabelled pages.

    Up to ``max_pages`` pages are sampled by a hash of ``page_id`` and ``html``, and labelled from
    their semantic markup where present. Synthetic ``layouts`` cover pages without such markup.
    """
    sample = sample_by_hash(pages, xxhash64("page_id", "html"), max_pages).select(
        "html"
    )

    def label_batch(htmls: pa.LargeStringArray) -> pa.Array:
        return pa.array(map(marked_article, htmls.to_pylist()), pa.string())

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            htmls, texts = zip(*map(layout_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": htmls, "text": texts})

    synthetic = pages.sparkSession.range(layouts).mapInArrow(
        generate_pages, "html string, text string"
    )
    return union_by_name(
        [
            sample.withColumn("text", map_texts(lambda: label_batch, "string", "html")),
            synthetic,
        ]
    )


def marked_article(html: str) -> str | None:
    """Return the non-boilerplate text inside ``<article>`` or ``<main>``, or None if there is none.

    For a header inside these elements, only the headline is included.
    """
    nodes, blocks = parse_page(html), []
    in_landmark, in_boilerplate, in_header = ([False] * len(nodes) for _ in range(3))
    for i, node in enumerate(nodes):
        is_boilerplate = (
            node.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_WORDS.isdisjoint(node.tokens)
        )
        is_article_header = in_landmark[node.parent] and is_header(node)
        in_landmark[i] = in_landmark[node.parent] or node.tag in LANDMARK_TAGS
        in_boilerplate[i] = in_boilerplate[node.parent] or (
            is_boilerplate and not is_article_header
        )
        in_header[i] = (
            in_header[node.parent] or is_article_header
        ) and node.tag != "h1"
        if node.text and in_landmark[i] and not (in_boilerplate[i] or in_header[i]):
            blocks.append(node.text)
    return BLOCK_SEPARATOR.join(blocks) or None


def _extract_node_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        main_texts = iter(batch["text"].to_pylist())
        for htmls in iter_chunks(batch["html"]):
            pages = [parse_page(html) for html in htmls.to_pylist()]
            forest = Forest(pages)
            is_main = [
                _align(
                    [node.text for node in page],
                    next(main_texts).split(BLOCK_SEPARATOR),
                )
                for page in pages
            ]
            features = [row.tobytes() for row in forest.features()]
            labels = forest.below(np.concatenate(is_main)) > 0
            yield pa.record_batch({"features": features, "label": labels})


def _align(node_texts: list[str], main_blocks: list[str]) -> np.ndarray:
    """Return a mask of main-content nodes, using the shortest earliest-ending subsequence match.

    A menu or footer may repeat a line of the article and must not be matched in its place.
    """
    distinct_texts = set(filter(None, node_texts))
    target_blocks = [block for block in main_blocks if block in distinct_texts]
    end = 0
    for block in target_blocks:
        end = next(
            (i + 1 for i in range(end, len(node_texts)) if node_texts[i] == block), end
        )
    is_main = np.zeros(len(node_texts), bool)
    for index in reversed(range(end)):
        if target_blocks and node_texts[index] == target_blocks[-1]:
            is_main[index] = True
            target_blocks.pop()
    return is_main
