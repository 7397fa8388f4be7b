"""Test the jobs and the pipeline on the sample corpus against results computed without Spark."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from anaquel.functions.relational import create_literal_df
from anaquel.llm import jobs
from tests.llm.support import (
    SYLLABLES,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_host_rules import measured_by_hand
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_near_dedup import reference_duplicate_groups
from tests.llm.test_packing import tokenizer_file
from tests.llm.test_sharding import assert_contiguous_slots
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def corpus(samples) -> str:
    return str(samples / "sf0.01")


def read_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
    )


def test_host_quality_rules(spark, corpus):
    result = collect_sorted(jobs.host_quality_rules(spark, corpus))
    assert [row[:6] for row in result] == [
        (doc_id, *measured_by_hand(text)[:5]) for doc_id, text, *_ in read_rows(corpus)
    ]
    high_quality_ids = {
        doc_id for doc_id, quality, _ in read_rows(corpus, "labels") if quality
    }
    for doc_id, num_words, _, _, _, num_repeated, base_failed, is_kept, *_ in result:
        assert base_failed == (num_words < 10 or 100 * num_repeated > 20 * num_words)
        assert not is_kept if base_failed else is_kept or doc_id not in high_quality_ids


def test_language_identification(spark, corpus):
    expected_langs = {doc_id: lang for doc_id, _, lang, *_ in read_rows(corpus)}
    held_out = jobs.language_identification(spark, corpus).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in expected_langs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == expected_langs[row.doc_id] for row in held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_quality_scores(spark, corpus):
    predictions = dict(
        collect_sorted(jobs.quality_scores(spark, corpus), "doc_id", "kept")
    )
    held_out = [
        row
        for row in read_rows(corpus, "labels")
        if zlib.crc32(b"%d" % row[0]) % 4 == 2
    ]
    assert (
        np.mean(
            [predictions[doc_id] == bool(quality) for doc_id, quality, _ in held_out]
        )
        > 0.97
    )


def test_benchmark_decontamination(spark, corpus):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise(text) for _, text in read_rows(corpus, "benchmark")]
    texts = [(doc_id, normalise(text)) for doc_id, text, *_ in read_rows(corpus)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_sorted(
            jobs.benchmark_decontamination(spark, corpus), "doc_id", "contaminated"
        )
        == expected
    )


def test_line_dedup(spark, corpus):
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in reference_line_dedup(read_rows(corpus), 50)
    ]
    assert (
        collect_sorted(jobs.line_dedup(spark, corpus), "doc_id", "text", "n_chars")
        == expected
    )


def test_html_extraction(spark, corpus):
    def extract_article(page: str) -> str:
        parts = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        ]
        return "\n\n".join(filter(None, blocks))

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in read_rows(corpus, "pages")
    ]
    assert collect_sorted(jobs.html_extraction(spark, corpus)) == expected


def test_shard_manifest(spark, corpus):
    manifest = collect_sorted(jobs.shard_manifest(spark, corpus))
    encoded_docs = [(doc_id, text.encode()) for doc_id, text, *_ in read_rows(corpus)]
    assert [row[:4] for row in manifest] == [
        (doc_id, len(content) + 1, zlib.crc32(content), "key")
        for doc_id, content in encoded_docs
    ]
    assert all(
        shard_after_resize in (shard, 16)
        for *_, shard, _, shard_after_resize in manifest
    )
    assert_contiguous_slots([row[4:6] for row in manifest])


def test_sequence_packing(spark, samples):
    corpus = str(samples / "sf0.001")
    tokenizer = Tokenizer.from_file(tokenizer_file())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text, *_ in read_rows(corpus)
    }
    sequence_lengths = defaultdict(int)
    for row in sorted(
        jobs.sequence_packing(spark, corpus).collect(), key=lambda row: row.offset
    ):
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id] <= 2_048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, token_ids.values()))
        > 2_048 * (len(sequence_lengths) - 2)
    )


def test_near_dedup(spark, corpus):
    assert collect_sorted(jobs.near_dedup(spark, corpus)) == reference_duplicate_groups(
        read_rows(corpus), 4
    )


def write_corpus(
    spark, corpus_dir, rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    docs = with_conflicting_columns(make_documents(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_literal_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    item = generate_text(800, 40)
    clean_rows = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows_to_drop = [
        (100, "1234 5678"),
        (101, clean_rows[0][1]),
        (102, clean_rows[1][1] + " and one more"),
        (103, f"{generate_text(801, 300)} {item}"),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_rows + rows_to_drop + edge_case_rows(200), [(1, item)]
    )
    first_chunks = corpus_pipeline.run(spark, corpus_dir).filter("piece = 0")
    assert [doc_id for (doc_id,) in collect_sorted(first_chunks, "doc_id")] == [
        None,
        *range(45),
        203,
        204,
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
