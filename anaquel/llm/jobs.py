"""Jobs that run the operators with production settings on the tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from anaquel.functions.relational import alias_columns
from anaquel.functions.scalars import null_as_false
from anaquel.llm.decontamination import find_leaks, flag_contaminated
from anaquel.llm.host_rules import apply_host_rules, base_rules
from anaquel.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    build_training_pages,
)
from anaquel.llm.language_id import fit_dictionaries, identify_languages
from anaquel.llm.line_dedup import remove_repeated_lines
from anaquel.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from anaquel.llm.packing import pack_sequences
from anaquel.llm.quality_classifier import score_quality
from anaquel.llm.secret_scan import BASE_RULES, find_secrets
from anaquel.llm.sharding import assign_shards, rendezvous_shard
from anaquel.llm.tokens import tokenize

SHARDS = 16
SEQUENCE_LENGTH = 2_048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set; false for a null id."""
    return null_as_false(crc32(col("doc_id").cast("string")) % 4 == 2)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and quality rule results per document, using ``source`` as the host."""
    rule_results = apply_host_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    too_short, repetitive = base_rules().values()
    return rule_results.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (too_short | repetitive).alias("base_failed"),
        *("kept", "failed_rules", "host_failure_rate", "host_blocked"),
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language; ``held_out`` rows can be used to evaluate the model."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_dictionaries(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on the labels outside the holdout set.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_labels, host="source", path="lang")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest for the base kinds.

    The report contains offsets rather than values, so it can be shared without leaking secrets.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matches as ``item:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    flagged = flag_contaminated(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )
    entries = transform(
        "leaks", lambda x: concat_ws(":", x["item_id"], x["start"], x["end"])
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        *alias_columns(
            n_passages=size("leaks").cast("long"), passages=array_join(entries, ",")
        ),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run line-level deduplication on the documents table."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Apply ``remove_repeated_lines`` and recompute ``n_chars``."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content with a model trained partly on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    articles = extract_main_text(pages, fit_extractor(build_training_pages(pages)))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SimilarityConfig(shingle_words=4))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's size, checksum, placement in 16 equal shards and shard if scaled to 17."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *alias_columns(
            size=length(content).cast("long") + 1, text_crc32=crc32(content)
        ),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), [1] * (SHARDS + 1))
    return assign_shards(records, [1] * SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on the documents table."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack tokenized chunks into 2,048-token sequences, replacing token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize(docs, tokenizer_file, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_sequences(chunk_checksums, SEQUENCE_LENGTH).drop("key")
