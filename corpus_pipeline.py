"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage consumes the full output of the previous one. Outputs are materialised as Parquet in
shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from anaquel.llm.decontamination import drop_contaminated, find_leaks
from anaquel.llm.jobs import (
    deduplicate_lines,
    is_held_out,
    build_packing_plan,
    read_table,
)
from anaquel.llm.language_id import drop_unidentified, fit_dictionaries
from anaquel.llm.near_dedup import drop_near_duplicates
from anaquel.session import scratch_tables, write_out

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return drop_unidentified(docs, fit_dictionaries(docs.filter(~is_held_out())))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents left empty."""
    return deduplicate_lines(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return build_packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialise:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return write_out(final_stage(spark, docs, sf_dir))
