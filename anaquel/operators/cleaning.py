"""Silver layer cleaning rules: deduplicate rows, fill null strings and hash sensitive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from anaquel.functions.relational import split_by_candidate_keys
from anaquel.schemas import SENSITIVE_COLUMNS

# Placeholder for null strings (Spanish for "no data").
MISSING_TEXT_PLACEHOLDER = "SIN_DATO"


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, treating nulls as equal.

    Rows that share an id but differ elsewhere are all kept; the audits report those conflicts.
    """
    return df.dropDuplicates()


def deduplicate_rows_with_prefilter(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``deduplicate_rows``, without shuffling rows whose ``key`` is unique.

    Keys are counted first and ``df`` is then scanned twice, so this suits materialised tables.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1)
    candidate_rows, unique_rows = split_by_candidate_keys(df, duplicate_keys, key)
    return unique_rows.union(deduplicate_rows(candidate_rows))


def fill_missing_text(
    df: DataFrame, placeholder: str = MISSING_TEXT_PLACEHOLDER
) -> DataFrame:
    """Fill null strings. Null numbers, dates and booleans stay null to preserve column types."""
    return df.fillna(placeholder)


def hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append ``<column>_hash``, the SHA-256 hex digest, for each of ``columns`` present in ``df``.

    The hashes are unsalted and the plaintext columns are retained, so this is not anonymisation.
    """
    existing_columns = [name for name in columns if name in df.columns]
    return df.withColumns(
        {
            f"{name}_hash": sha2(col(name).cast("string"), 256)
            for name in existing_columns
        }
    )


def standardise(table: str, df: DataFrame) -> DataFrame:
    """Apply row-level cleaning to a source table: fill null strings, then hash sensitive columns."""
    return hash_columns(fill_missing_text(df), SENSITIVE_COLUMNS.get(table, ()))


def clean(table: str, df: DataFrame) -> DataFrame:
    """Deduplicate and standardise a raw source table for the Silver layer.

    Deduplication runs first, so rows that differ only by null versus the placeholder are both kept.
    """
    return standardise(table, deduplicate_rows(df))
