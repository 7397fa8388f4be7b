"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from anaquel.functions.relational import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names the operators use internally, plus a dotted name that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "key doc doc_key row host path measures verdict score kept runs lines line position data block"
    " trigram leaks piece pieces length node group sketch record order count a.b".split()
)
# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    "ka": "ka ki ku ta to shi ri na mo ya wa tsu".split(),
    "gr": "gr ung sch ei ber ach st keit ö pf lich tz".split(),
    "lé": "lé eau ou ai que ment ier è elle aux vi ç".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_literal_df(spark, padded, DOCUMENT_SCHEMA).repartition(3)


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, duplicates and null ids."""
    duplicate_row = (first_id + 4, generate_text(9_000, 40), "ka", "odd")
    return [
        (first_id, None, None, None),
        (first_id + 1, "", "ka", "odd"),
        (first_id + 2, " \n\t\r\n", None, "odd"),
        (
            first_id + 3,
            "\n".join(generate_text(7_000 + n, 100) for n in range(600)),
            "ka",
            None,
        ),
        duplicate_row,
        duplicate_row,
        (None, generate_text(9_001, 40), "ka", "odd"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"settings": create_map(lit("a"), lit(1))})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
