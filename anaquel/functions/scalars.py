"""Column helpers that standardise how reports handle nulls, division by zero and unknown codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from anaquel.schemas import MONEY_TOTAL

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return coalesce(condition, lit(False))


def clip_lower(value: Column, lower_bound: int) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, lower_bound).otherwise(value)


def safe_divide(
    numerator: ColumnOrName, divisor: ColumnOrName, fallback: float | None = 0.0
) -> Column:
    """Return the quotient as a double if the divisor is positive, otherwise ``fallback``."""
    numerator = as_column(numerator)
    divisor = as_column(divisor)
    quotient = numerator.cast("double") / divisor.cast("double")
    return when(divisor > 0, quotient).otherwise(fallback)


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_total(value: ColumnOrName) -> Column:
    """Sum monetary amounts with ``total`` and cast the result to ``MONEY_TOTAL``."""
    return total(value).cast(MONEY_TOTAL)


def money_or_zero(value: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return zeroifnull(value).cast(MONEY_TOTAL)


def map_code_to_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    pairs = [lit(part) for pair in labels.items() for part in pair]
    return try_element_at(create_map(*pairs), as_column(code))


def recode(value: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Apply ``replacements``, leaving unmapped values unchanged."""
    return coalesce(map_code_to_label(value, replacements), value)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in input order, or '' if none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
