"""Column expressions that clean and test raw feed text.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feeds spell a missing value as these two characters.
MARKER = "\\N"

# A run of backslashes directly before an apostrophe (Java regex).
ESCAPED_APOSTROPHE = r"\\+'"

# Decimal number with optional sign, fraction and exponent, e.g. -12.5, 5e-05.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Whole number with optional sign.
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"

# Airline names that stand for no real airline.
PLACEHOLDER_AIRLINES = ("Unknown", "Private flight")


def unescape_apostrophes(c: Column) -> Column:
    """Replace each backslash run before an apostrophe, with the apostrophe, by one apostrophe."""
    return F.regexp_replace(c, ESCAPED_APOSTROPHE, "'")


def marker_to_null(c: Column) -> Column:
    """The missing-value marker becomes NULL; every other value, '' included, stays."""
    return F.nullif(c, F.lit(MARKER))


def clean_text(c: Column) -> Column:
    """Cleaning applied to every text field of the country, airline and airport feeds."""
    return marker_to_null(unescape_apostrophes(c))


def is_number(c: Column) -> Column:
    """True when the text is a decimal number; NULL input gives false."""
    return F.coalesce(c.rlike(NUMBER_PATTERN), F.lit(False))


def is_whole(c: Column) -> Column:
    """True when the text is a whole number that fits an int; NULL input gives false."""
    return F.coalesce(c.rlike(WHOLE_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def any_null(cols: list[str]) -> Column:
    """True when any of the named columns is NULL."""
    out = F.lit(False)
    for name in cols:
        out = out | F.col(name).isNull()
    return out


def raw_fields(cols: list[str]) -> Column:
    """The raw fields of a row as an array of text, in feed column order."""
    return F.array(*[F.col(name).cast("string") for name in cols])


def first_status(*rules: tuple[Column, str], otherwise: str = "loaded") -> Column:
    """The first status whose condition holds; ``otherwise`` when none does."""
    expr = None
    for cond, status in rules:
        expr = F.when(cond, F.lit(status)) if expr is None else expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
