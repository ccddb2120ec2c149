"""Column expressions for cleaning scraped text and checking numbers.

All of these run inside the JVM (whole-stage codegen), never in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace at either end; ``trim`` only removes ASCII spaces.
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of Unicode whitespace.
SPACE_RUN = r"(?U)\s+"
# A plain decimal number: optional sign, ASCII digits with an optional point
# and fraction (or a point and digits), optional exponent.  nan, inf, hex
# forms, underscores and suffix letters do not match.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same, but digits are needed on both sides of a point.
FULL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A plain decimal without exponent: optional sign, digits, optional point
# with fraction digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An unsigned decimal with a point or a comma.
AMOUNT = r"\A[0-9]+([.,][0-9]+)?\z"


def strip_space(col: Column) -> Column:
    """Remove Unicode whitespace (no-break spaces, newlines ...) at both ends."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def normalize_address(col: Column) -> Column:
    """Lower-case, collapse whitespace runs to one space, strip both ends."""
    return strip_space(F.regexp_replace(F.lower(col), SPACE_RUN, " "))


def is_number(col: Column) -> Column:
    """True when the text, stripped, is a plain decimal number."""
    return F.coalesce(strip_space(col).rlike(NUMBER), F.lit(False))


def parse_number(col: Column, pattern: str = NUMBER) -> Column:
    """The number as a double, or null when the stripped text does not match
    ``pattern`` (``NUMBER`` by default)."""
    stripped = strip_space(col)
    return F.when(stripped.rlike(pattern), stripped.try_cast("double"))


def amount(col: Column) -> Column:
    """A price or area as a double: digits, optionally a point or comma and more digits; else null."""
    stripped = strip_space(col)
    return F.when(stripped.rlike(AMOUNT), F.replace(stripped, F.lit(","), F.lit(".")).cast("double"))


def clean_label(col: Column) -> Column:
    """Attribute label: stripped, every ':' removed, stripped again."""
    return strip_space(F.regexp_replace(strip_space(col), ":", ""))
