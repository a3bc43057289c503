"""Strict and lenient number parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.  No thousands
# separators, currency text, exponents or NA tokens.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A lenient decimal also allows a bare leading or trailing point.
LENIENT_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_plain_decimal(col: Column | str, precision: int = 20, scale: int = 4, stripped: bool = False) -> Column:
    """Text to ``decimal(precision, scale)``; null unless it is a plain decimal number.

    With ``stripped`` the text has already lost its surrounding white space.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = c if stripped else strip_space(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def parse_lenient_double(col: Column | str) -> Column:
    """Text to double; anything that is not a decimal number (null, empty, 'nan', junk) becomes 0."""
    c = strip_space(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(F.when(c.rlike(LENIENT_DECIMAL), c.try_cast("double")), F.lit(0.0))


def round_half_up(col: Column, places: int) -> Column:
    """Half-up rounding of the decimal text of a double (Spark's ``round``)."""
    return F.round(col, places)
