"""Numeric text: ids, quantities and prices as they arrive in files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A number written in plain or scientific notation: 3, -2.7, .5, 1e3.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A plain decimal with at most two decimals: 19.99, 5, 0.5 (not $19.99, 12,50).
PRICE_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(INTEGER_TEXT), F.lit(False))


def is_numeric_text(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(NUMERIC_TEXT), F.lit(False))


def truncate_to_int(c: Column | str, to: str = "bigint") -> Column:
    """Numeric text to an integer, truncated toward zero: 3.0 -> 3, -2.7 -> -2.

    Goes through a decimal, not a double, so ids above 2^53 stay exact.
    Null when the text is not numeric or the value does not fit ``to``.
    """
    text = F.trim(_col(c))
    exact = text.try_cast("decimal(38,9)")
    return F.when(text.rlike(NUMERIC_TEXT), exact.try_cast(to))


def default_quantity(c: Column | str, default: int = 1) -> Column:
    """Quantity text: empty or null becomes ``default``, else truncated."""
    c = _col(c)
    return F.when(F.coalesce(F.trim(c), F.lit("")) == "", F.lit(default)) \
        .otherwise(truncate_to_int(c, "int"))


def is_plain_price(c: Column | str) -> Column:
    return F.coalesce(F.trim(_col(c)).rlike(PRICE_TEXT), F.lit(False))


def parse_price(c: Column | str) -> Column:
    """Price text to DECIMAL(12,2); null unless a plain decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PRICE_TEXT), text.try_cast("decimal(12,2)"))
