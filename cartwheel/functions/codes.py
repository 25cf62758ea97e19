"""Product and customer codes.

Logs carry product codes such as ``PROD007``; the catalog keys products by
integer. Only the last ``width`` characters of a code identify the product
(``PROD1001`` maps to product 1 with the default width of 3); ``width=None``
reads all trailing digits instead, for catalogs past 999 products.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.numbers import INTEGER_TEXT

PRODUCT_PREFIX = "PROD"
CUSTOMER_PREFIX = "CUST"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product_number(code: Column | str, width: int | None = 3) -> Column:
    """Integer product number of a raw product code, or null.

    ``width=3``: the last three characters (all of them if the code is
    shorter), surrounding spaces trimmed, read as an integer. ``width=None``:
    all trailing digits of the trimmed code.
    """
    code = _col(code)
    if width is None:
        digits = F.regexp_extract(F.trim(code), r"([0-9]+)\z", 1)
        return F.when(digits != "", digits.try_cast("int"))
    tail = F.trim(F.right(code, F.lit(width)))
    return F.when(tail.rlike(INTEGER_TEXT), tail.try_cast("int"))


def product_code(number: Column | str) -> Column:
    """Canonical code of a product number: 7 -> PROD007, 1234 -> PROD1234."""
    number = _col(number)
    return F.when(number.isNotNull(),
                  F.format_string(PRODUCT_PREFIX + "%03d", number))


def customer_code(customer_number: Column | str) -> Column:
    """Customer code of a numeric id, unpadded: 7 -> CUST7."""
    return F.concat(F.lit(CUSTOMER_PREFIX), _col(customer_number).cast("string"))
