"""Row selection on expensive computed columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_computed(df: DataFrame, cond: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``df`` for which ``cond(row)`` holds, ``row`` being a struct of
    all columns.

    A plain ``where`` on a computed column is pushed below the projection
    that computes it, with the column's expression substituted into the
    condition; an expression used in several branches (a JSON parse, a CSV
    split) is then evaluated once per branch. Expanding a zero- or
    one-element array with ``inline`` keeps the selection above the
    projection, so each computed column is evaluated once per row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), cond)))
