"""Top-k rankings with a deterministic tie-break.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition keeps
its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by ``measure`` descending (nulls last), ties broken
    by the key columns ascending as binary text, null keys last."""
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(c) for c in keys]
    return df.orderBy(*order).limit(k)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in the given column order, nulls first."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order_by]).limit(n)


def ordered_index(df: DataFrame, order_by: Sequence[str], name: str = "index",
                  start: int = 1, checkpoint: bool = True) -> DataFrame:
    """Add consecutive positions ``start, start+1, ...`` in the order of
    ``order_by`` without funnelling the rows through one task.

    Rows are range-partitioned and sorted on the order keys; each row's
    position is its partition's offset (the row counts of all earlier
    partitions, one small row per partition) plus its place inside the
    partition. The sorted frame is checkpointed first so both passes see the
    same partitions.
    """
    keys = list(order_by)
    local = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         - F.shiftleft(F.col("_part").cast("long"), 33)))
    if checkpoint:
        local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition, so broadcasting the offsets is always small.
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + F.col("_local") + F.lit(start)) \
        .drop("_part", "_local", "_offset")
