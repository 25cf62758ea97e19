"""Groups of rows that links hold together, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import job_dir


def _to_least(links: DataFrame) -> DataFrame:
    """Each link with ``least``, the smallest partner of its ``a``. Partners are aggregated before
    the join, so an ``a`` with very many links is split like any other skewed join key."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def smallest_members(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``: each linked member ``a`` but the smallest of its group, with that one as ``b``.

    Larger and smaller partners are linked to the smallest one in turn until nothing changes; the
    number of turns grows with the logarithm of the longest chain. Each turn is a written table."""
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{turn}")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links
        before, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_to_least(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smaller = _to_least(larger)
        links = (smaller.select("a", F.col("least").alias("b"))
                 .unionByName(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
