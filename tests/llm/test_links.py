"""Groups of linked ids, and how many pairs finding them compares."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.llm import common, links
from cartwheel.llm.links import linked


def test_groups_of_alike_are_not_compared_pair_by_pair(spark):
    compared = []

    def similar(pairs):
        compared.append(pairs.count())
        return pairs

    groups, size = 40, 14
    buckets = spark.range(groups * size).select((F.col("id") % groups).alias("bucket"), "id")
    found = linked(buckets, similar)
    assert found.where(F.col("component") != F.col("id") % groups).count() == 0
    assert found.count() == groups * size
    assert sum(compared) <= groups * size


def test_buckets_with_the_same_members_count_once(spark, monkeypatch):
    tables = {}

    def kept(df, job, lasting=False):
        tables[job] = common.stored(df, job, lasting)
        return tables[job]

    monkeypatch.setattr(links, "stored", kept)
    buckets = spark.range(60).select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("k"), "id").select(
        (F.col("id") % 20 * 10 + F.col("k")).alias("bucket"), "id")
    found = linked(buckets, lambda pairs: pairs)
    assert found.where(F.col("component") != F.col("id") % 20).count() == 0
    assert tables["buckets"].count() == 60


def test_rows_that_share_several_buckets_make_one_pair(spark):
    made = []

    def similar(pairs):
        made.append((pairs.count(), pairs._jdf.queryExecution().optimizedPlan().toString()))
        return pairs.where("b < 2")

    # Rows 0 and 1 stand in all ten buckets, with another row in each.
    buckets = spark.range(10).select(F.col("id").alias("bucket"), F.explode(F.array(F.lit(0), F.lit(1), F.col("id") + 2)).alias("id"))
    found = linked(buckets, similar)
    assert sorted(map(tuple, found.collect())) == [(0, 0), (1, 0)]
    [(count, plan)] = made
    assert count == 21
    assert "Aggregate" not in plan  # repeats are never made, not removed later
