"""Group rows that are linked through chains of similar pairs, without comparing all
pairs of a large group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

#: Rounds that compare a bucket's members with one of them before all open pairs are compared.
PIVOT_ROUNDS = 3

#: Open pairs for each member of a bucket up to which all are compared. Large groups, whose pairs grow
#: with the square of their size, exceed it and shrink in rounds first.
ALL_PAIRS_UP_TO = 2

#: Links that a task unites in its memory before it passes the groups on.
LINKS_AT_ONCE = 1_000_000


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (id, smallest id of its group) that connect the same ids as the links given."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    def groups() -> pa.RecordBatch:
        ids = pa.array(above, pa.int64())
        return pa.RecordBatch.from_arrays([ids, pa.array(map(top, list(above)), pa.int64())], names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = top(a), top(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        if len(above) >= LINKS_AT_ONCE:
            yield groups()
            above.clear()
    yield groups()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for all ids of the links (a, b),
    a stored table.

    Distributed union-find: each task unites the ids of its own links; then every id joins
    its smallest neighbour over all tasks, the links are drawn between the joined ids, and
    so on until none is left."""
    edges = links.select("a", "b").where("a != b")
    labels = None
    while left := edges.count():
        trees = stored(edges.coalesce(-(-left // LINKS_AT_ONCE)).mapInArrow(_forest, "a long, b long"), "trees")
        both = trees.union(trees.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = stored(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("to")), "joined")
        if labels is None:
            labels = joined.withColumnRenamed("to", "component")
        else:
            labels = stored(labels.join(joined.withColumnRenamed("id", "component"), "component", "left").select(
                "id", F.coalesce("to", "component").alias("component")), "labels")
        edges = stored(
            trees.join(joined.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")), "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component")).limit(0)


def linked(buckets: DataFrame, similar: Callable[[DataFrame], DataFrame], hints: DataFrame | None = None,
           possible: Callable[[Column, Column], Column] | None = None,
           closer: Callable[[DataFrame], DataFrame] | None = None,
           still_possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of all similar pairs that share a bucket: ``id`` and ``component``.

    ``buckets`` has rows (bucket, id), which may repeat; ``similar`` keeps the pairs (a, b), a < b, that are
    links. A group of many alike would have a great many pairs, but a link matters only
    between different components. So each round compares a bucket's members with one of
    them, another each time, and leaves buckets that have become one component. Once the
    open pairs are no more than two for each member, or a round has closed less than half of
    them, all that are open are compared, which makes the result exact. Ids without a link are
    left out.

    ``hints`` has a small ``hint`` for each id, perhaps more than once, and ``possible`` tells from two hints whether
    their pair can be a link at all; other pairs are never made. Hints that would be too large to keep for all ids
    can be made for those whose pairs are all compared at the end: ``closer`` gets a table of all ids that share a
    bucket, before any pair is made, and gives rows (id, closer); ``still_possible`` judges two of them."""
    whole = Window.partitionBy("bucket")
    members = stored(buckets.select("bucket", "id", F.min("id").over(whole).alias("least"), F.max("id").over(whole).alias("most"))
                     .where("least != most").drop("most").distinct(), "members")
    total = members.count()
    # Similar rows share several buckets, often with no one else. Buckets with the same members count once.
    same = members.groupBy("bucket").agg(
        F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("id", F.lit(k))).alias(f"ids_{k}") for k in range(2)])
    same = same.groupBy("n", "ids_0", "ids_1").agg(F.min("bucket").alias("bucket"))
    members = stored(members.join(same.select("bucket"), "bucket", "left_semi"), "buckets")
    if hints is not None:
        hints = stored(hints.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "hints")
    close = None if closer is None else closer(members.select("id").distinct())
    links, labels, before = None, None, float("inf")
    for turn in range(PIVOT_ROUNDS + 1):
        known = members.withColumn("component", F.col("id")) if labels is None else members.join(
            labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        pivot = F.min_by(F.struct("id", "component"), F.col("id") if turn == 0 else F.xxhash64("id", F.lit(turn)))
        parts = known.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"), pivot.alias("pivot"))
        groups = parts.groupBy("bucket").agg(
            F.count("*").alias("parts"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
            F.min_by("pivot", F.struct(-F.col("n"), "component")).alias("pivot")).where("parts > 1")
        groups = stored(groups.select("bucket", "pairs", "pivot"), "open")
        todo = groups.agg(F.sum("pairs")).first()[0]
        if not todo:
            break
        last = todo <= ALL_PAIRS_UP_TO * total or 2 * todo > before or turn == PIVOT_ROUNDS
        before = todo
        if last:
            own = known.join(groups.select("bucket"), "bucket")
            shared = members.groupBy("id").agg(F.collect_list("bucket").alias("shared"))
            for more in (shared, hints, close):
                own = own if more is None else own.join(more, "id")
            own = stored(own, "open-members")
            one, other = own.alias("p"), own.alias("q")
            open_pair = ((F.col("p.bucket") == F.col("q.bucket")) & (F.col("p.id") < F.col("q.id"))
                         & (F.col("p.component") != F.col("q.component")))
            if hints is not None:
                open_pair &= possible(F.col("p.hint"), F.col("q.hint"))
            if closer is not None:
                open_pair &= still_possible(F.col("p.closer"), F.col("q.closer"))
            # Two rows often share several buckets; the smallest of these makes their pair.
            open_pair &= ~F.exists("p.shared", lambda x: (x < F.col("p.bucket")) & F.array_contains("q.shared", x))
            pairs = one.join(other, open_pair).select(F.col("p.id").alias("a"), F.col("q.id").alias("b"))
        else:
            pairs = known.join(groups, "bucket").where("component != pivot.component").select(
                F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")).distinct()
            if hints is not None:
                one, other = (hints.select(F.col("id").alias(x), F.col("hint").alias(f"{x}_hint")) for x in "ab")
                pairs = pairs.join(one, "a").join(other, "b").where(possible(F.col("a_hint"), F.col("b_hint"))).select("a", "b")
        found = stored(similar(pairs).select("a", "b"), "similar")
        if turn == 0 and not last:
            # A bucket whose members are all linked to the first one is done with.
            left = members.where("id != least").join(
                found, (F.col("least") == F.col("a")) & (F.col("id") == F.col("b")), "left_anti")
            members = stored(members.join(left.select("bucket").distinct(), "bucket", "left_semi"), "open-buckets")
        links = found if links is None else links.union(found)
        labels = components(links)
        if last:
            break
    return labels if labels is not None else members.select("id", F.col("id").alias("component")).limit(0)
