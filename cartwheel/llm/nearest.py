"""Nearest neighbours of vectors by a tree of k-means clusters.

The tree is fitted on a bounded sample and holds every vector in one of its leaves. A
query walks it best bin first: a priority queue gives the node whose centre is nearest,
whatever its level, until enough leaves are visited. How many are enough is calibrated on
the sample, by widening the visits until they find the neighbours that a full comparison
finds. Distances are then computed in full on the original vectors."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored

#: Vectors that the tree is fitted on at most, drawn by a hash of their ids.
SAMPLE = 20_000

#: Clusters that a node is split into, and sample vectors in a leaf at most.
BRANCHES, LEAF = 8, 64

#: Share of the true neighbours that calibration demands.
RECALL = 0.97

#: Vectors of a leaf that one task compares at once.
BLOCK = 20_000


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1)


class Tree:
    """Hierarchical k-means. ``children`` has the nodes below each one, none for a leaf."""

    def __init__(self, sample: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = [sample.mean(0)]
        self.children: list[list[int]] = [[]]
        todo = [(0, np.arange(len(sample)))]
        while todo:
            node, rows = todo.pop()
            if len(rows) <= LEAF:
                continue
            own = sample[rows]
            distinct = np.unique(own, axis=0)
            if len(distinct) < 2:
                continue
            centres = distinct[draw.choice(len(distinct), min(BRANCHES, len(distinct)), replace=False)]
            for _ in range(8):
                near = _distances(own, centres).argmin(1)
                centres = np.stack([own[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centres)])
            near = _distances(own, centres).argmin(1)
            parts = [np.flatnonzero(near == k) for k in range(len(centres))]
            if max(map(len, parts)) == len(rows):
                continue
            for centre, part in zip(centres, parts, strict=True):
                if len(part):
                    self.children[node].append(len(self.centres))
                    todo.append((len(self.centres), rows[part]))
                    self.centres.append(centre)
                    self.children.append([])
        self.stacked = np.stack(self.centres)

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        at = np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not len(rows) or not self.children[node]:
                at[rows] = node
                continue
            below = self.children[node]
            near = _distances(x[rows], self.stacked[below]).argmin(1)
            todo += [(child, rows[near == k]) for k, child in enumerate(below)]
        return at

    def visits(self, query: np.ndarray, count: int, sizes: dict[int, int], least: int) -> list[int]:
        """Leaves in the order of a best-bin-first walk: ``count`` of them, and more until
        they hold ``least`` vectors."""
        away = ((self.stacked - query) ** 2).sum(1).tolist()
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                if sizes.get(node):
                    found.append(node)
                    held += sizes[node]
                continue
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], child))
        return found


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, queries: int = 200) -> int:
    """The number of leaves to visit for ``RECALL`` of the ``k`` true neighbours of some
    sample rows among all of them."""
    leaf = tree.leaves(sample)
    sizes = dict(zip(*(x.tolist() for x in np.unique(leaf, return_counts=True)), strict=True))
    some = np.arange(0, len(sample), max(len(sample) // queries, 1))
    walks = [tree.visits(sample[q], len(sizes), sizes, 0) for q in some]
    places = np.zeros((len(some), max(len(tree.centres), 1)), np.int64)
    for row, walk in zip(places, walks, strict=True):
        row[walk] = np.arange(len(walk))
    needed = []
    for row, q in zip(places, some, strict=True):
        away = ((sample - sample[q]) ** 2).sum(1)
        away[q] = np.inf
        needed += row[leaf[np.argsort(away, kind="stable")[:min(k, len(sample) - 1)]]].tolist()
    visits = 1
    while needed and np.mean(np.array(needed) < visits) < RECALL:
        visits = math.ceil(visits * 1.25)
    return visits


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared: not null or zero, and all their
    components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, k: int = 10, every: int = 100, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each row whose id is divisible by ``every``, by Euclidean
    distance: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance).

    Equal distances go to the smaller id; a row is never its own neighbour. Vectors that are
    null, zero, or hold null or non-finite components take no part, nor do those of another
    length than most; a repeated id is compared once for each row."""
    rows = usable(vectors, id_column, vector_column)
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == sizes["n"])
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample = np.array([r.vector for r in drawn])
    tree = Tree(sample)
    count = calibrated_visits(tree, sample, k)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaves(_matrix(batch.column(1)))))

    every_row = stored(rows.mapInArrow(placed, "id long, vector array<double>, leaf long"), "vectors")
    held = {r.leaf: r["count"] for r in every_row.groupBy("leaf").count().collect()}
    blocks = {leaf: n // BLOCK + 1 for leaf, n in held.items()}

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (name, query) in enumerate(zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True)):
                bins = [(leaf, b) for leaf in tree.visits(query, count, held, k + 1) for b in range(blocks[leaf])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(bins)), batch.column(1).take(pa.array([at] * len(bins), pa.int64())),
                     pa.array([x for x, _ in bins], pa.int64()), pa.array([x for _, x in bins], pa.int64())],
                    names=["id", "vector", "leaf", "block"])

    def compared(queries: pa.Table, own: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and own.num_rows:
            ids, x = own.column("id").to_numpy(), _matrix(own.column("vector"))
            for name, query in zip(queries.column("id").to_pylist(), _matrix(queries.column("vector")), strict=True):
                away = np.sqrt(((x - query) ** 2).sum(1))
                others = np.flatnonzero(ids != name)
                best = others[np.lexsort((ids[others], away[others]))[:k]]
                out.append((np.full(len(best), name), ids[best], away[best]))
        parts = [np.concatenate(x) for x in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.Table.from_arrays([pa.array(x) for x in parts], names=["query_id", "vec_id", "score"])

    queries = every_row.where(F.col("id") % every == 0).select("id", "vector").mapInArrow(
        routed, "id long, vector array<double>, leaf long, block long")
    sizes_of = F.create_map(*[F.lit(x) for leaf, n in blocks.items() if n > 1 for x in (leaf, n)]) if max(
        blocks.values()) > 1 else None
    spread = F.lit(1) if sizes_of is None else F.coalesce(F.try_element_at(sizes_of, "leaf"), F.lit(1))
    cells = every_row.withColumn("block", F.pmod(F.xxhash64("id"), spread).cast("long"))
    found = queries.groupBy("leaf", "block").cogroup(cells.groupBy("leaf", "block")).applyInArrow(
        compared, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
