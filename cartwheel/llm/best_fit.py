"""Pack documents whole into as few training sequences as possible.

Best-fit decreasing: the longest pieces go first, each into the fullest open sequence
that still has room for it, which a segment tree over the remaining capacities finds in
logarithmic time. Pieces of equal length are interchangeable, so the tree works on the
number of pieces of each length, at most one for each possible length, and hands out
ranges of places. Each piece then looks up its own place in parallel. The result is that
of one packer going through all pieces of the corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_or_empty, text_slices
from cartwheel.llm.token_ids import encoder, tokenizer_file

#: ``first_item`` to ``last_item`` among the pieces of a length go into sequences from
#: ``first_sequence`` on, ``together`` in each, one behind the other from ``offset`` on.
PLACES = "length int, first_item long, last_item long, together int, first_sequence long, offset int"


class Capacities:
    """A segment tree over remaining capacities: which of them an open sequence has."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.open = [0] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = self.leaves + capacity
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest open capacity of at least ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_places(lengths: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places (see ``PLACES``) for so many pieces of each length, up to ``window``.

    Equal sequences are kept together as ranges, so the work depends on the number of
    different lengths, not on the number of pieces."""
    tree, opened, places = Capacities(window), 0, []
    ranges = defaultdict(list)  # remaining capacity -> [(first sequence, number of sequences)]

    def leave(capacity: int, first: int, sequences: int) -> None:
        if capacity and sequences:
            ranges[capacity].append((first, sequences))
            tree.mark(capacity, True)

    for length in sorted(lengths, reverse=True):
        item, left = 0, lengths[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity = window
                first, sequences = opened, -(-left // (window // length))
                opened += sequences
            else:
                first, sequences = ranges[capacity].pop()
                tree.mark(capacity, bool(ranges[capacity]))
            together = capacity // length
            full = min(sequences, left // together)
            rest = min(left - full * together, together) if full < sequences else 0
            taken = full * together + rest
            places.append((length, item, item + taken - 1, together, first, window - capacity))
            item, left = item + taken, left - taken
            used = full + (rest > 0)
            leave(capacity - together * length, first, full)
            leave(capacity - rest * length, first + full, used - full)
            leave(capacity, first + used, sequences - used)
    return places


def pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Each document's ids and ``end_id`` in pieces of at most ``window`` ids; only the first
    one may be shorter. ``item`` numbers the pieces of a length within a partition ``part``."""
    id_type = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in text_slices(batches):
            ids = [x + end for x in encoder(tokenizer).encode(batch.column(1))]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            of_doc = -(-sizes // window)
            doc = np.repeat(np.arange(len(ids)), of_doc)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(of_doc) - of_doc, of_doc)
            head = (sizes - 1)[doc] % window + 1
            length = np.where(piece == 0, head, window)
            start = np.where(piece == 0, 0, head + (piece - 1) * window)
            order = np.argsort(length, kind="stable")
            among = np.empty(len(doc), np.int64)
            totals = np.bincount(length, minlength=window + 1)
            among[order] = np.arange(len(doc)) - (np.cumsum(totals) - totals)[length[order]]
            cuts = [ids[d][4 * a:4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length.astype(np.int32)), pa.array(cuts, pa.binary()),
                 pa.array(np.full(len(doc), part, np.int32)), pa.array(seen[length] + among)],
                names=["doc_id", "piece", "start", "length", "ids", "part", "item"])
            seen += totals

    return rows.mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length int, ids binary, part int, item long")


def best_fit_packed(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (the
    piece's place there, without gaps from 0). Only a document longer than a sequence is cut:
    into full pieces after a first one that may be shorter, however long its text. A null or empty
    text is its end id alone; repeated rows are packed as often as they come; other columns are
    ignored; without documents there are no pieces. The number of pieces of each length, at
    most ``window`` numbers, passes through the driver.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, window, end_id, id_column, text_column), "pieces")
    counts = cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(best_fit_places(lengths, window), PLACES)
    numbered = cut.join(firsts, ["part", "length"]).withColumn("item", F.col("item") + F.col("before"))
    placed = numbered.join(places, (numbered.length == places.length)
                           & F.col("item").between(F.col("first_item"), F.col("last_item")))
    turn = F.col("item") - F.col("first_item")
    return placed.select(
        "doc_id", "piece", "start", numbered.length.cast("long").alias("length"), "ids",
        (F.col("first_sequence") + F.floor(turn / F.col("together"))).alias("sequence_id"),
        (F.col("offset") + turn % F.col("together") * numbered.length).alias("offset"))


def best_fit_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of 1,024 byte-level BPE tokens as best fit finds, a
    checksum for each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = best_fit_packed(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
