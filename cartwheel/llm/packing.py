"""Pack documents into training sequences of a fixed number of tokens.

All documents form one long stream of ids, which is cut every ``window`` ids, so
only the last sequence can need padding. A first pass encodes the documents and
totals the ids of each partition; the running sum of these few totals gives each
partition's place in the stream. The second pass cuts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, text_or_empty, text_slices
from cartwheel.llm.token_ids import encoder, tokenizer_file

#: Ends each document's ids.
END_ID = b"\0\0\0\0"


def encoded(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """Each document's ids as little-endian unsigned 32-bit integers, with the
    end id: (doc_id, part, start, n_tokens, ids). ``start`` counts the ids before
    it in its partition ``part``."""
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches):
            ids = [x + END_ID for x in encoder(tokenizer).encode(batch.column(1))]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = start + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - sizes),
                 pa.array(sizes), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "start", "n_tokens", "ids"])
            start = int(ends[-1])

    return rows.mapInArrow(encode, f"doc_id {id_type}, part int, start long, n_tokens long, ids binary")


def with_stream_offsets(rows: DataFrame, size: str = "n_tokens") -> DataFrame:
    """Turn ``start`` from a place in the partition into one in the whole
    stream. Broadcasts one number for each partition."""
    totals = rows.groupBy("part").agg(F.sum(size).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    return (rows.join(F.broadcast(offsets), "part")
            .withColumn("start", F.col("start") + F.col("part_start")).drop("part_start"))


def packed(docs: DataFrame, tokenizer: str, window: int = 1024, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Cut the stream of all documents into sequences of ``window`` tokens.

    One row per piece of a document in a sequence: ``doc_id``, ``start`` (ids of
    the document before the piece), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` (the
    piece's place there). Sequences are full but for the last one. A null or empty
    text is its end id alone; repeated rows are packed as often as they come; other
    columns are ignored; without documents there are no pieces.
    """
    stream = with_stream_offsets(stored(encoded(docs, tokenizer, id_column, text_column), "encoded"))
    first, last = F.expr(f"start div {window}"), F.expr(f"(start + n_tokens - 1) div {window}")
    cut = stream.select("doc_id", "start", "n_tokens", "ids",
                        F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest(F.col("start"), F.col("sequence_id") * window)
    end = F.least(F.col("start") + F.col("n_tokens"), (F.col("sequence_id") + 1) * window)
    return cut.select(
        "doc_id", (begin - F.col("start")).alias("start"), (end - begin).alias("length"),
        F.substring("ids", (4 * (begin - F.col("start")) + 1).cast("int"),
                    (4 * (end - begin)).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id",
        (begin - F.col("sequence_id") * window).alias("offset"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 byte-level BPE tokens, a checksum for
    each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = packed(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
