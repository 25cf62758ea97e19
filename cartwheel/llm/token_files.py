"""Token ids on disk in word-aligned Simple-8b coding.

A 64-bit word holds a selector in its lowest four bits and, above it, as many ids
as fit at the selector's width: 60 of one bit down to one of 60 bits. An id of more
than 60 bits follows its selector as a word of its own. Coding starts anew every
``BLOCK`` ids, and each row of a file lists where its blocks start, so that any block
can be decoded alone and all words of a row at once.

The files are Parquet, whose writers leave whole files or none when an executor is
lost; each row holds consecutive whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import text_or_empty, text_slices
from cartwheel.llm.packing import END_ID, with_stream_offsets
from cartwheel.llm.token_ids import encoder, tokenizer_file
from cartwheel.session import job_dir

#: Ids in a word and bits for each, by selector from 1; selector 0 announces a whole word.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 4096
ROW_IDS = 1 << 17


def to_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of unsigned ids, and the word at which each block starts."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    choice = np.full(n, 14, np.int8)
    if ids.itemsize == 8:
        choice[ids >> np.uint64(60) > 0] = 0
    at = np.flatnonzero(choice)
    left = np.minimum(BLOCK - at % BLOCK, n - at)
    largest, seen = ids[at], 1  # of as many ids from each place
    for selector in range(13, 0, -1):  # a place that can't start 3 ids can't start 4 narrower ones
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        fits = left >= count
        at, left, largest = at[fits], left[fits], largest[fits]
        for k in range(seen, count):
            np.maximum(largest, ids[at + k], out=largest)
        seen = count
        fits = largest < ids.dtype.type(1 << width) if width < 8 * ids.itemsize else np.ones(len(at), bool)
        if not fits.all():
            at, left, largest = at[fits], left[fits], largest[fits]
        if not len(at):
            break
        choice[at] = selector
    steps, starts, i = COUNTS[choice].tolist(), [], 0
    while i < n:
        starts.append(i)
        i += steps[i]
    first = np.array(starts)
    picked = choice[first]
    place = np.cumsum(1 + (picked == 0)) - 1 - (picked == 0)
    words = np.zeros(int(place[-1]) + 1 + int(picked[-1] == 0), np.uint64)
    for selector in np.flatnonzero(np.bincount(picked)).tolist():
        here = picked == selector
        if selector == 0:
            words[place[here] + 1] = ids[first[here]]
            continue
        value = np.full(int(here.sum()), selector, np.uint64)
        for k in range(int(COUNTS[selector])):
            value |= ids[first[here] + k].astype(np.uint64) << np.uint64(4 + k * int(WIDTHS[selector]))
        words[place[here]] = value
    return words, place[np.searchsorted(first, np.arange(0, n, BLOCK))].astype(np.int32)


def from_words(words: np.ndarray) -> np.ndarray:
    """The ids of Simple-8b words that start at a block."""
    selectors = (words & np.uint64(15)).astype(np.int8)
    coded, after = np.ones(len(words), bool), -1
    for k in np.flatnonzero(selectors == 0).tolist():
        if k != after:  # else it is itself a whole word, whose lowest bits happen to be 0
            after = k + 1
            coded[after] = False
    places = np.flatnonzero(coded)
    selectors = selectors[places]
    counts = COUNTS[selectors]
    ends = np.cumsum(counts)
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        here = np.flatnonzero(selectors == selector)
        start = ends[here] - counts[here]
        if selector == 0:
            ids[start] = words[places[here] + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(int(COUNTS[selector])):
            ids[start + k] = words[places[here]] >> np.uint64(4 + k * int(WIDTHS[selector])) & mask
    return ids


def write_token_files(docs: DataFrame, tokenizer: str, path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every document, end it with id 0 and write all in ascending order of
    their ids. Null and empty texts hold the end id alone; repeated rows are written
    as often as they come, in order of their texts; other columns are ignored; without
    documents the files hold no rows."""
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = (docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def row() -> pa.RecordBatch:
            words, blocks = to_words(np.frombuffer(b"".join(ids), "<u4"))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start]), pa.array([held], pa.int64()),
                 pa.array([names], pa.list_(kind)), pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int64())),
                 pa.array([blocks], pa.list_(pa.int32())), pa.array([words.astype("<u8").tobytes()])],
                names=["part", "start", "n_ids", "doc_ids", "doc_tokens", "block_words", "words"])

        for batch in text_slices(batches):
            kind = batch.schema.field(0).type
            texts = encoder(tokenizer).encode(batch.column(1))
            for name, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                names.append(name)
                ids.append(text + END_ID)
                held += len(ids[-1]) // 4
                if held >= ROW_IDS:
                    yield row()
                    names, ids, start, held = [], [], start + held, 0
        if names:
            yield row()

    rows.mapInArrow(encode, f"part int, start long, n_ids long, doc_ids array<{id_type}>, "
                            "doc_tokens array<long>, block_words array<int>, words binary"
                    ).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = with_stream_offsets(spark.read.parquet(path), "n_ids")
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                start, names, sizes, words = (batch.column(x)[k] for x in range(4))
                raw = from_words(np.frombuffer(words.as_py(), "<u8")).astype("<u4").tobytes()
                counts = sizes.values.to_numpy()
                ends = np.cumsum(counts)
                cuts = [0, *(4 * ends).tolist()]
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(start.as_py() + ends - counts), sizes.values,
                     pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return files.select("start", "doc_ids", "doc_tokens", "words").mapInArrow(
        decode, f"doc_id {id_type}, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as byte-level BPE ids, read the files back and list where
    each document lies, with a checksum of its ids."""
    path = job_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
