"""Remove lines that repeat an earlier line, exactly or nearly.

MinHash signatures over runs of eight characters, cut into bands, find lines that may
be alike; the Jaccard similarity of their sets of runs confirms them; of each group of
linked lines, the first one in the corpus stays. Characters are bytes of UTF-8 here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import parity
from cartwheel.llm.common import distinct, passing_tables, stored, text_bytes, text_or_empty, text_slices
from cartwheel.llm.links import linked
from cartwheel.llm.words import mixed

SHINGLE = 8

#: Lines alike by 0.8 share no band once in 37,000 times, by 0.9 once in 2 billion.
BANDS, ROWS = 20, 4

#: Jaccard similarity of linked lines.
SIMILAR = 0.8

#: Runs of compared lines that a task remembers for their next comparison.
REMEMBERED = 4_000_000

#: 64-bit words of a line's parity bits.
PARITY_WORDS = 8

#: The same for lines of large groups that are still to be compared: so many tell long lines apart.
CLOSER_WORDS = 32

_SPACES = " \t\v\f\r"


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``SHINGLE`` bytes of all texts, and how many each text has."""
    data, at = text_bytes(texts)
    runs = np.zeros(max(len(data) - SHINGLE + 1, 0), np.uint32)
    for k in range(SHINGLE if len(runs) else 0):
        runs *= np.uint32(0x01000193)
        runs += data[k:k + len(runs)]
    runs ^= runs >> np.uint32(15)
    runs *= np.uint32(0x2C1B3C6D)
    runs ^= runs >> np.uint32(13)
    within = np.ones(len(data), bool)
    for k in range(1, SHINGLE):
        last = at[1:] - k
        within[last[last >= at[:-1]]] = False
    return runs[within[:len(runs)]], np.maximum(np.diff(at) - SHINGLE + 1, 0)


def signatures(runs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of the bands of each text; every text has a run."""
    starts = np.cumsum(counts) - counts
    draws = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(counts), 1))
    values = np.empty_like(runs)
    for k, draw in enumerate(draws.tolist()):
        np.bitwise_xor(runs, np.uint32(draw & 0xFFFFFFFF), out=values)
        np.multiply(values, np.uint32(draw >> 32 | 1), out=values)
        least = np.minimum.reduceat(values, starts)
        out[:, k // ROWS] = mixed(out[:, k // ROWS] * np.uint64(0x9E3779B97F4A7C15) + least)
    return out


def parities(runs: np.ndarray, counts: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """The parities of each text's distinct runs."""
    own = distinct(np.repeat(np.arange(len(counts), dtype=np.uint64) << np.uint64(32), counts) | runs)
    sizes = np.bincount((own >> np.uint64(32)).astype(np.int64), minlength=len(counts))
    return parity.of_sets(own, sizes, words)


def may_be_similar(one: Column, other: Column) -> Column:
    return parity.may_be_similar(one, other, PARITY_WORDS, SIMILAR)


def still_may_be_similar(one: Column, other: Column) -> Column:
    return parity.long_may_be_similar(one, other, SIMILAR)


def _closer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parities of lines, each of which has a run."""
    for batch in text_slices(batches, limit=1 << 18):
        hints = parities(*_characters(batch.column(1)), CLOSER_WORDS)
        offsets = np.arange(0, hints.size + 1, hints.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, hints.reshape(-1).view(np.int64))], names=["id", "closer"])


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands and parities of the lines' texts, once for equal lines of a batch and null for the others."""
    def lists(values: np.ndarray, full: np.ndarray, size: int) -> pa.Array:
        offsets = np.zeros(size + 1, np.int32)
        offsets[full + 1] = values.shape[1]
        some = np.ones(size, bool)
        some[full] = False
        return pa.ListArray.from_arrays(np.cumsum(offsets, dtype=np.int32), values.reshape(-1).view(np.int64), mask=pa.array(some))

    for batch in batches:
        fresh = np.zeros(batch.num_rows, bool)
        fresh[np.unique(batch.column(2).to_numpy(), return_index=True)[1]] = True
        done = 0
        for part in text_slices(iter([batch]), limit=1 << 18):
            own = fresh[done:done + part.num_rows]
            done += part.num_rows
            full, bands, hints = np.zeros(0, np.int64), np.zeros((0, BANDS), np.uint64), np.zeros((0, PARITY_WORDS + 1), np.uint64)
            if own.any():
                runs, counts = _characters(part.column(3).filter(pa.array(own)))
                full = np.flatnonzero(own)[counts > 0]
            if len(full):
                counts = counts[counts > 0]
                bands, hints = signatures(runs, counts), parities(runs, counts)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:3], lists(bands, full, part.num_rows), lists(hints, full, part.num_rows)],
                names=["doc_id", "line", "id", "bands", "hint"])


def exact_runs(text: bytes) -> np.ndarray:
    """The distinct runs of a text in order. A run has eight bytes, so it is a 64-bit number."""
    places = np.arange(max(len(text) - SHINGLE + 1, 0))[:, None] + np.arange(SHINGLE)
    return distinct(np.frombuffer(text, np.uint8)[places].view(np.uint64).reshape(-1))


def similar_runs(one: np.ndarray, other: np.ndarray) -> bool:
    both = np.sort(np.concatenate((one, other)))
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared >= SIMILAR * (len(both) - shared)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, np.ndarray] = {}
    size = 0
    for batch in batches:
        ids = [x.to_pylist() for x in batch.columns[:2]]
        texts = [x.cast(pa.binary()) for x in batch.columns[2:]]
        near = np.zeros(batch.num_rows, bool)
        for k, pair in enumerate(zip(*ids, strict=True)):
            sets = []
            for own, column in zip(pair, texts):
                if (found := known.get(own)) is None:
                    found = exact_runs(column[k].as_py())
                    if size > REMEMBERED:
                        known.clear()
                        size = 0
                    known[own] = found
                    size += len(found)
                sets.append(found)
            near[k] = similar_runs(*sets)
        yield batch.select([0, 1]).filter(pa.array(near))


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts = batch.column(1).to_pylist(), []
        for k, gone in enumerate(batch.column(2).to_pylist()):
            if gone:
                gone = set(gone)
                texts[k] = "\n".join([x for n, x in enumerate(texts[k].split("\n")) if n not in gone])
            counts.append(len(gone or ()))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                         names=["rest", "text", "n_removed"])


def _repeated(texts: DataFrame) -> DataFrame:
    """The lines that go from each document: ``doc_id`` and ``gone``, pairs of place and hash."""
    lines = stored(
        texts.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
        .where(F.ltrim("text", F.lit(_SPACES)) != "").select("doc_id", "line", F.xxhash64("text").alias("id"), "text")
        .mapInArrow(_signed, "doc_id long, line int, id long, bands array<long>, hint array<long>"), "lines")
    signed = lines.where("bands is not null")

    held = None  # the texts of all lines that may be compared, found once

    def closer(wanted: DataFrame) -> DataFrame:
        nonlocal held
        asked = (signed.select("doc_id", "line", "id").join(wanted, "id").dropDuplicates(["id", "doc_id"])
                 .groupBy("doc_id").agg(F.collect_list(F.struct("line", "id")).alias("asked")))
        found = F.expr("inline(transform(array(split(text, '\\n', -1)), held ->"
                       " transform(asked, x -> struct(x.id as id, get(held, x.line) as text)))[0])")
        held = stored(texts.join(asked, "doc_id").select(found).where(F.xxhash64("text") == F.col("id"))
                      .dropDuplicates(["id"]), "line-texts")
        return held.mapInArrow(_closer, "id long, closer array<long>")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "line-pairs")
        one, other = (held.select(F.col("id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
        return pairs.join(one, "a").join(other, "b").select("a", "b", "a_text", "b_text").mapInArrow(_alike, "a long, b long")

    groups = linked(signed.select(F.explode("bands").alias("bucket"), "id"), similar,
                    signed.select("id", "hint"), may_be_similar, closer, still_may_be_similar)
    named = lines.select("doc_id", "line", "id").join(groups, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    place = F.struct("doc_id", "line", "id")
    kept = named.groupBy("component").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return stored(named.join(kept, "component").where(place != F.col("kept"))
                  .groupBy("doc_id").agg(F.collect_set(F.struct("line", "id")).alias("gone")), "repeated-lines", lasting=True)


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one line of each group of equal or similar lines: the one in the document with
    the smallest id, and there the first.

    Returns ``rest`` (a struct of the other columns), ``text`` without the removed lines and
    ``n_removed``. Blank lines always stay; null texts count as empty. Lines shorter than
    eight bytes are repeats only if equal. Equal lines are told by a 64-bit hash. Rows that share an id
    count as one document, and each loses only repeats that it holds itself; a line that stands at the
    same place in several of them stays in all. Rows with a null id stay whole."""
    key = F.col(id_column).cast("long")
    texts = docs.where(key.isNotNull()).select(key.alias("doc_id"), text_or_empty(text_column).alias("text"))
    with passing_tables(docs.sparkSession):
        gone = _repeated(texts)
    # Rows can share an id but not their text: a line goes only where its hash is found too.
    own = F.expr("transform(array(split(text, '\\n', -1)), held ->"
                 " transform(filter(gone, x -> xxhash64(get(held, x.line)) = x.id), x -> x.line))[0]").alias("gone")
    rest = F.struct(*[F.col(f"`{x}`") for x in docs.columns if x != text_column]).alias("rest")
    whole = docs.select(rest, text_or_empty(text_column).alias("text"), key.alias("doc_id")).join(gone, "doc_id", "left")
    kind = whole.schema["rest"].dataType.simpleString()
    return whole.select("rest", "text", own).mapInArrow(_shortened, f"rest {kind}, text string, n_removed long")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The documents without repeated lines, columns unchanged."""
    found = without_repeated_lines(docs)
    return found.select(*[F.col("text") if x == "text" else F.col(f"rest.`{x}`") for x in docs.columns])


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many it lost."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select("rest.doc_id", "n_removed", "text")
