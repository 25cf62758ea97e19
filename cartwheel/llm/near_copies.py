"""Find near copies among documents by their runs of five words.

Fast similarity sketching fills the coordinates of a sketch in rounds: in each, every
shingle of a document falls into a hashed place, which keeps the smallest value of the
earliest round. Late rounds take the places one by one, so that none stays empty. Two
sketches agree in a coordinate as often as the sets overlap, closely around the mean,
at the price of few hashes per shingle. Bands of coordinates find the candidates, and
whole shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import parity
from cartwheel.llm.common import distinct, passing_tables, stored, text_or_empty, text_slices
from cartwheel.llm.links import linked
from cartwheel.llm.words import Words, mixed, rolling

SHINGLE = 5

#: Bands and coordinates in each. Sets that overlap by 0.75 agree in no band once in 5,900 times,
#: by 0.8 once in 330,000; sets that overlap by 0.3 agree in one 7 times in 100.
BANDS, ROWS = 32, 5

#: Links have 100 * shared shingles >= SIMILAR * all shingles of both.
SIMILAR = 75

#: Coordinates in which the digests of links can differ.
MOST_DIFFERENT = 56

#: 64-bit words of a sketch's digest, and of the parity bits of a document's shingles.
DIGEST_WORDS = 2 * -(-BANDS * ROWS // 64)
PARITY_WORDS = 8


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes. A text of fewer words has
    one, of all its words; one without words has none."""
    words = Words(texts, lower=True)
    hashes, first = words.hashes(), words.first.tolist()
    runs = rolling(hashes, SHINGLE)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= SHINGLE:
            out.append(distinct(runs[a:b - SHINGLE + 1]))
        else:
            out.append(rolling(hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0])
    return out


def sketches(sets: list[np.ndarray], size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates for each set; sets must not be empty."""
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    left = np.arange(len(sets))
    for turn in range(2 * size):
        own = [sets[k] for k in left]
        counts = np.fromiter(map(len, own), np.int64, len(own))
        values = mixed(np.concatenate(own) + np.uint64((turn + 1) * 0xA0761D6478BD642F % 2**64))
        ranked = values >> np.uint64(16) | np.uint64(turn << 48)
        if turn < size:
            place = np.repeat(left * size, counts) + (values % np.uint64(size)).astype(np.int64)
            np.minimum.at(out.reshape(-1), place, ranked)
        else:
            least = np.minimum.reduceat(ranked, np.cumsum(counts) - counts)
            out[left, turn - size] = np.minimum(out[left, turn - size], least)
        left = left[(out[left] == np.iinfo(np.uint64).max).any(axis=1)]
        if not len(left):
            break
    return out


def bands(rows: np.ndarray) -> np.ndarray:
    """A hash for each band of each sketch; different bands never share one on purpose."""
    parts = rows.reshape(len(rows), BANDS, ROWS)
    out = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), 1))
    for k in range(ROWS):
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return out


def digests(rows: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate, in as many 64-bit words as they fill: first all the one
    bits, then all the other ones."""
    bits = np.stack([rows & np.uint64(1), rows >> np.uint64(1) & np.uint64(1)], axis=1).astype(np.uint8)
    bits = np.pad(bits, ((0, 0), (0, 0), (0, -rows.shape[1] % 64)))
    return np.packbits(bits.reshape(len(rows), -1), axis=1).view(np.uint64)


def may_be_similar(one: Column, other: Column) -> Column:
    """Whether the hints of two documents, digest and parities, allow a link. The digests of
    sets that overlap by 0.75 differ in 30 of 160 coordinates on average, and in more than
    ``MOST_DIFFERENT`` once in some millions. They tell long documents apart, the parities
    short ones."""
    half = DIGEST_WORDS // 2
    different = [F.bit_count(one[k].bitwiseXOR(other[k]).bitwiseOR(one[k + half].bitwiseXOR(other[k + half])))
                 for k in range(half)]
    return ((sum(different[1:], different[0]) <= MOST_DIFFERENT)
            & parity.may_be_similar(one, other, PARITY_WORDS, SIMILAR / 100, at=DIGEST_WORDS))


def _nested(values: np.ndarray, width: int) -> pa.Array:
    offsets = np.arange(0, values.size + 1, width, dtype=np.int32) if width else np.zeros(1, np.int32)
    return pa.ListArray.from_arrays(offsets, values.reshape(-1).view(np.int64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingles(batch.column(1))
        full = [k for k, x in enumerate(sets) if len(x)]
        found = np.zeros((len(sets), BANDS), np.uint64)
        hints = np.zeros((len(sets), DIGEST_WORDS + 1 + PARITY_WORDS), np.uint64)
        if full:
            own = [sets[k] for k in full]
            rows = sketches(own)
            found[full] = bands(rows)
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            hints[full] = np.hstack([digests(rows), parity.of_sets(np.concatenate(own), sizes, PARITY_WORDS)])
        content = np.array([np.bitwise_xor.reduce(mixed(x)) if len(x) else 0 for x in sets], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in sets], pa.int64()), pa.array(content.view(np.int64)),
             _nested(found, BANDS), _nested(hints, hints.shape[1])], names=["doc_id", "n_shingles", "content", "bands", "hint"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingles(batch.column(1))
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(offsets, values.view(np.int64))], names=["doc_id", "shingles"])


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by near copies: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable) and ``kept`` (true for that document).

    Documents with equal shingle sets count once in the search. Null, empty and blank texts
    link with nothing. Ids are whole numbers; rows that share one are linked, and links are
    sought from one of their texts; a row with a null id stands alone. Other columns
    are ignored."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_or_empty(text_column).alias("text"))
    found = stored(rows.mapInArrow(_sketched, "doc_id long, n_shingles long, content long, bands array<long>, hint array<long>"), "sketches")
    sets = found.where("n_shingles > 0 and doc_id is not null").groupBy("content", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("hint").alias("hint"))
    sets = stored(sets, "shingle-sets")
    buckets = sets.select(F.explode("bands").alias("bucket"), "id")

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        own = stored(rows.join(wanted, "doc_id", "left_semi").mapInArrow(
            _shingled, "doc_id long, shingles array<long>"), "shingles")
        left, right = (own.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
        size = F.size("a_set") + F.size("b_set")
        near = (pairs.join(left, "a").join(right, "b")
                .where(100 * F.least(F.size("a_set"), F.size("b_set")) >= SIMILAR * F.greatest(F.size("a_set"), F.size("b_set")))
                .withColumn("shared", F.size(F.array_intersect("a_set", "b_set"))))
        return near.where(100 * F.col("shared") >= SIMILAR * (size - F.col("shared"))).select("a", "b")

    groups = linked(buckets, similar, sets.groupBy("id").agg(F.first("hint").alias("hint")), may_be_similar)
    named = sets.join(groups, "id", "left").select(
        "content", "n_shingles", F.coalesce("component", "id").alias("component"))
    named = named.withColumnsRenamed({"content": "c", "n_shingles": "n"})
    whole = found.select("doc_id", "n_shingles", "content").join(
        named, (F.col("content") == F.col("c")) & (F.col("n_shingles") == F.col("n")), "left")
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return whole.select("doc_id", "n_shingles", group.alias("component_id"),
                        F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, columns unchanged. Of rows with the same id
    and text, one stays; rows with a null id all stay."""
    with passing_tables(docs.sparkSession):
        ids = near_copies(docs).where("doc_id is not null").groupBy("doc_id").agg(
            F.min("kept").alias("stays"), F.count("*").alias("n"))
        special = stored(ids.where("not stays or n > 1"), "dropped-or-repeated", lasting=True)
    single = docs.join(special, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(special.where("stays"), "doc_id", "left_semi").select(docs.columns)
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
