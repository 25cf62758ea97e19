"""Remove passages that already stand in an earlier document.

A repeat of ``WINDOW`` words holds a whole block of ``BLOCK`` words of the earlier
document, wherever it starts. So each document's blocks, which don't overlap, are
indexed, and every run of ``BLOCK`` words of every document is looked up among them.
Around the hits, windows are compared in full, which extends each hit to the longest
repeat it lies in.

Documents are dealt into bins and words' hashes into shelves, both of bounded size.
What passes between them are packed arrays; texts are shuffled once, and a passage
counts once per bin however many documents share it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import text_or_empty, text_slices
from cartwheel.llm.words import Words, rolling

WINDOW = 13
BLOCK = 7  # the longest of which each window holds a whole one

#: Bytes of text in a bin.
BIN_BYTES = 8 << 20


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key starts in it, and each
    key's group."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(keys) else np.zeros(0, bool)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    return order, np.flatnonzero(new), group


class _Bin:
    """The documents of a bin, as hashes of their words."""

    def __init__(self, table: pa.Table):
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        # Finding words takes many times the memory of their text, so it is done slice by slice.
        for part in text_slices(table.select(["text"]).to_batches()):
            words = Words(part.column(0))
            hashes.append(words.hashes())
            counts.append(np.diff(words.first))
        self.hashes = np.concatenate(hashes)
        #: For each document, the index of its first word, with the total at the end.
        self.first = np.cumsum(np.concatenate(counts))
        self.doc = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.ids = _column(table, "id").to_numpy(zero_copy_only=False)
        self.end = self.first[1:][self.doc]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows within a document, and their first words."""
        found = rolling(self.hashes, width)
        at = np.flatnonzero(np.arange(len(found)) + width <= self.end[:len(found)])
        return found[at], at


def _by_shelf(keys: np.ndarray, shelves: int) -> list[tuple[int, int, int]]:
    """Where each shelf's part of sorted keys lies: shelf, start and end."""
    shelf = ((keys >> np.uint64(32)) * np.uint64(shelves) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(shelf, prepend=-1))
    return list(zip(shelf[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(keys)], strict=True))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


_ASKED = pa.schema({"shelf": pa.int64(), "bin": pa.int64(), "keys": pa.binary(), "more": pa.binary()})
_ANSWERED = pa.schema({"bin": pa.int64(), "shelf": pa.int64(), "found": pa.binary()})


def _runs(bin_: _Bin) -> tuple[np.ndarray, ...]:
    keys, at = bin_.windows(BLOCK)
    return keys, at, *_groups(keys)


def _probe(shelves: int):
    """Each bin's distinct runs of ``BLOCK`` words, as 32 bits each within their shelf,
    with two bits: a document's own block, and in two documents of the bin."""
    def ask(table: pa.Table) -> pa.Table:
        bin_ = _Bin(table)
        keys, at, order, new, _ = _runs(bin_)
        rows = []
        if len(keys):
            block = (at - bin_.first[bin_.doc[at]]) % BLOCK == 0
            doc = bin_.doc[at][order]
            flags = np.logical_or.reduceat(block[order], new)
            several = np.minimum.reduceat(doc, new) != np.maximum.reduceat(doc, new)
            distinct, name = keys[order][new], table.column("bin")[0].as_py()
            for shelf, a, b in _by_shelf(distinct, shelves):
                rows.append((shelf, name, distinct[a:b].astype("<u4").tobytes(),
                             np.packbits(np.stack([flags[a:b], several[a:b]])).tobytes()))
        return _table(rows, _ASKED)
    return ask


def _match(table: pa.Table) -> pa.Table:
    """On a shelf: which runs are a block somewhere and stand in several documents.
    Two runs that agree in 32 bits by chance are told apart later."""
    bins, parts, more = (table.column(x).to_pylist() for x in ("bin", "keys", "more"))
    sizes = [len(x) // 4 for x in parts]
    keys = np.frombuffer(b"".join(parts), "<u4")
    flags = np.concatenate([np.unpackbits(np.frombuffer(m, np.uint8), count=2 * n).reshape(2, n)
                            for m, n in zip(more, sizes, strict=True)], axis=1).astype(bool)
    order, new, group = _groups(keys)
    count = np.diff(np.append(new, len(keys)))
    shared = np.logical_or.reduceat(flags[0][order], new) & (
        (count > 1) | np.logical_or.reduceat(flags[1][order], new))
    found, cuts, shelf = shared[group], np.cumsum([0, *sizes]).tolist(), table.column("shelf")[0].as_py()
    return _table([(b, shelf, np.packbits(found[x:y]).tobytes()) for b, x, y in zip(bins, cuts, cuts[1:])
                   if found[x:y].any()], _ANSWERED)


def _extend(shelves: int):
    """Each bin's windows of ``WINDOW`` words around the hits, with the smallest id
    that has each."""
    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows or not answers.num_rows:
            return _table([], _ASKED)
        bin_ = _Bin(table)
        keys, at, order, new, group = _runs(bin_)
        distinct = keys[order][new]
        hit = np.zeros(len(distinct), bool)
        said = dict(zip(answers.column("shelf").to_pylist(), answers.column("found").to_pylist(), strict=True))
        for shelf, a, b in _by_shelf(distinct, shelves):
            if shelf in said:
                hit[a:b] = np.unpackbits(np.frombuffer(said[shelf], np.uint8), count=b - a)
        hits = np.zeros(len(bin_.hashes) + 1, np.int64)
        hits[at + 1] = hit[group]
        hits = np.cumsum(hits)
        keys, at = bin_.windows(WINDOW)
        near = hits[at + WINDOW - BLOCK + 1] > hits[at]
        keys, at = keys[near], at[near]
        rows = []
        if len(keys):
            order, new, _ = _groups(keys)
            distinct, least = keys[order][new], np.minimum.reduceat(bin_.ids[bin_.doc[at]][order], new)
            name = table.column("bin")[0].as_py()
            rows = [(shelf, name, distinct[a:b].astype("<u8").tobytes(), least[a:b].astype("<i8").tobytes())
                    for shelf, a, b in _by_shelf(distinct, shelves)]
        return _table(rows, _ASKED)
    return ask


def _earliest(table: pa.Table) -> pa.Table:
    """On a shelf: for each bin, its windows that stand in a document with a smaller id
    than any of its own that has them."""
    bins, parts, least = (table.column(x).to_pylist() for x in ("bin", "keys", "more"))
    keys, ids = np.frombuffer(b"".join(parts), "<u8"), np.frombuffer(b"".join(least), "<i8")
    order, new, group = _groups(keys)
    later = np.minimum.reduceat(ids[order], new)[group] < ids
    cuts, shelf = np.cumsum([0, *(len(x) // 8 for x in parts)]).tolist(), table.column("shelf")[0].as_py()
    return _table([(b, shelf, keys[x:y][later[x:y]].tobytes()) for b, x, y in zip(bins, cuts, cuts[1:])
                   if later[x:y].any()], _ANSWERED)


def _removed(joined: bool):
    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        bin_ = _Bin(table)
        keys, at = bin_.windows(WINDOW)
        gone = np.zeros(len(bin_.hashes) + 1, np.int64)
        if len(keys):
            earlier = np.frombuffer(b"".join(answers.column("found").to_pylist()), "<u8")
            order, new, group = _groups(keys)
            ids = bin_.ids[bin_.doc[at]]
            repeated = np.isin(keys, earlier) | (np.minimum.reduceat(ids[order], new)[group] < ids)
            np.add.at(gone, at[repeated], 1)
            np.add.at(gone, at[repeated] + WINDOW, -1)
        covered = np.cumsum(gone)[:-1] > 0
        first = bin_.first
        counts = np.diff(np.concatenate([[0], np.cumsum(covered)])[first])
        texts = _column(table, "text").to_pylist()
        for k in range(len(texts)) if joined else np.flatnonzero(counts).tolist():
            words = texts[k].encode().split()
            if counts[k]:
                words = [w for w, x in zip(words, covered[first[k]:first[k + 1]].tolist(), strict=True) if not x]
            texts[k] = b" ".join(words).decode()
        return pa.Table.from_arrays(
            [_column(table, "rest"), pa.array(texts, pa.string()), pa.array(np.diff(first)), pa.array(counts)],
            names=["rest", "text", "n_words", "n_removed"])
    return cut


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    joined: bool = False) -> DataFrame:
    """Remove each word that lies in a window of 13 words which also stands in a document
    with a smaller id.

    Returns ``rest`` (a struct of the other columns), ``text`` (what is left, joined by
    single spaces; with nothing removed, the text unchanged unless ``joined``), ``n_words``
    and ``n_removed``. Null texts count as empty. Ids are whole numbers; a null id counts as larger than
    all others, and rows with equal ids take nothing from each other."""
    size = docs.agg(F.sum(F.octet_length(text_or_empty(text_column)))).first()[0] or 0
    bins = size // BIN_BYTES + 1
    last = F.lit(2**63 - 1)
    dealt = docs.select(
        F.struct(*[F.col(f"`{x}`") for x in docs.columns if x != text_column]).alias("rest"),
        F.coalesce(F.col(id_column).cast("long"), last).alias("id"), text_or_empty(text_column).alias("text"),
        F.pmod(F.xxhash64(id_column, F.octet_length(text_column)), F.lit(bins)).alias("bin")).repartition(bins, "bin")
    asked, answered = "shelf long, bin long, keys binary, more binary", "bin long, shelf long, found binary"
    hits = (dealt.groupBy("bin").applyInArrow(_probe(bins), asked)
            .groupBy("shelf").applyInArrow(_match, answered))
    earlier = (dealt.groupBy("bin").cogroup(hits.groupBy("bin")).applyInArrow(_extend(bins), asked)
               .groupBy("shelf").applyInArrow(_earliest, answered))
    rest = dealt.schema["rest"].dataType.simpleString()
    return dealt.groupBy("bin").cogroup(earlier.groupBy("bin")).applyInArrow(
        _removed(joined), f"rest {rest}, text string, n_words long, n_removed long")


def unrepeated(docs: DataFrame) -> DataFrame:
    """The documents without their repeated passages, columns unchanged."""
    found = without_repeats(docs)
    return found.select(*[F.col("text") if x == "text" else F.col(f"rest.`{x}`") for x in docs.columns])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs, joined=True).select(
        "rest.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
