"""Byte-pair encoding of whole corpora with a lower-casing word tokenizer.

The merges of all new words of a task are applied together: an index maps each pair
that the vocabulary can merge to all its places in these words; the pair of lowest
rank is merged everywhere, the pairs around each merge enter the index, and so on
until none is left. Words that came before are looked up."""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import text_or_empty, text_slices
from cartwheel.llm.token_ids import tokenizer_file

#: Pieces of text whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED = 500_000

#: Python counts these separators as white space, Unicode does not.
_NOT_SPACE = re.compile(r"[\x1c-\x1f]")
_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


class WordBpe:
    """Tokens of texts by a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        from tokenizers import Tokenizer

        # The library's steps before the merges: Unicode forms, lower case, splitting, bytes.
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.ids: dict[str, int] = parts["model"]["vocab"]
        self.word_end: str = parts["model"]["end_of_word_suffix"] or ""
        self.tokens = {k: token for token, k in self.ids.items()}
        self.merges, self.ranks = [], {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = self.ids[left], self.ids[right]
            self.merges.append((*pair, self.ids[left + right]))
            self.ranks[pair] = rank
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self.tokens |= {k: token for token, k in self.special.items()}
        names = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.remembered = remembered
        self.words: dict[str, list[int]] = {}
        self.pieces: dict[str, tuple[str, str]] = {}

    def merged(self, words: Iterable[str]) -> list[list[int]]:
        """Token ids of words given as byte characters."""
        symbols, before, after, heads = [], [], [], []
        for word in words:
            heads.append(len(symbols))
            found = [self.ids[x] for x in [*word[:-1], word[-1] + self.word_end]]
            symbols += found
            before += [-1, *range(heads[-1], len(symbols) - 1)]
            after += [*range(heads[-1] + 1, len(symbols)), -1]
        places: dict[int, list[int]] = defaultdict(list)
        rank_of = self.ranks.get
        for k, follower in enumerate(after):
            if follower >= 0 and (rank := rank_of((symbols[k], symbols[follower]))) is not None:
                places[rank].append(k)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            here = places.pop(rank, None)
            if not here:
                continue
            left, right, token = self.merges[rank]
            here.sort()
            for n, k in enumerate(here):
                follower = after[k]
                if symbols[k] != left or follower < 0 or symbols[follower] != right:
                    continue  # a merge to its left or right came first
                symbols[k], symbols[follower] = token, -1
                after[k] = beyond = after[follower]
                lower = False
                if beyond >= 0:
                    before[beyond] = k
                    if (new := rank_of((token, symbols[beyond]))) is not None:
                        if new not in places:
                            heapq.heappush(active, new)
                        places[new].append(k)
                        lower = new < rank
                if (previous := before[k]) >= 0 and (new := rank_of((symbols[previous], token))) is not None:
                    if new not in places:
                        heapq.heappush(active, new)
                    places[new].append(previous)
                    lower |= new < rank
                if lower and n + 1 < len(here):  # the new pair goes first
                    places[rank] += here[n + 1:]
                    heapq.heappush(active, rank)
                    break
        return [[x for x in symbols[a:b] if x >= 0] for a, b in zip(heads, [*heads, len(symbols)][1:], strict=True)]

    def split(self, piece: str) -> list[str | int]:
        """The words of a piece without white space, as byte characters, and the ids
        of special tokens in it."""
        if piece.isascii():
            if piece.isalpha():
                return [piece.lower()]
            if piece[:-1].isalpha() and piece[-1] in ",.":
                return [piece[:-1].lower(), piece[-1]]
        out: list[str | int] = []
        for part in self.cut.split(piece) if self.cut else [piece]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                plain = self.library.normalizer.normalize_str(part)
                out += [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]
        return out

    def learn(self, pieces: set[str]) -> None:
        parts = {piece: self.split(piece) for piece in pieces}
        new = list({w for words in parts.values() for w in words if isinstance(w, str) and w not in self.words})
        self.words.update(zip(new, self.merged(new), strict=True))
        for piece, words in parts.items():
            ids = [k for w in words for k in (self.words[w] if isinstance(w, str) else [w])]
            self.pieces[piece] = " ".join(map(str, ids)), " ".join(map(self.tokens.__getitem__, ids))

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """Each text's ids in decimal and its decoded tokens, both joined by spaces."""
        if len(self.pieces) > self.remembered:
            self.pieces.clear()
            self.words.clear()
        split = [_SPACE.split(text) if _NOT_SPACE.search(text) else text.split() for text in texts]
        known = self.pieces.get
        found, unknown = [], set()
        for pieces in split:
            got = list(map(known, pieces))
            found.append(got)
            if None in got:
                unknown.update(p for p, x in zip(pieces, got, strict=True) if x is None)
        unknown.discard("")
        self.pieces[""] = "", ""
        self.learn(unknown)
        out = []
        for pieces, got in zip(split, found, strict=True):
            if None in got:
                got = list(map(self.pieces.__getitem__, pieces))
            out.append((" ".join([x[0] for x in got if x[0]]), " ".join([x[1] for x in got if x[0]])))
        return out


@lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """The worker's encoder; Spark keeps workers from task to task."""
    return WordBpe(path)


def encoded_and_decoded(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                        text_column: str = "text", digests: bool = False) -> DataFrame:
    """Each document's token ids and the text they decode to: ``doc_id``,
    ``n_tokens``, ``ids`` (decimal, joined by one space) and ``decoded``; with
    ``digests``, the SHA-256 of the last two in their place.

    Null and empty texts have no tokens. Repeated rows stay; other columns are ignored."""
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text"))
    kept = (lambda x: hashlib.sha256(x.encode()).hexdigest()) if digests else (lambda x: x)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = word_bpe(tokenizer).encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([ids.count(" ") + bool(ids) for ids, _ in found], pa.int64()),
                 pa.array([kept(ids) for ids, _ in found], pa.string()),
                 pa.array([kept(text) for _, text in found], pa.string())],
                names=["doc_id", "n_tokens", "ids", "decoded"])

    return rows.mapInArrow(encode, f"doc_id {id_type}, n_tokens long, ids string, decoded string")


def word_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = encoded_and_decoded(docs, tokenizer_file("word_bpe_49k.json"), digests=True)
    return found.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
