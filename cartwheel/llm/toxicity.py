"""Score texts for toxicity by weak supervision.

Voters are lexicon entries (words and beginnings of words that toxic texts hold more often),
patterns (shouting, exclamation marks, symbols) and the given labels. A generative label model
estimates how often each votes on toxic and on clean texts and how voters go together, so that
those who say the same thing don't count twice. Its posterior labels train a linear classifier,
which scores every text.

Texts are read in slices; a very long text is a slice of its own."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct, stored, text_bytes, text_or_empty, text_slices
from cartwheel.llm.words import NO_LETTERS, Words

#: Labelled texts that the model is fitted on at most, drawn by a hash of their ids.
TRAINING_ROWS = 12_000

#: Lengths in bytes of the word beginnings that can be lexicon entries, beside whole words.
STEMS = (4, 5, 6, 8)

#: Least likelihood ratio (twice its logarithm) of a lexicon entry. One harmless word in 100,000
#: reaches it by chance.
SURPRISE = 20

PATTERNS = 3


def _patterns(words: Words, at: np.ndarray) -> np.ndarray:
    """Which texts shout, exclaim and hold many symbols."""
    def share(characters: bytes) -> np.ndarray:
        chosen = np.zeros(256, bool)
        chosen[list(characters)] = True
        sums = np.concatenate([[0], np.cumsum(chosen[words.data])])
        return (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
    return np.stack([share(bytes(range(65, 91))) > 0.5, share(b"!") > 0.05, share(b"#*$%&|<>") > 0.05], axis=1)


def _stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words and word beginnings, the text each stands in, and the patterns of each text."""
    words = Words(texts, lower=True, between=NO_LETTERS)
    doc = words.texts()
    found = [words.prefixes(size) for size in STEMS]
    return (np.concatenate([words.hashes(), *(x for x, _ in found)]), np.concatenate([doc, *(doc[k] for _, k in found)]),
            _patterns(words, text_bytes(texts)[1]))


@dataclass
class Scorer:
    """A linear classifier over lexicon entries (sorted hashes) and patterns."""

    entries: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        doc, at, patterns = _votes(texts, self.entries)
        logit = self.bias + patterns @ self.weights[len(self.entries):]
        logit += np.bincount(doc, self.weights[at], len(texts))
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _votes(texts: pa.Array, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text with each lexicon entry in it, once, ordered by text; and the patterns of each text."""
    stems, doc, patterns = _stems(texts)
    if not len(entries) or not len(stems):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), patterns
    at = np.minimum(np.searchsorted(entries, stems), len(entries) - 1)
    hit = entries[at] == stems
    pairs = distinct(doc[hit] * len(entries) + at[hit])
    return pairs // len(entries), pairs % len(entries), patterns


def lexicon(texts: DataFrame) -> np.ndarray:
    """The words and word beginnings that stand significantly more often in toxic texts, sorted.

    ``texts`` has text and toxic. Texts are counted on the executors; only the entries come back."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            stems, doc, _ = _stems(batch.column(0))
            toxic = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool)
            order = np.lexsort((stems, doc))
            stems, doc = stems[order], doc[order]
            once = np.append(True, (stems[1:] != stems[:-1]) | (doc[1:] != doc[:-1]))[:len(stems)]
            every, place = np.unique(stems[once], return_inverse=True)
            bad = np.bincount(place, toxic[doc[once]], len(every)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(every.view(np.int64)), pa.array(bad), pa.array(np.bincount(place, minlength=len(every)) - bad)],
                names=["stem", "bad", "good"])

    toxic, clean = texts.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not toxic or not clean:
        return np.zeros(0, np.uint64)
    both = F.col("bad") + F.col("good")
    surprise = 2 * (F.col("bad") * F.log(F.col("bad") * (toxic + clean) / (both * toxic))
                    + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") * (toxic + clean) / (both * clean))).otherwise(0))
    chosen = (texts.select("text", "toxic").mapInArrow(counts, "stem long, bad long, good long")
              .groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
              .where((F.col("bad") * clean > 5 * F.col("good") * toxic) & (surprise > SURPRISE)).select("stem").toArrow())
    return np.sort(chosen.column(0).to_numpy().astype(np.int64).view(np.uint64))


def posterior_labels(votes: np.ndarray, labels: np.ndarray, turns: int = 15) -> np.ndarray:
    """How likely each text is toxic, by expectation maximisation over the voters' rates.

    The given labels are one more voter, at first taken to be nearly right. Their rates are
    estimated from what the others say, as they would else confirm themselves. A voter's say is
    divided by its correlation with the others, estimated within each class."""
    belief = np.where(labels, 0.97, 0.03)
    votes = votes.astype(np.float32)
    for _ in range(turns):
        rates, shared = [], 0
        for weight in (belief, 1 - belief):
            total = weight.sum() + 2
            rate = (weight @ votes + 0.02) / total
            apart = (votes - rate) * np.sqrt(weight)[:, None].astype(np.float32)
            spread = np.sqrt((apart**2).sum(0) + 1e-3)
            shared = shared + np.clip(apart.T @ apart / spread[:, None] / spread, 0, 1) * (weight.sum() / len(votes))
            rates.append(np.clip(rate, 1e-5, 1 - 1e-5))
        share = 1 / np.maximum(shared.sum(0), 1)
        bad, good = rates
        yes, no = np.log(bad / good), np.log((1 - bad) / (1 - good))
        prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        logit = np.log(prior / (1 - prior)) + votes @ ((yes - no) * share) + (no * share).sum()
        others = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        right, wrong = ((weight @ labels + 1) / (weight.sum() + 2) for weight in (others, 1 - others))
        logit += np.where(labels, np.log(right / wrong), np.log((1 - right) / (1 - wrong)))
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def linear_weights(features: np.ndarray, target: np.ndarray, turns: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    x = np.ones((features.shape[0], features.shape[1] + 1), np.float32)
    x[:, :-1] = features
    step = 4 / max(float((x**2).sum(1).mean()), 1.0)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for turn in range(turns):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target).astype(np.float32) / len(x)
        slope[:-1] += penalty * ahead[:-1]
        new = ahead - step * slope
        ahead = new + turn / (turn + 3) * (new - weights)
        weights = new
    return weights[:-1].astype(float), float(weights[-1])


def fitted(texts: DataFrame, labels: DataFrame) -> Scorer:
    """Fit a scorer on texts (id, text) and labels (id, toxic), using ``TRAINING_ROWS`` labels at most.

    Only the texts of the drawn labels leave the scan. Labels without an id or a text are of no use;
    an id with several labels is toxic if one of them says so. Without any labels all texts score low."""
    drawn = (labels.where("id is not null and toxic is not null").orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
             .groupBy("id").agg(F.max("toxic").alias("toxic")))
    sample = stored(texts.select("id", text_or_empty().alias("text")).join(F.broadcast(drawn), "id").select("text", "toxic"),
                    "toxicity")
    entries = lexicon(sample)

    def votes_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            doc, at, patterns = _votes(batch.column(0), entries)
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            every = [np.append(at[a:b], len(entries) + np.flatnonzero(own)).astype(np.int32)
                     for a, b, own in zip(cuts, cuts[1:], patterns)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(every, pa.list_(pa.int32()))], names=["toxic", "votes"])

    rows = sample.mapInArrow(votes_cast, "toxic boolean, votes array<int>").toArrow().combine_chunks()
    if not rows.num_rows:
        return Scorer(np.zeros(0, np.uint64), np.zeros(PATTERNS), -4.0)
    votes = np.zeros((rows.num_rows, len(entries) + PATTERNS), bool)
    for k, own in enumerate(rows["votes"]):
        votes[k, own.as_py()] = True
    toxic = np.asarray(rows["toxic"].to_numpy(), bool)
    one, group, size = np.unique(np.packbits(votes, axis=0), axis=1, return_index=True, return_inverse=True, return_counts=True)[1:]
    votes = votes[:, one]  # voters that always agree are one voter, whose weight they share
    weights, bias = linear_weights(votes, posterior_labels(votes, toxic))
    return Scorer(entries, (weights / size)[group.ravel()], bias)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, on which nothing is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def scored(docs: DataFrame, scorer: Scorer, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row. Null and empty texts get the score of a
    text without any entry; repeated rows stay; other columns are ignored."""
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scorer.score(batch.column(1)))], names=["doc_id", "score"])

    return docs.select(F.col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")).mapInArrow(
        score, f"doc_id {kind}, score double")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scorer = fitted(docs.select(F.col("doc_id").alias("id"), "text"),
                    labels.select(F.col("doc_id").alias("id"), (F.col("toxic") == 1).alias("toxic")))
    return scored(docs, scorer).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                       (F.col("score") >= 0.3).cast("int").alias("predicted"))
