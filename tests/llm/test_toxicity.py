"""Toxicity scores: held-out labels, a plain version of the model, odd rows."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm.toxicity import SURPRISE, fitted, lexicon, posterior_labels, score_documents, scored
from cartwheel.llm.words import Words


def test_held_out_labels(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = score_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert len(toxic) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def _made_up_texts(n: int = 400) -> list[tuple[int, str, bool]]:
    """Invented texts; a fifth is toxic, with an insult of three letters or one with changing ends."""
    dice = random.Random(5)
    harmless = ["".join(dice.choices("abcdeÄß", k=dice.randint(1, 9))) for _ in range(60)]
    rows = []
    for k in range(n):
        words = dice.choices(harmless, k=dice.randint(3, 30))
        if k % 5 == 0:
            words.insert(dice.randrange(len(words)), dice.choice(["Zzq", "krumpel" + dice.choice(["", "s", "haft"])]))
        rows.append((k, " ".join(words), k % 5 == 0))
    return rows


def _plain_lexicon(rows: list[tuple[int, str, bool]]) -> set[str]:
    """The lexicon as loops over words."""
    counts: dict[bytes, list[int]] = {}
    for _, text, toxic in rows:
        words = [re.sub(rb"[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(rb"[A-Za-z\x80-\xff]+", text.encode())]
        for stem in {w for w in words} | {w[:size] for w in words for size in (4, 5, 6, 8) if len(w) >= size}:
            counts.setdefault(stem, [0, 0])[toxic] += 1
    bad_texts = sum(toxic for _, _, toxic in rows)
    good_texts = len(rows) - bad_texts
    found = set()
    for stem, (good, bad) in counts.items():
        surprise = sum(2 * k * math.log(k / ((good + bad) * n / len(rows)))
                       for k, n in ((bad, bad_texts), (good, good_texts)) if k)
        if surprise > SURPRISE and bad / bad_texts > 5 * good / good_texts:
            found.add(stem)
    return found


def test_lexicon_like_plain_counts(spark):
    rows = _made_up_texts()
    expected = _plain_lexicon(rows)
    assert {b"zzq", b"krumpel", b"krum"} <= expected
    found = lexicon(spark.createDataFrame(rows, "id int, text string, toxic boolean").repartition(5))
    assert found.tolist() == sorted(Words(pa.array([w.decode("latin-1") for w in expected])).hashes().tolist())


def test_short_insult_is_found(spark):
    docs = spark.createDataFrame(_made_up_texts(), "id int, text string, toxic boolean")
    scores = scored(docs, fitted(docs, docs), "id").join(docs, F.col("doc_id") == docs.id).collect()
    assert all((r.score >= 0.3) == r.toxic for r in scores)


def test_posterior_like_plain_loops():
    """One voter that is often right, a copy of it, one that guesses, and labels with mistakes."""
    dice = np.random.default_rng(3)
    truth = dice.random(300) < 0.3
    first = truth ^ (dice.random(300) < 0.1)
    votes = np.stack([first, first, dice.random(300) < 0.5], axis=1)
    labels = truth ^ (dice.random(300) < 0.05)
    belief = [0.97 if x else 0.03 for x in labels]
    for _ in range(15):
        rates, right, shared = [], [], [[0.0] * 3 for _ in range(3)]
        for weights in (belief, [1 - b for b in belief]):
            total = sum(weights)
            rate = [(sum(w for w, v in zip(weights, votes) if v[j]) + 0.02) / (total + 2) for j in range(3)]
            spread = [[sum(w * (v[i] - rate[i]) * (v[j] - rate[j]) for w, v in zip(weights, votes)) for j in range(3)] for i in range(3)]
            for i in range(3):
                for j in range(3):
                    likeness = spread[i][j] / math.sqrt((spread[i][i] + 1e-3) * (spread[j][j] + 1e-3))
                    shared[i][j] += min(max(likeness, 0), 1) * total / 300
            rates.append(rate)
        share = [1 / max(sum(column), 1) for column in zip(*shared)]
        prior = sum(belief) / 300
        logits = [math.log(prior / (1 - prior)) + sum(
            share[j] * math.log(rates[0][j] / rates[1][j] if v[j] else (1 - rates[0][j]) / (1 - rates[1][j])) for j in range(3))
            for v in votes]
        others = [1 / (1 + math.exp(-x)) for x in logits]
        for weights in (others, [1 - b for b in others]):
            right.append((sum(w for w, x in zip(weights, labels) if x) + 1) / (sum(weights) + 2))
        belief = [1 / (1 + math.exp(-x - math.log(right[0] / right[1] if y else (1 - right[0]) / (1 - right[1]))))
                  for x, y in zip(logits, labels)]
    assert np.allclose(posterior_labels(votes, labels), belief, atol=1e-3)


def test_odd_rows(spark):
    rows = [(1, "you vile wretch", True, 1), (2, None, False, 2), (2, "", False, 2), (None, "fine words", False, 3),
            (4, "vile " * 300_000, True, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, score int")  # made up for the test
    texts = docs.withColumnRenamed("doc_id", "id")
    for labels in (texts, texts.limit(0), texts.where("toxic"), texts.withColumn("toxic", F.lit(None).cast("boolean"))):
        found = scored(docs, fitted(texts, labels)).collect()
        assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert scored(docs.limit(0), fitted(texts.limit(0), texts)).count() == 0
