"""Repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import pyarrow as pa

from cartwheel.llm import repeats
from cartwheel.llm.repeats import repeated_passages, unrepeated, without_repeats

WORD = r"[^\x20\x09-\x0D]+"


def brute(texts: dict[int, str]) -> dict[int, tuple]:
    words = {k: re.findall(WORD, text or "") for k, text in texts.items()}
    earliest: dict[tuple, int] = {}
    for k in sorted(words):
        for i in range(len(words[k]) - 12):
            earliest.setdefault(tuple(words[k][i:i + 13]), k)
    out = {}
    for k, own in words.items():
        gone = {i + j for i in range(len(own) - 12) if earliest[tuple(own[i:i + 13])] < k for j in range(13)}
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        out[k] = len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def test_all_documents(spark, sf001, monkeypatch):
    monkeypatch.setattr(repeats, "BIN_BYTES", 200_000)  # many bins and shelves
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r[0]: tuple(r)[1:] for r in repeated_passages(spark, sf001).collect()}
    expected = brute(texts)
    assert found == expected
    assert any(x[1] for x in expected.values())


def test_odd_rows(spark):
    run = " ".join(f"w{k}" for k in range(13))  # made up for the test
    texts = {1: f"a {run} b", 2: f"\n{run}\t", 3: None, 4: "", 5: "short", 6: f"x y z {run} {run}", 7: run.upper(), -3: "é " * 40}
    docs = spark.createDataFrame([(t, k, 1) for k, t in texts.items()], "text string, doc_id long, bin int")
    found = without_repeats(docs, joined=True).collect()
    assert {r.rest.doc_id: (r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in found} == brute(texts)
    kept = unrepeated(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id: r.text for r in kept.collect()}[1] == texts[1]
    assert without_repeats(docs.limit(0)).count() == 0


def test_finding_words_takes_little_memory():
    text = "some words of a text made up for the test " * 200
    table = pa.table({"id": pa.array(range(800)), "text": [text] * 800})
    tracemalloc.start()
    found = repeats._Bin(table)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.hashes) == 800 * 200 * 10
    assert most < 16 * 800 * len(text)
