"""Quality counts and license notices against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cartwheel.llm.licenses import CONTAINED, PHRASES, TEMPLATES, scan_documents, scanned
from cartwheel.llm.quality import accepted, judge_documents, judged

#: Made up for the test.
ODD = ["", None, " \t\n ", "a a a a a", "one two three one two three four\n\n x\n x\n\x0b\n x", "é" * 7 + " #|<>*!?",
       "Under THE mit-license; under the MIT license x", "munder the mit license", "CC BY\nNC cc-by-nc", "cc by ncé",
       "Apache License, Version 2.0 and more under the gnu General Public License version 3 licensed now",
       "apache license version 2é", "Kelvin K under the mit license", "the of under mit " * 40]


def rows_of(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in docs}


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(k, x, "en", None, 1) for k, x in enumerate(ODD)],
                                 "doc_id long, text string, lang string, source string, n_words int")


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_quality_counts(spark, odd_docs, sf001):
    for found, texts in ((judged(odd_docs).select("doc.doc_id", "*").drop("doc"), dict(enumerate(ODD))),
                         (judge_documents(spark, sf001), rows_of(spark, sf001))):
        got = {r.doc_id: r for r in found.collect()}
        assert got.keys() == texts.keys()
        for k, text in texts.items():
            assert tuple(got[k])[1:7] == counts(text or ""), text
            assert not (got[k].kept and got[k].base_failed)


def test_clean_documents_stay_and_junk_goes(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    found = [(r.kept, labels[r.doc_id]) for r in judge_documents(spark, sf001).collect()
             if r.doc_id in labels and not r.base_failed]
    clean, junk = [k for k, good in found if good], [k for k, good in found if not good]
    assert sum(clean) >= 0.97 * len(clean)
    assert sum(junk) <= 0.3 * len(junk)


def test_much_junk_does_not_become_usual(spark):
    draw, rows = random.Random(7), []  # texts and sources made up for the test
    for source, size, share in (("clean", 1200, 0), ("some", 300, 0.3), ("most", 300, 0.7), ("small", 100, 0.3)):
        for k in range(size):
            junk = k < share * size
            words = [f"w{draw.randrange(10**6)}" + "#" * (junk and draw.random() < 0.9) for _ in range(60)]
            rows.append((" ".join(words), "en", source, junk))
    found = judged(spark.createDataFrame(rows, "text string, lang string, source string, junk boolean"))
    assert found.where("kept = doc.junk").count() == 0


def test_accepted_keeps_columns(odd_docs):
    assert accepted(odd_docs).schema == odd_docs.schema
    assert accepted(odd_docs.limit(0)).count() == 0


def notices(text: str) -> tuple:
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    places = [(k, name) for p, name in PHRASES.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
    base, labels = {name for _, name in places}, set()
    lines = [set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line)) for line in low.split("\n")]
    for name, template in TEMPLATES:
        wanted, run = set(template.split()), 2 * len(template.split())
        runs = [set(words[k:k + run]) for k in range(max(len(words) - run + 1, 1))]
        if any(len(held & wanted) >= CONTAINED * len(wanted) - 1e-9 for held in lines + runs):
            labels.add(name)
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)))


def test_license_notices(spark, odd_docs, sf001):
    for found, texts in ((scanned(odd_docs), dict(enumerate(ODD))), (scan_documents(spark, sf001), rows_of(spark, sf001))):
        got = {r.doc_id: r for r in found.collect()}
        assert got.keys() == texts.keys()
        for k, text in texts.items():
            assert tuple(got[k])[1:7] == notices(text or ""), text
            assert 0 <= got[k].score <= 1
    assert scanned(odd_docs.limit(0)).count() == 0


def test_wrapped_license_notices(spark):
    draw = random.Random(11)  # texts around the notices made up for the test
    texts, names = [], []
    for name, template in TEMPLATES:
        for before in (0, 50, 100, 1000):
            words = [f"w{draw.randrange(10**6)}" for _ in range(before)] + template.split() + ["end"] * 70
            texts.append("\n".join(" * " + " ".join(words[k:k + 3]) for k in range(0, len(words), 3)))
            names.append(name)
        texts.append("\n".join(x + " other" * 40 for x in template.split()))
        names.append("")
    found = scanned(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: r.labels.split(",") for r in found}
    assert [k for k, name in enumerate(names) if name not in got[k]] == []
    assert {r.doc_id: r.labels for r in found} == {k: notices(x)[-1] for k, x in enumerate(texts)}
