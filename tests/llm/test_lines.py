"""Repeated lines against a comparison of all pairs."""

from __future__ import annotations

import glob
import os
import random

import pyarrow as pa
from pyspark.sql import functions as F

from cartwheel.llm import lines as repeated
from cartwheel.llm.common import passing_tables, stored
from cartwheel.llm.lines import deduplicated, without_repeated_lines


def brute(texts: dict[int, str | None]) -> dict[int, str]:
    kept, groups, out = [], {}, {}
    runs = {}
    places = [(k, n, x) for k in sorted(texts) for n, x in enumerate((texts[k] or "").split("\n")) if x.strip(" \t\v\f\r")]
    for x in {x for _, _, x in places}:
        runs[x] = {x[i:i + 8] for i in range(max(len(x) - 7, 1))}
        groups[x] = x
    names = sorted(runs)

    def root(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for i, x in enumerate(names):
        for y in names[:i]:
            if len(runs[x] & runs[y]) >= 0.8 * len(runs[x] | runs[y]):
                groups[root(x)] = root(y)
    seen, gone = set(), set()
    for k, n, x in places:
        if root(x) in seen:
            gone.add((k, n))
        seen.add(root(x))
    for k, text in texts.items():
        out[k] = "\n".join(x for n, x in enumerate((text or "").split("\n")) if (k, n) not in gone)
    return out


def test_near_and_equal_lines(spark):
    draw = random.Random(3)  # texts made up for the test
    lines = [" ".join(f"w{draw.randrange(10**5)}" for _ in range(30)) for _ in range(40)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\n \n", 4: "short\nshort\nshore\né\né"}
    for k in range(10, 60):
        own = [draw.choice(lines) for _ in range(6)]
        texts[k] = "\n".join(x.replace(x[40:44], "ÉÈ", 1) if draw.random() < 0.5 else x for x in own)
    docs = spark.createDataFrame([(t, k, 1, 2) for k, t in texts.items()], "text string, doc_id long, line int, id int")
    kept = deduplicated(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id: r.text for r in kept.collect()} == brute(texts)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_parities_never_rule_out_a_link(spark):
    draw = random.Random(5)  # texts made up for the test
    texts = []
    for size in (8, 9, 30, 300, 3000):
        text = "".join(draw.choice("ab cdeé") for _ in range(size))
        for _ in range(12):
            at = draw.randrange(size)
            texts += [text, text[:at] + "x" + text[at + 1:], text[:at], text + text[at:]]
    runs, counts = repeated._characters(pa.array(texts))
    full = counts > 0
    texts = [x for x, y in zip(texts, full) if y]
    hints = repeated.parities(runs, counts[full]).view("int64").tolist()
    sets = [{x.encode()[k:k + 8] for k in range(len(x.encode()) - 7)} for x in texts]
    links = [(hints[i], hints[k]) for i in range(len(sets)) for k in range(i)
             if len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])]
    assert len(links) > 100
    possible = spark.createDataFrame(links, "a array<long>, b array<long>").select(
        F.min(repeated.may_be_similar(F.col("a"), F.col("b"))))
    assert possible.first()[0]


def test_close_parities_never_rule_out_a_link(spark):
    draw = random.Random(6)  # texts made up for the test
    text = "".join(draw.choice("ab cdeé") for _ in range(2000))
    texts = [text, *(text[:at] + "x" * 9 + text[at + 9:] for at in range(0, 1900, 100)), text[:1700], text[300:]]
    runs, counts = repeated._characters(pa.array(texts))
    hints = repeated.parities(runs, counts, repeated.CLOSER_WORDS).view("int64").tolist()
    sets = [{x.encode()[k:k + 8] for k in range(len(x.encode()) - 7)} for x in texts]
    pairs = [(hints[i], hints[k], len(sets[i] & sets[k]) >= 0.8 * len(sets[i] | sets[k])) for i in range(len(sets)) for k in range(i)]
    found = spark.createDataFrame(pairs, "a array<long>, b array<long>, link boolean").withColumn(
        "possible", repeated.still_may_be_similar(F.col("a"), F.col("b")))
    assert found.where("link").count() > 100
    assert found.where("link and not possible").count() == 0


def test_large_groups_of_lines_almost_similar_make_few_pairs(spark, monkeypatch):
    draw = random.Random(7)  # texts made up for the test
    letters = "abcdefghijklmnopqrstuvwxyz"
    line, rows = "".join(draw.choice(letters) for _ in range(1500)), []
    for k in range(200):
        own = list(line)
        for at in draw.sample(range(1500), 34):  # any two share about 0.55 of their runs
            own[at] = draw.choice(letters)
        rows.append((k, "".join(own)))
    compared = []

    def counted(df, job, lasting=False):
        out = stored(df, job, lasting)
        if job == "line-pairs":
            compared.append(out.count())
        return out

    monkeypatch.setattr(repeated, "stored", counted)
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = brute(dict(rows))
    assert {r.doc_id: r.text for r in found.select("rest.doc_id", "text").collect()} == kept
    assert 0 < sum(compared) < 2000


def test_lines_just_similar_enough(spark):
    draw = random.Random(8)  # texts made up for the test
    rows = []
    for k in range(1000):
        line = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(207))
        rows += [(2 * k, line), (2 * k + 1, line[:60] + "######" + line[66:150] + "@@" + line[152:])]
    found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_removed != rest.doc_id % 2").count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rows = [(1, "a line that is repeated"), (2, "first\na line that is repeated"), (2, "other\nstands nowhere else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # made up for the test
    found = without_repeated_lines(docs).select("rest.doc_id", "text", "n_removed").collect()
    assert sorted(map(tuple, found)) == [(1, rows[0][1], 0), (2, "first", 1), (2, rows[2][1], 0)]


def test_only_the_repeats_stay_stored(spark):
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob.glob(f"{root}/cartwheel/*"))
    docs = spark.createDataFrame([(k, f"line {k}\na line that is repeated") for k in range(9)], "doc_id long, text string")
    found = deduplicated(docs)
    made = set(glob.glob(f"{root}/cartwheel/*")) - before
    assert [os.path.basename(x).rpartition("-")[0] for x in made] == ["repeated-lines"]
    assert found.where("text like '%repeated'").count() == 1


def test_very_long_lines(spark):
    draw = random.Random(9)  # texts made up for the test
    long = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(1_000_000))
    texts = [long, long[:-9] + "the end!!", long[::-1], "x\n" + long[5:], "é" * 600_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in deduplicated(docs).collect()} == {0: long, 1: "", 2: texts[2], 3: "x", 4: texts[4]}


def test_stored_tables_leave_no_shuffle_files(spark):
    def files() -> int:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return sum("shuffle_" in x for x in disk.getAllFiles().mkString("\n").split("\n"))

    before = files()
    assert stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts").count() == 7
    # The count's own shuffle has one file and an index for each task.
    assert files() <= before + 4


def test_passing_tables_are_deleted_and_lasting_ones_stay(spark):
    with passing_tables(spark):
        passing = stored(spark.range(5), "passing")
        lasting = stored(passing.where("id > 1"), "lasting", lasting=True)
    after = stored(spark.range(3), "after")
    folders = [os.path.dirname(x.inputFiles()[0]) for x in (lasting, after)]
    assert all(map(os.path.isdir, (x.removeprefix("file://") for x in folders)))
    assert lasting.count() == after.count() == 3
    names = os.listdir(os.path.dirname(folders[0].removeprefix("file://")))
    assert not any(x.startswith("passing-") for x in names)
