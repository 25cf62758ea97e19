"""Divergence of sources against reference SQL and sums over all terms."""

from __future__ import annotations

import tracemalloc

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from oracle import diff, same_rows

from cartwheel.llm.common import text_slices
from cartwheel.llm.divergence import (
    SOURCE_DIVERGENCE_SQL, Sources, corrections, divergence, gap, shares, source_divergence, tree_of,
)
from cartwheel.llm.words import NO_LETTERS, Words


def reference(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return con.execute(SOURCE_DIVERGENCE_SQL).fetchall()


def test_tables_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = [tuple(r) for r in source_divergence(spark, folder).collect()]
        want = reference(f"{folder}/documents.parquet")
        assert same_rows(got, want), diff(got, want)


#: Made up for the test: null and empty fields, letter case, repeated rows, one very long text.
ROWS = ([(k, "Tea tea ÉTÉ été x-y", "en", "a") for k in range(12)] + [(k, "tea cake", "en", "b") for k in range(11)]
        + [(40, None, "en", "c"), (41, "tea", None, None), (42, "", "de", "a"), (43, "123 !?", "de", None),
           (44, "cake " * 300_000, "en", "b"), (45, "rare", "en", "c")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[-4:], []])
def test_small_tables_match_sql(spark, scratch, rows):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, source string, term int")
    docs.write.parquet(scratch + "/documents")
    got = [tuple(r) for r in divergence(docs.repartition(3)).collect()]
    want = reference(scratch + "/documents/*.parquet")
    assert same_rows(got, want), diff(got, want)


COUNTS = st.integers(2, 5).flatmap(lambda k: st.lists(
    st.lists(st.sampled_from([0, 0, 1, 2, 900]), min_size=k, max_size=k), min_size=1, max_size=30))


@settings(max_examples=200, deadline=None)
@given(COUNTS)
def test_tree_corrections_equal_sums_over_terms(counts):
    table = np.array(counts, np.int64)
    terms, total = table.shape
    lang = np.zeros(total, np.int64)
    sources = Sources([("", str(k)) for k in range(total)], lang, lang, lang + total - 1, table.sum(0) + 2 * terms)
    rows = sorted(x for x in ([(s, n) for s, n in enumerate(row) if n] for row in counts) if x)
    none = shares(lang, sources.weight)
    value = terms * gap(none[:, None], none[None])
    if rows:
        items = np.array([x for row in rows for x in row])
        starts = np.cumsum([0, *map(len, rows)])
        tree = tree_of(starts, items[:, 0], items[:, 1], np.ones(len(rows), np.int64))
        for key, more in zip(*corrections(tree, sources)):
            a, b = divmod(int(key), total)
            value[a, b] += more
            value[b, a] += more
    share = shares(table, sources.weight)
    assert (value == sum(gap(row[:, None], row[None]) for row in share)).all()


def test_shares_are_exact_for_large_counts():
    n, weight = np.array([10 ** 14, 3], np.int64), np.array([7 * 10 ** 14 + 1, 11], np.int64)
    assert shares(n, weight).tolist() == [1 + 10 ** 9 * (int(a) + 2) // int(b) for a, b in zip(n, weight)]


def test_terms_of_many_texts_take_little_memory():
    texts = pa.RecordBatch.from_arrays([pa.array(["some words of a text " * 50] * 20_000)], names=["text"])
    tracemalloc.start()
    for part in text_slices(iter([texts])):
        Words(part.column(0), lower=True, between=NO_LETTERS).hashes()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
