"""Neighbours found by the tree against a full comparison."""

from __future__ import annotations

import numpy as np

from cartwheel.llm.nearest import nearest, nearest_embeddings


def brute(rows: list[tuple], every: int = 100, k: int = 10) -> dict[int, list[tuple]]:
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        away = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [j for j in np.lexsort((ids, away)) if ids[j] != ids[q]][:k]
        out[int(ids[q])] = [(int(ids[j]), float(away[j])) for j in best]
    return out


def by_query(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_embeddings(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected, found = brute(rows), by_query(nearest_embeddings(spark, folder))
    assert found.keys() == expected.keys()
    hits = sum(len({x for x, _ in found[q]} & {x for x, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")  # vectors made up for the test
    good = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (100, [3.0, 1.0]), (5, [1.0, 0.0])]
    bad = [(6, None), (7, [0.0, 0.0]), (8, [nan, 1.0]), (9, [1.0, inf]), (200, [None, 1.0]), (10, [1.0]), (11, [])]
    docs = spark.createDataFrame([(*r, 1) for r in good + bad], "vec_id long, embedding array<float>, leaf int")
    assert by_query(nearest(docs)) == brute(good)
    assert nearest(docs.where("vec_id in (6, 7)")).count() == nearest(docs.limit(0)).count() == 0
