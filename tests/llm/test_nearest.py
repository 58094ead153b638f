"""The tree search against a comparison with all rows: recall, scores and order."""

import numpy as np
from pyspark.sql import functions as F

from turnout.llm import blocks, nearest
from turnout.llm.nearest import search_vectors

SCHEMA = "vec_id bigint, embedding array<double>, label int, cell string, score int, point string, query bigint"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "c", 1, "p", 2) for i, v in rows], SCHEMA)


def found(df, k=20, every=10, **options):
    by_query = {}
    for r in search_vectors(df, queries=F.col("vec_id") % every == 0, k=k, **options).orderBy("query_id", "rank").collect():
        by_query.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(by_query[r["query_id"]])
    return by_query


def expected(rows, k=20, every=10):
    vectors = [(i, np.array(v, float)) for i, v in rows]
    out = {}
    for i, v in vectors:
        if i % every == 0:
            near = sorted((-float((v * w).sum()), j) for j, w in vectors if j != i)[:k]
            if near:
                out[i] = [(j, -s) for s, j in near]
    return out


def test_recall_on_vectors_without_clusters(spark, monkeypatch):
    """Random directions of different lengths are the hardest case for a tree."""
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=24) * rng.uniform(0.5, 2)).tolist()) for i in range(4000)]
    want, got = expected(rows), found(frame(spark, rows))
    assert want.keys() == got.keys() and all(len(v) == 20 for v in got.values())
    hits = sum(len({j for j, _ in want[q]} & {j for j, _ in got[q]}) for q in want)
    assert hits / (20 * len(want)) >= 0.9
    by_id = {i: np.array(v) for i, v in rows}
    for q, near in got.items():
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in near], [by_id[q] @ by_id[j] for j, _ in near], rtol=0, atol=1e-12)
    visited = []
    calibrate = nearest._calibrate
    monkeypatch.setattr(nearest, "_calibrate", lambda *a: visited.append(calibrate(*a)) or visited[-1])
    found(frame(spark, rows), recall=0.5)
    found(frame(spark, rows), recall=0.95)
    assert visited[0] < visited[1]  # a higher recall widens the visits


def test_all_leaves_give_the_exact_result(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist()) for i in range(600)]  # many ties and copies
    rows = [(i, v) for i, v in rows if any(v)]
    rows += [(600 + i, [2.0, 2.0, 2.0, 2.0, 2.0, 2.0]) for i in range(300)]  # one vector holds a third of all rows
    want = expected(rows)
    assert found(frame(spark, rows), recall=1.0) == want
    monkeypatch.setattr(blocks, "QUERY_BLOCK", 10)
    monkeypatch.setattr(blocks, "ROW_BLOCK", 20)
    assert found(frame(spark, rows), recall=1.0) == want


def test_odd_vectors(spark):
    nan = float("nan")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [1.0], [1.0, 2.0], [1.0, 2.0], [3.0, -1.0]]
    rows = list(enumerate(odd)) + [(None, [1.0, 1.0])]
    assert found(frame(spark, rows), every=1) == expected(list(enumerate(odd))[6:], every=1)
    assert found(frame(spark, [])) == {}
    assert found(frame(spark, [(10, [1.0])])) == {}
    assert found(frame(spark, [(10, [1.0]), (10, [2.0]), (11, [5.0])])) == {10: [(11, 10.0)]}
