"""Hard negatives against the scores of all pairs, and the bounds that the codes give."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from turnout.llm import blocks
from turnout.llm.hard_negatives import mine_hard_negatives
from turnout.llm.sign_codes import Codes, Queries

SCHEMA = "vec_id bigint, embedding array<double>, label int, cell string, score int, signs string, n bigint"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "c", 1, "s", 2) for i, v, label in rows], SCHEMA)


def expected(rows, every=5, k=5):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), x) for i, v, x in rows if i is not None and x is not None and v]
    found = set()
    for i, v, label in rows:
        if i % every:
            continue
        scored = sorted((-int(v @ w), j, x) for j, w, x in rows if j != i)
        for top, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [(s, j) for s, j, x in scored if x != label and 80 * -top <= 100 * -s <= 100 * -top]
            found |= {(i, positive, r, j, -top, -s) for r, (s, j) in enumerate(near[:k], 1)}
    return found


def mined(df, every=5):
    rows = [tuple(r) for r in mine_hard_negatives(df, anchors=F.col("vec_id") % every == 0).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("dims", [3, 64, 70])
def test_bounds_hold_and_sharpen(dims):
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=(200, dims)) * rng.uniform(0, 1000, (200, 1))
    vectors[0] = 0
    queries = np.vstack([rng.normal(size=(10, dims)), vectors[:5]])
    exact, widths = queries @ vectors.T, []

    def worth(query, low, high):
        score = exact.ravel()  # nothing is dropped, so the pairs stay in order
        assert (low <= score).all() and (score <= high).all()
        widths.append((high - low).mean())
        return np.ones(len(query), bool)

    Queries(queries).candidates(Codes.of(vectors), np.ones(exact.shape, bool), worth)
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[0] / 4


def test_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * rng.normal(size=16)).tolist(), i % 5) for i in range(300)]
    same = centres[0].tolist()
    rows += [(300 + i, same, i % 2) for i in range(150)]  # many copies of one vector, with ties everywhere
    want = expected(rows)
    assert want and mined(frame(spark, rows)) == want
    monkeypatch.setattr(blocks, "QUERY_BLOCK", 20)  # the same from many small blocks
    monkeypatch.setattr(blocks, "ROW_BLOCK", 50)
    assert mined(frame(spark, rows)) == want


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1e30, 1.0], [1.0], [0.0, 0.0], [1.0, 0.5], [1.0, 0.5], [0.9, 0.5], [-1.0, 0.0]]
    rows = [(i, v, x) for i, (v, x) in enumerate([(v, x) for x in (1, 2, None) for v in odd])] + [(None, [1.0, 1.0], 1)]
    usable = [(i, v, x) for i, v, x in rows if v and len(v) == 2 and all(y is not None and abs(y) < 1e9 for y in v)]
    want = expected(usable, every=1)
    assert want and mined(frame(spark, rows), every=1) == want
    assert mined(frame(spark, [])) == set()
    assert mined(frame(spark, [(5, [1.0], 1), (5, [2.0], 1)])) == set()  # one id counts once
