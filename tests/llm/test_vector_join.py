"""The vector range join against the cosines of all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData

from turnout.llm import vector_join
from turnout.llm.queries import similar_vectors
from turnout.llm.vector_join import join_vectors

from .made import components

SCHEMA = "vec_id bigint, embedding array<double>, label int, cell string, n bigint, first string"


def expected(rows, cosine=0.98):
    usable = [
        (i, np.array(v, float), label)
        for i, v, label in rows
        if v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    ]
    links = []
    degree = {i: 0 for i, _, _ in rows}
    for k, (a, v, x) in enumerate(usable):
        for b, w, y in usable[k + 1 :]:
            if x == y and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= cosine:
                links.append((a, b))
                degree[a] += 1
                degree[b] += 1
    found = components(list(degree), links)
    return {i: (degree[i], found[i], found[i] == i) for i in degree}


def actual(df):
    rows = df.collect()
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}
    assert len(found) == len(rows)
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "c", 1, "f") for i, v, label in rows], SCHEMA)


def test_clusters_of_all_widths(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in range(3):
        for _ in range(25):
            centre = rng.normal(size=16)
            for spread in (0, 0, 0.02, 0.04, 0.05, 0.06, 0.08):  # some pairs lie on either side of the threshold
                v = centre + spread * rng.normal(size=16) * 2
                rows.append((len(rows), (v * rng.uniform(0.1, 9)).tolist(), label))
    same = rng.normal(size=16).tolist()
    rows += [(len(rows) + i, same, 1) for i in range(200)]  # one vector holds a large share of the rows
    assert actual(join_vectors(frame(spark, rows))) == expected(rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.01]]
    rows = [(i, v, label) for i, (v, label) in enumerate([(v, x) for v in odd for x in (1, None, 2)])]
    assert actual(join_vectors(frame(spark, rows))) == expected(rows)
    assert join_vectors(frame(spark, [])).collect() == []
    assert actual(join_vectors(frame(spark, [(1, None, 1)]))) == {1: (0, 1, True)}


def test_landed_vectors(spark, small_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert actual(similar_vectors(spark, small_dir)) == expected(rows)


def test_no_task_holds_a_whole_label(spark, monkeypatch):
    """In 64 dimensions the pivots keep hardly any vectors apart; the groups stay small all the same."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(300, 64))
    rows = [(i, (centres[i % 300] + 0.05 * rng.normal(size=64)).tolist(), 1) for i in range(1200)]
    rows += [(7, rng.normal(size=64).tolist(), 1) for _ in range(300)]  # one id with many vectors, none near another
    monkeypatch.setattr(vector_join, "BLOCK", 100)
    monkeypatch.setattr(vector_join, "VECTORS_PER_PIVOT", 300)
    largest, apply = [], GroupedData.applyInArrow

    def watched(groups, func, schema):
        sizes = apply(groups, lambda table: pa.table({"n": [table.num_rows]}), "n bigint")
        largest.append(max(r["n"] for r in sizes.collect()))
        return apply(groups, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", watched)
    found = join_vectors(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r["vec_id"]: r["n_links"] for r in found} == {i: n for i, (n, _, _) in expected(rows).items()}
    assert largest and max(largest) < 2 * 100 * 1.5  # blocks are dealt by hash, so their sizes vary


def test_repeated_ids_keep_their_rows(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (None, [1.0, 0.0], 1), (3, None, 1), (3, None, 1)]
    found = join_vectors(frame(spark, rows)).collect()
    assert sorted((r["vec_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (1, 1), (1, 1), (1, 1), (2, 1), (3, 3), (3, 3)]
