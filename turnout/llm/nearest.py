"""Approximate nearest neighbours by inner product, with a k-means tree searched best bin first.

A tree of centres is fitted to a sample of about ``SAMPLE`` components and every
vector is put into one of its leaves. A query visits leaves through a priority queue:
the open node whose centre has the largest product with the query comes next. How many
leaves it visits is measured: some queries are also compared with all rows, and the
visits widen until the share of their true neighbours that lie in visited leaves
reaches ``recall``. Within a leaf, products are exact.

Equal vectors are one point of the tree, named by its smallest id, so a vector that a
third of all rows share is compared once. A point keeps its k + 1 smallest ids: no
other copy can be among the k nearest, ties going to the smaller id.

Rows without an id, zero vectors and unusable vectors (:func:`blocks.usable_vectors`)
take no part. A query never finds its own id. An empty table gives an empty
result, and other columns are ignored.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .blocks import best_of_each, compare_blocks, matrix, usable_vectors
from .groups import with_per_key

#: Children of a node, components of the vectors that the tree is fitted to, and queries that calibrate it.
BRANCHES, SAMPLE, CALIBRATION = 8, 2**21, 256
#: Levels of the tree: at least two, another one when leaves would hold more rows than this, four at most.
LEAF_ROWS = 8192


@dataclass(frozen=True)
class Tree:
    """The centres of all nodes, the root first, and the children of each node; a leaf has none."""

    centres: np.ndarray
    below: list[list[int]]

    @classmethod
    def fit(cls, vectors: np.ndarray, levels: int) -> Tree:
        centres, below = [vectors.mean(axis=0)], []
        members = deque([(vectors, 0)])
        while members:  # in the order of the nodes' numbers
            inside, level = members.popleft()
            below.append([])
            if level < levels and len(inside) > BRANCHES:
                found, nearest = _k_means(inside)
                below[-1] = list(range(len(centres), len(centres) + len(found)))
                centres += list(found)
                members += [(inside[nearest == k], level + 1) for k in range(len(found))]
        return cls(np.array(centres), below)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector, down the nearest centres."""
        at = np.zeros(len(vectors), np.int64)
        for node, below in enumerate(self.below):
            inside = np.flatnonzero(at == node)
            if below and len(inside):
                at[inside] = np.array(below)[_distances(vectors[inside], self.centres[below]).argmin(axis=1)]
        return at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that ``query`` visits, best bin first."""
        closeness = self.centres @ query
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            for child in self.below[node]:
                heapq.heappush(queue, (-closeness[child], child))
            if not self.below[node]:
                found.append(node)
        return found


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, less the squared length of each vector."""
    return (centres * centres).sum(axis=1) - 2 * vectors @ centres.T


def _k_means(vectors: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres of the clusters of ``vectors``, none of them empty, and the cluster of each vector."""
    centres = vectors[np.linspace(0, len(vectors) - 1, BRANCHES).astype(int)]
    for _ in range(rounds):
        _, nearest = np.unique(_distances(vectors, centres).argmin(axis=1), return_inverse=True)
        sums = np.zeros((nearest.max() + 1, vectors.shape[1]))
        np.add.at(sums, nearest, vectors)
        centres = sums / np.bincount(nearest)[:, None]
    return centres, nearest


def _sampled(points: DataFrame, n: int, most: int) -> DataFrame:
    """About ``most`` of the ``n`` points, chosen by hash."""
    return points.where(F.pmod(F.xxhash64(F.lit(most), "vec_id"), F.lit(max(n, 1))) < most)


def _calibrate(points: DataFrame, queries: DataFrame, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit until ``recall`` of the true neighbours of the given queries lie in them."""
    asked = queries.select("vec_id", "vector").collect()  # about CALIBRATION rows
    if not asked:
        return 1
    ids, vectors = np.array([r["vec_id"] for r in asked]), np.array([r["vector"] for r in asked])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, score, leaf = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                near = vectors @ matrix(batch["vector"]).T
                near[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                best = np.argpartition(-near, min(k, batch.num_rows) - 1, axis=1)[:, :k]
                query = np.concatenate([query, np.repeat(np.arange(len(ids)), best.shape[1])])
                score = np.concatenate([score, np.take_along_axis(near, best, axis=1).ravel()])
                leaf = np.concatenate([leaf, batch["cell"].to_numpy()[best].ravel()])
                kept = best_of_each(query, score, leaf, k)
                query, score, leaf = query[kept], score[kept], leaf[kept]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(leaf)], ["query", "score", "cell"])

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    found = points.mapInArrow(nearest, "query bigint, score double, cell bigint").where(F.col("score") > float("-inf"))
    true = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).select("query", "cell").collect()
    if not true:
        return 1
    turns = [{leaf: turn for turn, leaf in enumerate(tree.visits(v, len(tree.centres)))} for v in vectors]
    needed = np.sort([turns[r["query"]][r["cell"]] + 1 for r in true])
    visits = 1
    while np.searchsorted(needed, visits, side="right") < recall * len(needed):
        visits += 1
    return visits


def _compare(k: int):
    def compare(asked: pa.Table, found: pa.Table) -> pa.Table:
        """The k best points for each query, scored on the original vectors."""
        out = []
        if len(asked) and len(found):
            vectors, ids = matrix(found["vector"]), found["vec_id"].to_numpy()
            for some in (asked.slice(i, 128) for i in range(0, len(asked), 128)):
                queries = matrix(some["vector"])
                near = queries @ vectors.T
                last = min(k, len(ids))
                least = np.partition(near, len(ids) - last, axis=1)[:, len(ids) - last, None]
                # A little below the last place, as the order of additions can change the last digits.
                query, point = np.nonzero(near >= least - 1e-12 * np.abs(near).max(axis=1, keepdims=True))
                score = (queries[query] * vectors[point]).sum(axis=1)
                best = best_of_each(query, score, ids[point], k)
                out.append((some["vec_id"].to_numpy()[query[best]], ids[point[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(columns, names=["query", "point", "score"])

    return compare


def search_vectors(
    vectors: DataFrame,
    *,
    queries: Column,
    k: int = 20,
    recall: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each row that ``queries`` selects.

    ``queries`` is a condition on ``vec_id``; nearness is the largest inner product, ties to the smaller id.
    """
    spark = vectors.sparkSession
    rows, dims = usable_vectors(vectors, id_col, vector_col)
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    path = scratch_path(spark, "vector-points")
    with_per_key(rows, ["vector"], "vec_id", point=("min", F.col("vec_id")), low=("min", F.lit(1))).drop("low").write.parquet(path)
    members = spark.read.parquet(path)
    firsts = members.where("vec_id = point").select("vec_id", "vector")

    n = firsts.count()
    levels = 2 + (n > BRANCHES**2 * LEAF_ROWS) + (n > BRANCHES**3 * LEAF_ROWS)
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = _sampled(firsts, n, max(SAMPLE // dims, 1)).union(firsts.limit(1))
    tree = Tree.fit(matrix(sample.toArrow()["vector"]), levels)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array(tree.leaves(matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "cell"])

    leaf_path = scratch_path(spark, "vector-leaves")
    firsts.mapInArrow(assign, "vec_id bigint, vector array<double>, cell bigint").write.parquet(leaf_path)
    points = spark.read.parquet(leaf_path)

    asked = members.where(queries).select(F.col("vec_id").alias("query_id"), F.col("point").alias("query"))
    distinct = firsts.join(asked, F.col("vec_id") == F.col("query"), "left_semi")
    n_queries = distinct.count()
    visits = _calibrate(points, _sampled(distinct, n_queries, CALIBRATION), tree, k, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = pa.array([tree.visits(v, visits) for v in matrix(batch["vector"])], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "cells"])

    visiting = distinct.mapInArrow(visit, "vec_id bigint, vector array<double>, cells array<bigint>")
    visiting = visiting.select("vec_id", "vector", F.explode("cells").alias("cell"))
    near = compare_blocks(visiting, points, max(n_queries, 1), _compare(k + 1), "query bigint, point bigint, score double")
    best = _first(near, ["query"], "point", k + 1)

    # From points to rows, each query without itself.
    copies = _first(members.select("point", "vec_id").withColumn("score", F.lit(0)), ["point"], "vec_id", k + 1)
    found = _first(best.join(copies.drop("score"), "point"), ["query"], "vec_id", k + 1)
    each = asked.join(found, "query").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _first(rows: DataFrame, keys: list[str], tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), tie)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")
