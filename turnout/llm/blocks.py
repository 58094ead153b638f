"""Vectors compared in bounded blocks: a stated set of queries against all rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Queries and rows that a task compares at a time, on average.
QUERY_BLOCK, ROW_BLOCK = 1024, 16384


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, *more: Column) -> tuple[DataFrame, int]:
    """(vec_id, vector in double precision, more columns) of the comparable rows, and their dimensions.

    Rows without an id, and vectors that are null, empty or hold null or non-finite
    components take no part. Of the others, those of the most frequent length do (the
    longest of equally frequent ones), as vectors of different lengths have no product.
    Rows of one id count once, with the greatest vector.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *more)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    lengths = rows.groupBy(F.size("vector").alias("dims")).agg(F.count(F.lit(1)).alias("n"))
    dims = lengths.agg(F.max_by("dims", F.struct("n", "dims"))).first()[0] or 0
    greatest = F.max(F.struct(*[c for c in rows.columns if c != "vec_id"])).alias("r")
    return rows.where(F.size("vector") == dims).groupBy("vec_id").agg(greatest).select("vec_id", "r.*"), dims


def matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def compare_blocks(
    queries: DataFrame, rows: DataFrame, n_queries: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``compare(queries, rows)`` for every block of queries and every block of rows of the same ``cell``.

    Both sides have ``vec_id``, ``vector`` and ``cell``; a query can visit many cells. A
    cell of any size is dealt into blocks, so no task holds more than one of each side.
    The cells, a few thousand at most, are known to every task with their sizes.
    """
    sizes = F.broadcast(rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / ROW_BLOCK).alias("_blocks")))
    dealt = F.xxhash64("vec_id", "vector")
    query_blocks = -(-n_queries // QUERY_BLOCK)
    asked = (
        queries.join(sizes, "cell")
        .withColumn("_query", F.pmod(dealt, F.lit(query_blocks)))
        .withColumn("_row", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    )
    found = (
        rows.join(sizes, "cell")
        .withColumn("_row", F.pmod(dealt, F.col("_blocks")))
        .withColumn("_query", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1).cast("bigint"))))
    )
    # The queries are often some of the rows: new names keep their columns apart.
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    keys = ["cell", "_query", "_row"]
    return asked.groupBy(*keys).cogroup(found.groupBy(*keys)).applyInArrow(compare, schema)


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, best first, ties by id."""
    order = np.lexsort((ids, -score, group))
    return order[places(group[order]) < k]


def places(group: np.ndarray) -> np.ndarray:
    """Place of every element within its group, from 0; the elements of a group are adjacent."""
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    return np.arange(len(group)) - np.repeat(starts, np.diff(starts, append=len(group)))
