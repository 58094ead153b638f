"""Near-duplicate vectors by an exact metric range join on cosine similarity.

Unit vectors with cosine s lie sqrt(2 - 2s) apart, so the cosine threshold is a
radius. Pivots partition the vectors of a label: a vector belongs to the cell of its
nearest pivot, and visits every earlier cell that can hold a neighbour of it. By the
triangle inequality these are the cells whose pivot is at most two radii further away
than its own. In many dimensions that is nearly every cell, so a cell may have most of
a label as members. Its own vectors and its members are therefore dealt into blocks,
and each pair of blocks joins independently: no task holds more than two blocks.

Equal vectors become one row with a count before the join, so a vector that a third
of all rows share costs one comparison. Vectors that are null, zero or hold null or
non-finite components, and those without a label, link with nothing. Rows with equal
ids are vectors of one item: each keeps its row and counts the links of all. An empty table gives an empty result, and other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .groups import component_ids, with_per_key

#: Pivots of a label: one for so many vectors, at most so many.
VECTORS_PER_PIVOT, MAX_PIVOTS = 2048, 64
#: Vectors of a block, on average; a task compares two blocks at a time.
BLOCK = 4096
#: Keeps rounding from hiding a neighbour at the very edge of a cell.
SLACK = 1e-6


def unit_vectors(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of unit length in double precision, from lists of one length."""
    values = pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def choose_pivots(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Pivots by (label, dimensions): a bounded sample of the vectors, the ones with the smallest hashes."""
    sizes = vectors.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    hashed = vectors.select("label", "dims", F.struct(F.xxhash64("vector"), "vector").alias("v"))
    smallest = hashed.groupBy("label", "dims").agg(F.min("v").alias("v"))  # every label has one at least
    share = F.least(F.lit(1.0), F.lit(MAX_PIVOTS) / F.col("n"), F.lit(1.0) / VECTORS_PER_PIVOT)
    scale = 1 << 40
    some = hashed.join(F.broadcast(sizes), ["label", "dims"]).where(F.pmod(F.col("v.col1"), F.lit(scale)) < share * scale)
    found: dict[tuple[int, int], list] = {}
    for r in smallest.union(some.select("label", "dims", "v")).distinct().toLocalIterator():
        found.setdefault((r["label"], r["dims"]), []).append(r["v"]["vector"])
    return {k: unit_vectors(pa.array(v)) for k, v in found.items()}


def join_vectors(
    vectors: DataFrame,
    *,
    cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it is the first of its component)."""
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    path = scratch_path(spark, "vector-classes")
    # All copies of a vector are one class, named by its smallest id.
    with_per_key(
        rows.where(usable & F.col("vec_id").isNotNull()), ["label", "vector"], "vec_id",
        first=("min", F.col("vec_id")), low=("min", F.lit(1)), copies=("sum", F.lit(1)),
    ).drop("low").write.parquet(path)
    members = spark.read.parquet(path)
    classes = members.where("vec_id = first").dropDuplicates(["vec_id", "label", "vector"]).select(
        "vec_id", "label", "vector", "copies", F.size("vector").alias("dims")
    )

    pivots = choose_pivots(classes)
    found_path = scratch_path(spark, "vector-links")
    cells = assign_cells(classes, pivots, float(np.sqrt(2 - 2 * cosine)))
    join_cells(cells, cosine).write.parquet(found_path)
    found = spark.read.parquet(found_path)

    # Every pair of neighbours meets in one cell and counts for both.
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("near"))
    components = component_ids(found.where("other <> vec_id").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    near = members.select("vec_id", "first", "copies").join(
        counts.withColumnRenamed("vec_id", "first"), "first", "left"
    )
    linked = near.join(components, F.col("first") == F.col("node"), "left").select(
        "vec_id",
        (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    )
    # Every row is on one side: no join by id, which may repeat.
    others = rows.where(~usable | F.col("vec_id").isNull())
    every = linked.unionByName(others.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id")))
    return every.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def assign_cells(classes: DataFrame, pivots: dict[tuple[int, int], np.ndarray], radius: float) -> DataFrame:
    """Every class once at home and once per earlier cell that it visits."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, dims = batch.column("label").to_pylist(), batch.column("dims").to_pylist()
            cells: list[list[str]] = [[] for _ in labels]
            for key in set(zip(labels, dims, strict=True)):
                at = [i for i, k in enumerate(zip(labels, dims, strict=True)) if k == key]
                own = unit_vectors(batch.column("vector").take(pa.array(at)))
                away = np.sqrt(np.maximum(2 - 2 * own @ pivots[key].T, 0))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * radius + SLACK
                for i, h, row in zip(at, home.tolist(), near, strict=True):
                    cells[i] = [f"{key[0]}/{key[1]}/{h}", *(f"{key[0]}/{key[1]}/{c}" for c in np.flatnonzero(row[:h]))]
            columns = [batch.column(c) for c in ("vec_id", "vector", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(cells, pa.list_(pa.string()))], ["vec_id", "vector", "copies", "cells"])

    schema = "vec_id bigint, vector array<double>, copies bigint, cells array<string>"
    placed = classes.mapInArrow(assign, schema)
    return placed.select("vec_id", "vector", "copies", F.posexplode("cells").alias("visit", "cell"))


def pair_blocks(cells: DataFrame) -> DataFrame:
    """The members of every pair of blocks (cell, own_block, block).

    A cell's own vectors are dealt over own blocks, and all its members over blocks. A
    row is ``own`` where it belongs to the own block of the pair, ``member`` where it
    belongs to the other one, and can be both.
    """
    n_own, n_all = F.count_if(F.col("visit") == 0), F.count(F.lit(1))
    sizes = cells.groupBy("cell").agg(
        F.ceil(n_own / BLOCK).cast("int").alias("own_blocks"), F.ceil(n_all / BLOCK).cast("int").alias("blocks")
    )
    # One row per pivot, and the pivots were in one place before.
    dealt = cells.join(F.broadcast(sizes.where("own_blocks > 0")), "cell")
    hashed = F.xxhash64("vec_id", "vector")  # an id can have many vectors
    own_block = F.when(F.col("visit") == 0, F.pmod(hashed, F.col("own_blocks")).cast("int"))
    placed = dealt.withColumn("at_own", own_block).withColumn("at", F.pmod(hashed, F.col("blocks")).cast("int"))

    def pair(own, other):
        return F.struct(own.alias("own_block"), other.alias("block"))

    as_member = F.transform(F.sequence(F.lit(0), F.col("own_blocks") - 1), lambda k: pair(k, F.col("at")))
    as_own = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: pair(F.col("at_own"), k))
    pairs = F.when(F.col("visit") == 0, F.array_union(as_own, as_member)).otherwise(as_member)
    return placed.withColumn("pair", F.explode(pairs)).select(
        "cell", "pair.own_block", "pair.block", "vec_id", "copies", "vector",
        (F.col("visit") > 0).alias("visiting"),
        F.coalesce(F.col("at_own") == F.col("pair.own_block"), F.lit(False)).alias("own"),
        (F.col("at") == F.col("pair.block")).alias("member"),
    )


def join_cells(cells: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, other, n): links that connect each pair of blocks, and the copies of the neighbours found there in n."""

    def join(table: pa.Table) -> pa.Table:
        ids, copies, visiting = (table[c].to_numpy() for c in ("vec_id", "copies", "visiting"))
        vectors = unit_vectors(table["vector"])
        own, member = (np.flatnonzero(table[c].to_numpy()) for c in ("own", "member"))
        others, total = vectors[member].T, np.zeros(len(ids), np.int64)
        group, links = np.arange(len(ids)), []
        for k in range(0, len(own), 256):
            some = own[k : k + 256]
            near = vectors[some] @ others >= cosine
            near[some[:, None] == member] = False
            row, col = np.nonzero(near)
            a, b = some[row], member[col]
            np.add.at(total, a, copies[b])
            # Own vectors count each other from both sides, visitors are seen from here only.
            np.add.at(total, b[visiting[b]], copies[a[visiting[b]]])
            for x, found in zip(some[np.unique(row)], np.split(b, np.flatnonzero(np.diff(row)) + 1), strict=False):
                links += _connect(group, x, found)
        counted = np.flatnonzero(total)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        columns = [np.concatenate(x) for x in ((ids[counted], ids[a]), (ids[counted], ids[b]), (total[counted], np.zeros(len(a), np.int64)))]
        return pa.table(columns, schema=_ARROW_LINKS)

    pairs = pair_blocks(cells).groupBy("cell", "own_block", "block")
    return pairs.applyInArrow(join, "vec_id bigint, other bigint, n bigint")


_ARROW_LINKS = pa.schema([("vec_id", pa.int64()), ("other", pa.int64()), ("n", pa.int64())])


def _connect(group: np.ndarray, x: int, found: np.ndarray) -> list[tuple[int, int]]:
    """Merges the groups of ``found`` into that of ``x``; returns one link for each group that was apart."""
    apart = found[group[found] != group[x]]
    if not len(apart):
        return []
    merged, first = np.unique(group[apart], return_index=True)
    group[np.isin(group, merged)] = group[x]
    return [(x, y) for y in apart[first]]
