"""Helpers for keys that may hold a large share of all rows, classes of linked rows, and batches of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.components import connected_components


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_per_key(rows: DataFrame, keys: list[str], spread: str, **aggregates: tuple[str, Column]) -> DataFrame:
    """``rows`` with aggregates over all rows of their keys, each given as (name of the aggregate function, column).

    The function must combine its own results (min, max, sum). A key's rows are
    spread over as many salts as there are partitions, by the hash of ``spread``, so
    no task gets a whole key: only one row per key and salt meets in one place.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(partitions(rows))))
    part = salted.groupBy(*keys, "_salt").agg(*[getattr(F, f)(c).alias(a) for a, (f, c) in aggregates.items()])
    whole = part.groupBy(*keys).agg(*[getattr(F, f)(a).alias(a) for a, (f, _) in aggregates.items()])
    spread_out = part.select(*keys, "_salt").join(whole, keys)
    return salted.join(spread_out, [*keys, "_salt"]).drop("_salt")


def hand_back_memory() -> None:
    """Return freed memory to the system: Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``size`` bytes of ``text``, so that a worker needs little memory; no text is cut."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < batch.num_rows:
            held = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, held + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
    hand_back_memory()


def component_ids(edges: DataFrame) -> DataFrame:
    """(node, component_id) for every node of ``edges`` (a, b): the smallest node reachable by links."""
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()
    return connected_components(nodes, edges).select("node", F.col("component").alias("component_id"))
