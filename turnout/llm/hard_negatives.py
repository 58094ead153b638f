"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors become integers, so that scores and ties are exact. Every anchor first finds
its best rows of the same label, its positives. A negative of a positive is a row of
another label whose score lies between ``low_percent`` percent of the positive's score
and that score itself; the best ones are returned.

Both searches read one-bit codes of the rows (:mod:`sign_codes`). They bound the score
of every pair, and only the pairs whose bounds leave the question open are scored.
Anchors and rows meet in bounded blocks, whatever the size of a label.

Rows without an id or label and unusable vectors (:func:`blocks.usable_vectors`) take no
part. Zero vectors score 0 with every row. Scores are longs: vectors longer than 2^31 after the change to integers take no part.
An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from turnout.sources.scratch import scratch_path

from .blocks import best_of_each, compare_blocks, matrix, places, usable_vectors
from .sign_codes import Codes, Queries

#: Queries compared with a block of rows at a time.
AT_ONCE = 32
FOUND = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"


def encode_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (vec_id, label, vector) with the codes of their vectors."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = Codes.of(matrix(batch["vector"]))
                signs = pa.array(codes.signs.reshape(batch.num_rows, -1).view("<i8").tolist(), pa.list_(pa.int64()))
                extra = [signs, pa.array(codes.alignment.tolist(), pa.list_(pa.float64())), pa.array(codes.length)]
                names = [*batch.schema.names, "signs", "alignment", "length"]
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names)

    plain = rows.select("vec_id", "label", "vector")
    codes = [("signs", ArrayType(LongType())), ("alignment", ArrayType(DoubleType())), ("length", DoubleType())]
    schema = StructType([*plain.schema.fields, *[StructField(*c) for c in codes]])
    return plain.mapInArrow(encode, schema)


def _codes(table: pa.Table) -> Codes:
    alignment = matrix(table["alignment"])
    signs = matrix(table["signs"]).view("<u8").reshape(*alignment.shape, -1)
    return Codes(signs, alignment, table["length"].to_numpy())


def _label_masks(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(same label, other id) for every pair of an anchor and a row."""
    labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode()
    codes = labels.indices.to_numpy()
    same = codes[: len(anchors), None] == codes[len(anchors) :]
    return same, anchors["vec_id"].to_numpy()[:, None] != rows["vec_id"].to_numpy()


def find_positives(anchors: DataFrame, rows: DataFrame, n_anchors: int, k: int) -> DataFrame:
    """The anchors with their best ``k`` rows of the same label in ``positives`` (score, id), best first."""

    def compare(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(found):
            codes, exact, ids = _codes(found), matrix(found["vector"]), found["vec_id"].to_numpy()
            for some in (asked.slice(i, AT_ONCE) for i in range(0, len(asked), AT_ONCE)):
                same, other = _label_masks(some, found)
                vectors = matrix(some["vector"])

                def worth(query: np.ndarray, low: np.ndarray, high: np.ndarray, n: int = len(some)) -> np.ndarray:
                    """Pairs that k others of the anchor do not surely beat."""
                    order = np.lexsort((-low, query))
                    last = order[places(query[order]) == k - 1]
                    least = np.full(n, -np.inf)
                    least[query[last]] = low[last]
                    return high >= least[query]

                query, vector = Queries(vectors).candidates(codes, same & other, worth)
                score = np.einsum("nd,nd->n", vectors[query], exact[vector])
                best = best_of_each(query, score, ids[vector], k)
                out.append((some["vec_id"].to_numpy()[query[best]], ids[vector[best]], score[best]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["anchor_id", "positive_id", "score"])

    found = compare_blocks(anchors, rows, n_anchors, compare, "anchor_id bigint, positive_id bigint, score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    lists = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "score", "positive_id"))).alias("positives"))
    return anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")


def find_negatives(anchors: DataFrame, rows: DataFrame, n_anchors: int, k: int, low_percent: int) -> DataFrame:
    """The best ``k`` negatives in each pair of blocks for every anchor and each of its ``positives``."""

    def compare(asked: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(found):
            codes, exact, ids = _codes(found), matrix(found["vector"]), found["vec_id"].to_numpy()
            for some in (asked.slice(i, AT_ONCE) for i in range(0, len(asked), AT_ONCE)):
                same, other = _label_masks(some, found)
                vectors, anchor_ids = matrix(some["vector"]), some["vec_id"].to_numpy()
                positives = [[(p["score"], p["positive_id"]) for p in row] for row in some["positives"].to_pylist()]
                # One column a positive; where an anchor has fewer, no score lies in the range.
                most = max(map(len, positives))
                tops = np.array([[s for s, _ in row] + [-1] * (most - len(row)) for row in positives])

                def worth(query: np.ndarray, low: np.ndarray, high: np.ndarray, tops: np.ndarray = tops) -> np.ndarray:
                    """Pairs whose score may lie in the range of one of the positives."""
                    return np.any([(100 * high >= low_percent * top[query]) & (low <= top[query]) for top in tops.T], axis=0)

                query, vector = Queries(vectors).candidates(codes, ~same & other, worth)
                score = np.einsum("nd,nd->n", vectors[query], exact[vector])
                for place, top in enumerate(tops.T):
                    least = np.array([-(-low_percent * int(t) // 100) for t in top])  # rounded up, without overflow
                    fits = np.flatnonzero((score >= least[query]) & (score <= top[query]) & (top[query] >= 0))
                    fits = fits[best_of_each(query[fits], score[fits], ids[vector[fits]], k)]
                    q = query[fits]
                    positive = np.array([row[place][1] if place < len(row) else 0 for row in positives])
                    out.append((anchor_ids[q], positive[q], ids[vector[fits]], top[q], score[fits]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return compare_blocks(anchors, rows, n_anchors, compare, FOUND)


def mine_hard_negatives(
    vectors: DataFrame,
    *,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    ``anchors`` is a condition on ``vec_id``. A component x is compared as floor(``scale`` * x).
    """
    spark = vectors.sparkSession
    usable, _ = usable_vectors(vectors, id_col, vector_col, F.col(label_col).alias("label"))
    scaled = F.transform("vector", lambda x: F.floor(F.lit(scale).cast("double") * x))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    whole = usable.where(F.col("label").isNotNull()).withColumn("vector", scaled).where(squares <= 2.0**62)
    path = scratch_path(spark, "vector-codes")
    encode_rows(whole).withColumn("cell", F.lit(0)).write.parquet(path)
    rows = spark.read.parquet(path)

    asked = rows.where(anchors).select("vec_id", "label", "vector", "cell")
    n_anchors = max(asked.count(), 1)
    positive_path = scratch_path(spark, "positives")
    find_positives(asked, rows, n_anchors, positives).write.parquet(positive_path)
    found = find_negatives(spark.read.parquet(positive_path), rows, n_anchors, negatives, low_percent)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
