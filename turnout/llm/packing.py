"""Packing of documents into training sequences of a fixed window with little padding.

Every document is encoded, followed by an end id and cut into full windows and one
shorter piece. Which pieces share a sequence is decided from the histogram of piece
lengths alone, whose size is the window's: length combinations of up to three pieces
that fill a window are enumerated, non-negative least squares finds how often each
should repeat, the counts are rounded down to what the histogram holds, and what is
left is packed greedily, longest first. A piece then finds its place from its rank
among the pieces of its length.

Null and empty texts give a piece of the end id alone. Repeated rows are packed one
by one, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .groups import text_slices
from .tokens import ENCODED_BYTES, load_encoder

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: its document, place there, ids, and its sequence and offset in it."""
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    cut_pieces(docs, tokenizer_path, end_id, window, id_col, text_col).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECE_SCHEMA).parquet(path)

    # Rank among all pieces of a length: those of earlier partitions, then the place within its own.
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))

    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = place_finder(plan_sequences(histogram, window))
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", "ids"
    )


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int, id_col: str, text_col: str
) -> DataFrame:
    """The pieces of every document, each with its place among those of its length in its partition."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = load_encoder(tokenizer_path), TaskContext.get().partitionId(), Counter()
        end = end_id.to_bytes(4, "little")
        for batch in text_slices(batches, ENCODED_BYTES):
            rows = []
            encoded, ends = encoder.encode_all(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends, strict=True):
                ids = encoded[a:b].tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, zlib.crc32(piece), total, part, seen[length], piece))
                    seen[length] += 1
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW_PIECE, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_PIECE)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


_ARROW_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids_crc32", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def fill_patterns(lengths: list[int], window: int, common: int = 48) -> list[tuple[int, ...]]:
    """Combinations of at most three lengths that fill the window, or leave the least room.

    Pairs cover every length; triples join each length with the ``common`` first ones.
    """
    present = np.array(sorted(lengths))

    def largest(room: int) -> int | None:
        """The largest length present that fits into ``room``."""
        k = int(np.searchsorted(present, room, "right")) - 1
        return int(present[k]) if k >= 0 else None

    found = {(a,) for a in lengths}
    for a in lengths:
        if b := largest(window - a):
            found.add(tuple(sorted((a, b), reverse=True)))
            for c in lengths[:common]:
                if a + c < window and (d := largest(window - a - c)):
                    found.add(tuple(sorted((a, c, d), reverse=True)))
    return sorted(found, reverse=True)


def repeat_counts(patterns: list[tuple[int, ...]], histogram: dict[int, int], rounds: int = 300) -> np.ndarray:
    """Non-negative x that minimises |A x - h|, A[l, p] being how often pattern p uses length l.

    All entries are non-negative, so scaling x by (A'h) / (A'A x) lowers the error at
    every step and keeps x non-negative.
    """
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    used = np.array([n for p in patterns for n in p])
    h = np.zeros(max(histogram) + 1)
    h[list(histogram)] = list(histogram.values())
    wanted = np.bincount(owner, h[used], len(patterns))
    x = wanted / np.bincount(owner, minlength=len(patterns)) / 8 + 1e-9
    for _ in range(rounds):
        got = np.bincount(used, x[owner], len(h))
        x *= wanted / np.maximum(np.bincount(owner, got[used], len(patterns)), 1e-12)
    return x


def plan_sequences(histogram: dict[int, int], window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of a sequence in order, number of such sequences) that use up the histogram exactly."""
    left = {n: c for n, c in histogram.items() if c > 0}
    plan = [((window,), left.pop(window))] if window in left else []
    if left:
        patterns = fill_patterns(sorted(left, key=lambda n: (-left[n], n)), window)
        counts = repeat_counts(patterns, left)
        room = np.array([window - sum(p) for p in patterns])
        for k in np.lexsort((-counts, room)):
            uses = Counter(patterns[k])
            if room[k] > window // 64:  # too much padding: its pieces go to the greedy part
                continue
            if n := min(int(counts[k] + 0.5), *(left[a] // m for a, m in uses.items())):
                plan.append((patterns[k], n))
                for a, m in uses.items():
                    left[a] -= m * n
    rest = sorted(n for n, c in left.items() if c)
    while rest:
        lengths, room = [], window
        taken: Counter[int] = Counter()
        for a in reversed(rest):
            m = min(left[a], room // a)
            if m:
                taken[a] = m
                lengths += [a] * m
                room -= m * a
        n = min(left[a] // m for a, m in taken.items())
        plan.append((tuple(lengths), n))
        for a, m in taken.items():
            left[a] -= m * n
        rest = [a for a in rest if left[a]]
    return plan


def place_finder(plan: list[tuple[tuple[int, ...], int]]):
    """A column function of (length, rank) that gives sequence_id and offset by the plan.

    The plan has at most a few entries per length, whatever the size of the corpus.
    """
    used: Counter[int] = Counter()
    entries, first = [], 0
    for lengths, n in plan:
        ends = np.cumsum([0, *lengths])[:-1].tolist()
        for a, m in Counter(lengths).items():
            offset = ends[lengths.index(a)]  # equal lengths stand next to each other
            entries.append((a, used[a], m, first, offset))
            used[a] += m * n
        first += n
    entries.sort()
    a, since, m, seq, offset = (np.array(c, np.int64) for c in (zip(*entries, strict=True) if entries else [[]] * 5))
    keys = (a << 44) + since
    assert all(x < y for x, y in pairwise(keys.tolist()))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, rank):
        import pandas as pd

        n, r = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        k = np.searchsorted(keys, (n << 44) + r, "right") - 1
        turn, slot = np.divmod(r - since[k], m[k])
        return pd.DataFrame({"sequence_id": seq[k] + turn, "offset": offset[k] + slot * n})

    return place
