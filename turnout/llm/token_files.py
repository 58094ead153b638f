"""Token ids of a corpus as bit-packed blocks, written and read by Spark.

Every id takes the fewest bits that can hold the vocabulary (16 for 49,408 ids). A
block holds the ids of whole documents in ascending document order, with the end of
each document inside it, so one document can be unpacked without the others. Blocks
are rows of a Parquet table: ``part`` and ``first`` (ids before the block within its
part) place them in the corpus.

Null and empty texts hold the end id alone. Rows with equal ids stay separate and
are ordered by their text; rows without an id come first. An empty table gives an
empty file set, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .groups import text_slices
from .tokens import ENCODED_BYTES, load_encoder

BLOCK_SCHEMA = (
    "part int, first bigint, n_ids bigint, bits int, doc_ids array<bigint>, doc_ends array<bigint>, payload binary"
)


def id_bits(vocab_size: int) -> int:
    """The fewest bits that hold every id below ``vocab_size``."""
    return max(1, int(vocab_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits (at most 32) each, lowest bit first; 8 ids fill ``bits`` bytes."""
    lanes = np.zeros((-(-len(ids) // 8), 8), "<u8")
    lanes.reshape(-1)[: len(ids)] = ids
    out = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * bits, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for k in range(-(-(bits + shift) // 8)):
            out[:, byte + k] |= (value >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack_ids(payload: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Ids ``start`` to ``start + count`` of a payload, without unpacking those before them."""
    low = start * bits // 8
    data = payload[low : (start + count) * bits // 8 + 1] + bytes(8)
    at = np.arange(start, start + count, dtype=np.int64) * bits - 8 * low
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))[at >> 3]  # the 8 bytes from each byte on
    return ((words >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = 65_536,
) -> None:
    """Encode ``docs`` in ascending id order, each text followed by ``end_id``, into a new table at ``path``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = load_encoder(tokenizer_path), TaskContext.get().partitionId()
        bits, end, first = id_bits(encoder.vocab_size), end_id.to_bytes(4, "little"), 0
        doc_ids, doc_ends, held, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            payload = pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)
            row = {"part": part, "first": first, "n_ids": size, "bits": bits}
            row |= {"doc_ids": doc_ids, "doc_ends": doc_ends, "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

        for batch in text_slices(batches, ENCODED_BYTES):
            encoded, ends = encoder.encode_all(batch.column("text"))
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends, strict=True):
                ids = encoded[a:b].tobytes() + end
                size += len(ids) // 4
                doc_ids.append(doc_id)
                doc_ends.append(size)
                held.append(ids)
                if size >= block_ids:
                    yield block()
                    first += size
                    doc_ids, doc_ends, held, size = [], [], [], 0
        if doc_ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


_ARROW_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("first", pa.int64()),
        ("n_ids", pa.int64()),
        ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_ends", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the table at ``path``: doc_id, start (ids of all documents before it), ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["payload"], row["bits"], 0, row["n_ids"]).tobytes()
                starts = [0, *row["doc_ends"][:-1]]
                texts = [ids[4 * a : 4 * b] for a, b in zip(starts, row["doc_ends"], strict=True)]
                places = pa.array([row["start"] + a for a in starts], pa.int64())
                columns = [pa.array(row["doc_ids"], pa.int64()), places, pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition, so its size is that of a task list.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    placed = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("before") + F.col("first"))
    columns = placed.select("start", "n_ids", "bits", "doc_ids", "doc_ends", "payload")
    return columns.mapInArrow(documents, "doc_id bigint, start bigint, ids binary")
