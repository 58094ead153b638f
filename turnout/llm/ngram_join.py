"""Similarity join of documents on their sets of word shingles (Jaccard similarity).

Two documents link when they share at least ``percent`` of the union of their
shingles. Links are found by rare-first prefix filtering: all shingles of the corpus
are ordered by how many documents hold them, and two documents that link must share
one among the first few of each. Most shingles occur in one document only; they come
first in that order and match nothing, so they never travel beyond the count.

1. Every distinct shingle is counted over the corpus. Shingles travel packed, a few
   bytes each. Those that a sample shows to be in many documents count as frequent
   without being sent, so that no task gets all their documents. A task holds the
   shingles of one bucket at a time.
2. Each document gets its shared shingles back, rarest first. Documents that share too
   few cannot link and are done. Equal sets become one row.
3. Documents that share a prefix shingle are compared with the most typical one among
   them first. What is connected by then is not compared again; all other pairs pass
   the length, positional and suffix filters and are verified once, by their sets.

Null texts and texts without words have no shingles and link with nothing. Rows with
equal ids count as one document per id, with the text of either. An empty table gives
an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .groups import component_ids, hand_back_memory, partitions, text_slices, with_per_key
from .shingles import mix, shingle_sets

#: Frequencies are told apart up to this one, which a frequent shingle has.
FREQUENT = 255
#: A shingle is frequent if so many of about so many sampled documents hold it.
SAMPLE_HOLDERS, SAMPLE = 20, 4096
#: Buckets that a task works through one after the other.
BUCKETS_PER_TASK = 4
#: Places of shared shingles that a task gathers before it sends them on.
GATHERED = 1 << 21
LOW48 = np.uint64((1 << 48) - 1)
#: The suffix filter compares, range by range of keys, whether two sets hold an even or odd number: one bit each in so many 64-bit words.
RANGE_WORDS = 8

PACKED = "bucket int, docs binary, sizes binary, keys binary, ranks binary"


def _row(bucket: int, docs: np.ndarray, sizes: np.ndarray, keys: np.ndarray, ranks: np.ndarray) -> dict:
    return {
        "bucket": bucket,
        "docs": docs.astype("<i8").tobytes(),
        "sizes": sizes.astype("<i8").tobytes(),
        "keys": np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes(),
        "ranks": ranks.astype(np.uint8).tobytes(),
    }


_ARROW_PACKED = pa.schema(
    [("bucket", pa.int32())] + [(n, pa.binary()) for n in ("docs", "sizes", "keys", "ranks")]
)


def _keys(data: bytes, bucket: int) -> np.ndarray:
    """48-bit keys with their bucket above them."""
    full = np.zeros((len(data) // 6, 8), np.uint8)
    full[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return full.view("<u8").ravel() | np.uint64(bucket << 48)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    """The rows of every bucket; they arrive in the order of their buckets."""
    yield from groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["bucket"])
    hand_back_memory()


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """The shingles that a sample of the documents shows to be in very many; a sorted array of bounded size."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.concatenate(list(shingle_sets(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    n = max(docs.count(), 1)
    sample = docs.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(n)) < SAMPLE)
    held = sample.select("text").mapInArrow(shingles, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = held.where(F.col("n") >= SAMPLE_HOLDERS).select("shingle").toArrow()["shingle"]
    return np.sort(found.to_numpy().view(np.uint64))


def shared_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """One row per document: doc_id, n, and where a link is possible its shared shingles, rarest first."""
    n_tasks = partitions(docs)
    buckets = min(BUCKETS_PER_TASK * n_tasks, 32_767)
    frequent = frequent_shingles(docs)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a shingle bucket: per document its id, number of shingles here, and their keys.

        Rows with bucket -1 - k go to document bucket k: all documents with their set
        sizes and frequent shingles.
        """
        for part in text_slices(batches):
            ids = part.column("doc_id").to_numpy()
            sets = list(shingle_sets(part.column("text")))
            n = np.array([len(s) for s in sets])
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), n)
            del sets
            bucket = ((hashes >> np.uint64(48)) * np.uint64(buckets) >> np.uint64(16)).astype(np.int16)
            marked = np.isin(hashes, frequent)
            order = np.argsort(bucket, kind="stable")
            order = order[~marked[order]]
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(ends)).tolist():
                own = order[ends[b] : ends[b + 1]]
                holder = owner[own]
                cut = np.flatnonzero(np.diff(holder, prepend=-1))
                rows.append(_row(b, ids[holder[cut]], np.diff(np.append(cut, len(own))), hashes[own] & LOW48, np.zeros(0)))
            # Set sizes are sent as a shingle of rank 0 whose key is the size.
            at = np.flatnonzero(marked)
            full = (hashes[at] & LOW48) | (bucket[at].astype(np.uint64) << np.uint64(48))
            rows += _to_documents(
                np.concatenate([ids, ids[owner[at]]]),
                np.concatenate([n.astype(np.uint64), full]),
                np.concatenate([np.zeros(len(ids)), np.full(len(at), FREQUENT)]),
                buckets,
            )
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_PACKED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From shingle buckets to document buckets: shingles of two documents or more, with their frequency."""
        gathered: list[tuple[np.ndarray, ...]] = []

        def sent() -> Iterator[pa.RecordBatch]:
            if gathered:
                doc, key, rank = (np.concatenate(c) for c in zip(*gathered, strict=True))
                gathered.clear()
                if len(doc):
                    yield pa.RecordBatch.from_pylist(_to_documents(doc, key, rank, buckets), schema=_ARROW_PACKED)

        for bucket, found in _by_bucket(batches):
            if bucket < 0:
                yield pa.RecordBatch.from_pylist(list(found), schema=_ARROW_PACKED)
                continue
            keys, docs = [], []
            for row in found:
                keys.append(_keys(row["keys"], bucket))
                docs.append(np.repeat(np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["sizes"], "<i8")))
            key, doc = np.concatenate(keys), np.concatenate(docs)
            del keys, docs
            order = np.argsort(key)
            key, doc = key[order], doc[order]
            times = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]])))
            rank = np.repeat(np.minimum(times, FREQUENT), times)
            shared = rank > 1
            gathered.append((doc[shared], key[shared], rank[shared]))
            if sum(len(g[0]) for g in gathered) > GATHERED:
                yield from sent()
        yield from sent()

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of a bucket with their shared shingles, rarest first."""
        for _, found in _by_bucket(batches):
            keys, docs, ranks = [], [], []
            for row in found:
                own = np.frombuffer(row["keys"], np.uint8).reshape(-1, 6)
                full = np.zeros((len(own), 8), np.uint8)
                full[:, :6], full[:, 6:] = own, np.frombuffer(row["sizes"], "<u2").view(np.uint8).reshape(-1, 2)
                keys.append(full.view("<u8").ravel())
                docs.append(np.frombuffer(row["docs"], "<i8"))
                ranks.append(np.frombuffer(row["ranks"], np.uint8))
            key, doc, rank = np.concatenate(keys), np.concatenate(docs), np.concatenate(ranks)
            del keys, docs, ranks
            place = np.lexsort((key, rank, doc))
            key, doc, rank = key[place], doc[place], rank[place]
            cut = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
            rows = []
            for a, b in zip(cut.tolist(), np.append(cut[1:], len(doc)).tolist(), strict=True):
                n = int(key[a])
                items = key[a + 1 : b][rank[a + 1 : b] > 0]
                row = {"doc_id": int(doc[a]), "n": n}
                if n and 100 * len(items) >= percent * n:
                    with np.errstate(over="ignore"):
                        row["set_key"] = int(mix(items).sum(dtype=np.uint64).view(np.int64)) if len(items) == n else None
                    row["items"] = items.view(np.int64)
                    odd = np.bincount((items % np.uint64(64 * RANGE_WORDS)).astype(np.int64), minlength=64 * RANGE_WORDS) & 1
                    row["odd"] = np.packbits(odd.astype(bool)).view(np.int64)
                rows.append(row)
                if len(rows) == 2000:
                    yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SETS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SETS)

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(n_tasks, "bucket").sortWithinPartitions("bucket")

    packed = dealt(docs.select("doc_id", "text").mapInArrow(pack, PACKED))
    counted = dealt(packed.mapInArrow(count, PACKED))
    return counted.mapInArrow(order, "doc_id bigint, n bigint, set_key bigint, items array<bigint>, odd array<bigint>")


_ARROW_SETS = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("set_key", pa.int64())]
    + [("items", pa.list_(pa.int64())), ("odd", pa.list_(pa.int64()))]
)


def _to_documents(doc: np.ndarray, key: np.ndarray, rank: np.ndarray, buckets: int) -> list[dict]:
    """Packed rows by document bucket: docs, keys and ranks side by side, the keys' upper 16 bits in sizes."""
    target = (mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int16)
    order = np.argsort(target, kind="stable")
    ends = np.searchsorted(target[order], np.arange(buckets + 1))
    rows = []
    for b in np.flatnonzero(np.diff(ends)).tolist():
        part = order[ends[b] : ends[b + 1]]
        row = _row(-1 - b, doc[part], np.zeros(0), key[part], rank[part])
        row["sizes"] = (key[part] >> np.uint64(48)).astype("<u2").tobytes()
        rows.append(row)
    return rows


def needed(n: Column, m: Column, percent: int) -> Column:
    """The least number of shared shingles with which sets of n and m shingles link."""
    return F.ceil(percent * (n + m) / (100 + percent))


def join_similar(docs: DataFrame, *, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(shared_shingles(rows.where("doc_id IS NOT NULL"), percent), "shingle-sets")

    # Equal sets: the smallest id stands for all.
    equal = sets.where("set_key IS NOT NULL").select("doc_id", "n", "set_key")
    equal = stored(with_per_key(equal, ["n", "set_key"], "doc_id", first=("min", F.col("doc_id"))), "equal-sets")
    copies = equal.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    single = sets.where("items IS NOT NULL").join(copies, F.col("doc_id") == F.col("a"), "left_anti")

    alone = (F.col("n") - F.size("items")).cast("int")  # shingles that no other document has: they come first
    prefix = F.floor((100 - percent) * F.col("n") / 100).cast("int") + 1 - alone
    odd = [F.get("odd", F.lit(k)).alias(f"odd{k}") for k in range(RANGE_WORDS)]
    described = single.select("doc_id", "n", alone.alias("alone"), *odd, F.slice("items", F.lit(1), prefix).alias("prefix"))
    columns = ["doc_id", "n", "alone", *[f"odd{k}" for k in range(RANGE_WORDS)]]
    postings = stored(
        described.where(F.size("prefix") > 0).select(*columns, F.posexplode("prefix").alias("i", "shingle")), "postings"
    )

    # First against the most typical document of each shingle: the one with the fewest shingles of its own.
    typical = with_per_key(postings, ["shingle"], "doc_id", hub=("min", F.struct(*["alone", *columns[:2], *columns[3:], "i"])))
    with_hub = typical.select(
        F.struct(*columns, "i").alias("x"), F.struct(*[F.col(f"hub.{c}").alias(c) for c in [*columns, "i"]]).alias("y")
    )
    links = stored(verified(possible(with_hub, percent), single, percent), "hub-links")
    found = component_ids(links).withColumnRenamed("node", "doc_id")

    # Then every pair that is not yet connected.
    labelled = postings.join(found, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    spans = with_per_key(
        labelled, ["shingle"], "doc_id", low=("min", F.col("component_id")), high=("max", F.col("component_id"))
    )
    left = stored(spans.where("low < high").select("shingle", "component_id", F.struct(*columns, "i").alias("x")), "open")
    other = left.select("shingle", F.col("component_id").alias("other_id"), F.col("x").alias("y"))
    pairs = left.join(other, "shingle").where(F.col("component_id") < F.col("other_id"))
    more = verified(possible(pairs, percent), single, percent)

    edges = stored(links.union(more).union(copies), "links")
    components = component_ids(edges)
    return sets.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of the pairs x, y that pass the length, positional and suffix filters."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    least = needed(x("n"), y("n"), percent)
    length = (100 * x("n") >= percent * y("n")) & (100 * y("n") >= percent * x("n"))
    # Shared shingles stand before this one, here, or after it; i counts from the first shared one.
    after = F.least(x("n") - x("alone") - x("i"), y("n") - y("alone") - y("i"))
    positional = F.least(x("i"), y("i")) + after >= least
    # A range that is odd in one set only holds a shingle that the other set lacks.
    lacking = sum((F.bit_count(x(c).bitwiseXOR(y(c))) for c in (f"odd{k}" for k in range(RANGE_WORDS))), x("alone") + y("alone"))
    suffix = x("n") + y("n") - lacking >= 2 * least
    passed = pairs.where((x("doc_id") != y("doc_id")) & length & positional & suffix)
    ends = F.least(x("doc_id"), y("doc_id")).alias("a"), F.greatest(x("doc_id"), y("doc_id")).alias("b")
    return passed.select(*ends).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really link. Shingles of one document only cannot be shared, so the others suffice."""
    own = sets.select("doc_id", "n", "items")
    # A document in very many pairs gives its set once per salt.
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("a", "b"), F.lit(partitions(pairs))))
    for side in ("a", "b"):
        given = salted.select(side, "salt").distinct().join(own, F.col(side) == F.col("doc_id"))
        given = given.select(side, "salt", F.col("n").alias(f"n_{side}"), F.col("items").alias(f"items_{side}"))
        salted = salted.join(given, [side, "salt"])
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return salted.where(shared >= needed(F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
