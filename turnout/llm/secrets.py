"""Secret scanning with corpus-wide ownership of every candidate.

Three patterns find candidates in whole texts. The hash of each candidate is then
counted over the corpus by distinct repositories and owners: a value that several
owners hold is a copied example, a value of a single owner is treated as live. Owners
that only hold copies of one passage with the value in it count as one: a leaked file
stays a leak however often it is copied. Live values are also found where no pattern
matches them, as a bare token or as the part of one after ``=``, ``:`` or ``/``
(``reuse`` spans). Texts are read once; what is compared travels with the candidates.

Null and empty texts have no spans. Rows without a repository or owner count as one
unnamed repository or owner. Repeated rows do not change what is live. An empty
table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .groups import text_slices

#: Patterns by kind, the least length of their group 2 or whole match, in the order in which equal starts are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "reuse")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Long tokens with a digit: what a secret looks like without a keyword before it.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}")
_DIGIT = re.compile(rb"[0-9]")

#: Passages are copies when one of these ranges of words before or after a value is equal.
AROUND = ((0, 8), (8, 16))
#: Fewer words are equal by chance. So many characters are searched for the words.
LEAST_WORDS, REACH = 5, 300
_WORD = re.compile(r"[^\W_]+")

SPAN = "struct<start:int,kind:int,end:int,value:string,value_start:int,near:array<bigint>>"


def surroundings(text: str, start: int, end: int) -> list[int]:
    """Hashes of the words around a value; copies of a passage share one at least."""
    found = []
    sides = _WORD.findall(text[max(0, start - REACH) : start])[::-1], _WORD.findall(text[end : end + REACH])
    for side, words in enumerate(sides):
        for a, b in AROUND:
            if len(words[a:b]) >= LEAST_WORDS:
                raw = f"{side} {a} {' '.join(words[a:b]).lower()}".encode()
                found.append(int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little", signed=True))
    return found


def bare_tokens(text: str) -> set[tuple[int, int]]:
    """(start, end) of bare tokens, of what follows their first ``=``, and of their parts between ``=`` and ``/``."""
    found = set()
    for m in BARE.finditer(text):
        token, start = m[0], m.start()
        cuts = [-1, *[i for i, c in enumerate(token) if c in "=/"], len(token)]
        parts = [(0, len(token)), (token.find("=") + 1, len(token)), *[(a + 1, b) for a, b in pairwise(cuts)]]
        found |= {(start + a, start + b) for a, b in parts if b - a >= 12}
    return found


def candidates(text: str, raw: bytes) -> list[tuple[int, int, int, str, int, list[int]]]:
    """(start, kind, end, SHA-256 of the value, where the value starts, surroundings) of every span, by start and kind."""
    found = []
    lower = raw.lower()
    if any(k in lower for k in _KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2], m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end(), m[0], m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0], m.start()) for m in HEX.finditer(text)]
    if _DIGIT.search(raw):
        taken = {(x[4], x[2]) for x in found}
        found += [(a, 3, b, text[a:b], a) for a, b in bare_tokens(text) - taken]
    return [(a, k, b, hashlib.sha256(v.encode()).hexdigest(), s, surroundings(text, s, b)) for a, k, b, v, s in sorted(found)]


def scan_candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per document: doc_id, repository, owner and its candidate spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct(
            [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
            + [("value", pa.string()), ("value_start", pa.int32()), ("near", pa.list_(pa.int64()))]
        )
        names = [f.name for f in kind]
        for batch in text_slices(batches):
            spans = []
            for raw in batch.column("text").cast(pa.binary()).to_pylist():
                raw = raw or b""
                spans.append([dict(zip(names, x, strict=True)) for x in candidates(raw.decode("utf-8", "replace"), raw)])
            keep = ["doc_id", "repository", "owner"]
            columns = [*[batch.column(c) for c in keep], pa.array(spans, pa.list_(kind))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "spans"])

    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.col(text_col).cast("string").alias("text"),
    )
    return rows.mapInArrow(scan, f"doc_id bigint, repository string, owner string, spans array<{SPAN}>")


def independent_owners(held: DataFrame) -> DataFrame:
    """(value, independent): the owners of each value, where those with copies of one passage count as one.

    ``held`` has the places of the values (value, owner, near). Passages are copies when
    they share surroundings with each other or with a third one. A group of copies counts
    for the owner that holds the value in most passages. Passages without surroundings
    are alike by chance and count for each of their owners.
    """
    alone = F.size("near") == 0
    passage = F.when(alone, F.xxhash64("owner")).otherwise(F.xxhash64("near"))
    placed = held.withColumn("passage", passage)
    shared = F.explode(F.when(alone, F.array("passage")).otherwise(F.col("near"))).alias("words")
    groups = placed.select("value", "passage", shared).distinct().withColumn("copies", F.col("passage"))
    for _ in range(2):
        for key in ("words", "passage"):
            groups = groups.withColumn("copies", F.min("copies").over(Window.partitionBy("value", key)))
    owned = placed.select("value", "owner", "passage").distinct().join(
        groups.select("value", "passage", "copies").distinct(), ["value", "passage"]
    )
    each = owned.select("value", "owner", "copies").distinct()
    times = each.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("value", "owner")))
    origins = times.groupBy("value", "copies").agg(F.max_by("owner", F.struct("times", "owner")).alias("origin"))
    return origins.groupBy("value").agg(F.count_distinct("origin").alias("independent"))


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """One row per document: doc_id and its spans (start, kind, end, value, value_start, live).

    A value that at least ``example_owners`` independent owners hold is an example, not live.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "secret-candidates")
    scan_candidates(docs, id_col, text_col, repository_col, owner_col).write.parquet(path)
    scanned = spark.read.parquet(path)

    each = scanned.select("doc_id", "repository", "owner", F.explode("spans").alias("span")).withColumn(
        "value", F.col("span.value")
    )
    # Distinct pairs first: copies within an owner are combined before they meet in one task.
    held = each.groupBy("value", "repository", "owner").agg(
        F.max(F.col("span.kind") < KINDS.index("reuse")).alias("matched")
    )
    owned = held.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
        F.max("matched").alias("matched"),
    )
    known = owned.where("matched").select("value", "repositories", "owners")
    # Copies can only lower the number of owners, so the other values are settled.
    shared = each.join(known.where(F.col("owners") >= example_owners).select("value"), "value")
    independent = independent_owners(shared.select("value", "owner", "span.near"))
    known = known.join(independent, "value", "left").withColumn("owners", F.coalesce("independent", "owners"))
    judged = each.join(known, "value").select(
        "doc_id",
        F.struct(
            *[F.col(f"span.{c}").alias(c) for c in ("start", "kind", "end", "value", "value_start")],
            (F.col("owners") < example_owners).alias("live"),
        ).alias("span"),
    )
    # A bare token is a span only where its value is live.
    kept = judged.where((F.col("span.kind") < KINDS.index("reuse")) | F.col("span.live"))
    spans = kept.groupBy("doc_id").agg(F.array_distinct(F.sort_array(F.collect_list("span"))).alias("spans"))
    ids = scanned.select("doc_id")
    return ids.join(spans, ids["doc_id"].eqNullSafe(spans["doc_id"]), "left").select(ids["doc_id"], "spans")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    one = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.coalesce(F.array_join(one, ","), F.lit(""))


def redact_live(
    docs: DataFrame, found: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """``docs`` with the value of every live span replaced by ``mark``; examples stay.

    Rows that share an id must have the same text. Spans are cut from the back, so that earlier places stay valid; a value inside an
    already replaced one is skipped.
    """
    live = found.select(
        F.col("doc_id").alias("found_id"),
        F.transform(F.filter("spans", lambda s: s["live"]), lambda s: F.struct(s["value_start"], s["end"])).alias("cuts"),
    ).where(F.size("cuts") > 0).dropDuplicates(["found_id"])  # rows of one id have the spans of all
    # Written, so that Spark knows its size: a small table spares the texts a shuffle.
    path = scratch_path(docs.sparkSession, "secret-cuts")
    live.write.parquet(path)
    live = docs.sparkSession.read.parquet(path)

    @F.pandas_udf("string")
    def cut(text, cuts):
        import pandas as pd

        out = []
        for t, spans in zip(text, cuts, strict=True):
            if spans is not None and t is not None:
                at = len(t) + 1
                for s in sorted(spans, key=lambda s: (-s["end"], s["value_start"])):
                    if s["end"] <= at:
                        t, at = t[: s["value_start"]] + mark + t[s["end"] :], s["value_start"]
            out.append(t)
        return pd.Series(out, dtype=object)

    joined = docs.join(live, docs[id_col] == live["found_id"], "left")
    text = F.when(F.col("cuts").isNotNull(), cut(F.col(text_col), F.col("cuts"))).otherwise(F.col(text_col))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
