"""Language identification by Bayesian evidence fusion.

Four pieces of evidence are multiplied: the likelihood of the text under a hashed
byte-trigram model per language, the language that the page's markup declares, a
language code in its address (a suffix such as ``.fr`` or a path segment such as
``/fr/``), and the prior of its host. Host priors come from a grouped aggregation of
what the other evidence says and are smoothed from level to level: a host towards
its parent domain, a parent domain towards the corpus.

A document is rejected when it has no letters or when its best language is not among
the accepted ones. Missing evidence (null or unknown values) is neutral: null and
empty texts get no language. Ties go to the language that comes first in the
alphabet. Repeated rows count each time, an empty table gives an empty result, and
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

from .groups import text_slices

BUCKETS = 1 << 15
#: How far a declaration or an address is trusted: the chance that it names the true language.
DECLARED_TRUST, ADDRESS_TRUST = 0.8, 0.7
#: Trigrams of a text overlap, so their joint evidence is that of a fraction of them.
INDEPENDENT_SHARE = 0.2
#: Pseudo-documents that a parent level contributes to a host's or domain's counts.
PRIOR_WEIGHT = 20.0


def trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, bucket) of every byte trigram with a letter, ASCII letters in lower case.

    Yields them for ``STEP`` bytes of text at a time, within and across texts of any length.
    """
    data = texts.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    bounds = ends - ends[0]
    for start in range(0, len(raw) - 2, STEP):
        low = _LOWER[raw[start : start + STEP + 2]]
        codes = (low[:-2].astype(np.uint32) << 16) | (low[1:-1].astype(np.uint32) << 8) | low[2:]
        first = int(np.searchsorted(bounds, start, "right")) - 1
        last = int(np.searchsorted(bounds, start + len(low), "left"))
        sizes = np.diff(np.clip(bounds[first : last + 1], start, start + len(low)))
        row = np.repeat(np.arange(first, last), sizes)
        keep = (row[:-2] == row[2:]) & _LETTER[low[1:-1]]
        yield row[:-2][keep], ((codes[keep] * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)


#: Bytes of text whose trigrams are held at a time.
STEP = 1 << 20
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def fit_text_model(docs: DataFrame, *, text_col: str = "text", language_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log probability by language and bucket), fitted on all rows that declare a language."""
    rows = docs.select(F.lower(language_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & (F.octet_length("text") > 2)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            names, lang_of = np.unique(np.array(batch.column("lang").to_pylist(), str), return_inverse=True)
            for row, bucket in trigram_buckets(batch.column("text")):
                of = lang_of[row]
                for k in np.unique(of).tolist():
                    name = str(names[k])
                    totals[name] = totals.get(name, 0) + np.bincount(bucket[of == k], minlength=BUCKETS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(total[used], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    # At most one row per language and bucket comes back, however many documents there are.
    counted = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, lang_of = np.unique(np.array(counted["lang"].to_pylist(), str), return_inverse=True)
    if not len(languages):
        return [], np.zeros((0, BUCKETS))
    table = np.full((len(languages), BUCKETS), 0.5)
    table[lang_of, counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    return languages.tolist(), np.log(table / table.sum(axis=1, keepdims=True))


def score_texts(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """Replaces ``text`` by ``likelihoods``, the log likelihood per language, null without letters."""
    fields = [f for f in docs.schema.fields if f.name != "text"]
    share = INDEPENDENT_SHARE

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen, sums = np.zeros(batch.num_rows, np.int64), np.zeros((len(weights), batch.num_rows))
            for row, bucket in trigram_buckets(batch.column("text")):
                seen += np.bincount(row, minlength=batch.num_rows)
                for total, w in zip(sums, weights, strict=True):
                    total += share * np.bincount(row, w[bucket], batch.num_rows)
            lists = [x if n else None for x, n in zip(sums.T.tolist(), seen.tolist(), strict=False)]
            if not len(weights):
                lists = [None] * batch.num_rows
            names = [f.name for f in fields]
            columns = [*[batch.column(n) for n in names], pa.array(lists, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "likelihoods"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return docs.mapInArrow(score, f"{schema}, likelihoods array<double>")


def address_language(url: Column, languages: list[str]) -> Column:
    """A known language code that is the address's host suffix, first label or first path segment."""
    host, path = F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lower(F.try_parse_url(url, F.lit("PATH")))
    codes = [F.substring_index(host, ".", -1), F.substring_index(host, ".", 1), F.get(F.split(path, "/"), F.lit(1))]
    return F.coalesce(*[F.when(c.isin(*languages), c) for c in codes]) if languages else F.lit(None).cast("string")


def markup_language(html: Column) -> Column:
    """The primary language code that the <html> tag declares."""
    code = F.regexp_extract(html, r"""(?i)<html[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    return F.when(code != "", F.lower(code))


def identify_languages(
    docs: DataFrame,
    *,
    declared: Column | None = None,
    address: Column | None = None,
    host: Column | None = None,
    model: tuple[list[str], np.ndarray],
    accepted: list[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, language, its probability, and whether the document is kept.

    ``model`` comes from ``fit_text_model``; the other evidence is given as columns of ``docs``.
    """
    languages, weights = model
    nothing = F.lit(None).cast("string")
    host = nothing if host is None else F.lower(host.cast("string"))
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(text_col).cast("string").alias("text"),
        F.coalesce(nothing if declared is None else F.lower(declared), F.lit("")).alias("declared"),
        F.coalesce(nothing if address is None else address_language(address, languages), F.lit("")).alias("address"),
        F.coalesce(host, F.lit("")).alias("host"),
    )
    path = scratch_path(docs.sparkSession, "language-evidence")
    score_texts(rows, languages, weights).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    if not languages:
        return scored.select("doc_id", nothing.alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))

    def evidence(k: int, lang: str) -> Column:
        total = F.get("likelihoods", F.lit(k))
        for name, trust in (("declared", DECLARED_TRUST), ("address", ADDRESS_TRUST)):
            other = (1 - trust) / max(1, len(languages) - 1)
            known = F.col(name).isin(*languages)
            total = total + F.when(~known, 0.0).when(F.col(name) == lang, float(np.log(trust))).otherwise(float(np.log(other)))
        return total

    parent = F.when(F.size(F.split("host", "\\.")) > 2, F.substring_index("host", ".", -2)).otherwise(F.col("host"))
    fused = scored.select(
        "doc_id", "host", parent.alias("domain"), F.array(*[evidence(k, x) for k, x in enumerate(languages)]).alias("logs")
    )
    fused = fused.withColumn("logs", F.when(F.get("logs", F.lit(0)).isNotNull(), F.col("logs")))
    priors = host_priors(fused.where("logs IS NOT NULL"), len(languages))
    joined = fused.join(priors, ["domain", "host"], "left")
    logs = F.zip_with("logs", "prior", lambda a, b: a + F.coalesce(b, F.lit(0.0)))
    best = joined.select("doc_id", F.when(F.col("logs").isNotNull(), logs).alias("logs")).withColumn("top", F.array_max("logs"))
    name = F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position("logs", F.col("top")) - 1).cast("int"))
    mass = F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    kept = F.coalesce(name.isin(*(accepted or languages)), F.lit(False))
    return best.select("doc_id", name.alias("language"), F.coalesce(1 / mass, F.lit(0.0)).alias("probability"), kept.alias("kept"))


def host_priors(fused: DataFrame, n: int) -> DataFrame:
    """(domain, host, prior): log prior per language, smoothed from the corpus to domains to hosts."""
    top = (F.array_position("logs", F.array_max("logs")) - 1).cast("int").alias("k")
    votes = fused.select("domain", "host", top).groupBy("domain", "host").agg(
        *[F.count_if(F.col("k") == k).cast("double").alias(f"n{k}") for k in range(n)]
    )
    sums = [F.sum(f"n{k}").alias(f"n{k}") for k in range(n)]
    domains = votes.groupBy("domain").agg(*sums)
    total = [x or 0.0 for x in votes.agg(*sums).first()]
    overall = [(x + 1) / (sum(total) + n) for x in total]

    def smoothed(counts: list[Column], towards: list[Column]) -> list[Column]:
        size = sum(counts[1:], counts[0])
        return [(c + PRIOR_WEIGHT * p) / (size + PRIOR_WEIGHT) for c, p in zip(counts, towards, strict=True)]

    of_domain = smoothed([F.col(f"n{k}") for k in range(n)], [F.lit(p) for p in overall])
    domains = domains.select("domain", *[p.alias(f"p{k}") for k, p in enumerate(of_domain)])
    of_host = smoothed([F.col(f"n{k}") for k in range(n)], [F.col(f"p{k}") for k in range(n)])
    return votes.join(domains, "domain").select("domain", "host", F.array(*[F.log(p) for p in of_host]).alias("prior"))
