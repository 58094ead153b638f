"""Quality rules: counts of suspicious content and a likelihood ratio against trusted text.

All counts are taken over whole texts. Words and word pairs are hashed into a fixed
number of buckets; a multinomial of trusted documents and one of the whole corpus
give every bucket a log-likelihood ratio, and a document's score is the sum over its
words and pairs divided by their number plus a constant. A document is kept when it
passes the base rules and its score reaches a threshold that nearly all trusted
documents reach. All trusted documents shape the multinomial and all set the threshold:
for the latter, each is scored by a multinomial that leaves out its own third of them.

Null and empty texts have no words, fail the base rules and are not kept. Repeated
rows are scored one by one, equal scores get equal verdicts, an empty table gives an
empty result, and other columns are ignored. Without trusted documents every score
is 0 and only the base rules decide.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

#: White space between words.
SPACE = r"[ \t-\r]+"
BUCKETS = 8192
#: Words added to a document's length, so that a few words cannot reach an extreme score.
LENGTH_PRIOR = 50
WINDOW = 8
#: Parts of the trusted documents that are left out in turn.
FOLDS = 3
#: Scores are counted in steps of this size for the threshold, so that its memory is bounded.
SCORE_STEP = 0.0001


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_hashes(docs: DataFrame) -> DataFrame:
    """Adds words, their hashes, and ``pairs``: the hash of every word with the next (null after the last)."""
    words = docs.withColumn("words", split_words(F.col("text")))
    hashed = words.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("pairs", _joined("hashes", 1))


def _joined(hashes: str, distance: int) -> Column:
    """Hash of every element with the one ``distance`` further on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def _repeats(array: str) -> Column:
    return F.size(F.array_distinct(array)) < F.size(array)


def bucket(value: Column) -> Column:
    return value.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def base_counts(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words beside the columns of ``with_hashes``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^ \t-\r]")))
    counted = docs.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "lines": lines,
            "fours": _joined("pairs", 2),
        }
    )
    n_dup_lines = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint")
    # Windows are built only where four words in a row repeat; those that reach past the end are cut off.
    full = F.slice(_joined("fours", WINDOW // 2), F.lit(1), F.greatest(F.size("fours") - (WINDOW - 1), F.lit(0)))
    counted = counted.withColumns({"n_dup_lines": n_dup_lines, "windows": F.when(_repeats("fours"), full)})
    counted = counted.withColumn("windows", F.when(_repeats("windows"), F.col("windows")))
    # Where a window occurs again: by hash and place, equal neighbours are repeats.
    by_hash = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    placed = counted.withColumn("by_hash", by_hash)

    def same(k: Column, h: Column) -> Column:
        return F.get("by_hash", k)["h"].eqNullSafe(h)

    again = F.filter("by_hash", lambda x, k: same(k - 1, x["h"]) | same(k + 1, x["h"]))
    placed = placed.withColumn("starts", F.array_sort(F.transform(again, lambda x: x["i"])))
    covered = F.transform("starts", lambda s, k: F.least(F.coalesce(F.get("starts", k + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("bigint")
    return placed.withColumn("n_repeat_words", total)


def score(weights: Column) -> Column:
    """Length-normalised log-likelihood ratio of a document."""
    total = F.lit(0.0)
    for grams in ("hashes", "pairs"):
        total = F.aggregate(grams, total, lambda s, h: s + F.get(weights, bucket(h)))
    return total / (2 * F.size("hashes") + 2 * LENGTH_PRIOR)


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled as good and not toxic."""
    good = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col("doc_id").isNotNull())
    return good.select(F.col("doc_id").cast("bigint").alias("trusted_id")).distinct()


def fold(doc_id: str) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(F.lit("fit"), doc_id), F.lit(FOLDS)), F.lit(0)).cast("int")


def bucket_counts(docs: DataFrame, part: Column) -> dict[int, Counter]:
    """How often each bucket occurs in the documents of each ``part``."""
    grams = with_hashes(docs).select(F.explode(F.array("hashes", "pairs")).alias("grams"), part.alias("part"))
    buckets = grams.select(F.explode("grams").alias("gram"), "part").select(bucket(F.col("gram")).alias("bucket"), "part")
    counts = defaultdict(Counter)
    for r in buckets.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["part"]][r["bucket"]] = r["n"]
    return counts


def bucket_weights(docs: DataFrame, good_docs: DataFrame) -> list[Column]:
    """log(trusted / corpus) for every bucket, as constant arrays of a fixed size.

    One array leaves out each fold of the trusted documents; the last one is of all.
    """
    corpus, folds = bucket_counts(docs, F.lit(0))[0], bucket_counts(good_docs, fold("label_id"))
    smooth = lambda counts, b, total: (counts[b] + 1) / (total + BUCKETS)
    n, weights = corpus.total(), []
    for left_out in [*range(FOLDS), None]:
        good = sum((folds[k] for k in range(FOLDS) if k != left_out), Counter())
        total, model = good.total(), [0.0] * BUCKETS
        if total:
            for b in corpus:
                model[b] = math.log(smooth(good, b, total) / smooth(corpus, b, n))
        weights.append(F.from_json(F.lit(json.dumps(model)), "array<double>"))
    return weights


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    label_id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    trusted_loss: float = 0.001,
) -> DataFrame:
    """One row per document with its counts, base_failed, score and kept.

    ``labels`` (doc_id, quality, toxic) names trusted documents by the id in
    ``label_id_col``; the threshold is the score that a share of ``trusted_loss`` of
    them does not reach.
    """
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.col(label_id_col).cast("bigint").alias("label_id"),
        F.col(text_col).cast("string").alias("text"),
    )
    # Texts of trusted documents are set apart once. Their ids may be too many to send to every task.
    trusted = trusted_documents(labels).hint("shuffle_hash")
    path = scratch_path(docs.sparkSession, "trusted")
    rows.join(trusted, rows["label_id"] == trusted["trusted_id"], "left_semi").select("label_id", "text").write.parquet(path)
    good = docs.sparkSession.read.parquet(path)
    *partial, weights = bucket_weights(rows, good)
    unseen = F.coalesce(*[F.when(fold("label_id") == k, score(w)) for k, w in enumerate(partial)])
    steps = with_hashes(good).select((F.floor(unseen / SCORE_STEP) * SCORE_STEP).alias("s"))
    threshold = steps.agg(F.percentile("s", F.lit(trusted_loss))).first()[0]

    scored = base_counts(with_hashes(rows).withColumn("score", score(weights)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    reaches = F.lit(True) if threshold is None else F.col("score") >= threshold
    judged = scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & reaches).alias("kept"), "score",
    )
    # Written, so that a filter on the verdict does not count everything twice.
    path = scratch_path(docs.sparkSession, "quality")
    judged.write.parquet(path)
    return docs.sparkSession.read.parquet(path)
