"""Approximate monitoring queries built on mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` with 2^14
registers, about 0.8% relative standard error, exact in its list mode for
small counts); quantiles use ``percentile_approx`` with a rank error of at most
1/10000 of the group. Both are partial aggregates, so a hot group is combined
map-side and never gathered raw into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.events import with_event_time

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def _hll(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("double")


def approx_distinct_tags_per_city(activity: DataFrame) -> DataFrame:
    """Estimated distinct raw tag ids per city; null and empty arrays add nothing."""
    return (
        activity.select("cityid", F.explode_outer("tagids").alias("tag_id"))
        .groupBy("cityid")
        .agg(_hll("tag_id").alias("distinct_tags_est"))
    )


def approx_distinct_keywords_per_city(city_tag_keywords: DataFrame) -> DataFrame:
    """Estimated distinct clean keywords per city, without a distinct shuffle of the pairs."""
    return city_tag_keywords.groupBy("cityid").agg(_hll("keyword").alias("distinct_keywords_est"))


def approx_event_attendance_quantiles(events: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of attendance per event day, with the exact event count."""
    e = with_event_time(events).where(F.col("attending_count").isNotNull() & F.col("day").isNotNull())
    q = F.percentile_approx("attending_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        e.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def top_keywords(keyword_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keywords mentioned by the most activity rows, from exact per-keyword row counts.

    ``keyword_rows`` is (keyword, rows). The counts are summed with partial
    aggregation, and the global top-k keeps only ``k`` rows per task before the
    final merge.
    """
    return (
        keyword_rows.orderBy(F.col("rows").desc(), F.col("keyword"))
        .limit(k)
        .select("keyword", F.col("rows").cast("double").alias("rows_est"))
    )
