"""The attendance report: one row per activity row with its ranked keywords and total.

Plan (no Python in the hot path, every group bounded):

1. ``resolved_keys``: group activity by (cityid, date) once; the latest-arrived
   row's tag ids win and ``n`` counts the rows of the key.
2. The tag lookup runs on distinct (cityid, tag_id) pairs, and the per-key fan-out
   joins on (cityid, tag_id) -- a key that holds at most one row per date, so even
   tags present everywhere do not concentrate on one task.
3. Keyword attendance is joined on (cityid, keyword); missing means 0, and
   attendance never depends on the date.
4. Pairs are regrouped by (cityid, date) and sorted by (-attendance, keyword).
5. The keys are left-joined back (rows without keywords keep total 0 and an empty
   list) and expanded ``n`` times to one row per activity row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.activity import city_keywords_from, city_tag_keywords, key_tags, resolved_keys

REPORT_COLUMNS = ("cityid", "date", "total_attendance", "attendance")
EMPTY_LIST = "array<struct<keyword:string,attendance:bigint>>"
REPORT_SCHEMA = f"cityid int, date int, total_attendance bigint, attendance {EMPTY_LIST}"


def ranked_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Group (keys..., keyword, attendance) into a list ordered by attendance desc, then keyword.

    Keywords sort by UTF-8 bytes. Duplicate pairs collapse. Returns keys, the list
    and its total.
    """
    grouped = pairs.groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct((-F.col("attendance")).alias("neg"), F.col("keyword")))).alias("s")
    )
    listed = F.transform(
        "s", lambda x: F.struct(x["keyword"].alias("keyword"), (-x["neg"]).alias("attendance"))
    )
    return grouped.select(
        *keys,
        F.aggregate("s", F.lit(0).cast("bigint"), lambda acc, x: acc - x["neg"]).alias("total_attendance"),
        listed.alias("attendance"),
    )


class ReportInputs:
    """The per-key keyword structures shared by the report and the keyword lookups.

    ``row_counts``, when given, sets how many report rows each key expands to
    instead of the key's activity rows: a number for every key (1 for a table
    keyed by (cityid, date)) or a (cityid, date, n) frame (the sampled rows of a
    sample).
    """

    def __init__(self, activity: DataFrame, clean_tags: DataFrame, row_counts: DataFrame | int | None = None):
        self.keys = resolved_keys(activity)
        if isinstance(row_counts, int):
            self.keys = self.keys.withColumn("n", F.lit(row_counts).cast("bigint"))
        elif row_counts is not None:
            self.keys = self.keys.drop("n").join(row_counts.select("cityid", "date", "n"), ["cityid", "date"])
        self.key_tags = key_tags(self.keys)
        self.city_tag_keywords = city_tag_keywords(self.key_tags, clean_tags)
        self.city_keywords = city_keywords_from(self.city_tag_keywords)

    def key_keywords(self) -> DataFrame:
        """(cityid, date, keyword, n): each key's distinct keywords with the key's activity row count."""
        return (
            self.key_tags.join(self.city_tag_keywords, ["cityid", "tag_id"])
            .select("cityid", "date", "keyword", "n")
            .distinct()
        )


def build_report(inputs: ReportInputs, attendance: DataFrame, known_cities: DataFrame) -> DataFrame:
    """The report from resolved keys and a (cityid, keyword, attendance) lookup.

    ``known_cities`` holds ``cityid`` of the city dictionary; keywords of other
    cities get 0 whatever the lookup says.
    """
    att = attendance.join(known_cities.select("cityid"), "cityid", "left_semi")
    tag_att = inputs.city_tag_keywords.join(att, ["cityid", "keyword"], "left").select(
        "cityid", "tag_id", "keyword", F.coalesce("attendance", F.lit(0)).cast("bigint").alias("attendance")
    )
    pairs = inputs.key_tags.join(tag_att, ["cityid", "tag_id"]).select("cityid", "date", "keyword", "attendance")
    per_key = ranked_pairs(pairs, ["cityid", "date"])
    return expand_keys(inputs.keys, per_key)


def build_dated_report(inputs: ReportInputs, daily: DataFrame) -> DataFrame:
    """The report with each keyword's attendance on the row's own date, from (cityid, keyword, day, attendance)."""
    held = daily.select("cityid", "keyword", F.col("day").alias("_day"), "attendance")
    rows = inputs.key_keywords().withColumn("_day", F.col("date").cast("bigint"))
    pairs = rows.join(held, ["cityid", "keyword", "_day"], "left").select(
        "cityid", "date", "keyword", F.coalesce("attendance", F.lit(0)).cast("bigint").alias("attendance")
    )
    return expand_keys(inputs.keys, ranked_pairs(pairs, ["cityid", "date"]))


def expand_keys(keys: DataFrame, per_key: DataFrame) -> DataFrame:
    """Left-join report values onto the keys and repeat each key ``n`` times."""
    full = keys.select("cityid", "date", "n").join(per_key, ["cityid", "date"], "left")
    return full.select(
        "cityid",
        "date",
        F.coalesce("total_attendance", F.lit(0).cast("bigint")).alias("total_attendance"),
        F.coalesce("attendance", F.array().cast(EMPTY_LIST)).alias("attendance"),
        F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def report_keyword_rows(report: DataFrame) -> DataFrame:
    """One row per report row and keyword, with the keyword's 1-based rank in the list."""
    return report.select(
        "cityid", "date", F.posexplode("attendance").alias("pos", "pair")
    ).select(
        "cityid",
        "date",
        F.col("pair.keyword").alias("keyword"),
        F.col("pair.attendance").alias("attendance"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def named_report(report: DataFrame, current_cities: DataFrame) -> DataFrame:
    """The report with city name and state; both null for unknown cities."""
    names = current_cities.select(F.col("id").alias("cityid"), F.col("name").alias("city_name"), "state")
    return report.join(names, "cityid", "left").select(
        "cityid", "city_name", "state", "date", "total_attendance", "attendance"
    )
