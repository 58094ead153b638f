"""Activity rows: duplicate resolution, tag lookup and keywords per row, city and tag.

Scale notes. A handful of popular tag ids occur in almost every row, so a join
of exploded rows to the dictionary on ``tag_id`` alone concentrates a large
share of the data on a few keys. Where the result allows it, the lookup is done
on ``(cityid, tag_id)`` pairs instead: those are first reduced with a distinct
(partial aggregation, map-side), so every key of the dictionary join carries at
most one row per city, and the per-row fan-out joins on ``(cityid, tag_id)``,
where a key holds at most one row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Order used to pick the surviving tag ids among rows of one city and date:
# the latest arrival, then the greatest array (element-wise, null smallest).
def _latest() -> F.Column:
    return F.struct(F.col("loaded_at"), F.col("tagids"))


def resolve_duplicate_dates(activity: DataFrame) -> DataFrame:
    """Every row adopts the tag ids of the latest-arrived row of its (cityid, date); none is dropped."""
    w = Window.partitionBy("cityid", "date")
    return activity.select(
        "cityid", "date", "loaded_at", F.max_by("tagids", _latest()).over(w).alias("tagids")
    )


def resolved_keys(activity: DataFrame) -> DataFrame:
    """One row per (cityid, date): its resolved tag ids and ``n``, the number of activity rows.

    The report is a function of (cityid, date) once duplicates are resolved, so
    downstream work runs once per key and ``n`` restores the row multiplicity.
    """
    return activity.groupBy("cityid", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("tagids", _latest()).alias("tagids")
    )


def key_tags(keys: DataFrame) -> DataFrame:
    """(cityid, date, n, tag_id) for each distinct known-or-unknown tag id of each key.

    Spark takes the exploded rows for as few as the keys and would broadcast them, hence the merge joins.
    """
    return keys.select("cityid", "date", "n", F.explode(F.array_distinct("tagids")).alias("tag_id")).where(
        F.col("tag_id").isNotNull()
    ).hint("merge")


def city_tag_keywords(keyed_tags: DataFrame, clean_tags: DataFrame) -> DataFrame:
    """(cityid, tag_id, keyword): the clean keywords of every tag a city mentions.

    ``clean_tags`` is (id, keywords array). Unknown ids give no row.
    """
    pairs = keyed_tags.select("cityid", "tag_id").distinct()
    return (
        pairs.join(clean_tags.withColumnRenamed("id", "tag_id"), "tag_id")
        .select("cityid", "tag_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
    )


def city_keywords_from(city_tag_kw: DataFrame) -> DataFrame:
    return city_tag_kw.select("cityid", "keyword").distinct()


def city_keywords(activity: DataFrame, clean_tags: DataFrame) -> DataFrame:
    """Distinct keywords per city over all its dates (after duplicate resolution)."""
    return city_keywords_from(city_tag_keywords(key_tags(resolved_keys(activity)), clean_tags))


def _city_tag_lookup(exploded: DataFrame, lookup: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per distinct (cityid, tag_id) of ``exploded``, the ``lookup`` (tag_id, values...) row.

    The distinct pairs hold each tag at most once per city, so a tag that occurs
    everywhere costs one row per city in the dictionary join, not one per row.
    """
    pairs = exploded.select("cityid", "tag_id").where(F.col("tag_id").isNotNull()).distinct()
    return pairs.join(lookup.select("tag_id", *value_cols), "tag_id")


def join_tags(activity: DataFrame, current_tags: DataFrame) -> DataFrame:
    """One row per tag id occurrence with its current keyword string ('' when unknown)."""
    exploded = activity.select(
        "cityid", "date", "loaded_at", F.explode_outer("tagids").alias("tag_id")
    )
    lookup = _city_tag_lookup(exploded, current_tags.withColumnRenamed("id", "tag_id"), ["keywords"])
    return exploded.join(lookup, ["cityid", "tag_id"], "left").select(
        "cityid", "date", "loaded_at", "tag_id", F.coalesce("keywords", F.lit("")).alias("keywords")
    )


def _with_row_id(activity: DataFrame) -> DataFrame:
    # A per-row grouping key, assigned once at the scan and used only inside one pipeline.
    return activity.withColumn("_rid", F.monotonically_increasing_id())


def row_keywords(activity: DataFrame, clean_tags: DataFrame) -> DataFrame:
    """Per activity row, the clean, distinct keywords of its own tag ids, sorted by UTF-8 bytes."""
    a = _with_row_id(activity)
    exploded = a.select(
        "_rid", "cityid", "date", "loaded_at", F.explode_outer(F.array_distinct("tagids")).alias("tag_id")
    )
    lookup = _city_tag_lookup(exploded, clean_tags.withColumnRenamed("id", "tag_id"), ["keywords"])
    joined = exploded.join(lookup, ["cityid", "tag_id"], "left")
    return joined.groupBy("_rid", "cityid", "date", "loaded_at").agg(
        F.array_sort(
            F.array_distinct(F.flatten(F.collect_list(F.coalesce("keywords", F.array().cast("array<string>")))))
        ).alias("keywords")
    ).drop("_rid")


VALIDATION_STATUSES = ("unknown_city", "null_tagids", "empty_tagids", "no_known_tag", "repeated_tag", "ok")


def validate_activity(activity: DataFrame, city_ids: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """Classify every activity row; the first failing rule gives its status, else 'ok'.

    ``city_ids`` and ``tag_ids`` are single-column frames of known ids (``id``).
    """
    exploded = _with_row_id(activity).select(
        "_rid", "cityid", "date", "loaded_at", F.size("tagids").alias("n"), F.posexplode_outer("tagids").alias("pos", "tag_id")
    )
    known_ids = tag_ids.select(F.col("id").alias("tag_id")).distinct().withColumn("_known", F.lit(True))
    known_pairs = _city_tag_lookup(exploded, known_ids, ["_known"])
    # The row's array is put together again from its elements, so that one pass over the rows carries everything.
    elements = F.array_sort(F.collect_list(F.struct("pos", "tag_id")))
    rows = (
        exploded.join(known_pairs, ["cityid", "tag_id"], "left")
        .groupBy("_rid", "cityid", "date", "loaded_at", "n")
        .agg(F.max("_known").alias("_any_known"), F.transform(elements, lambda e: e["tag_id"]).alias("elements"))
        .withColumn("tagids", F.when(F.col("n") > 0, F.col("elements")).when(F.col("n") == 0, F.array().cast("array<bigint>")))
    )
    cities = city_ids.select(F.col("id").alias("cityid")).distinct().withColumn("_city", F.lit(True))
    status = (
        F.when(F.col("_city").isNull(), "unknown_city")
        .when(F.col("tagids").isNull(), "null_tagids")
        .when(F.size("tagids") == 0, "empty_tagids")
        .when(F.col("_any_known").isNull(), "no_known_tag")
        .when(F.size(F.array_distinct("tagids")) < F.size("tagids"), "repeated_tag")
        .otherwise("ok")
    )
    return rows.join(cities, "cityid", "left").select("cityid", "date", "loaded_at", "tagids", status.alias("status"))


def unknown_tag_ids(activity: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """Tag ids referenced by activity that the dictionary lacks, with row and city counts."""
    usage = (
        activity.select("cityid", F.explode(F.array_distinct("tagids")).alias("tag_id"))
        .where(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("cityid").alias("city_count"))
    )
    known = tag_ids.select(F.col("id").alias("tag_id"))
    return usage.join(known, "tag_id", "left_anti")


def tag_usage(activity: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """How many activity rows and cities reference each dictionary tag (0 when unused)."""
    usage = (
        activity.select("cityid", F.explode(F.array_distinct("tagids")).alias("tag_id"))
        .where(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("cityid").alias("city_count"))
    )
    ids = tag_ids.select(F.col("id").alias("tag_id")).distinct()
    return ids.join(usage, "tag_id", "left").select(
        "tag_id",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("city_count", F.lit(0)).alias("city_count"),
    )


def unknown_cities(activity: DataFrame, city_ids: DataFrame) -> DataFrame:
    """City ids in activity that the city dictionary lacks, with row count and date span."""
    per_city = activity.groupBy("cityid").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per_city.join(city_ids.select(F.col("id").alias("cityid")), "cityid", "left_anti")


def late_arrivals(activity: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per city, rows that arrived more than ``grace_days`` after their date ended, and the worst delay."""
    end_of_date_us = (F.col("date").cast("bigint") + 86400) * 1_000_000
    arrived_us = F.unix_micros("loaded_at")
    late = activity.where(arrived_us > end_of_date_us + grace_days * 86400 * 1_000_000)
    return late.groupBy("cityid").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.floor((arrived_us - end_of_date_us) / 1_000_000)).cast("bigint").alias("max_delay_s"),
    )
