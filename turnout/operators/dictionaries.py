"""The tag and city dictionaries: last line wins, keyword cleaning, radius.

Both dictionaries are landed files in which an id may repeat; a later line
(larger ``line_no``) corrects an earlier one. The winner is taken with a grouped
``max_by`` so that the work is a partial/final aggregation with map-side combine,
safe even when one id repeats many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import clean_keywords, search_radius_m, split_keywords


def load_tags(tags: DataFrame, order: str = "line_no") -> DataFrame:
    """One keyword string per tag id from its latest line; null becomes ''."""
    return tags.groupBy(F.col("id").cast("bigint").alias("id")).agg(
        F.coalesce(F.max_by("keywords", order), F.lit("")).alias("keywords")
    )


def load_cities(cities: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per city id from its latest line; values copied unchanged (NaN and nulls too)."""
    state = F.col("state") if "state" in cities.columns else F.lit(None).cast("string")
    latest = cities.groupBy(F.col("id").cast("int").alias("id")).agg(
        F.max_by(
            F.struct(
                F.col("name"),
                state.alias("state"),
                F.col("latitude").cast("double").alias("latitude"),
                F.col("longitude").cast("double").alias("longitude"),
                F.col("area").cast("double").alias("area"),
            ),
            order,
        ).alias("c")
    )
    return latest.select("id", "c.name", "c.state", "c.latitude", "c.longitude", "c.area")


def split_tag_lines(tags: DataFrame) -> DataFrame:
    """Every dictionary line's raw keyword string split on commas, before any filtering."""
    return tags.select(
        F.col("line_no"), F.col("id").cast("bigint").alias("id"), split_keywords(F.col("keywords")).alias("parts")
    )


def clean_tag_keywords(current_tags: DataFrame) -> DataFrame:
    """Per current tag id, the valid keywords of its string, in order and with repeats."""
    return current_tags.select("id", clean_keywords(F.col("keywords")).alias("keywords"))


def search_radius(current_cities: DataFrame) -> DataFrame:
    """Search distance in metres per city."""
    return current_cities.select("id", search_radius_m(F.col("area")).alias("radius_m"))


def dictionary_conflicts(tags: DataFrame, order: str = "line_no") -> DataFrame:
    """Tag ids defined on several lines, and whether the redefinition changes the keywords."""
    return (
        tags.groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (F.count_distinct(F.struct("keywords")) > 1).alias("changed"),
            F.max(order).alias("winner_line"),
        )
        .where(F.col("lines") >= 2)
    )
