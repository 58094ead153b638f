"""Stand-in attendance for runs without a place or event source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import placeholder_value


def placeholder_attendance(city_keywords: DataFrame, known_cities: DataFrame, seed: int = 42) -> DataFrame:
    """A seeded value in 0..9999 for every keyword of every known city; independent of date."""
    return city_keywords.join(known_cities.select("cityid"), "cityid", "left_semi").select(
        "cityid", "keyword", placeholder_value(F.col("cityid"), F.col("keyword"), seed).alias("attendance")
    )
