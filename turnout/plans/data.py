"""Derived tables of one data set, built lazily and shared between queries.

Nothing here is collected or cached on the driver: each property is a lazy
DataFrame, and Spark reuses identical exchanges within one query plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import dictionaries as dic
from turnout.operators import events as ev
from turnout.operators import places as pl
from turnout.operators import requests as rq
from turnout.operators import responses as rs
from turnout.operators.placeholder import placeholder_attendance
from turnout.operators.report import ReportInputs, build_report
from turnout.sources import read_table

# Venues kept per keyword, as the place search returns them.
PLACE_LIMIT = 50


class AttendanceData:
    """The landed tables of one folder and everything derived from them.

    With ``city_id`` only that city's activity and dictionary line are read, so the
    venue search covers no other city.
    """

    def __init__(self, spark: SparkSession, folder: str, city_id: int | None = None):
        self.spark = spark
        self.folder = folder
        self.city_id = city_id

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def _of_city(self, df: DataFrame, column: str) -> DataFrame:
        return df if self.city_id is None else df.where(F.col(column) == self.city_id)

    # --- raw tables -------------------------------------------------------
    @cached_property
    def activity(self) -> DataFrame:
        return self._of_city(self.table("activity"), "cityid").select(
            F.col("cityid").cast("int").alias("cityid"),
            F.col("date").cast("int").alias("date"),
            F.col("tagids").cast("array<bigint>").alias("tagids"),
            "loaded_at",
        )

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("tags").select("id", "keywords", "line_no")

    @cached_property
    def cities(self) -> DataFrame:
        return self._of_city(self.table("cities"), "id").select("id", "name", "state", "latitude", "longitude", "area", "line_no")

    @cached_property
    def places(self) -> DataFrame:
        return self.table("places").select("place_id", "name", "category", "latitude", "longitude", "fetched_at")

    @cached_property
    def place_events(self) -> DataFrame:
        return self.table("place_events").select(*ev.EVENT_COLUMNS)

    @cached_property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @cached_property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")

    # --- dictionaries ------------------------------------------------------
    @cached_property
    def current_tags(self) -> DataFrame:
        return dic.load_tags(self.tags)

    @cached_property
    def clean_tags(self) -> DataFrame:
        return dic.clean_tag_keywords(self.current_tags)

    @cached_property
    def current_cities(self) -> DataFrame:
        return dic.load_cities(self.cities)

    @cached_property
    def known_cities(self) -> DataFrame:
        return self.current_cities.select(F.col("id").alias("cityid"))

    # --- keywords ----------------------------------------------------------
    @cached_property
    def report_inputs(self) -> ReportInputs:
        return ReportInputs(self.activity, self.clean_tags)

    @cached_property
    def city_keywords(self) -> DataFrame:
        return self.report_inputs.city_keywords

    @cached_property
    def known_city_keywords(self) -> DataFrame:
        return self.city_keywords.join(self.known_cities, "cityid", "left_semi")

    @cached_property
    def keyword_vocabulary(self) -> DataFrame:
        """Every clean keyword of the dictionary: a superset of any city's keywords."""
        return self.clean_tags.select(F.explode("keywords").alias("keyword"))

    # --- venues and events -------------------------------------------------
    @cached_property
    def current_places(self) -> DataFrame:
        return pl.current_places(self.places)

    @cached_property
    def current_events(self) -> DataFrame:
        return ev.merge_event_snapshots(self.place_events)

    @cached_property
    def matches(self) -> DataFrame:
        return pl.search_places(
            self.known_city_keywords, self.current_cities, self.current_places, self.keyword_vocabulary
        )

    @cached_property
    def kept_places(self) -> DataFrame:
        return pl.nearest_places(
            self.known_city_keywords, self.current_cities, self.current_places, PLACE_LIMIT, self.keyword_vocabulary
        )

    @cached_property
    def city_venues(self) -> DataFrame:
        """Every current venue with coordinates within each city's radius (no keyword, no cap)."""
        return pl.venues_in_range(pl.searchable_cities(self.current_cities), self.current_places)

    @cached_property
    def keyword_attendance(self) -> DataFrame:
        return ev.keyword_attendance(self.kept_places, self.current_events)

    @cached_property
    def placeholder_attendance(self) -> DataFrame:
        return placeholder_attendance(self.city_keywords, self.known_cities)

    # --- landed responses --------------------------------------------------
    @cached_property
    def resolved_responses(self) -> DataFrame:
        return rs.resolve_retries(self.api_responses)

    @cached_property
    def paired_responses(self) -> DataFrame:
        return rs.pair_responses(self.resolved_responses, self.api_requests)

    @cached_property
    def body_attendance(self) -> DataFrame:
        return rs.response_attendance(self.paired_responses)

    @cached_property
    def response_keyword_attendance(self) -> DataFrame:
        return rs.response_keyword_attendance(self.resolved_responses, self.api_requests, self.body_attendance)

    # --- requests ----------------------------------------------------------
    @cached_property
    def place_requests(self) -> DataFrame:
        return rq.place_requests(self.city_keywords, self.current_cities, PLACE_LIMIT)

    @cached_property
    def chunks(self) -> DataFrame:
        return rq.chunk_place_ids(self.kept_places, 50)

    # --- reports -----------------------------------------------------------
    def report(self, attendance: DataFrame) -> DataFrame:
        return build_report(self.report_inputs, attendance, self.known_cities)

    @cached_property
    def table_report(self) -> DataFrame:
        return self.report(self.keyword_attendance)
