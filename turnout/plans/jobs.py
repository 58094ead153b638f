"""The batch attendance job: paths in, a new Parquet table out.

Settings are keyword arguments:

* ``input_path``   -- activity Parquet (cityid, date, tagids[, loaded_at]).
* ``output_path``  -- where the report is written; the job fails rather than
  overwrite an existing path, and a rerun writes the same rows to a fresh path.
* ``tags_path``, ``cities_path`` -- the dictionaries, as Parquet tables with a
  ``line_no`` column or as tab-separated files with a header (``dictionary_format``).
* ``event_source`` -- where attendance comes from: :class:`VenueTables`,
  :class:`LandedResponses`, or ``None`` for the seeded placeholder.
* ``city_id`` / ``preview`` -- the test-run switch: keep one city (filtered at
  the scan) and show 100 rows instead of writing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import dictionaries as dic
from turnout.operators import events as ev
from turnout.operators import places as pl
from turnout.operators import responses as rs
from turnout.operators.placeholder import placeholder_attendance
from turnout.operators.report import ReportInputs, build_report
from turnout.sources import read_activity, read_cities_file, read_tags_file, write_new_table
from turnout.sources.scratch import checkpoint_root

PREVIEW_ROWS = 100


@dataclass(frozen=True)
class VenueTables:
    """Attendance from a venue directory and its event fetches (Parquet paths)."""

    places_path: str
    place_events_path: str
    place_limit: int = 50


@dataclass(frozen=True)
class LandedResponses:
    """Attendance from the landed request and response logs of the remote service."""

    requests_path: str
    responses_path: str


def read_dictionaries(spark: SparkSession, tags_path: str, cities_path: str, fmt: str = "parquet"):
    """Current (tags, cities) dictionaries, the later line winning per id."""
    if fmt == "tsv":
        tags, cities = read_tags_file(spark, tags_path), read_cities_file(spark, cities_path)
    else:
        tags, cities = spark.read.parquet(tags_path), spark.read.parquet(cities_path)
    return dic.load_tags(tags), dic.load_cities(cities)


def keyword_attendance_for(
    spark: SparkSession,
    city_kw: DataFrame,
    current_cities: DataFrame,
    source: VenueTables | LandedResponses | None,
    seed: int = 42,
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """(cityid, keyword, attendance) for the given candidates from the configured source.

    ``vocabulary`` is passed on to the venue search.
    """
    known = current_cities.select(F.col("id").alias("cityid"))
    if source is None:
        return placeholder_attendance(city_kw, known, seed)
    if isinstance(source, VenueTables):
        venues = pl.current_places(spark.read.parquet(source.places_path))
        events = ev.merge_event_snapshots(spark.read.parquet(source.place_events_path))
        candidates = city_kw.join(known, "cityid", "left_semi")
        kept = pl.nearest_places(candidates, current_cities, venues, source.place_limit, vocabulary)
        return ev.keyword_attendance(kept, events)
    requests = spark.read.parquet(source.requests_path)
    resolved = rs.resolve_retries(spark.read.parquet(source.responses_path))
    bodies = rs.response_attendance(rs.pair_responses(resolved, requests))
    return rs.response_keyword_attendance(resolved, requests, bodies)


def build_attendance_report(
    spark: SparkSession,
    activity: DataFrame,
    current_tags: DataFrame,
    current_cities: DataFrame,
    source: VenueTables | LandedResponses | None,
    seed: int = 42,
    cut_lineage: bool = False,
) -> DataFrame:
    """The report for ``activity`` from already loaded dictionaries.

    With ``cut_lineage`` the keyword attendance is checkpointed to the shared
    checkpoint folder, so that losing executors while the report is assembled
    does not repeat the venue search and the event sums.
    """
    clean_tags = dic.clean_tag_keywords(current_tags)
    inputs = ReportInputs(activity, clean_tags)
    vocabulary = clean_tags.select(F.explode("keywords").alias("keyword"))
    attendance = keyword_attendance_for(spark, inputs.city_keywords, current_cities, source, seed, vocabulary)
    if cut_lineage:
        checkpoint_root(spark)
        attendance = attendance.checkpoint(eager=True)
    known = current_cities.select(F.col("id").alias("cityid"))
    return build_report(inputs, attendance, known)


def run_attendance_job(
    spark: SparkSession,
    *,
    input_path: str,
    output_path: str,
    tags_path: str,
    cities_path: str,
    event_source: VenueTables | LandedResponses | None = None,
    city_id: int | None = None,
    preview: bool = False,
    dictionary_format: str = "parquet",
    seed: int = 42,
) -> DataFrame:
    """Run the attendance job; returns the written table, or the preview rows in a test run."""
    activity = read_activity(spark, input_path)
    if city_id is not None:
        # A plain column predicate, so it reaches the Parquet scan as a pushed filter.
        activity = activity.where(F.col("cityid") == city_id)
    tags, cities = read_dictionaries(spark, tags_path, cities_path, dictionary_format)
    if city_id is not None:
        cities = cities.where(F.col("id") == city_id)
    report = build_attendance_report(
        spark, activity, tags, cities, event_source, seed, cut_lineage=not preview
    )
    if preview:
        rows = report.orderBy("date").limit(PREVIEW_ROWS)
        rows.show(PREVIEW_ROWS, truncate=False)
        return rows
    write_new_table(report, output_path)
    return spark.read.parquet(output_path)
