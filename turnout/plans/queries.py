"""Named queries over a folder of landed tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame whose work
grows with the tables in ``folder``. Jobs that must leave a table behind write
it to a fresh path under the session's checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import activity as act
from turnout.operators import components as cc
from turnout.operators import dictionaries as dic
from turnout.operators import events as ev
from turnout.operators import keywords as kw
from turnout.operators import model as md
from turnout.operators import places as pl
from turnout.operators import planning as pn
from turnout.operators import report as rp
from turnout.operators import requests as rq
from turnout.operators import responses as rs
from turnout.operators import sketches as sk
from turnout.plans import jobs
from turnout.plans.data import PLACE_LIMIT, AttendanceData
from turnout.plans.event_calendar import EventCalendar
from turnout.plans.event_sync import EventSync
from turnout.sources import scratch_path, write_new_table
from turnout.sources.scratch import checkpoint_root
from turnout.streaming.events import EventTable

# Parameters of the daily series and the event range: a city, a venue cap for the
# match-all search, and a time range in epoch seconds (both ends inclusive).
SERIES_CITY_ID = 1
SERIES_PLACE_LIMIT = 500
RANGE_LO = 1443657600
RANGE_HI = 1446335999


def _data(spark: SparkSession, folder: str) -> AttendanceData:
    return AttendanceData(spark, folder)


# --- dictionaries -----------------------------------------------------------
def load_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Current tag dictionary: one keyword string per tag id, the latest line winning."""
    return _data(spark, folder).current_tags


def load_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Current city dictionary: one row per city id, the latest line winning."""
    return _data(spark, folder).current_cities.drop("state")


def search_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Search distance in metres per city, from the square root of its area."""
    return dic.search_radius(_data(spark, folder).current_cities)


def split_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary line's keyword string split on commas, before filtering."""
    return dic.split_tag_lines(_data(spark, folder).tags)


def clean_tag_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per current tag id, the keywords that pass the validity rule."""
    return _data(spark, folder).clean_tags


def dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tag ids defined on several lines, and whether the redefinition changes them."""
    return dic.dictionary_conflicts(_data(spark, folder).tags)


# --- activity -----------------------------------------------------------------
def resolve_duplicate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows of one city and date adopt the latest-arrived row's tag ids."""
    return act.resolve_duplicate_dates(_data(spark, folder).activity)


def row_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Per activity row, the clean, distinct, sorted keywords of its own tag ids."""
    d = _data(spark, folder)
    return act.row_keywords(d.activity, d.clean_tags)


def city_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keywords per city over all its dates, each looked up once downstream."""
    return _data(spark, folder).city_keywords


def join_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Activity exploded to one row per tag id with its current keyword string."""
    d = _data(spark, folder)
    return act.join_tags(d.activity, d.current_tags)


def unknown_tag_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tag ids used by activity but missing from the dictionary, with usage counts."""
    d = _data(spark, folder)
    return act.unknown_tag_ids(d.activity, d.tags)


def unknown_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City ids in activity that the city dictionary lacks."""
    d = _data(spark, folder)
    return act.unknown_cities(d.activity, d.cities)


def tag_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows and cities referencing each dictionary tag."""
    d = _data(spark, folder)
    return act.tag_usage(d.activity, d.tags)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, rows loaded more than two days after their date ended."""
    return act.late_arrivals(_data(spark, folder).activity)


# --- venues -----------------------------------------------------------------
def current_places(spark: SparkSession, folder: str) -> DataFrame:
    """Current venue directory: the latest fetch of each venue."""
    return _data(spark, folder).current_places


def place_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Venues landed with differing names or coordinates."""
    return pl.place_conflicts(_data(spark, folder).places)


def search_places(spark: SparkSession, folder: str) -> DataFrame:
    """Venues matching each known city keyword by name within the city's radius."""
    return _data(spark, folder).matches


def top_places(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 nearest matching venues per city keyword."""
    return _data(spark, folder).kept_places


def keyword_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Venues matched in range and kept by the cap, per city keyword."""
    d = _data(spark, folder)
    return pl.keyword_place_counts(d.known_city_keywords, d.matches, PLACE_LIMIT)


# --- events -----------------------------------------------------------------
def merge_event_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Current events: the newest fetch of each event."""
    return _data(spark, folder).current_events


def event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Local day and exact start instant of every current event."""
    return ev.with_event_time(_data(spark, folder).current_events).select("event_id", "day", "start_instant")


def filter_event_range(spark: SparkSession, folder: str) -> DataFrame:
    """Current events starting within the configured time range."""
    return ev.filter_event_range(_data(spark, folder).current_events, RANGE_LO, RANGE_HI).select(
        "event_id", "place_id", "attending_count", "start_time", "day"
    )


def join_place_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events at each kept venue of each city keyword."""
    d = _data(spark, folder)
    return ev.join_place_events(d.kept_places, d.current_events)


def keyword_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance per city keyword over the events of its kept venues."""
    return _data(spark, folder).keyword_attendance


def keyword_daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance per city keyword and event day over the events of its kept venues."""
    d = _data(spark, folder)
    return ev.keyword_daily_attendance(d.kept_places, d.current_events)


def daily_attendance_series(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance per day at the venues a match-all search finds for one city, in a time range."""
    d = AttendanceData(spark, folder, city_id=SERIES_CITY_ID)
    # '*' matches every name, so the venues in range are the matches.
    venues = pl.top_places(d.city_venues.withColumn("keyword", F.lit("*")), SERIES_PLACE_LIMIT)
    return ev.daily_attendance(venues, d.current_events, RANGE_LO, RANGE_HI)


def venue_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 venues per city by event attendance, among venues in range."""
    d = _data(spark, folder)
    return ev.venue_leaderboard(d.city_venues, d.current_events)


def city_daily_event_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance and events per city and local event day, venues in range."""
    d = _data(spark, folder)
    return ev.city_daily_event_attendance(d.city_venues, d.current_events)


def category_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Venues and attendance per city and venue category, venues in range."""
    d = _data(spark, folder)
    return ev.category_attendance(d.city_venues, d.current_places, d.current_events)


def attendance_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance by nation, state and city, per month and in all, each event counted once."""
    d = _data(spark, folder)
    return pn.attendance_rollup(d.city_venues, d.current_cities, d.current_events)


def tag_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Interest tags with the attendance of the events behind them, each event counted once per tag."""
    d = _data(spark, folder)
    inputs = d.report_inputs
    return pn.tag_attendance(d.current_tags, inputs.key_tags, inputs.city_tag_keywords, d.kept_places, d.current_events)


def upcoming_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """The next event for each city, date and keyword of the activity."""
    d = _data(spark, folder)
    return pn.upcoming_events(d.report_inputs.key_keywords(), d.kept_places, d.current_events)


def orphan_events(spark: SparkSession, folder: str) -> DataFrame:
    """Venues referenced by current events but missing from the directory."""
    d = _data(spark, folder)
    return ev.orphan_events(d.current_events, d.places)


def event_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest attendance of events fetched more than once."""
    return ev.event_count_changes(_data(spark, folder).place_events)


def placeholder_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded stand-in attendance per known city keyword."""
    return _data(spark, folder).placeholder_attendance


# --- requests and responses ---------------------------------------------------
def place_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One place-search request per searchable city keyword."""
    return _data(spark, folder).place_requests


def chunk_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Kept venue ids per city keyword in chunks of 50, for event requests."""
    return _data(spark, folder).chunks


def event_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One event request per chunk of venue ids."""
    return rq.event_requests(_data(spark, folder).chunks)


def ranged_event_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Event requests for up to 500 venues of each city keyword, restricted to a time range."""
    d = _data(spark, folder)
    chunks = rq.chunk_place_ids(pl.top_places(d.matches, SERIES_PLACE_LIMIT), 50)
    return rq.event_requests(chunks, RANGE_LO, RANGE_HI)


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Requests packed into batches of 50 per city and kind, with slots."""
    d = _data(spark, folder)
    return rq.assign_batches(d.place_requests, rq.event_requests(d.chunks), 50)


def resolve_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies to use per landed batch after retry resolution."""
    return _data(spark, folder).resolved_responses


def retries_owed(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged batches whose second attempt never landed."""
    return rs.retries_owed(_data(spark, folder).api_responses)


def batch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Batches executed, retried and owing a retry per city and kind."""
    return rs.batch_stats(_data(spark, folder).api_responses)


def pair_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Each resolved body paired with the request at its batch position."""
    return _data(spark, folder).paired_responses


def parse_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Venue ids read from place-search bodies, with a parse status."""
    return rs.parse_place_ids(_data(spark, folder).paired_responses)


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event in the event bodies."""
    return rs.parse_events(_data(spark, folder).paired_responses)


def filter_places_with_events(spark: SparkSession, folder: str) -> DataFrame:
    """Venues in event bodies that carry events, with their counts."""
    return rs.filter_places_with_events(_data(spark, folder).paired_responses)


def response_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance summed inside each event body, with a parse status."""
    return _data(spark, folder).body_attendance


def response_keyword_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance per city keyword from the landed event bodies."""
    return _data(spark, folder).response_keyword_attendance


def response_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Paired bodies by request kind and parse status."""
    d = _data(spark, folder)
    return rs.response_status_report(rs.parse_place_ids(d.paired_responses), d.body_attendance)


def tables_vs_responses_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword attendance from venue tables against that from landed responses (full outer join)."""
    d = _data(spark, folder)
    t = d.keyword_attendance.withColumnRenamed("attendance", "from_tables")
    r = d.response_keyword_attendance.withColumnRenamed("attendance", "from_responses")
    return t.join(r, ["cityid", "keyword"], "full_outer").select(
        "cityid", "keyword", "from_tables", "from_responses",
        (F.col("from_responses") - F.col("from_tables")).alias("diff"),
    )


# --- reports ------------------------------------------------------------------
def attendance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with attendance from venue tables, without writing it."""
    return _data(spark, folder).table_report


def report_keyword_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The report exploded to one row per activity row and keyword, with rank."""
    return rp.report_keyword_rows(_data(spark, folder).table_report)


def named_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report with city name and state."""
    d = _data(spark, folder)
    return rp.named_report(d.table_report, d.current_cities)


def top_keywords_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Ten keywords with the highest attendance per known city."""
    d = _data(spark, folder)
    return kw.top_keywords_per_city(d.known_city_keywords, d.keyword_attendance, 10)


def keyword_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and attendance per city keyword."""
    d = _data(spark, folder)
    return kw.keyword_reach(d.report_inputs, d.keyword_attendance, d.known_cities)


def keyword_national_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cities, rows and summed attendance per keyword."""
    d = _data(spark, folder)
    return kw.keyword_national_summary(d.report_inputs, d.keyword_attendance, d.known_cities)


def weekly_keyword_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Cities and rows mentioning each keyword per Monday-based week."""
    return kw.weekly_keyword_trend(_data(spark, folder).report_inputs)


# --- jobs that leave tables behind --------------------------------------------
def _paths(folder: str) -> dict[str, str]:
    f = folder.rstrip("/")
    return {name: f"{f}/{name}.parquet" for name in
            ("activity", "tags", "cities", "places", "place_events", "api_requests", "api_responses")}


def attendance_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job with attendance from venue tables, written to a fresh table."""
    p = _paths(folder)
    return jobs.run_attendance_job(
        spark,
        input_path=p["activity"],
        output_path=scratch_path(spark, "attendance_report"),
        tags_path=p["tags"],
        cities_path=p["cities"],
        event_source=jobs.VenueTables(p["places"], p["place_events"]),
    )


def attendance_report_placeholder(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job without an event source: seeded stand-in attendance, written."""
    p = _paths(folder)
    return jobs.run_attendance_job(
        spark,
        input_path=p["activity"],
        output_path=scratch_path(spark, "attendance_report_placeholder"),
        tags_path=p["tags"],
        cities_path=p["cities"],
        event_source=None,
    )


def attendance_report_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job with attendance from the landed service responses, written."""
    p = _paths(folder)
    return jobs.run_attendance_job(
        spark,
        input_path=p["activity"],
        output_path=scratch_path(spark, "attendance_report_from_responses"),
        tags_path=p["tags"],
        cities_path=p["cities"],
        event_source=jobs.LandedResponses(p["api_requests"], p["api_responses"]),
    )


PREVIEW_CITY_ID = 1


def attendance_report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Test run: one city, placeholder attendance, 100 rows shown instead of written."""
    p = _paths(folder)
    return jobs.run_attendance_job(
        spark,
        input_path=p["activity"],
        output_path="",
        tags_path=p["tags"],
        cities_path=p["cities"],
        event_source=None,
        city_id=PREVIEW_CITY_ID,
        preview=True,
    )


def attendance_report_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Test run with the venue tables as event source: one city, 100 rows shown instead of written."""
    p = _paths(folder)
    return jobs.run_attendance_job(
        spark,
        input_path=p["activity"],
        output_path="",
        tags_path=p["tags"],
        cities_path=p["cities"],
        event_source=jobs.VenueTables(p["places"], p["place_events"]),
        city_id=PREVIEW_CITY_ID,
        preview=True,
    )


def dated_attendance_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report counting only events held on each row's own date, written to a fresh table."""
    d = _data(spark, folder)
    path = scratch_path(spark, "dated_report")
    daily = ev.keyword_daily_attendance(d.kept_places, d.current_events)
    write_new_table(rp.build_dated_report(d.report_inputs, daily), path)
    return spark.read.parquet(path)


def city_report(spark: SparkSession, folder: str) -> DataFrame:
    """The table-sourced report of one city; the city predicate reaches the scans of activity and cities."""
    return AttendanceData(spark, folder, city_id=PREVIEW_CITY_ID).table_report


SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def sampled_report(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of report rows.

    Copy i of a key's rows is kept when the hash of seed, key and i falls below the
    fraction, so the sample does not depend on how files are split. Only the
    sampled keys are resolved and reported; their values are those of the full report.
    """
    d = _data(spark, folder)

    def picked(i: F.Column) -> F.Column:
        return F.pmod(F.xxhash64(F.lit(SAMPLE_SEED), "cityid", "date", i), F.lit(1_000_000)) < SAMPLE_FRACTION * 1_000_000

    copies = d.activity.groupBy("cityid", "date").agg(F.count(F.lit(1)).alias("n"))
    chosen = F.size(F.filter(F.sequence(F.lit(1), F.col("n")), picked)).cast("bigint")
    keys = copies.withColumn("n", chosen).where("n > 0")
    groups = d.activity.join(keys.select("cityid", "date"), ["cityid", "date"], "left_semi")
    # The sampled keys keep their own multiplicity, not that of the whole group.
    inputs = rp.ReportInputs(groups, d.clean_tags, row_counts=keys)
    candidates = inputs.city_keywords.join(d.known_cities, "cityid", "left_semi")
    cities = pl.cities_of(d.current_cities, keys)
    kept = pl.nearest_places(candidates, cities, d.current_places, PLACE_LIMIT, d.keyword_vocabulary)
    attendance = ev.keyword_attendance(kept, d.current_events)
    return rp.build_report(inputs, attendance, d.known_cities)


def validate_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify activity rows; clean rows and the quarantine are written to fresh tables."""
    d = _data(spark, folder)
    checked = act.validate_activity(d.activity, d.cities, d.tags)
    clean_path, quarantine_path = scratch_path(spark, "activity_clean"), scratch_path(spark, "activity_quarantine")
    # Both outputs come from one materialised classification, cut from its lineage.
    checkpoint_root(spark)
    written = checked.checkpoint(eager=True)
    write_new_table(written.where(F.col("status") == "ok").drop("status"), clean_path)
    write_new_table(written.where(F.col("status") != "ok"), quarantine_path)
    ok = spark.read.parquet(clean_path).withColumn("status", F.lit("ok"))
    return ok.unionByName(spark.read.parquet(quarantine_path)).select("cityid", "date", "loaded_at", "status")


def bad_start_times(spark: SparkSession, folder: str) -> DataFrame:
    """Current events whose start time cannot be read, written to a quarantine table."""
    path = scratch_path(spark, "event_quarantine")
    write_new_table(ev.bad_start_times(_data(spark, folder).current_events), path)
    return spark.read.parquet(path)



# --- sketches, graph and models -----------------------------------------------
def approx_distinct_tags_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tag ids per city (HLL sketch)."""
    return sk.approx_distinct_tags_per_city(_data(spark, folder).activity)


def approx_distinct_keywords_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clean keywords per city (HLL sketch)."""
    return sk.approx_distinct_keywords_per_city(_data(spark, folder).report_inputs.city_tag_keywords)


def approx_event_attendance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate attendance quantiles per event day."""
    return sk.approx_event_attendance_quantiles(_data(spark, folder).current_events)


TOP_KEYWORDS = 20


def approx_top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 keywords mentioned by the most activity rows."""
    return sk.top_keywords(kw.keyword_row_counts(_data(spark, folder).report_inputs), TOP_KEYWORDS)


def keyword_cooccurrence_components(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword clusters linked by sharing a tag, transitively."""
    nodes, edges = cc.list_edges(_data(spark, folder).clean_tags)
    return cc.connected_components(nodes, edges).select(
        F.col("node").alias("keyword"), "component", "size"
    )


def event_attendance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted attendance of held-out finished events from venue, capacity and timing.

    The written table also holds the predictions of events that lack a count.
    """
    d = _data(spark, folder)
    path = scratch_path(spark, "predicted_events")
    md.event_attendance_model(d.table("event_history"), d.current_places).write.parquet(path)
    return spark.read.parquet(path).where("held_out").select("event_id", "predicted")


def keyword_attendance_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated attendance for known-city keywords without a venue."""
    d = _data(spark, folder)
    return md.keyword_attendance_imputation(d.known_city_keywords, d.keyword_attendance)


#: Fetches from this instant on (epoch seconds) land after the report was published.
REFRESH_FROM = 1456790400


def event_table_with_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The current-events table from direct fetches and from the events in service responses."""
    d = _data(spark, folder)
    base = scratch_path(spark, "event_sources")
    sync = EventSync(EventTable(spark, f"{base}/events"), f"{base}/progress")
    sync.merge_responses(d.api_requests, d.api_responses)
    sync.merge_fetches(d.place_events)
    return sync.table.current().select("event_id", "place_id", "name", "attending_count", "start_time", "fetched_at")


def next_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Place searches never sent, and event requests for found venues that nobody asked about."""
    d = _data(spark, folder)
    return rq.next_requests(d.place_requests, rs.parse_place_ids(d.paired_responses), d.api_requests)


def calendar_event_range(spark: SparkSession, folder: str) -> DataFrame:
    """The events of a time range from a calendar table, into which later fetches are merged after earlier ones."""
    d = _data(spark, folder)
    calendar = EventCalendar(spark, scratch_path(spark, "event_calendar"))
    later = F.col("fetched_at") >= F.timestamp_seconds(F.lit(REFRESH_FROM))
    calendar.merge(d.place_events.where(~later))
    calendar.merge(d.place_events.where(later))
    return calendar.between(RANGE_LO, RANGE_HI).select("event_id", "place_id", "attending_count", "start_time", "day")


def failed_request_resend(spark: SparkSession, folder: str) -> DataFrame:
    """Requests without a usable answer, with the reason, packed into new batches."""
    d = _data(spark, folder)
    return rq.resend_batches(rs.failed_requests(d.api_requests, d.api_responses))
