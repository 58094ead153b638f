"""Venue events: current snapshot, event days, and attendance sums.

One venue can hold a large share of all events, so sums are pre-aggregated per
venue (partial aggregation combines map-side) before any join on ``place_id``;
the joins then carry one row per venue instead of one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions import event_day, start_instant

EVENT_COLUMNS = ("event_id", "place_id", "name", "attending_count", "start_time", "fetched_at")

#: Orders the fetches of an event: the later one counts, at the same instant the larger count (null lowest).
NEWEST = ("fetched_at", "attending_count", "place_id", "name", "start_time")


def merge_event_snapshots(fetches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert event fetches into a current-events table keyed by ``event_id``.

    The newest fetch wins (ties: larger ``attending_count``, null lowest), so the
    result does not depend on how fetches are grouped into merge batches, and
    merging the same fetch twice changes nothing.
    """
    rows = fetches.select(*EVENT_COLUMNS)
    if current is not None:
        rows = current.select(*EVENT_COLUMNS).unionByName(rows)
    return (
        rows.groupBy("event_id")
        .agg(F.max(F.struct(*NEWEST)).alias("e"))
        .select("event_id", "e.place_id", "e.name", "e.attending_count", "e.start_time", "e.fetched_at")
    )


def current_counts(fetches: DataFrame) -> DataFrame:
    """(event_id, place_id, attending_count) of the current events.

    Names and start times come last in :data:`NEWEST` and can't change these columns, so they are not read.
    """
    newest = fetches.groupBy("event_id").agg(F.max(F.struct(*NEWEST[:3])).alias("e"))
    return newest.select("event_id", "e.place_id", "e.attending_count")


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``day`` (local calendar day as UTC-midnight epoch seconds) and ``start_instant``."""
    return events.withColumn("day", event_day(F.col("start_time"))).withColumn(
        "start_instant", start_instant(F.col("start_time"))
    )


def filter_event_range(events: DataFrame, lo: int, hi: int) -> DataFrame:
    """Events whose start instant lies in ``[lo, hi]`` (epoch seconds, both inclusive)."""
    return with_event_time(events).where(F.col("start_instant").between(lo, hi))


def bad_start_times(events: DataFrame) -> DataFrame:
    """Events whose start time cannot be read as an instant, with the reason."""
    t = with_event_time(events).where(F.col("start_instant").isNull())
    reason = (
        F.when(F.col("start_time").isNull(), "null")
        .when(F.col("day").isNull(), "no_day")
        .otherwise("no_time")
    )
    return t.select("event_id", "start_time", reason.alias("reason"))


def venue_attendance(events: DataFrame) -> DataFrame:
    """(place_id, attendance, events): sum of counts (null as 0) and number of events per venue."""
    return events.groupBy("place_id").agg(
        F.sum(F.coalesce("attending_count", F.lit(0))).alias("attendance"),
        F.count(F.lit(1)).alias("events"),
    )


def join_place_events(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Events at each kept venue of each city keyword; a venue without events gives one null row.

    Written as an inner join plus the kept venues that have no event, rather than
    a left join: one venue may hold a large share of all events, and adaptive
    execution can split a skewed partition of either side of an inner join but
    not the outer side of a left join.
    """
    k = kept.select("cityid", "keyword", "place_id")
    e = events.select("place_id", "event_id", "attending_count")
    matched = k.join(e, "place_id")
    without = k.join(e.select("place_id").distinct(), "place_id", "left_anti").select(
        "place_id", "cityid", "keyword",
        F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("bigint").alias("attending_count"),
    )
    return matched.unionByName(without).select("cityid", "keyword", "place_id", "event_id", "attending_count")


def keyword_attendance(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Attendance per (cityid, keyword): events at its kept venues, summed; 0 if they have none.

    A keyword with no kept venue is absent. An event reached by two keywords counts
    for both. Sums are 64-bit.
    """
    return kept_attendance(kept, venue_attendance(events))


def kept_attendance(kept: DataFrame, per_venue: DataFrame) -> DataFrame:
    """:func:`keyword_attendance` from the sums of :func:`venue_attendance`."""
    return (
        kept.select("cityid", "keyword", "place_id")
        .join(per_venue, "place_id", "left")
        .groupBy("cityid", "keyword")
        .agg(F.sum(F.coalesce("attendance", F.lit(0))).cast("bigint").alias("attendance"))
    )


def keyword_daily_attendance(kept: DataFrame, events: DataFrame) -> DataFrame:
    """Attendance per (cityid, keyword, day) over the events of the keyword's kept venues.

    Events are summed per venue and day before the join, so a venue with very many
    events brings one row per day. Days without events and unreadable days are absent.
    """
    dated = with_event_time(events).where(F.col("day").isNotNull())
    per_venue_day = dated.groupBy("place_id", "day").agg(F.sum(F.coalesce("attending_count", F.lit(0))).alias("attendance"))
    return (
        kept.select("cityid", "keyword", "place_id")
        .join(per_venue_day, "place_id")
        .groupBy("cityid", "keyword", "day")
        .agg(F.sum("attendance").cast("bigint").alias("attendance"))
    )


def daily_attendance(venues: DataFrame, events: DataFrame, lo: int, hi: int) -> DataFrame:
    """Attendance per event day for the given venues, events starting within ``[lo, hi]``.

    The day is the date as written in the local start time, so a day may fall just
    outside the range. Days without events are absent.
    """
    in_range = filter_event_range(events, lo, hi).join(venues.select("place_id").distinct(), "place_id", "left_semi")
    return in_range.groupBy("day").agg(
        F.sum(F.coalesce("attending_count", F.lit(0))).cast("bigint").alias("attendance")
    )


def venue_leaderboard(city_venues: DataFrame, events: DataFrame, top: int = 10) -> DataFrame:
    """Top venues per city by total attendance of their events (ties by place_id)."""
    per_venue = venue_attendance(events).select("place_id", "attendance")
    ranked = city_venues.select("cityid", "place_id").join(per_venue, "place_id")
    w = Window.partitionBy("cityid").orderBy(F.col("attendance").desc(), F.col("place_id"))
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("cityid", "place_id", "attendance", "rank")
    )


def city_daily_event_attendance(city_venues: DataFrame, events: DataFrame) -> DataFrame:
    """Attendance and distinct events per city and event day over all venues in range."""
    per_venue_day = (
        with_event_time(events)
        .where(F.col("day").isNotNull())
        .groupBy("place_id", "day")
        .agg(
            F.sum(F.coalesce("attending_count", F.lit(0))).alias("attendance"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    # Each current event sits at exactly one venue, so per-venue counts add up to distinct events.
    return (
        city_venues.select("cityid", "place_id")
        .join(per_venue_day, "place_id")
        .groupBy("cityid", "day")
        .agg(
            F.sum("attendance").cast("bigint").alias("attendance"),
            F.sum("events").cast("bigint").alias("events"),
        )
    )


def category_attendance(city_venues: DataFrame, venues: DataFrame, events: DataFrame) -> DataFrame:
    """Venues and attendance per city and venue category over all venues in range."""
    per_venue = venue_attendance(events).select("place_id", "attendance")
    return (
        city_venues.select("cityid", "place_id")
        .join(venues.select("place_id", "category"), "place_id")
        .join(per_venue, "place_id", "left")
        .groupBy("cityid", "category")
        .agg(
            F.count(F.lit(1)).alias("venues"),
            F.sum(F.coalesce("attendance", F.lit(0))).cast("bigint").alias("attendance"),
        )
    )


def orphan_events(events: DataFrame, places: DataFrame) -> DataFrame:
    """Venues referenced by current events but missing from the venue directory."""
    return (
        venue_attendance(events)
        .join(places.select("place_id"), "place_id", "left_anti")
        .select("place_id", "events", F.col("attendance").cast("bigint").alias("attendance"))
    )


def event_count_changes(fetches: DataFrame) -> DataFrame:
    """Per event fetched more than once: first and latest count and the change between them."""
    count_key = F.col("attending_count")
    first_order = F.struct(-F.unix_micros("fetched_at"), count_key)
    last_order = F.struct(F.unix_micros("fetched_at"), count_key)
    return (
        fetches.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.max_by("attending_count", first_order).alias("first_count"),
            F.max_by("attending_count", last_order).alias("last_count"),
        )
        .where(F.col("fetches") >= 2)
        .withColumn("change", F.col("last_count") - F.col("first_count"))
    )
