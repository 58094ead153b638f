"""Compaction, signed changes and the calendar against a plain reading of all rows. All rows are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from turnout.operators import events as ev
from turnout.plans.event_calendar import EventCalendar
from turnout.sources import scratch_path
from turnout.streaming.events import EventTable, KeywordAttendanceSink

SCHEMA = "event_id long, place_id long, name string, attending_count long, start_time string, fetched_at timestamp"


def fetches(spark, n, seed):
    """Events fetched several times, which change their count, venue and day."""
    rnd = random.Random(seed)
    starts = [None, "", "2020-02-30", *[f"2020-03-{d:02}T23:30:00{z}" for d in range(1, 29) for z in ("+0000", "-0800", "+1400")]]
    rows = [
        (rnd.randrange(n // 3), rnd.randrange(6), "e", rnd.choice([None, rnd.randrange(99)]), rnd.choice(starts), dt.datetime(2020, 1, rnd.randrange(1, 20)))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_attendance_from_signed_changes(spark):
    base = scratch_path(spark, "signed")
    kept = spark.createDataFrame([(1, "a", 0), (1, "a", 1), (1, "b", 1), (2, "a", 2), (2, "c", 77)], "cityid int, keyword string, place_id long")
    sink = KeywordAttendanceSink(spark, kept, EventTable(spark, f"{base}/events"), f"{base}/attendance")
    sink.initialise()
    batches = [fetches(spark, 60, seed) for seed in range(3)]
    sink.apply(batches[0], 0)
    sink.apply(batches[0], 0)
    merge, sink.events.merge = sink.events.merge, lambda rows: None  # stopped before the events were merged
    sink.apply(batches[1], 1)
    sink.events.merge = merge
    sink.apply(batches[1], 1)
    sink.events.compact()
    sink.apply(batches[2], 2)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = ev.keyword_attendance(kept, ev.merge_event_snapshots(everything))
    assert rows_of(sink.table().select("cityid", "keyword", "attendance")) == rows_of(want)


def test_signed_changes_read_no_names(spark):
    """Names and start times are the widest columns of an event, and attendance needs neither."""
    base = scratch_path(spark, "slim")
    kept = spark.createDataFrame([(1, "a", 0)], "cityid int, keyword string, place_id long")
    sink = KeywordAttendanceSink(spark, kept, EventTable(spark, f"{base}/events"), f"{base}/attendance")
    for seed in (0, 1):
        batch = fetches(spark, 30, seed)
        plan = sink._pair_changes(batch)._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Aggregate" in line and "start_time" in line]
        sink.events.merge(batch)


def test_calendar_follows_events_that_move(spark):
    calendar = EventCalendar(spark, scratch_path(spark, "calendar"))
    batches = [fetches(spark, 200, seed) for seed in range(3)]
    for batch in (batches[1], batches[0], batches[1], batches[2]):
        calendar.merge(batch)
    current = ev.merge_event_snapshots(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    lo, hi = (int(dt.datetime(2020, 3, d, 13, 30, tzinfo=dt.timezone.utc).timestamp()) for d in (10, 14))
    want = rows_of(ev.filter_event_range(current, lo, hi))
    assert want and rows_of(calendar.between(lo, hi)) == want
    calendar.compact()
    assert rows_of(calendar.between(lo, hi)) == want
    assert "PartitionFilters: [isnotnull(filed" in calendar.between(lo, hi)._jdf.queryExecution().toString()
