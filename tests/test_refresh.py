"""Correcting the published report after new fetches, and what is remembered between runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import  spark_rows
from turnout.plans import queries
from turnout.plans.data import AttendanceData
from turnout.plans.event_sync import EventSync
from turnout.sources import scratch_path
from turnout.streaming.events import EventTable


def at(day):
    return dt.datetime(2020, 1, day)


def report(merger):
    return {r["date"]: (r["total_attendance"], [tuple(p) for p in r["attendance"]]) for r in merger.table().collect()}


def test_event_sources_merge_in_any_order(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    d = AttendanceData(spark, folder)
    base = scratch_path(spark, "sources")
    sync = EventSync(EventTable(spark, f"{base}/events"), f"{base}/progress")
    middle = [t.agg(F.percentile_approx(F.unix_micros(c), 0.5)).first()[0] for t, c in ((d.place_events, "fetched_at"), (d.api_responses, "received_at"))]
    sync.merge_fetches(d.place_events.where(F.unix_micros("fetched_at") < middle[0]))
    sync.merge_responses(d.api_requests, d.api_responses.where(F.unix_micros("received_at") < middle[1]))
    sync.merge_responses(d.api_requests, d.api_responses)  # some retries land now for first attempts read before
    sync.merge_fetches(d.place_events)
    sync.merge_fetches(d.place_events)
    assert spark_rows(sync.table.current()) == spark_rows(queries.event_table_with_responses(spark, folder))
    assert sync.merged_until("fetches") > middle[0] and sync.merged_until("responses") > middle[1]
