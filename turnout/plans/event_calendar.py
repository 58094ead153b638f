"""Current events filed under their day, so that a time range reads its own days only.

In a table of fetches, the newest fetch of an event may lie anywhere, so all rows must be
grouped before a range applies. Here a merge does that for the events that it touches: it
files their newest state under every day that they were ever filed under. On all days but
its own, that state marks an event as moved away. A reader takes the newest state per
event within a day and leaves out those that moved.

Fetches may be merged in any order and repeatedly, by one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions import event_day
from turnout.operators import events as ev
from turnout.plans.upsert import GrowingTable

#: How far the day printed in local time may lie from the instant: an offset has at most 99 hours and 99 minutes.
OFFSET = 101 * 3600
FILED = ["event_id", "filed"]


class EventCalendar:
    """The calendar at ``path``; ``filed`` is a day as epoch seconds, null for events without one."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = GrowingTable(spark, path)

    def merge(self, fetches: DataFrame) -> None:
        """File the events of ``fetches`` under their day, and note on their former days that they moved."""
        rows = ev.merge_event_snapshots(fetches).withColumn("filed", event_day(F.col("start_time")))
        stored = self._rows()
        if stored is not None:
            rows = stored.join(rows.select("event_id"), "event_id", "left_semi").unionByName(rows)
        days = rows.select(*FILED).distinct()
        self.stored.append(days.join(ev.merge_event_snapshots(rows), "event_id"), by="filed")

    def between(self, lo: int, hi: int) -> DataFrame:
        """Current events that start within ``[lo, hi]`` (epoch seconds), with their day and start instant."""
        near = self._rows().where(F.col("filed").between(lo - OFFSET - 86_400, hi + OFFSET))
        return ev.filter_event_range(_current(near).select(*ev.EVENT_COLUMNS), lo, hi)

    def _rows(self) -> DataFrame | None:
        rows = self.stored.read()
        return None if rows is None else rows.withColumn("filed", F.col("filed").cast("bigint"))

    def compact(self, more_than: int = 1) -> None:
        """Keep one state per event, under its own day."""
        self.stored.compact(_current, more_than, by="filed")


def _current(rows: DataFrame) -> DataFrame:
    newest = rows.groupBy(*FILED).agg(F.max(F.struct(*ev.NEWEST)).alias("e")).select(*FILED, "e.*")
    return newest.where(event_day(F.col("start_time")).eqNullSafe(F.col("filed")))
