"""One current-events table kept up to date from two sources: direct fetches and service responses.

Each source has its own progress mark, the newest instant merged from it, so either can
run when it has news. The table takes the newest fetch per event whatever its source, so
the order of merges does not matter, and merging something twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators import responses as rs
from turnout.plans.upsert import append_rows, read_if_exists
from turnout.streaming.events import EventTable

PROGRESS = "source string, merged_us bigint"


class EventSync:
    """Merges what each source brought since it was last merged."""

    def __init__(self, table: EventTable, progress_path: str):
        self.table = table
        self.progress_path = progress_path

    def merged_until(self, source: str) -> int:
        """The newest instant merged from ``source``, in microseconds."""
        progress = read_if_exists(self.table.spark, self.progress_path)
        newest = None if progress is None else progress.where(F.col("source") == source).agg(F.max("merged_us")).first()[0]
        return newest or 0

    def merge_fetches(self, place_events: DataFrame) -> None:
        """Merge the direct event fetches since the last call."""
        fresh = place_events.where(F.unix_micros("fetched_at") >= self.merged_until("fetches"))
        self.table.merge(fresh)
        self._note("fetches", fresh, "fetched_at")

    def merge_responses(self, requests: DataFrame, responses: DataFrame) -> None:
        """Merge the events of all batches that received a response since the last call.

        A batch is read with its earlier attempts, which tell whether the new one counts.
        """
        fresh = responses.where((F.col("kind") == "event") & (F.unix_micros("received_at") >= self.merged_until("responses")))
        batches = responses.join(fresh.select(*rs.BATCH).distinct(), rs.BATCH, "left_semi")
        self.table.merge(rs.response_events(requests, batches))
        self._note("responses", fresh, "received_at")

    def _note(self, source: str, rows: DataFrame, at: str) -> None:
        newest = rows.agg(F.max(F.unix_micros(at))).first()[0]
        if newest is not None:
            append_rows(self.table.spark.createDataFrame([(source, newest)], PROGRESS), self.progress_path)
