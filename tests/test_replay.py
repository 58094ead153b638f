"""Merges that a failed micro-batch may repeat leave the same tables when repeated."""

import datetime as dt
import os

from turnout.plans.data import AttendanceData
from turnout.sources import scratch_path
from turnout.streaming.daily_counts import daily_counts, end_input, start_daily_counts_stream, start_late_rows_stream
from turnout.streaming.events import EventTable
from tests.helpers import spark_rows

ACTIVITY = "cityid int, date int, tagids array<bigint>, loaded_at timestamp"


def test_event_merge_is_idempotent(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    fetches = AttendanceData(spark, folder).place_events
    table = EventTable(spark, scratch_path(spark, "replay_events"))
    table.merge(fetches)
    once = spark_rows(table.current())
    table.merge(fetches)
    assert spark_rows(table.current()) == once


def test_daily_counts_close_dates_once(spark):
    """Runs from the same checkpoint count each row once, and only closed dates are written."""
    base = scratch_path(spark, "replay_daily")
    landing, counts, late = f"{base}/landing", f"{base}/counts", f"{base}/late"
    day, t = 1441065600, dt.datetime(2015, 9, 2, 12)

    def land(*rows):
        spark.createDataFrame(list(rows), ACTIVITY).coalesce(1).write.mode("append").parquet(landing)

    def run():
        start_daily_counts_stream(spark, landing, counts, f"{base}/ckpt").awaitTermination()
        start_late_rows_stream(spark, landing, late, f"{base}/late-ckpt").awaitTermination()
        return sorted(tuple(r) for r in daily_counts(spark, counts).collect())

    # Activity rows made up for the test: two on time, then one more on time and one late for the same date.
    land((1, day, [1], t), (2, day, [2], t))
    assert run() == []
    assert run() == []
    land((1, day, None, t + dt.timedelta(days=1)), (1, day, [3], t + dt.timedelta(days=5)))
    land((7, day + 4 * 86400, [1], t + dt.timedelta(days=5)))
    assert run() == [(day, 3, 2)]
    end_input(spark, landing)
    assert run() == [(day, 3, 2), (day + 4 * 86400, 1, 1)]
    assert [r["tagids"] for r in spark.read.parquet(late).collect()] == [[3]]


def test_dates_close_by_arrival_alone(spark):
    """Activity rows made up for the test: a date far ahead closes nothing, a late row closes its date's successor."""
    base = scratch_path(spark, "arrival_clock")
    landing, counts, late = f"{base}/landing", f"{base}/counts", f"{base}/late"
    day, t = 1441065600, dt.datetime(2015, 9, 2, 12)

    def arrive(*rows):
        spark.createDataFrame(list(rows), ACTIVITY).coalesce(1).write.mode("append").parquet(landing)
        start_daily_counts_stream(spark, landing, counts, f"{base}/ckpt").awaitTermination()
        return sorted(tuple(r) for r in daily_counts(spark, counts).collect())

    assert arrive((1, day, [1], t), (1, day + 30 * 86400, [1], t)) == []
    assert arrive((2, day, [1], t + dt.timedelta(hours=1))) == []  # on time, after the date in the future
    # The last instant at which a row is on time, then a late row of the same date a little later.
    limit = dt.datetime(2015, 9, 4)
    assert arrive((3, day, [1], limit)) == []
    assert arrive((4, day, [1], limit + dt.timedelta(seconds=1))) == [(day, 3, 3)]
    end_input(spark, landing)
    assert arrive() == [(day, 3, 3), (day + 30 * 86400, 1, 1)]
    start_late_rows_stream(spark, landing, late, f"{base}/late-ckpt").awaitTermination()
    assert [r["cityid"] for r in spark.read.parquet(late).collect()] == [4]


def test_daily_counts_do_not_depend_on_the_cut_between_landings(spark):
    """Activity rows made up for the test: rows of one instant land apart, one comes twice, one has no city and one no date."""
    base = scratch_path(spark, "cut_counts")
    landing, counts = f"{base}/landing", f"{base}/counts"
    day, t = 1441065600, dt.datetime(2015, 9, 2, 12)

    def arrive(*rows):
        spark.createDataFrame(list(rows), ACTIVITY).coalesce(1).write.mode("append").parquet(landing)
        start_daily_counts_stream(spark, landing, counts, f"{base}/ckpt").awaitTermination()

    arrive((1, day, [1], t), (None, day, [1], t), (1, None, [1], t), (1, day, [1], None))
    arrive((1, day, [1], t), (2, day, None, t))
    end_input(spark, landing)
    arrive()
    assert [tuple(r) for r in daily_counts(spark, counts).collect()] == [(day, 4, 2)]
    assert sorted(map(tuple, spark.read.parquet(counts).collect()), key=repr) == [(day, 1, 2), (day, 2, 1), (day, None, 1)]
