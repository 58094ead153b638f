"""Streaming count of on-time activity rows and cities per date.

A row is on time when it arrives no later than two days after its date ends
(``loaded_at <= date + 3 days``); a second stream writes later rows to a side table.

The arrival time is the event time. The rows of a date and city form one session, which
lasts until the date's limit. It closes as soon as any row arrives after that, be that row
on time for its own date or late. Its count is written then, once. The dates themselves
play no part in this, so a row with a date in the future closes nothing. State holds one
number per open date and city.

A stream that has ended leaves its last dates open; :func:`end_input` lets the next run
close them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.streaming.schemas import ACTIVITY_SCHEMA

GRACE_SECONDS = 3 * 86400
#: Arrival of the row that ends the input; it belongs to no city and is never counted.
END_OF_INPUT = dt.datetime(9999, 1, 1)
COUNTS = "date int, cityid int, row_count bigint"


def _on_time() -> Column:
    return F.unix_micros("loaded_at") <= (F.col("date").cast("bigint") + GRACE_SECONDS) * 1_000_000


def _until_closed() -> Column:
    """Time from a row's arrival until its date closes.

    The clock has milliseconds: one more lets rows arrive within the last one.
    """
    left_us = (F.col("date").cast("bigint") + GRACE_SECONDS) * 1_000_000 + 1000 - F.unix_micros("loaded_at")
    return F.make_interval(secs=left_us.cast("decimal(18,0)") / 1_000_000)


def _activity_stream(spark: SparkSession, landing_path: str, files_per_trigger: int) -> DataFrame:
    reader = spark.readStream.schema(ACTIVITY_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_path)


def _append(rows: DataFrame, path: str, checkpoint_path: str) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint_path)
    return writer.outputMode("append").trigger(availableNow=True).start()


def start_daily_counts_stream(
    spark: SparkSession, landing_path: str, counts_path: str, checkpoint_path: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Write (date, cityid, row_count) of each date once it is closed. Activity must land in the order of its arrival."""
    # All rows move the clock; late ones are left out after it.
    rows = _activity_stream(spark, landing_path, files_per_trigger).withWatermark("loaded_at", "0 seconds").where(_on_time())
    counted = rows.groupBy(F.session_window("loaded_at", _until_closed()), "date", "cityid").agg(F.count(F.lit(1)).alias("row_count"))
    counted = counted.select("date", "cityid", "row_count")
    return _append(counted, counts_path, checkpoint_path)


def start_late_rows_stream(
    spark: SparkSession, landing_path: str, late_path: str, checkpoint_path: str, files_per_trigger: int = 1
) -> StreamingQuery:
    """Write the rows that came too late to be counted."""
    rows = _activity_stream(spark, landing_path, files_per_trigger).where(F.col("loaded_at") < F.lit(END_OF_INPUT))
    return _append(rows.where(~_on_time()), late_path, checkpoint_path)


def end_input(spark: SparkSession, landing_path: str) -> None:
    """Land a row that arrives after every limit, so that the next run closes all dates. No activity may follow."""
    spark.createDataFrame([(None, 0, [], END_OF_INPUT)], ACTIVITY_SCHEMA).write.mode("append").parquet(landing_path)


def daily_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Rows and cities of every closed date."""
    closed = spark.read.schema(COUNTS).parquet(counts_path)
    return closed.groupBy("date").agg(F.sum("row_count").alias("row_count"), F.count("cityid").alias("city_count"))
