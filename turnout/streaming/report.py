"""The attendance report kept current while activity streams in.

Each micro-batch is reported on its own and upserted into the report table by
(cityid, date), exactly as the incremental batch job does: a later row of a
key replaces its earlier state, late rows included, and nothing is dropped for
lateness. Replaying a micro-batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnout.plans.incremental import ReportMerger
from turnout.streaming.schemas import ACTIVITY_SCHEMA


def start_report_stream(
    spark: SparkSession,
    landing_path: str,
    merger: ReportMerger,
    checkpoint_path: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    source = (
        spark.readStream.schema(ACTIVITY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_path)
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merger.merge(batch)

    writer = source.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
