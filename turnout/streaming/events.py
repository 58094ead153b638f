"""Event fetches streamed into the current-events table, and keyword attendance kept current.

Both tables only grow: a micro-batch appends what it brings, and readers take the
newest state per key, or sum signed changes. Applying a micro-batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnout.operators import events as ev
from turnout.plans.upsert import GrowingTable
from turnout.streaming.schemas import PLACE_EVENTS_SCHEMA


class EventTable:
    """The current-events table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.stored = GrowingTable(spark, path)

    def fetches(self) -> DataFrame | None:
        """All merged fetches, several per event."""
        return self.stored.read()

    def current(self) -> DataFrame | None:
        """One row per event, from its newest fetch."""
        fetches = self.fetches()
        return None if fetches is None else ev.merge_event_snapshots(fetches)

    def merge(self, fetches: DataFrame) -> None:
        """Add the newest fetch per event of a batch; adding the same fetches again changes nothing."""
        self.stored.append(ev.merge_event_snapshots(fetches))

    def compact(self, more_than: int = 1) -> None:
        """Keep the newest fetch of each event only; merges may go on meanwhile."""
        self.stored.compact(ev.merge_event_snapshots, more_than)


def _event_source(spark: SparkSession, landing_path: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(PLACE_EVENTS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_path)
    )


def start_event_snapshot_stream(
    spark: SparkSession,
    landing_path: str,
    table: EventTable,
    checkpoint_path: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Upsert every micro-batch of landed event fetches into ``table``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    return (
        _event_source(spark, landing_path, files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


class KeywordAttendanceSink:
    """(cityid, keyword, attendance) kept current for fixed kept venues as events change.

    ``kept`` is (cityid, keyword, place_id): the venues each city keyword keeps,
    computed once from the static tables. Every such pair starts at 0. A micro-batch adds
    signed changes: what its events counted before is taken from their old venue, and what
    they count now is given to their new one. Events outside the batch are not read again.
    """

    def __init__(self, spark: SparkSession, kept: DataFrame, events: EventTable, path: str):
        self.spark = spark
        self.kept = kept
        self.events = events
        self.changes = GrowingTable(spark, path)

    def initialise(self) -> None:
        if self.changes.read() is None:
            zero = self.kept.select("cityid", "keyword").distinct().withColumn("change", F.lit(0).cast("bigint"))
            self.changes.append(zero.withColumn("batch_id", F.lit(-1).cast("bigint")))

    def apply(self, fetches: DataFrame, batch_id: int) -> None:
        # Changes are written before the events. A batch that is repeated after a stop finds
        # them under its id, or the old counts still in place.
        if self.changes.read().where(F.col("batch_id") == batch_id).isEmpty():
            self.changes.append(self._pair_changes(fetches).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self.events.merge(fetches)

    def _pair_changes(self, fetches: DataFrame) -> DataFrame:
        """What ``fetches`` add to each pair, given the events merged so far."""
        stored, count = self.events.fetches(), F.coalesce("attending_count", F.lit(0))
        counts = ev.current_counts(fetches).select("place_id", count.alias("change"))
        if stored is not None:
            known = stored.join(fetches.select("event_id").distinct(), "event_id", "left_semi")
            before, after = ev.current_counts(known), ev.current_counts(known.unionByName(fetches.select(*known.columns)))
            counts = after.select("place_id", count.alias("change")).unionByName(before.select("place_id", (-count).alias("change")))
        venues = counts.groupBy("place_id").agg(F.sum("change").alias("change")).where("change <> 0")
        pairs = self.kept.join(venues, "place_id").groupBy("cityid", "keyword")
        return pairs.agg(F.sum("change").cast("bigint").alias("change")).where("change <> 0")

    def table(self) -> DataFrame:
        """The sum of all changes of each pair."""
        return self.changes.read().groupBy("cityid", "keyword").agg(F.sum("change").alias("attendance"))


def start_keyword_attendance_stream(
    spark: SparkSession,
    landing_path: str,
    sink: KeywordAttendanceSink,
    checkpoint_path: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    sink.initialise()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        sink.apply(batch, batch_id)

    return (
        _event_source(spark, landing_path, files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
