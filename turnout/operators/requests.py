"""Request tables for the remote place/event service, built as ordinary queries.

The service takes place searches per city keyword and event lookups per chunk
of venue ids, sent in batches. Building these tables in Spark lets the batching
be inspected and reconciled with what actually landed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from turnout.operators.places import searchable_cities
from turnout.sources.scratch import checkpoint_root

# Ship this module's Python functions with the tasks by value, so that Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields asked for each venue's events.
EVENT_FIELDS = "events.fields(id,name,attending_count,start_time)"


@pandas_udf(StringType())
def shortest_double_text(values):
    """Shortest decimal text that reads back as the same double (e.g. ``51.85``)."""
    return values.map(lambda v: None if v != v else repr(float(v)))


def place_requests(candidates: DataFrame, current_cities: DataFrame, limit: int = 50) -> DataFrame:
    """One place-search request per searchable city keyword: type, q, center, distance, limit.

    The centre text is computed once per city (a dictionary of bounded size) and
    joined to the keywords.
    """
    centers = searchable_cities(current_cities).select(
        "cityid",
        F.concat(shortest_double_text("latitude"), F.lit(","), shortest_double_text("longitude")).alias("center"),
        F.col("radius_m").cast("string").alias("distance"),
    )
    return candidates.join(centers, "cityid").select(
        "cityid",
        "keyword",
        F.create_map(
            F.lit("type"), F.lit("place"),
            F.lit("q"), F.col("keyword"),
            F.lit("center"), F.col("center"),
            F.lit("distance"), F.col("distance"),
            F.lit("limit"), F.lit(str(limit)),
        ).alias("params"),
    )


def chunk_place_ids(kept: DataFrame, size: int = 50) -> DataFrame:
    """Cut each city keyword's kept venue ids, in rank order, into chunks of at most ``size``."""
    chunked = kept.withColumn("chunk_no", F.floor((F.col("rank") - 1) / size).cast("int"))
    return chunked.groupBy("cityid", "keyword", "chunk_no").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "place_id"))), lambda x: x["place_id"]
        ).alias("place_ids")
    )


def _iso_instant(epoch_seconds: int) -> F.Column:
    """An epoch second as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, independent of the session time zone."""
    return F.date_format(
        # Local wall time of the session, then converted from the session zone to UTC.
        F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), F.timestamp_seconds(F.lit(epoch_seconds)).cast("timestamp_ntz")
        ),
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
    )


def event_requests(chunks: DataFrame, since: int | None = None, until: int | None = None) -> DataFrame:
    """One event request per chunk: comma-joined venue ids and the event fields.

    With ``since``/``until`` (epoch seconds) the fields also restrict events to that
    time range, written as UTC instants.
    """
    fields = [F.lit(EVENT_FIELDS)]
    for name, instant in (("since", since), ("until", until)):
        if instant is not None:
            fields += [F.lit(f".{name}("), _iso_instant(instant), F.lit(")")]
    ids = F.array_join(F.col("place_ids").cast("array<string>"), ",")
    params = F.create_map(F.lit("ids"), ids, F.lit("fields"), F.concat(*fields))
    return chunks.select("cityid", "keyword", "chunk_no", params.alias("params"))


def assign_batches(place_reqs: DataFrame, event_reqs: DataFrame, batch_size: int = 50) -> DataFrame:
    """Pack each city's requests of one kind into batches of ``batch_size``, a slot per request.

    Requests are ordered by keyword (UTF-8 bytes), then chunk_no. They are dealt to
    partitions by ranges of that order, so no task gets a whole city or keyword;
    positions within a partition are then moved on by what earlier partitions hold.
    """
    reqs = place_reqs.select(
        "cityid", F.lit("place").alias("kind"), "keyword", F.lit(0).alias("chunk_no")
    ).unionByName(event_reqs.select("cityid", F.lit("event").alias("kind"), "keyword", "chunk_no"))
    placed = _in_batches(reqs, [F.encode("keyword", "UTF-8"), F.col("chunk_no")], batch_size)
    return placed.select("cityid", "kind", "keyword", "chunk_no", F.col("batch").alias("batch_no"), F.col("place").alias("slot"))


def next_requests(place_reqs: DataFrame, found: DataFrame, sent: DataFrame, size: int = 50) -> DataFrame:
    """Requests that nobody sent yet, in batches that follow those logged in ``sent``.

    ``place_reqs`` are the searches that the city keywords need (:func:`place_requests`), and
    ``found`` holds the venue ids of answered ones (cityid, keyword, place_ids). Each search
    returns a bounded list, so the venues of a keyword are few.
    """
    pair, kind = ["cityid", "keyword"], F.col("kind")
    searches = place_reqs.join(sent.where(kind == "place").select(*pair), pair, "left_anti")
    asked = sent.where(kind == "event").select(*pair, F.explode(F.split(F.col("params")["ids"], ",")).alias("id"))
    asked = asked.select(*pair, F.col("id").try_cast("bigint").alias("place_id"))
    venues = found.select(*pair, F.explode("place_ids").alias("place_id")).distinct().join(asked, [*pair, "place_id"], "left_anti")
    ranked = venues.withColumn("rank", F.row_number().over(Window.partitionBy(*pair).orderBy("place_id")))
    lookups = event_requests(chunk_place_ids(ranked, size))
    new = searches.select("cityid", F.lit("place").alias("kind"), "keyword", F.lit(0).alias("chunk_no"), "params").unionByName(
        lookups.select("cityid", F.lit("event").alias("kind"), "keyword", "chunk_no", "params")
    )
    placed = _in_batches(new, [F.encode("keyword", "UTF-8"), F.col("chunk_no")], size)
    logged = sent.groupBy("cityid", "kind").agg((F.max("batch_no") + 1).alias("first"))
    batch = (F.coalesce("first", F.lit(0)) + F.col("batch")).cast("bigint").alias("batch_no")
    return placed.join(logged, ["cityid", "kind"], "left").select(
        "cityid", "kind", batch, F.col("place").alias("slot"), "keyword", "chunk_no", "params"
    )


def resend_batches(failed: DataFrame, batch_size: int = 50) -> DataFrame:
    """Pack failed requests into new full batches per city and kind, in the order in which they were sent."""
    placed = _in_batches(failed, [F.col("batch_no"), F.col("slot")], batch_size)
    return placed.withColumnsRenamed({"batch": "resend_batch", "place": "resend_slot"})


def _in_batches(reqs: DataFrame, order: list[F.Column], batch_size: int) -> DataFrame:
    """``reqs`` with their ``batch`` and ``place`` there, counted per (cityid, kind) in the given order."""
    columns = reqs.columns
    ranged = reqs.repartitionByRange("cityid", "kind", *order).withColumn("part", F.spark_partition_id())
    # Both readers below must see the same ranges, also after an executor is lost.
    checkpoint_root(reqs.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("cityid", "kind", "part").agg(F.count(F.lit(1)).alias("cnt"))
    before = Window.partitionBy("cityid", "kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("cityid", "kind", "part", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("cityid", "kind", "part").orderBy(*order)
    i = F.col("offset") + F.row_number().over(within) - 1
    return ranged.join(offsets, ["cityid", "kind", "part"]).withColumn("i", i).select(
        *columns,
        F.floor(F.col("i") / batch_size).cast("int").alias("batch"),
        F.pmod(F.col("i"), F.lit(batch_size)).cast("int").alias("place"),
    )
