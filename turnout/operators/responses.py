"""Landed responses of the place/event service: retry resolution, pairing, parsing.

A batch is (cityid, kind, batch_no); each landed row is one attempt and holds one
JSON body per request slot. When any first-attempt body carries the retry
marker, the whole batch was sent once more and the second attempt is used as
is. Landed rows that repeat a (batch, attempt) are identical copies.

Parsing never fails: malformed bodies, error objects and events without a count
add nothing and are flagged in a ``status`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions import EVENT_BODY_SCHEMA, PLACE_BODY_SCHEMA, has_retry_marker, object_keys

BATCH = ["cityid", "kind", "batch_no"]


def batch_outcomes(responses: DataFrame, bodies: bool = False) -> DataFrame:
    """Per batch with a first attempt: whether it is flagged, and both attempts.

    Markers are counted before the shuffle, and landed copies collapse in the same
    aggregation. With ``bodies`` the attempts carry their bodies, except those of a
    flagged first attempt, which are never used; otherwise no body is shuffled.
    """
    markers = F.size(F.filter("bodies", has_retry_marker))
    used = [F.when((F.col("attempt") == 2) | (markers == 0), F.col("bodies")).alias("bodies")] if bodies else []
    landed = responses.select(*BATCH, "attempt", F.struct("received_at", markers.alias("marker_bodies"), *used).alias("a"))

    def attempt(number: int) -> Column:
        return F.any_value(F.when(F.col("attempt") == number, F.col("a")), ignoreNulls=True)

    return (
        landed.groupBy(*BATCH)
        .agg(attempt(1).alias("a1"), attempt(2).alias("a2"))
        .where(F.col("a1").isNotNull())
        .withColumn("flagged", F.col("a1.marker_bodies") > 0)
    )


def resolve_retries(responses: DataFrame) -> DataFrame:
    """The bodies to use per batch: attempt 1 unless it asked for a retry, then attempt 2.

    A flagged batch whose second attempt never landed is owed and absent.
    """
    o = batch_outcomes(responses, bodies=True)
    return o.where(~F.col("flagged") | F.col("a2").isNotNull()).select(
        *BATCH,
        F.when(F.col("flagged"), 2).otherwise(1).alias("attempt"),
        F.when(F.col("flagged"), F.col("a2.bodies")).otherwise(F.col("a1.bodies")).alias("bodies"),
    )


def retries_owed(responses: DataFrame) -> DataFrame:
    """Flagged batches whose second attempt never landed."""
    o = batch_outcomes(responses)
    return o.where(F.col("flagged") & F.col("a2").isNull()).select(
        *BATCH,
        F.col("a1.marker_bodies").cast("int").alias("marker_bodies"),
        F.col("a1.received_at").alias("first_received_at"),
    )


def batch_stats(responses: DataFrame) -> DataFrame:
    """Per city and kind: batches executed, retried, and still owing a retry."""
    o = batch_outcomes(responses)
    return o.groupBy("cityid", "kind").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("flagged") & F.col("a2").isNotNull()).alias("retried"),
        F.count_if(F.col("flagged") & F.col("a2").isNull()).alias("owed"),
    )


def unique_requests(requests: DataFrame) -> DataFrame:
    """One request row per (cityid, kind, batch_no, slot); landed copies collapse."""
    return requests.dropDuplicates(BATCH + ["slot"])


def pair_responses(resolved: DataFrame, requests: DataFrame) -> DataFrame:
    """Each resolved body with the request at the same batch and 0-based position."""
    bodies = resolved.select(*BATCH, F.posexplode("bodies").alias("slot", "body"))
    return bodies.join(
        unique_requests(requests).select(*BATCH, "slot", "keyword", "chunk_no"), BATCH + ["slot"]
    ).select(*BATCH, "slot", "keyword", "chunk_no", "body")


def _is_error(keys: Column) -> Column:
    return keys.isNotNull() & F.array_contains(keys, "error")


def parse_place_ids(paired: DataFrame) -> DataFrame:
    """Venue ids out of each place-search body, with status ok, error or malformed."""
    keys = object_keys(F.col("body"))
    data_len = F.json_array_length(F.get_json_object("body", "$.data"))
    status = (
        F.when(_is_error(keys), "error")
        .when(keys.isNotNull() & F.array_contains(keys, "data") & data_len.isNotNull(), "ok")
        .otherwise("malformed")
    )
    valid_id = lambda e: e["id"].rlike("^[+-]?[0-9]+$") & e["id"].try_cast("bigint").isNotNull()
    ids = F.transform(
        F.filter(F.from_json("body", PLACE_BODY_SCHEMA)["data"], valid_id),
        lambda e: e["id"].try_cast("bigint"),
    )
    return (
        paired.where(F.col("kind") == "place")
        .withColumn("status", status)
        .select(
            "cityid",
            "batch_no",
            "slot",
            "keyword",
            F.when(F.col("status") == "ok", F.coalesce(ids, F.array().cast("array<bigint>")))
            .otherwise(F.array().cast("array<bigint>"))
            .alias("place_ids"),
            "status",
        )
    )


def _event_bodies(paired: DataFrame) -> DataFrame:
    keys = object_keys(F.col("body"))
    return paired.where(F.col("kind") == "event").withColumn("_keys", keys)


def _venues_with_events(paired: DataFrame) -> DataFrame:
    """(batch, slot, keyword, place_id, events) for venue members that carry an events object."""
    b = _event_bodies(paired).where(F.col("_keys").isNotNull() & ~F.array_contains("_keys", "error"))
    members = b.select(
        "cityid", "batch_no", "slot", "keyword", "chunk_no",
        F.explode(F.from_json("body", EVENT_BODY_SCHEMA)).alias("member", "venue"),
    )
    return members.where(F.col("venue.events").isNotNull()).select(
        "cityid", "batch_no", "slot", "keyword", "chunk_no",
        F.col("member").try_cast("bigint").alias("place_id"),
        F.col("venue.events.data").alias("data"),
    )


def filter_places_with_events(paired: DataFrame) -> DataFrame:
    """Venues in event bodies that carry an events member, with their number of events."""
    return _venues_with_events(paired).select(
        "cityid", "batch_no", "slot", "place_id",
        F.when(F.col("data").isNull(), 0).otherwise(F.size("data")).cast("int").alias("event_count"),
    )


def parse_events(paired: DataFrame) -> DataFrame:
    """One row per event in the event bodies, keyed by venue id."""
    v = _venues_with_events(paired)
    return v.select(
        "cityid", "batch_no", "slot", "keyword", "place_id", F.explode("data").alias("e")
    ).select(
        "cityid", "batch_no", "slot", "keyword", "place_id",
        F.col("e.id").try_cast("bigint").alias("event_id"),
        F.col("e.name").alias("name"),
        F.col("e.attending_count").alias("attending_count"),
        F.col("e.start_time").alias("start_time"),
    )


def response_attendance(paired: DataFrame) -> DataFrame:
    """Attendance summed inside each event body, with status ok, missing_count, error or malformed.

    Computed with higher-order functions on the parsed body, so it needs no shuffle.
    """
    b = _event_bodies(paired)
    venues = F.map_values(F.from_json("body", EVENT_BODY_SCHEMA))
    events = F.flatten(
        F.transform(venues, lambda v: F.coalesce(v["events"]["data"], F.array().cast(
            "array<struct<id:string,name:string,attending_count:bigint,start_time:string>>")))
    )
    readable = F.col("_keys").isNotNull() & ~F.array_contains("_keys", "error")
    total = F.aggregate(events, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["attending_count"], F.lit(0)))
    missing = F.exists(events, lambda e: e["attending_count"].isNull())
    status = (
        F.when(F.col("_keys").isNull(), "malformed")
        .when(F.array_contains("_keys", "error"), "error")
        .when(F.coalesce(missing, F.lit(False)), "missing_count")
        .otherwise("ok")
    )
    return b.select(
        "cityid", "batch_no", "slot", "keyword", "chunk_no",
        F.when(readable, F.coalesce(total, F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("attendance"),
        status.alias("status"),
    )


def response_keyword_attendance(resolved: DataFrame, requests: DataFrame, body_attendance: DataFrame) -> DataFrame:
    """Attendance per (cityid, keyword) of event requests whose batch is resolved.

    Requests without a body, with malformed or error bodies add 0; a keyword
    appears as soon as one of its requests sits in a resolved batch.
    """
    reqs = unique_requests(requests).where(F.col("kind") == "event")
    in_resolved = reqs.join(resolved.select(*BATCH), BATCH, "left_semi")
    return (
        in_resolved.join(
            body_attendance.select("cityid", "batch_no", "slot", "attendance"),
            ["cityid", "batch_no", "slot"],
            "left",
        )
        .groupBy("cityid", "keyword")
        .agg(F.sum(F.coalesce("attendance", F.lit(0))).cast("bigint").alias("attendance"))
    )


def response_status_report(place_ids: DataFrame, body_attendance: DataFrame) -> DataFrame:
    """Counts of paired bodies by request kind and parse status."""
    return (
        place_ids.select(F.lit("place").alias("kind"), "status")
        .unionByName(body_attendance.select(F.lit("event").alias("kind"), "status"))
        .groupBy("kind", "status")
        .agg(F.count(F.lit(1)).alias("bodies"))
    )


def response_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The events in the bodies to use, as event fetches of the time when their attempt was received."""
    events = parse_events(pair_responses(resolve_retries(responses), requests))
    o = batch_outcomes(responses).where(F.col("kind") == "event")
    received = F.when(F.col("flagged"), F.col("a2.received_at")).otherwise(F.col("a1.received_at"))
    times = o.select("cityid", "batch_no", received.alias("fetched_at"))
    return events.where("place_id IS NOT NULL AND event_id IS NOT NULL").join(times, ["cityid", "batch_no"]).select(
        "event_id", "place_id", "name", "attending_count", "start_time", "fetched_at"
    )


def failed_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests without a usable answer and the first ``reason`` that applies.

    ``owed``: the batch asked for a retry that never landed. ``no_response``: nothing
    landed for the batch. ``no_body``: the batch has fewer bodies. ``error`` and
    ``malformed``: the body could not be used. An event body without some of its counts
    is usable.
    """
    sent = unique_requests(requests).where(F.col("kind").isin("place", "event"))
    batches = batch_outcomes(responses).select(*BATCH, (F.col("flagged") & F.col("a2").isNull()).alias("owed"))
    paired = pair_responses(resolve_retries(responses), requests)
    columns = ["batch_no", "slot", "status"]
    places = parse_place_ids(paired).select("cityid", F.lit("place").alias("kind"), *columns)
    events = response_attendance(paired).select("cityid", F.lit("event").alias("kind"), *columns)
    reason = (
        F.when(F.col("owed"), "owed")
        .when(F.col("owed").isNull(), "no_response")
        .when(F.col("status").isNull(), "no_body")
        .when(F.col("status").isin("error", "malformed"), F.col("status"))
    )
    judged = sent.join(batches, BATCH, "left").join(places.unionByName(events), [*BATCH, "slot"], "left").withColumn("reason", reason)
    return judged.where(F.col("reason").isNotNull()).select(*BATCH, "slot", "keyword", "chunk_no", "params", "reason")
