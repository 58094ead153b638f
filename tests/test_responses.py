"""Retry resolution, pairing and parsing of landed bodies, on bodies made up for the test."""

import datetime as dt

from turnout.operators import requests as rq
from turnout.operators import responses as rs

RESP = "cityid int, kind string, batch_no int, attempt int, bodies array<string>, received_at timestamp"
REQ = "cityid int, kind string, batch_no int, slot int, keyword string, chunk_no int, params map<string,string>"
T = dt.datetime(2016, 3, 2)

# Made-up service bodies: a retry marker, error objects, malformed text and events.
MARKER = '{"error":{"message":"try later","type":"OAuthException","code":2401,"trace":"x"}}'
EVENTS = (
    '{"101":{"id":"101","events":{"data":['
    '{"id":"1","name":"Show","attending_count":4,"start_time":"2013-06-06T22:00:00-0400"},'
    '{"id":"2","name":"Fair","attending_count":11,"start_time":"2013-06-08T10:00:00-0400"}]}},'
    '"102":{"id":"102"}}'
)
NO_COUNT = '{"103":{"id":"103","events":{"data":[{"id":"3","name":"X","start_time":"2013-06-06T22:00:00-0400"},{"id":"4","attending_count":2}]}}}'
EMPTY_EVENTS = '{"104":{"id":"104","events":{"data":[]}}}'
ERROR = '{"error":{"message":"bad","type":"GraphMethodException","code":100}}'
PLACES = '{"data":[{"id":"101","name":"Car Hall"},{"id":"102","name":"Car Park"},{"id":"x1"},{"name":"no id"}]}'


def _frames(spark):
    responses = spark.createDataFrame(
        [
            (1, "event", 0, 1, [EVENTS, MARKER], T),
            (1, "event", 0, 2, [EVENTS, NO_COUNT], T),
            (1, "event", 0, 2, [EVENTS, NO_COUNT], T),  # identical landed copy
            (1, "event", 1, 1, [ERROR, "{bad", EMPTY_EVENTS, "null", ""], T),
            (1, "event", 2, 1, [MARKER], T),  # flagged, never retried
            (1, "place", 0, 1, [PLACES, ERROR, '{"data":[{"id":"1"}', '{"data":"x"}'], T),
        ],
        RESP,
    )
    requests = spark.createDataFrame(
        [(1, "event", 0, s, k, 0, {}) for s, k in enumerate(["car", "jazz"])]
        + [(1, "event", 1, s, "hall", s, {}) for s in range(4)]
        + [(1, "event", 2, 0, "owed", 0, {})]
        + [(1, "place", 0, s, k, 0, {}) for s, k in enumerate(["car", "err", "trunc", "nodata"])],
        REQ,
    )
    return responses, requests


def test_retry_resolution_and_owed(spark):
    responses, _ = _frames(spark)
    resolved = {(r["batch_no"], r["kind"]): (r["attempt"], list(r["bodies"])) for r in rs.resolve_retries(responses).collect()}
    assert resolved[(0, "event")] == (2, [EVENTS, NO_COUNT])
    assert resolved[(1, "event")][0] == 1
    assert (2, "event") not in resolved
    owed = [tuple(r)[:4] for r in rs.retries_owed(responses).collect()]
    assert owed == [(1, "event", 2, 1)]
    stats = {r["kind"]: tuple(r)[2:] for r in rs.batch_stats(responses).collect()}
    assert stats == {"event": (3, 1, 1), "place": (1, 0, 0)}


def test_parsing_flags_instead_of_failing(spark):
    responses, requests = _frames(spark)
    paired = rs.pair_responses(rs.resolve_retries(responses), requests)
    assert paired.count() == 2 + 4 + 4  # the body in slot 4 of batch 1 has no request
    att = {(r["batch_no"], r["slot"]): (r["attendance"], r["status"]) for r in rs.response_attendance(paired).collect()}
    assert att == {
        (0, 0): (15, "ok"),
        (0, 1): (2, "missing_count"),
        (1, 0): (0, "error"),
        (1, 1): (0, "malformed"),
        (1, 2): (0, "ok"),
        (1, 3): (0, "malformed"),
    }
    ids = {r["slot"]: (list(r["place_ids"]), r["status"]) for r in rs.parse_place_ids(paired).collect()}
    assert ids == {0: ([101, 102], "ok"), 1: ([], "error"), 2: ([], "malformed"), 3: ([], "malformed")}
    events = sorted((r["place_id"], r["event_id"], r["attending_count"]) for r in rs.parse_events(paired).collect())
    assert events == [(101, 1, 4), (101, 2, 11), (103, 3, None), (103, 4, 2)]
    venues = sorted((r["place_id"], r["event_count"]) for r in rs.filter_places_with_events(paired).collect())
    assert venues == [(101, 2), (103, 2), (104, 0)]


def test_keyword_attendance_from_responses(spark):
    responses, requests = _frames(spark)
    resolved = rs.resolve_retries(responses)
    body = rs.response_attendance(rs.pair_responses(resolved, requests))
    got = {r["keyword"]: r["attendance"] for r in rs.response_keyword_attendance(resolved, requests, body).collect()}
    assert got == {"car": 15, "jazz": 2, "hall": 0}


def test_chunks_and_batches(spark):
    kept = spark.createDataFrame(
        [(1, "a", 1000 + r, r) for r in range(1, 121)] + [(1, "b", 7, 1)],
        "cityid int, keyword string, place_id long, rank int",
    )
    chunks = {(r["keyword"], r["chunk_no"]): list(r["place_ids"]) for r in rq.chunk_place_ids(kept, 50).collect()}
    assert [len(chunks[("a", i)]) for i in range(3)] == [50, 50, 20]
    assert chunks[("a", 0)] + chunks[("a", 1)] + chunks[("a", 2)] == list(range(1001, 1121))
    assert chunks[("b", 0)] == [7]
    ev = rq.event_requests(rq.chunk_place_ids(kept, 50))
    p = {(r["keyword"], r["chunk_no"]): r["params"] for r in ev.collect()}
    assert p[("b", 0)] == {"ids": "7", "fields": rq.EVENT_FIELDS}
    places = spark.createDataFrame([(1, f"k{i:03d}") for i in range(120)] + [(2, "z")], "cityid int, keyword string")
    place_reqs = places.selectExpr("cityid", "keyword", "map('q', keyword) as params")
    batches = rq.assign_batches(place_reqs, ev, 50).collect()
    by = {(r["cityid"], r["kind"], r["keyword"], r["chunk_no"]): (r["batch_no"], r["slot"]) for r in batches}
    assert by[(1, "place", "k000", 0)] == (0, 0)
    assert by[(1, "place", "k119", 0)] == (2, 19)
    assert by[(2, "place", "z", 0)] == (0, 0)
    assert by[(1, "event", "a", 2)] == (0, 2)
    assert by[(1, "event", "b", 0)] == (0, 3)


def test_place_request_centre_is_shortest_text(spark):
    cities = spark.createDataFrame(
        [(1, "A", "S", 51.85, -179.95, 100.0), (2, "B", "S", 0.1 + 0.2, 10.0, 4.0), (3, "C", "S", None, 1.0, 1.0)],
        "id int, name string, state string, latitude double, longitude double, area double",
    )
    kws = spark.createDataFrame([(1, "car"), (2, "*"), (3, "x")], "cityid int, keyword string")
    got = {r["cityid"]: r["params"] for r in rq.place_requests(kws, cities).collect()}
    assert got[1] == {"type": "place", "q": "car", "center": "51.85,-179.95", "distance": "10000", "limit": "50"}
    assert got[2]["center"] == "0.30000000000000004,10.0"
    assert 3 not in got


def test_event_requests_with_time_range(spark):
    chunks = spark.createDataFrame([(1, "k", 0, [5, 6])], "cityid int, keyword string, chunk_no int, place_ids array<long>")
    p = rq.event_requests(chunks, 1370476800, 1370908799).first()["params"]
    assert p == {"ids": "5,6", "fields": rq.EVENT_FIELDS + ".since(2013-06-06T00:00:00Z).until(2013-06-10T23:59:59Z)"}
