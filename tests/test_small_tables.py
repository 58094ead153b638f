"""Queries over a few small tables made up for the test, with results worked out by hand."""

import datetime as dt

import pytest

from tests.helpers import norm
from turnout.operators import responses as rs
from turnout.plans import queries as q
from turnout.sources import scratch_path

DAY = 86_400
D = 1_441_065_600  # Tuesday, 2015-09-01
E = D + DAY


def at(seconds: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


SOON, LATER, LATE = at(D + 1.25 * DAY), at(D + 2.5 * DAY), at(E + 6 * DAY)
FETCH1, FETCH2 = at(D), at(D + DAY)
OCT5, OCT6, DEC1 = D + 34 * DAY, D + 35 * DAY, D + 91 * DAY

TABLES = {
    "activity": (
        "cityid int, date int, tagids array<bigint>, loaded_at timestamp",
        [
            (1, D, [1, 2], SOON),
            (1, D, [3, 3], LATER),
            (1, E, [9], LATER),
            (2, D, None, SOON),
            (2, E, [], LATE),
            (5, D, [1], SOON),
        ],
    ),
    "tags": (
        "id bigint, keywords string, line_no bigint",
        [(1, "jazz,*,ab", 1), (2, "opera", 2), (3, "jazz,car 5", 3), (4, "unused", 4), (1, "jazz,rock", 5)],
    ),
    "cities": (
        "id int, name string, state string, latitude double, longitude double, area double, line_no bigint",
        [(1, "Aton", "AA", 10.0, 20.0, 4.0, 1), (2, "Beton", "BB", 50.0, 60.0, 1.0, 2)],
    ),
    "places": (
        "place_id bigint, name string, category string, latitude double, longitude double, fetched_at timestamp",
        [
            (101, "Old Name", "hall", 10.0, 20.0, FETCH1),
            (101, "Jazz Cellar", "club", 10.0, 20.0, FETCH2),
            (102, "Rock & JAZZ Hall", "hall", 10.01, 20.0, FETCH1),
            (103, "Jazz Far Away", "hall", 11.0, 20.0, FETCH1),
            (104, None, "hall", 10.0, 20.001, FETCH1),
        ],
    ),
    "place_events": (
        "place_id bigint, event_id bigint, name string, attending_count bigint, start_time string, fetched_at timestamp",
        [
            (101, 1, "A", 5, "2015-10-05T20:00:00-0400", FETCH1),
            (101, 1, "A", 7, "2015-10-05T20:00:00-0400", FETCH2),
            (101, 2, "B", None, "2015-10-05T21:00:00-0400", FETCH1),
            (102, 3, "C", 10, "2015-10-06T20:00:00+0000", FETCH1),
            (999, 4, "D", 3, "bad", FETCH1),
            (104, 5, "E", 2, "2015-12-01", FETCH1),
        ],
    ),
}

EXPECTED = {
    "resolve_duplicate_dates": [
        (1, D, SOON, (3, 3)), (1, D, LATER, (3, 3)), (1, E, LATER, (9,)), (2, D, SOON, None), (2, E, LATE, ()), (5, D, SOON, (1,)),
    ],
    "row_keywords": [
        (1, D, SOON, ("jazz", "opera", "rock")), (1, D, LATER, ("jazz",)), (1, E, LATER, ()),
        (2, D, SOON, ()), (2, E, LATE, ()), (5, D, SOON, ("jazz", "rock")),
    ],
    "join_tags": [
        (1, D, SOON, 1, "jazz,rock"), (1, D, SOON, 2, "opera"), (1, D, LATER, 3, "jazz,car 5"), (1, D, LATER, 3, "jazz,car 5"),
        (1, E, LATER, 9, ""), (2, D, SOON, None, ""), (2, E, LATE, None, ""), (5, D, SOON, 1, "jazz,rock"),
    ],
    "unknown_tag_ids": [(9, 1, 1)],
    "unknown_cities": [(5, 1, D, D)],
    "tag_usage": [(1, 2, 2), (2, 1, 1), (3, 1, 1), (4, 0, 0)],
    "late_arrivals": [(2, 1, 5 * DAY)],
    "validate_activity": [
        (1, D, SOON, "ok"), (1, D, LATER, "repeated_tag"), (1, E, LATER, "no_known_tag"),
        (2, D, SOON, "null_tagids"), (2, E, LATE, "empty_tagids"), (5, D, SOON, "unknown_city"),
    ],
    "current_places": [
        (101, "Jazz Cellar", "club", 10.0, 20.0, FETCH2), (102, "Rock & JAZZ Hall", "hall", 10.01, 20.0, FETCH1),
        (103, "Jazz Far Away", "hall", 11.0, 20.0, FETCH1), (104, None, "hall", 10.0, 20.001, FETCH1),
    ],
    "place_conflicts": [(101, 2, 1, 2)],
    "keyword_place_counts": [(1, "jazz", 2, 2)],
    "merge_event_snapshots": [
        (1, 101, "A", 7, "2015-10-05T20:00:00-0400", FETCH2), (2, 101, "B", None, "2015-10-05T21:00:00-0400", FETCH1),
        (3, 102, "C", 10, "2015-10-06T20:00:00+0000", FETCH1), (4, 999, "D", 3, "bad", FETCH1), (5, 104, "E", 2, "2015-12-01", FETCH1),
    ],
    "filter_event_range": [
        (1, 101, 7, "2015-10-05T20:00:00-0400", OCT5), (2, 101, None, "2015-10-05T21:00:00-0400", OCT5),
        (3, 102, 10, "2015-10-06T20:00:00+0000", OCT6),
    ],
    "join_place_events": [(1, "jazz", 101, 1, 7), (1, "jazz", 101, 2, None), (1, "jazz", 102, 3, 10)],
    "daily_attendance_series": [(OCT5, 7), (OCT6, 10)],
    "venue_leaderboard": [(1, 101, 7, 2), (1, 102, 10, 1), (1, 104, 2, 3)],
    "city_daily_event_attendance": [(1, OCT5, 7, 2), (1, OCT6, 10, 1), (1, DEC1, 2, 1)],
    "category_attendance": [(1, "club", 1, 7), (1, "hall", 2, 12)],
    "orphan_events": [(999, 1, 3)],
    "event_count_changes": [(1, 2, 5, 7, 2)],
    "bad_start_times": [(4, "bad", "no_day"), (5, "2015-12-01", "no_time")],
    "dictionary_conflicts": [(1, 2, True, 5)],
    "top_keywords_per_city": [(1, "jazz", 17, 1)],
    "city_report": [(1, D, 17, (("jazz", 17),)), (1, D, 17, (("jazz", 17),)), (1, E, 0, ())],
    "named_report": [
        (1, "Aton", "AA", D, 17, (("jazz", 17),)), (1, "Aton", "AA", D, 17, (("jazz", 17),)), (1, "Aton", "AA", E, 0, ()),
        (2, "Beton", "BB", D, 0, ()), (2, "Beton", "BB", E, 0, ()), (5, None, None, D, 0, (("jazz", 0), ("rock", 0))),
    ],
    "report_keyword_rows": [(1, D, "jazz", 17, 1), (1, D, "jazz", 17, 1), (5, D, "jazz", 0, 1), (5, D, "rock", 0, 2)],
    "keyword_reach": [(1, "jazz", 1, 17), (5, "jazz", 1, 0), (5, "rock", 1, 0)],
    "keyword_national_summary": [("jazz", 2, 3, 17), ("rock", 1, 1, 0)],
    "weekly_keyword_trend": [("jazz", D - DAY, 2, 3), ("rock", D - DAY, 1, 1)],
}


@pytest.fixture(scope="module")
def folder(spark):
    base = scratch_path(spark, "small_tables")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", EXPECTED)
def test_hand_worked_result(spark, folder, name):
    got = [norm(tuple(r)) for r in getattr(q, name)(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_reports_of_one_city_read_only_its_dictionary_line(spark, folder):
    for query in (q.city_report, q.daily_attendance_series):
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan parquet [id#" in line and "keywords" not in line]
        assert scans and all("EqualTo(id,1)" in line for line in scans)


def test_only_resolved_retries_carry_bodies(spark):
    schema = "cityid int, kind string, batch_no int, attempt int, bodies array<string>, received_at timestamp"
    landed = spark.createDataFrame([], schema)
    assert rs.batch_outcomes(landed).schema["a1"].dataType.names == ["received_at", "marker_bodies"]
    assert rs.batch_outcomes(landed, bodies=True).schema["a1"].dataType.names == ["received_at", "marker_bodies", "bodies"]
