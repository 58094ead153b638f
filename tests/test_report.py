"""The report on small hand-built inputs: golden values and the edge rules."""

import datetime as dt

from turnout.operators import dictionaries as dic
from turnout.operators.report import ReportInputs, build_dated_report, build_report, report_keyword_rows

ACTIVITY = "cityid int, date int, tagids array<bigint>, loaded_at timestamp"
T0 = dt.datetime(2019, 2, 3, 4, 5)

#: Tags, attendance and activity are made up for these tests; expected lists are worked out by hand.
TAGS = [(11, "opera,ballet,theatre", 1), (12, "rowing,theatre", 2)]
HELD = [(1, "theatre", 12), (1, "opera", 12), (1, "rowing", 90), (1, "ballet", 3)]
STAGE = (1, 27, [("opera", 12), ("theatre", 12), ("ballet", 3)])
RIVER = (1, 102, [("rowing", 90), ("theatre", 12)])


def _report(spark, activity_rows, attendance_rows, tags=TAGS, known=(1,)):
    tag_df = spark.createDataFrame(tags, "id long, keywords string, line_no long")
    clean = dic.clean_tag_keywords(dic.load_tags(tag_df))
    activity = spark.createDataFrame(activity_rows, ACTIVITY)
    att = spark.createDataFrame(attendance_rows, "cityid int, keyword string, attendance long")
    known_df = spark.createDataFrame([(k,) for k in known], "cityid int")
    rows = build_report(ReportInputs(activity, clean), att, known_df).collect()
    return sorted(
        (r["cityid"], r["date"], r["total_attendance"], [(p["keyword"], p["attendance"]) for p in r["attendance"]])
        for r in rows
    )


def on(date, row):
    return (row[0], date, *row[1:])


def test_ranked_lists_with_ties_and_shared_keywords(spark):
    both = (1, 117, [("rowing", 90), ("opera", 12), ("theatre", 12), ("ballet", 3)])
    got = _report(spark, [(1, 400, [12], T0), (1, 100, [12, 11], T0), (1, 300, [11], T0)], HELD)
    assert got == [on(100, both), on(300, STAGE), on(400, RIVER)]


def test_rows_without_keywords_stay_with_zero(spark):
    rows = [(1, 1, [], T0), (1, 2, None, T0), (1, 3, [77, 78], T0), (1, 4, [11, 11], T0)]
    got = _report(spark, rows, HELD)
    assert got == [
        (1, 1, 0, []),
        (1, 2, 0, []),
        (1, 3, 0, []),
        on(4, STAGE),
    ]


def test_unknown_city_gets_zero_for_every_keyword(spark):
    got = _report(spark, [(99, 1, [12], T0)], HELD + [(99, "rowing", 500)])
    assert got == [(99, 1, 0, [("rowing", 0), ("theatre", 0)])]


def test_duplicate_dates_take_latest_arrival_and_keep_rows(spark):
    rows = [(1, 5, [11], T0), (1, 5, [12], T0 + dt.timedelta(hours=1))]
    assert _report(spark, rows, HELD) == [on(5, RIVER)] * 2


def test_sums_do_not_wrap(spark):
    got = _report(spark, [(1, 1, [12], T0)], [(1, "theatre", 2147483647), (1, "rowing", 1)])
    assert got == [(1, 1, 2147483648, [("theatre", 2147483647), ("rowing", 1)])]


def test_later_dictionary_line_wins_and_case_blanks_matter(spark):
    tags = [(1, "choir", 1), (1, "Choir, choir,choir,tv,mp3,*", 2)]
    got = _report(spark, [(1, 1, [1], T0)], [(1, "Choir", 3), (1, "*", 3)], tags=tags)
    assert got == [(1, 1, 6, [("*", 3), ("Choir", 3), (" choir", 0), ("choir", 0)])]


def test_keyword_rows_rank(spark):
    df = spark.createDataFrame(
        [(1, 1, 7, [("b", 5), ("a", 2)])],
        "cityid int, date int, total_attendance long, attendance array<struct<keyword:string,attendance:long>>",
    )
    got = [tuple(r) for r in report_keyword_rows(df).collect()]
    assert got == [(1, 1, "b", 5, 1), (1, 1, "a", 2, 2)]


def test_dated_report_counts_the_day_itself(spark):
    clean = dic.clean_tag_keywords(dic.load_tags(spark.createDataFrame(TAGS, "id long, keywords string, line_no long")))
    activity = spark.createDataFrame([(1, 86400, [12], T0), (1, 86400, [12], T0), (1, 172800, [12], T0), (1, 0, [], T0)], ACTIVITY)
    daily = [(1, "rowing", 86400, 4), (1, "theatre", 86400, 9), (1, "rowing", 172800, 5), (1, "opera", 86400, 7)]
    held = spark.createDataFrame(daily, "cityid int, keyword string, day long, attendance long")
    rows = build_dated_report(ReportInputs(activity, clean), held).collect()
    got = sorted((r[0], r[1], r[2], [tuple(p) for p in r[3]]) for r in rows)
    first = (1, 86400, 13, [("theatre", 9), ("rowing", 4)])
    assert got == [(1, 0, 0, []), first, first, (1, 172800, 5, [("rowing", 5), ("theatre", 0)])]
