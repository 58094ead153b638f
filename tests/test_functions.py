"""Column expressions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from turnout.functions import (
    clean_keywords,
    event_day,
    haversine_m,
    placeholder_value,
    search_radius_m,
    split_keywords,
    start_instant,
    trigrams,
    week_start,
)


def test_split_keywords_drops_only_trailing_empties(spark):
    rows = [("a,b,,",), ("a,,b",), (",a",), (",,",), ("",), (None,), ("a",), ("x,,,y,,",)]
    df = spark.createDataFrame(rows, "k string")
    got = [r[0] for r in df.select(split_keywords(F.col("k"))).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], [], [""], [""], ["a"], ["x", "", "", "y"]]


def test_keyword_rule_keeps_star_and_three_code_points_without_digits(spark):
    df = spark.createDataFrame([("cars,tv,mp3,*,**,Cars, cars,cars,🎸🎸,🎸🎸🎸,naïve,r&b",)], "k string")
    got = df.select(clean_keywords(F.col("k"))).first()[0]
    assert got == ["cars", "*", "Cars", " cars", "cars", "🎸🎸🎸", "naïve", "r&b"]


def test_search_radius_truncates_the_root(spark):
    df = spark.createDataFrame([(783.8,), (784.0,), (0.5,), (-1.0,), (None,), (float("nan"),), (1.0,)], "a double")
    got = [r[0] for r in df.select(search_radius_m(F.col("a"))).collect()]
    assert got == [27000, 28000, 0, 0, None, 0, 1000]


def test_event_day_ignores_offset_and_instant_applies_it(spark):
    rows = [
        ("2015-10-03T22:00:00-0400",),
        ("2013-06-06T22:00:00-0400",),
        ("2015-11-31T10:00:00+0000",),
        ("2015-10-03",),
        ("TBA",),
        ("",),
        (None,),
        ("10/03/2015 10:00",),
        ("2015-10-03T22:00:00Z",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [tuple(r) for r in df.select(event_day(F.col("s")), start_instant(F.col("s"))).collect()]
    assert got == [
        (1443830400, 1443924000),
        (1370476800, 1370570400),
        (None, None),
        (1443830400, None),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (1443830400, None),
    ]


def test_placeholder_value_is_seeded_md5(spark):
    df = spark.createDataFrame([(1, "car"), (1, "car"), (2, "car"), (1, "Car")], "c int, k string")
    got = [r[0] for r in df.select(placeholder_value(F.col("c"), F.col("k"), 42)).collect()]
    assert got[0] == 2560 and got[1] == 2560
    assert all(0 <= v <= 9999 for v in got)


def test_week_start_is_monday(spark):
    # 2015-10-05 was a Monday; 2015-10-11 a Sunday.
    df = spark.createDataFrame([(1444003200,), (1444521600,), (1444608000,)], "d long")
    got = [r[0] for r in df.select(week_start(F.col("d"))).collect()]
    assert got == [1444003200, 1444003200, 1444608000]


def test_trigrams_and_haversine(spark):
    df = spark.createDataFrame([("abcd",), ("ab",), (None,)], "s string")
    got = [sorted(r[0]) for r in df.select(trigrams(F.col("s"))).collect()]
    assert got == [["abc", "bcd"], [], []]
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(179.9), F.lit(0.0), F.lit(-179.9))).first()[0]
    assert abs(d - 22239.0) < 5
