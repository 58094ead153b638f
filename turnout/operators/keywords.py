"""Keyword-level analytics over resolved activity and keyword attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions import week_start
from turnout.operators.report import ReportInputs


def _with_attendance(city_kw: DataFrame, attendance: DataFrame) -> DataFrame:
    return city_kw.join(attendance, ["cityid", "keyword"], "left").withColumn(
        "attendance", F.coalesce("attendance", F.lit(0)).cast("bigint")
    )


def top_keywords_per_city(known_city_keywords: DataFrame, attendance: DataFrame, top: int = 10) -> DataFrame:
    """Per known city, the ``top`` keywords by attendance (ties by keyword, UTF-8 order)."""
    w = Window.partitionBy("cityid").orderBy(F.col("attendance").desc(), F.col("keyword"))
    return (
        _with_attendance(known_city_keywords, attendance)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
    )


def keyword_reach(inputs: ReportInputs, attendance: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Per city keyword: the number of dates it appears on and its attendance (0 for unknown cities)."""
    dates = inputs.key_keywords().groupBy("cityid", "keyword").agg(F.count(F.lit(1)).alias("dates"))
    att = attendance.join(known_cities.select("cityid"), "cityid", "left_semi")
    return _with_attendance(dates, att).select("cityid", "keyword", "dates", "attendance")


def _keyword_rows(inputs: ReportInputs) -> DataFrame:
    """(cityid, date, keyword, n): each key's keywords with the key's activity row count."""
    return inputs.key_keywords()


def keyword_national_summary(inputs: ReportInputs, attendance: DataFrame, known_cities: DataFrame) -> DataFrame:
    """Per keyword: cities and activity rows mentioning it, and attendance summed over its cities."""
    rows = _keyword_rows(inputs).groupBy("keyword").agg(
        F.count_distinct("cityid").alias("city_count"), F.sum("n").cast("bigint").alias("row_count")
    )
    att = (
        attendance.join(known_cities.select("cityid"), "cityid", "left_semi")
        .groupBy("keyword")
        .agg(F.sum("attendance").alias("attendance"))
    )
    return rows.join(att, "keyword", "left").select(
        "keyword", "city_count", "row_count", F.coalesce("attendance", F.lit(0)).cast("bigint").alias("attendance")
    )


def weekly_keyword_trend(inputs: ReportInputs) -> DataFrame:
    """Per keyword and ISO week (Monday start): cities and activity rows mentioning it."""
    return (
        _keyword_rows(inputs)
        .withColumn("week_start", week_start(F.col("date").cast("bigint")))
        .groupBy("keyword", "week_start")
        .agg(F.count_distinct("cityid").alias("city_count"), F.sum("n").cast("bigint").alias("row_count"))
    )


def keyword_row_counts(inputs: ReportInputs) -> DataFrame:
    """(keyword, rows): activity rows (all rows, after resolution) whose keywords include it."""
    return _keyword_rows(inputs).groupBy("keyword").agg(F.sum("n").cast("bigint").alias("rows"))
