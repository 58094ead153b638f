"""The batch job's settings, sinks and plans, and the incremental table."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from turnout.plans import jobs, queries
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _tsv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join("" if v is None else str(v) for v in r) + "\n")


def test_job_writes_once_and_reads_tsv_dictionaries_by_name(spark, folder):
    work = tempfile.mkdtemp(prefix="turnout-job-")
    tags = os.path.join(work, "tags.tsv")
    cities = os.path.join(work, "cities.tsv")
    # Dictionary lines made up for the test, with extra and reordered columns;
    # the later line of id 1 wins.
    _tsv(tags, ["Status", "Keyword Value", "ID", "Match"], [("x", "choir,tv", 1, "a"), ("x", "rowing,,regatta", 2, "b"), ("y", "Choir,organ", 1, "c")])
    _tsv(cities, ["Area", "City", "Extra", "Id", "Longitude", "Latitude"], [(41.5, " Lower Weir", "e", 1, 3.25, 51.125)])
    activity = os.path.join(work, "activity")
    spark.createDataFrame(
        [(1, 1500000000, [1]), (1, 1500086400, [1, 2]), (7, 1500086400, [2])], "cityid int, date int, tagids array<int>"
    ).write.parquet(activity)
    out = os.path.join(work, "report")
    report = jobs.run_attendance_job(
        spark, input_path=activity, output_path=out, tags_path=tags, cities_path=cities, dictionary_format="tsv"
    )
    assert report.columns == ["cityid", "date", "total_attendance", "attendance"]
    rows = {(r["cityid"], r["date"]): [p["keyword"] for p in r["attendance"]] for r in report.collect()}
    assert sorted(rows[(1, 1500000000)]) == ["Choir", "organ"]
    assert sorted(rows[(1, 1500086400)]) == ["Choir", "organ", "regatta", "rowing"]
    assert all(p["attendance"] == 0 for r in report.where("cityid = 7").collect() for p in r["attendance"])
    with pytest.raises(AnalysisException):
        jobs.run_attendance_job(
            spark, input_path=activity, output_path=out, tags_path=tags, cities_path=cities, dictionary_format="tsv"
        )


def test_city_filter_reaches_the_scan(spark, folder):
    plan = queries.city_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(cityid,1)" in plan


def test_flagship_plan_has_no_python_or_cartesian_product(spark, folder):
    plan = queries.attendance_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_load_cities_columns(spark, folder):
    assert queries.load_cities(spark, folder).columns == ["id", "name", "latitude", "longitude", "area"]


def test_test_run_with_venue_tables(spark, folder):
    shown = spark_rows(queries.attendance_report_test_run(spark, folder))
    city = queries.attendance_report(spark, folder).where("cityid = 1").orderBy("date").limit(100)
    assert shown == spark_rows(city)


def test_sample_does_not_depend_on_file_splits(spark, folder):
    path = tempfile.mkdtemp(prefix="turnout-split-")
    for name in ("tags", "cities", "places", "place_events", "activity"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        (df.repartition(5) if name == "activity" else df).write.parquet(f"{path}/{name}.parquet")
    assert spark_rows(queries.sampled_report(spark, path)) == spark_rows(queries.sampled_report(spark, folder))


def test_sampled_report_rows_are_report_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    full = spark_rows(queries.attendance_report(spark, folder))
    sample = spark_rows(queries.sampled_report(spark, folder))
    again = spark_rows(queries.sampled_report(spark, folder))
    assert sample == again
    assert all(full[k] >= v for k, v in sample.items())
    n = sum(full.values())
    assert abs(sum(sample.values()) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1
