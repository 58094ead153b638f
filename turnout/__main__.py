"""Command line for the attendance job (``python -m turnout`` or ``spark-submit turnout/__main__.py``)."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from turnout.plans.jobs import LandedResponses, VenueTables, run_attendance_job


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="turnout", description=__doc__)
    p.add_argument("--input", required=True, help="activity Parquet path")
    p.add_argument("--output", help="report Parquet path; must not exist")
    p.add_argument("--tags", required=True, help="tag dictionary path")
    p.add_argument("--cities", required=True, help="city dictionary path")
    p.add_argument("--dictionary-format", choices=("parquet", "tsv"), default="parquet")
    p.add_argument("--places", help="venue directory Parquet (with --place-events)")
    p.add_argument("--place-events", help="venue events Parquet (with --places)")
    p.add_argument("--requests", help="landed service requests Parquet (with --responses)")
    p.add_argument("--responses", help="landed service responses Parquet (with --requests)")
    p.add_argument("--test-run", action="store_true", help="one city, show 100 rows instead of writing")
    p.add_argument("--city-id", type=int, default=1, help="city of a test run")
    p.add_argument("--seed", type=int, default=42, help="seed of the placeholder attendance")
    a = p.parse_args(argv)

    source = None
    if a.places and a.place_events:
        source = VenueTables(a.places, a.place_events)
    elif a.requests and a.responses:
        source = LandedResponses(a.requests, a.responses)
    if not a.test_run and not a.output:
        p.error("--output is required unless --test-run is given")

    spark = SparkSession.builder.appName("turnout-attendance").getOrCreate()
    run_attendance_job(
        spark,
        input_path=a.input,
        output_path=a.output or "",
        tags_path=a.tags,
        cities_path=a.cities,
        event_source=source,
        city_id=a.city_id if a.test_run else None,
        preview=a.test_run,
        dictionary_format=a.dictionary_format,
        seed=a.seed,
    )


if __name__ == "__main__":
    main()
