"""Attendance for campaign planning: by area and month, behind each tag, and what is still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.operators.events import venue_attendance, with_event_time


def attendance_rollup(city_venues: DataFrame, current_cities: DataFrame, events: DataFrame) -> DataFrame:
    """Events, venues and attendance by nation, state and city, per month and in all.

    A venue belongs to the nearest city in whose range it lies, so that an event counts
    once. Events are summed per venue first, and a venue is one row per period then, so
    counting rows counts venues.
    """
    month = F.date_format(F.date_from_unix_date((F.col("day") / 86_400).cast("int")), "yyyy-MM")
    dated = with_event_time(events).where("day IS NOT NULL").select("place_id", "attending_count", month.alias("month"))
    per_month = dated.groupBy("place_id", "month").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.coalesce("attending_count", F.lit(0))).alias("attendance")
    )
    in_all = per_month.groupBy("place_id").agg(F.sum("events").alias("events"), F.sum("attendance").alias("attendance"))
    periods = per_month.withColumn("time_level", F.lit("month")).unionByName(
        in_all.withColumns({"time_level": F.lit("all"), "month": F.lit(None).cast("string")})
    )
    homes = city_venues.groupBy("place_id").agg(F.min(F.struct("distance_m", "cityid"))["cityid"].alias("cityid"))
    homes = homes.join(current_cities.select(F.col("id").alias("cityid"), "state"), "cityid")
    none = F.lit(None)

    def area(level: str, state: F.Column, city: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("area_level"), state.cast("string").alias("state"), city.cast("int").alias("cityid"))

    nation = area("nation", none, none)
    areas = F.when(F.col("cityid").isNull(), F.array(nation)).otherwise(
        F.array(nation, area("state", F.col("state"), none), area("city", F.col("state"), F.col("cityid")))
    )
    rows = periods.join(homes, "place_id", "left").select("time_level", "month", "events", "attendance", F.explode(areas).alias("a"))
    return rows.groupBy("a.area_level", "time_level", "a.state", "a.cityid", "month").agg(
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("venues"), F.sum("attendance").alias("attendance")
    )


def tag_attendance(current_tags: DataFrame, key_tags: DataFrame, city_tag_keywords: DataFrame, kept: DataFrame, events: DataFrame) -> DataFrame:
    """Per dictionary tag its cities, and the venues and events that its keywords lead to there, each counted once."""
    cities = key_tags.select("cityid", "tag_id").distinct().groupBy("tag_id").agg(F.count(F.lit(1)).alias("cities"))
    venues = city_tag_keywords.join(kept, ["cityid", "keyword"]).select("tag_id", "place_id").distinct()
    found = venues.join(venue_attendance(events), "place_id", "left").groupBy("tag_id").agg(
        F.count(F.lit(1)).alias("venues"), F.sum("events").alias("events"), F.sum("attendance").alias("attendance")
    )
    tags = current_tags.select(F.col("id").alias("tag_id"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cities", "venues", "events", "attendance")]
    return tags.join(cities, "tag_id", "left").join(found, "tag_id", "left").select("tag_id", *numbers)


def upcoming_events(key_keywords: DataFrame, kept: DataFrame, events: DataFrame) -> DataFrame:
    """Per (cityid, date, keyword), the next event on or after the date at the keyword's kept venues.

    Of the events of one day the best attended counts, then the smaller id. It is chosen per
    venue and day first. Dates and event days of a city keyword then lie in one order, latest
    first, and each date takes the last event seen.
    """
    event = F.struct("attending_count", (-F.col("event_id")).alias("smaller_id"), "place_id", "name")
    per_venue = with_event_time(events).where("day IS NOT NULL").groupBy("place_id", "day").agg(F.max(event).alias("event"))
    pair = ["cityid", "keyword"]
    days = kept.select(*pair, "place_id").join(per_venue, "place_id").groupBy(*pair, F.col("day").alias("at")).agg(F.max("event").alias("event"))
    dates = key_keywords.select(*pair, "date").distinct().withColumn("at", F.col("date").cast("bigint"))
    both = dates.unionByName(days.withColumn("day", F.col("at")), allowMissingColumns=True)
    latest_first = Window.partitionBy(*pair).orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.last(F.when(F.col("event").isNotNull(), F.struct("event", "day")), ignorenulls=True).over(latest_first)
    return (
        both.withColumn("next", following)
        .where("date IS NOT NULL AND next IS NOT NULL")
        .select(
            "cityid", "date", "keyword",
            (-F.col("next.event.smaller_id")).alias("event_id"), "next.event.place_id", F.col("next.event.name").alias("event_name"),
            "next.day", "next.event.attending_count",
            F.floor((F.col("next.day") - F.col("date")) / 86_400).alias("days_until"),
        )
    )
