"""Declared schemas of the landed tables read as streams."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTIVITY_SCHEMA = StructType(
    [
        StructField("cityid", IntegerType()),
        StructField("date", IntegerType()),
        StructField("tagids", ArrayType(LongType())),
        StructField("loaded_at", TimestampType()),
    ]
)

PLACE_EVENTS_SCHEMA = StructType(
    [
        StructField("place_id", LongType()),
        StructField("event_id", LongType()),
        StructField("name", StringType()),
        StructField("attending_count", LongType()),
        StructField("start_time", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

API_RESPONSES_SCHEMA = StructType(
    [
        StructField("cityid", IntegerType()),
        StructField("kind", StringType()),
        StructField("batch_no", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("bodies", ArrayType(StringType())),
        StructField("received_at", TimestampType()),
    ]
)
