"""Landed JSON bodies of the place/event service."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact substring by which the service asks for the whole batch to be sent again.
RETRY_MARKER = '"type":"OAuthException","code":2401,"'

# Place search body: {"data":[{"name":..,"id":"<venue id>"},..]}
PLACE_BODY_SCHEMA = "data array<struct<id:string>>"

# Event body: an object keyed by venue id, each {"id":..,"events":{"data":[..]}}
EVENT_BODY_SCHEMA = (
    "map<string,struct<id:string,events:struct<data:array<struct<"
    "id:string,name:string,attending_count:bigint,start_time:string>>>>>"
)


def has_retry_marker(body: Column) -> Column:
    return body.contains(RETRY_MARKER)


def object_keys(body: Column) -> Column:
    """Member names of a JSON object; null when the text is not a well-formed JSON object."""
    return F.json_object_keys(body)
