"""Column expressions used across the operators; all of them stay JVM-side."""

from turnout.functions.keywords import split_keywords, is_valid_keyword, clean_keywords, trigram_signature, trigrams
from turnout.functions.geo import EARTH_RADIUS_M, search_radius_m, haversine_m
from turnout.functions.timeparse import event_day, start_instant, week_start, START_TIME_FORM
from turnout.functions.placeholder import placeholder_value
from turnout.functions.jsonbody import (
    RETRY_MARKER,
    has_retry_marker,
    object_keys,
    PLACE_BODY_SCHEMA,
    EVENT_BODY_SCHEMA,
)

__all__ = [
    "split_keywords",
    "is_valid_keyword",
    "clean_keywords",
    "trigram_signature",
    "trigrams",
    "EARTH_RADIUS_M",
    "search_radius_m",
    "haversine_m",
    "event_day",
    "start_instant",
    "week_start",
    "START_TIME_FORM",
    "placeholder_value",
    "RETRY_MARKER",
    "has_retry_marker",
    "object_keys",
    "PLACE_BODY_SCHEMA",
    "EVENT_BODY_SCHEMA",
]
