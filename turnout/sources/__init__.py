"""Readers and writers for the landed inputs and the job outputs."""

from turnout.sources.tables import (
    TABLE_NAMES,
    read_table,
    read_activity,
    read_tags_file,
    read_cities_file,
    write_new_table,
)
from turnout.sources.scratch import scratch_path

__all__ = [
    "TABLE_NAMES",
    "read_table",
    "read_activity",
    "read_tags_file",
    "read_cities_file",
    "write_new_table",
    "scratch_path",
]
