"""Scans of the landed tables and the dictionary files, and the report sink.

Every reader selects columns by name so that extra or reordered columns in the
landed data are ignored, and binds the documented types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "activity",
    "tags",
    "cities",
    "places",
    "place_events",
    "api_requests",
    "api_responses",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the activity fact table as Parquet, widening ``tagids`` to ``array<bigint>``.

    ``loaded_at`` is kept when the table has it (it orders rows that share a city
    and date); older extracts without it get a null arrival time.
    """
    df = spark.read.parquet(path)
    loaded = F.col("loaded_at") if "loaded_at" in df.columns else F.lit(None).cast("timestamp")
    return df.select(
        F.col("cityid").cast("int").alias("cityid"),
        F.col("date").cast("int").alias("date"),
        F.col("tagids").cast("array<bigint>").alias("tagids"),
        loaded.alias("loaded_at"),
    )


def _file_line_order() -> F.Column:
    """Order of lines in a set of text files: file, split, then position within the split."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )


def read_tags_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated tag dictionary with a header.

    Columns ``ID`` and ``Keyword Value`` are taken by name as ``id`` and
    ``keywords``; everything else is ignored. ``line_no`` records the line order
    so that a later line can win over an earlier one with the same id.
    """
    raw = spark.read.csv(path, sep="\t", header=True)
    return raw.select(
        F.col("ID").cast("bigint").alias("id"),
        F.coalesce(F.col("`Keyword Value`"), F.lit("")).alias("keywords"),
        _file_line_order().alias("line_no"),
    )


def read_cities_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated city dictionary with a header, by column name."""
    raw = spark.read.csv(path, sep="\t", header=True)
    state = F.col("State") if "State" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        F.col("Id").cast("int").alias("id"),
        F.col("City").alias("name"),
        state.alias("state"),
        F.col("Latitude").cast("double").alias("latitude"),
        F.col("Longitude").cast("double").alias("longitude"),
        F.col("Area").cast("double").alias("area"),
        _file_line_order().alias("line_no"),
    )


def write_new_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as unpartitioned Parquet; fail if ``path`` already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path
