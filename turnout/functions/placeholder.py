"""Seeded stand-in attendance used when no place or event source is configured."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def placeholder_value(cityid: Column, keyword: Column, seed: int = 42) -> Column:
    """A value in 0..9999 from the MD5 of ``'<seed>:<cityid>:<keyword>'``.

    The first eight hex digits of the digest are read as an unsigned integer and
    reduced modulo 10000, so the value is the same on every run and task retry.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), cityid.cast("string"), keyword))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(10000)).cast("bigint")
