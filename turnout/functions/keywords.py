"""Keyword string rules of the tag dictionary."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keywords(keywords: Column) -> Column:
    """Split a raw comma-separated keyword string.

    Inner empty strings stay and trailing empty strings are dropped, so
    ``'a,b,,'`` gives ``[a, b]``, ``'a,,b'`` gives ``[a, '', b]``, ``',,'`` gives
    ``[]`` and ``''`` gives ``['']``. Nothing is trimmed or case-folded. A null
    string is treated as ``''``.
    """
    k = F.coalesce(keywords, F.lit(""))
    return (
        F.when(k.rlike("^,+$"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(k, ",+$", ""), ","))
    )


def is_valid_keyword(k: Column) -> Column:
    """A keyword is kept when it is ``*`` or has at least three code points and no ASCII digit."""
    return (k == F.lit("*")) | ((F.length(k) >= 3) & ~k.rlike("[0-9]"))


def clean_keywords(keywords: Column) -> Column:
    """The valid parts of a raw keyword string, in order and with repeats."""
    return F.filter(split_keywords(keywords), is_valid_keyword)


def trigrams(s: Column) -> Column:
    """Distinct three-code-point substrings of ``s``; empty when ``s`` is shorter than three."""
    n = F.length(s)
    return F.when(
        n >= 3,
        F.array_distinct(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(s, i, 3))),
    ).otherwise(F.array().cast("array<string>"))


def trigram_signature(s: Column) -> Column:
    """One bit of 64 per trigram of ``s``: a text holds all bits of every text that it contains."""
    def add(bits: Column, gram: Column) -> Column:
        return bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(gram), F.lit(64)).cast("int")))

    return F.aggregate(trigrams(s), F.lit(0).cast("bigint"), add)
