"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns of ``documents`` followed by columns whose names the operators may use inside.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    "n bigint, first string, value string, words string, part int, component_id string, spans string, cell string"
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(doc_id, text[, lang, source]) with columns of clashing names beside them."""
    full = [(r[0], r[1], *(r[2:] or ("en", "web")), len(r[1] or ""), 7, "x", "y", "z", 3, "c", "s", "e") for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def words(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, non-ASCII, repetitive and very long texts."""
    return [
        None,
        "",
        " \n\t ",
        "one",
        "Two words",
        "naïve café — Ünïcode ΑΒΓ 日本語 ́ é \U0001f600 ½",
        "tabs\tand\x0bvertical\x0cfeeds\r\nand\x85next\xa0line wide",
        "the same line\nthe same line\n\nThe same line\nthe same line",
        "x" * 5000,
        " ".join(["again"] * 300),
        " ".join(words(1, 40_000)),
        "<|endoftext|> and </s> [INST] <|startoftext|> it's they'LL",
    ]


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """Smallest node reachable by links, for every node."""
    root = {n: n for n in nodes}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
