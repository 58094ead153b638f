"""Token counts of every document, huge ones included, in bounded memory.

A document longer than ``chunk_chars`` is encoded in overlapping chunks with
character offsets. Two neighbouring chunks are spliced at a common boundary: a
break where both have a token start and agree on every token up to the last break of
the overlap. A break is a place after white space, or between a punctuation mark and a
letter or digit. It ends a word in both chunks, so what stands left of it cannot change
what stands right of it. When no such place exists, the overlap is doubled; when it has
reached the chunk itself, the chunk is doubled, so that the work stays in proportion.

Null and empty texts have 0 tokens. Repeated rows are counted one by one, ties do
not matter, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import WordEncoder, load_encoder

#: Where words end whatever surrounds them. Apostrophes are left out, as they may belong to the letters after them.
BREAK = re.compile(r"[ \t\n\r\v\f]|[.,;:!?)、。，！？）」](?=[^\W_])")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    token_limit: int = 2048,
    chunk_chars: int = 65_536,
    overlap_chars: int = 256,
) -> DataFrame:
    """One row per document: id, n_bytes (UTF-8), n_tokens and whether they exceed ``token_limit``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                text = text or b""
                n_bytes.append(len(text))
                if len(text) > chunk_chars and isinstance(encoder, WordEncoder):
                    n = spliced_count(encoder.tokenizer, text.decode("utf-8", "replace"), chunk_chars, overlap_chars)
                else:
                    n = len(encoder.encode(text)) // 4
                n_tokens.append(n)
            columns = [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def spliced_count(tokenizer, text: str, chunk_chars: int, overlap_chars: int) -> int:
    """Tokens of ``text`` from overlapping chunks; equals the count of the text encoded at once."""

    def encoded(start: int, end: int) -> list[tuple[int, int]]:
        """(character where it starts, id) of each token of text[start:end]."""
        e = tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, i) for (a, _), i in zip(e.offsets, e.ids, strict=True)]

    total, start, end = 0, 0, chunk_chars
    left = encoded(start, end)
    since = 0  # tokens of `left` that start before this character are counted already
    while end < len(text):
        width, cut = overlap_chars, None
        while cut is None and width < min(end - start, chunk_chars):
            if BREAK.search(text, end - width + 1, end):
                right = encoded(end - width, end - width + chunk_chars)
                cut = common_boundary(text, left, right, end - width, end)
            if cut is None:
                width *= 2
        if cut is None or cut <= since:
            end += end - start
            left = encoded(start, end)
            continue
        total += sum(since <= at < cut for at, _ in left)
        start, end, left, since = end - width, end - width + chunk_chars, right, cut
    return total + sum(at >= since for at, _ in left)


def common_boundary(
    text: str, left: list[tuple[int, int]], right: list[tuple[int, int]], low: int, high: int
) -> int | None:
    """First character in (low, high) where the encodings may be spliced, or None.

    The end of the left chunk may cut a word, so only tokens before the last break of
    the overlap are compared.
    """
    breaks = {m.end() for m in BREAK.finditer(text, low, high)}
    last = max(breaks, default=low)
    a = [x for x in left if low <= x[0] < last]
    b = [x for x in right if low <= x[0] < last]
    same = 0
    while same < min(len(a), len(b)) and a[-1 - same] == b[-1 - same]:
        same += 1
    return next((at for at, _ in a[len(a) - same :] if at in breaks), None)
