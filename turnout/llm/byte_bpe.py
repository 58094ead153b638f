"""Byte-level BPE: whole texts to token ids and back, from a file of merge ranks.

The text is cut by a split pattern and every piece is encoded separately. A piece is
held in a segment tree over its byte positions. A leaf stores the rank of the pair
that starts there with the part after it; an inner node stores the smallest rank
below it together with its position, so the root names the leftmost pair of lowest
rank. A merge changes the leaf of the merged part, clears the leaf of the part that
it took in, and renews that of its live neighbour on the left, each in a logarithmic
number of steps. Many pieces of similar length are merged side by side with numpy, and
a few in plain Python, where a single merge is cheaper.

Null and empty texts have no ids. Repeated rows stay separate, an empty table gives
an empty result, and other columns are ignored.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 62
#: So many pieces are worth merging side by side.
FEW = 48
#: A blank before white space does not start a piece; texts with one are not cut at blanks.
_OPEN = tuple(f" {x}" for x in " \t\n\v\f\r")
_OPEN_WIDE = re.compile(" [\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class ByteBPE:
    """Encoder and decoder for one rank file; remembers words in about ``limit`` bytes."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 96 << 20):
        import regex

        self.ranks, self.limit = ranks, limit
        self._split = regex.compile(PATTERN)
        self._words: dict[str, bytes] = {}
        self._held = 0
        size = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[a * size + b] = rank
        self._size, self._pairs = size, pairs
        self._pair_keys = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pair_keys.tolist()], np.int64)
        tokens = {i: b for b, i in ranks.items()}
        self._vocabulary = np.frombuffer(b"".join([tokens.get(i, b"") for i in range(size)]), np.uint8)
        self._token_sizes = np.array([len(tokens.get(i, b"")) for i in range(size)])
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes
        self._single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A blank before a character that is not white space always starts a piece, so
        texts are cut there first and each word is encoded once. Words keep their blank.
        """
        if self._held > self.limit:
            self._words.clear()
            self._held = 0
        cut = [self._cut(text) for text in texts]
        new = set().union(*cut).difference(self._words)
        if new:
            self._learn(new)
        find = self._words.__getitem__
        return [b"".join(map(find, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens, gathered from one array that holds those of the vocabulary."""
        tokens = np.frombuffer(ids, "<u4")
        sizes = self._token_sizes[tokens]
        ends = np.cumsum(sizes)
        shift = self._token_starts[tokens] - (ends - sizes)
        return self._vocabulary[np.arange(int(sizes.sum())) + np.repeat(shift, sizes)].tobytes()

    def _cut(self, text: str) -> list[str]:
        if not text:
            return []
        if "\0" in text or text[-1] == " " or any(x in text for x in _OPEN) or not text.isascii() and _OPEN_WIDE.search(text):
            return self._split.findall(text)  # a piece on its own is one piece again
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, words: Iterable[str]) -> None:
        words = list(words)
        pieces = [self._split.findall(w) for w in words]
        ids = self._merge_all({p for ps in pieces for p in ps})
        for word, ps in zip(words, pieces, strict=True):
            self._words[word] = value = ids[ps[0]] if len(ps) == 1 else b"".join([ids[p] for p in ps])
            self._held += len(word) + len(value) + 180  # two objects and their place in the dictionary

    def _merge_all(self, pieces: set[str]) -> dict[str, bytes]:
        done, by_width = {}, defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                done[piece] = rank.to_bytes(4, "little")
            else:
                by_width[max(2, 1 << (len(raw) - 1).bit_length())].append((piece, raw))
        for width, group in by_width.items():
            step = max(1, 131_072 // width)
            for k in range(0, len(group), step):
                some = group[k : k + step]
                raws = [raw for _, raw in some]
                merged = [self._merge_one(raw, width) for raw in raws] if len(raws) < FEW else self._merge(raws, width)
                for (piece, _), ids in zip(some, merged, strict=True):
                    done[piece] = ids
        return done

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the token that two parts form, or NONE."""
        key = a * self._size + b
        k = np.minimum(np.searchsorted(self._pair_keys, key), len(self._pair_keys) - 1)
        return np.where((self._pair_keys.take(k) == key) & (a >= 0) & (b >= 0), self._pair_ranks.take(k), NONE)

    def _merge_one(self, raw: bytes, width: int) -> bytes:
        """Merge one piece in the same tree as :meth:`_merge`."""
        size, find, none, n = self._size, self._pairs.get, int(NONE), len(raw)
        part, after, before = self._single[list(raw)].tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * width)

        def leaf(left: int, right: int) -> int:
            rank = find(part[left] * size + part[right]) if right < n else None
            return none if rank is None else rank * width + left

        def update(at: int, value: int) -> None:
            node = at + width
            while tree[node] != value:
                tree[node] = value
                if node == 1:
                    break
                value, node = min(value, tree[node ^ 1]), node >> 1

        tree[width : width + n] = [leaf(i, i + 1) for i in range(n)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            part_id, left = divmod(tree[1], width)
            gone = after[left]
            right = after[left] = after[gone]
            part[left], part[gone] = part_id, -1
            if right < n:
                before[right] = left
            update(gone, none)
            update(left, leaf(left, right))
            if before[left] >= 0:
                update(before[left], leaf(before[left], left))
        return np.array([i for i in part if i >= 0], "<u4").tobytes()

    def _merge(self, raws: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes (a power of two), one tree and one merge each at a time."""
        n = len(raws)
        sizes = np.array([len(r) for r in raws])
        grid = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in raws]), np.uint8).reshape(n, width)
        at = np.arange(width)
        # By piece and byte position: the id of the part that starts there (-1: none), and
        # where the live parts after and before it start.
        part = np.where(at < sizes[:, None], self._single[grid], -1)
        ranks = np.full((n, width), NONE)
        ranks[:, :-1] = self._rank(part[:, :-1], part[:, 1:])
        part, after, before = part.ravel(), np.tile(at + 1, n), np.tile(at - 1, n)
        # Node 1 of a tree is its root, and its leaves begin at node `width`; a node holds
        # rank * width + position.
        tree = np.full((n, 2 * width), NONE)
        tree[:, width:] = np.where(ranks < NONE, ranks * width + at, NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        nodes = tree.ravel()
        children = nodes[::2], nodes[1::2]

        def update(roots: np.ndarray, where: np.ndarray, rank: np.ndarray | None) -> None:
            """Set the leaf at ``where`` and renew the nodes above it; roots: where each tree begins."""
            leaf = NONE if rank is None else np.where(rank < NONE, rank * width + where, NONE)
            nodes[roots + where + width] = leaf
            node, half = where + width, roots >> 1
            for _ in range(width.bit_length() - 1):
                pair = half + (node := node >> 1)
                nodes[roots + node] = np.minimum(children[0].take(pair), children[1].take(pair))

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            first, roots = rows * width, rows * 2 * width
            rank, left = np.divmod(nodes.take(roots + 1), width)
            gone = after.take(first + left)
            right = after.take(first + gone)
            part[first + left], part[first + gone] = rank, -1
            after[first + left] = right
            inside = right < width
            before[(first + right)[inside]] = left[inside]
            update(roots, gone, None)
            update(roots, left, self._rank(rank, np.where(inside, part.take(first + np.minimum(right, width - 1)), -1)))
            previous = before.take(first + left)
            has = previous >= 0
            r, p = rows[has], previous[has]
            update(r * 2 * width, p, self._rank(part.take(r * width + p), rank[has]))
            rows = rows[nodes.take(roots + 1) < NONE]
        live = part >= 0
        flat, ends = part[live].astype("<u4").tobytes(), 4 * np.cumsum(live.reshape(n, width).sum(axis=1))
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBPE:
    """The encoder of a rank file (a base64 token and its rank per line), one per Python worker."""
    with open(path, "rb") as file:
        return ByteBPE({base64.b64decode(t): int(r) for t, r in map(bytes.split, file)})


def encode_texts(docs: DataFrame, ranks_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its ids as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks_path)
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                some = batch.slice(k, 512)
                ids = bpe.encode_batch([t or "" for t in some.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, ids binary")


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids of each row stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks_path)
        for batch in batches:
            texts = pa.array([bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.binary())
            columns = [batch.column("doc_id"), batch.column("ids"), texts]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids binary, decoded binary")
