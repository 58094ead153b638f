"""Hashed word shingles of whole texts, computed for many documents at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Bytes of text that are hashed at a time; a longer text is hashed alone.
STEP = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    held = _powers.get(int(base))
    if held is None or len(held) < n:
        steps = np.full(max(n, STEP + 1), base)
        steps[0] = 1
        held = _powers[int(base)] = np.cumprod(steps)
    return held[:n]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For every text its distinct shingles as sorted 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case. A text
    of fewer than five words has one shingle, the whole sequence; one without words has none.
    """
    data = texts.cast(pa.large_binary())
    ends = np.frombuffer(data.buffers()[1], np.int64)[data.offset : data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    k = 0
    while k < len(data):
        stop = max(k + 1, int(np.searchsorted(ends, ends[k] + STEP, "right")) - 1)
        yield from _sets(raw[ends[k] : ends[stop]], ends[k : stop + 1] - ends[k])
        k = stop


def _sets(raw: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    none = np.zeros(0, np.uint64)
    low = _LOWER[raw]
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = ~_SPACE[low]
    first = np.zeros(len(low) + 1, bool)
    first[ends] = True  # a word never reaches over the end of its text
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    if not len(starts):
        yield from (none for _ in ends[1:])
        return
    # Polynomial hashes of all prefixes; the difference of two, shifted back, is that of a word.
    sums = np.zeros(len(low) + 1, np.uint64)
    np.cumsum(_VALUES[low] * _power(_BASE, len(low)), out=sums[1:])
    words = mix((sums[stops] - sums[starts]) * _power(_INVERSE, len(low))[starts])
    bounds = np.searchsorted(starts, ends)
    sizes = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    n = len(words)
    shingles = np.zeros(n, np.uint64)
    left = np.repeat(bounds[1:], sizes) - np.arange(n)  # words from here to the end of the text
    for j in range(WORDS):
        shingles = mix(shingles * _BASE + np.where(left > j, padded[j : n + j], np.uint64(0)) + np.uint64(1))
    for a, m in zip(bounds[:-1].tolist(), sizes.tolist(), strict=True):
        yield np.unique(shingles[a : a + max(1, m - WORDS + 1)]) if m else none
