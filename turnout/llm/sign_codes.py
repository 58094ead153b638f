"""Rotated one-bit codes of vectors, with bounds on the inner products of their vectors.

A code keeps the signs of a vector in randomly rotated axes, one bit an axis, and how
well the vector is aligned with the unit vector of these signs. What the code misses is
coded again in other axes, level after level. The inner product with a query is then

    sum over levels of (length * alignment * <signs, query>)  +  <rest, query>

The sum comes from counting bits, as the query is cut into bit planes. The rest is at
right angles to the last code vector, so by the Cauchy-Schwarz inequality its share is
at most its length times the part of the query that the code vector does not cover.
These bounds hold for every pair, not just with high probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

LEVELS = 6
#: Bits of a query's component.
PLANES = 8
#: Share of the product of two lengths that covers rounding.
ROUNDING = 1e-9


@lru_cache(maxsize=4)
def rotations(dims: int) -> np.ndarray:
    """An orthogonal matrix for every level, the same in every process."""
    rng = np.random.default_rng(dims)
    return np.stack([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(LEVELS)])


def _words(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


@dataclass(frozen=True)
class Codes:
    """Codes of some vectors: signs (vector, level, word), alignment (vector, level) and length (vector)."""

    signs: np.ndarray
    alignment: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        dims = vectors.shape[1]
        length = np.sqrt((vectors * vectors).sum(axis=1))
        rest, signs, alignment = vectors.astype(float), [], []
        for turn in rotations(dims):
            turned = rest @ turn
            unit = np.where(turned >= 0, 1, -1) / np.sqrt(dims)
            along = (unit * turned).sum(axis=1)
            left = np.sqrt((rest * rest).sum(axis=1))
            alignment.append(np.divide(along, left, out=np.ones_like(along), where=left > 0))
            signs.append(_words(turned >= 0))
            rest = rest - along[:, None] * (unit @ turn.T)
        return cls(np.stack(signs, axis=1), np.stack(alignment, axis=1).clip(0, 1), length)


class Queries:
    """Vectors cut into bit planes, to be compared with codes."""

    def __init__(self, vectors: np.ndarray):
        self.root = np.sqrt(vectors.shape[1])
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        turned = np.einsum("nd,lde->nle", vectors, rotations(vectors.shape[1]))
        self.low = turned.min(axis=2)
        step = (turned.max(axis=2) - self.low) / (2**PLANES - 1)
        self.step = np.where(step > 0, step, 1)
        steps = np.rint((turned - self.low[..., None]) / self.step[..., None])
        cut = self.low[..., None] + self.step[..., None] * steps
        self.total = cut.sum(axis=2)
        self.error = np.abs(turned - cut).sum(axis=2) / self.root
        bits = (steps.astype(np.int64)[..., None, :] >> np.arange(PLANES)[:, None]) & 1
        self.planes = _words(bits.astype(bool))

    def candidates(self, codes: Codes, allowed: np.ndarray, worth: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The (query, vector) pairs of the mask ``allowed`` that stay candidates when their bounds are known.

        ``worth(query, low, high)`` tells from the bounds of their products which pairs do.
        Every level is only read for the pairs that the levels before it left over.
        """
        query, vector = np.nonzero(allowed)
        known = np.zeros(len(query))
        error = ROUNDING * self.length[query] * codes.length[vector]
        left = codes.length[vector]
        for level in range(LEVELS):
            signs = codes.signs[vector, level]
            ones = np.bitwise_count(signs).sum(axis=1, dtype=np.int64)
            steps = np.zeros(len(query), np.int64)
            for bit in range(PLANES):
                steps += np.bitwise_count(signs & self.planes[query, level, bit]).sum(axis=1, dtype=np.int64) << bit
            positive = self.low[query, level] * ones + self.step[query, level] * steps
            along = (2 * positive - self.total[query, level]) / self.root
            inexact = self.error[query, level]
            aligned = codes.alignment[vector, level]
            known = known + left * aligned * along
            error = error + left * aligned * inexact
            left = left * np.sqrt(1 - aligned**2)
            covered = np.maximum(np.abs(along) - inexact, 0)
            width = error + left * np.sqrt(np.maximum(self.length[query] ** 2 - covered**2, 0))
            keep = worth(query, known - width, known + width)
            query, vector, known, error, left = (x[keep] for x in (query, vector, known, error, left))
        return query, vector
