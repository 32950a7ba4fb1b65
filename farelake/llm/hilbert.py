"""Order vectors along shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# The number of axes and bits per axis, chosen so that a key fits in a signed 64-bit integer.
AXES, BITS = 9, 7


@dataclass(frozen=True)
class HilbertCurve:
    """A shifted Hilbert curve, defined by projection ``axes``, grid cell ``edges`` per axis and a grid ``shift``.

    The data spans half the grid's width and is offset within it by the shift, so nearby points that
    fall on opposite sides of a major cell boundary on one curve are likely to be close on another.
    """

    axes: np.ndarray
    edges: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> HilbertCurve:
        """Fit a curve with random orthogonal axes and cell edges at evenly spaced quantiles of the sample."""
        axes = np.linalg.qr(rng.standard_normal((sample.shape[1], AXES)))[0]
        half_width = 2 ** (BITS - 1)
        edges = np.quantile(
            sample @ axes, np.arange(1, half_width) / half_width, axis=0
        ).T
        return cls(axes, edges, rng.integers(half_width, size=axes.shape[1]))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        projected = (vectors @ self.axes).T
        cells = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, projected)
        ]
        return hilbert_keys(np.array(cells) + self.shift[:, None], BITS)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell (Skilling, 2004). ``cells`` has one row per axis."""
    cells = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_bits_mask = 2**bit - 1
        for axis in cells:
            invert_mask = (axis >> bit & 1) * low_bits_mask
            swap_mask = (cells[0] ^ axis) & (low_bits_mask - invert_mask)
            cells[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    keys = np.zeros(cells.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in cells:
            # The interleaved bits form a Gray code; decode it by XORing each bit with the previous decoded bit.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys
