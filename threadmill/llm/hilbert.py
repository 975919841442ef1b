"""Sort keys for randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES = 16
BITS = 8

# Grid extent in standard deviations from the mean, and maximum shift as a fraction of the grid's side length.
_PROJECTION_RANGE = 4
_MAX_SHIFT = 1 / 32


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Return the Hilbert index, as big-endian bytes, of each row of grid coordinates below 2^bits (at most 256).

    Vectorized implementation of Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.T.astype(np.uint8, order="C")
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            is_set = axis >> bit & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_set)
            axes[0] ^= swap_mask | low_mask * is_set
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each with its own linear projection of the vectors into the unit cube."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> HilbertCurves:
        """Draw random orthonormal directions and a shift for each curve, scaled to the sample's standard deviation."""
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        directions, _ = np.linalg.qr(
            rng.normal(size=(n_curves, width, min(AXES, width)))
        )
        stddevs = np.sqrt((sample @ directions).var(axis=1).mean(axis=1))
        projections = (
            directions
            / (2 * _PROJECTION_RANGE * np.where(stddevs > 0, stddevs, 1))[:, None, None]
        )
        centres = sample.mean(axis=0) @ projections
        return cls(
            projections,
            0.5 - centres + rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, centres.shape),
        )

    def keys(self, vectors: np.ndarray) -> list[list[bytes]]:
        """Return each vector's key on every curve."""
        points = vectors @ self.projections + self.shifts[:, None, :]
        cells = np.clip(points * (1 << BITS), 0, (1 << BITS) - 1)
        return [
            list(map(bytes, keys))
            for keys in np.stack(list(map(hilbert_keys, cells)), axis=1)
        ]
