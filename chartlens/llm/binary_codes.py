"""Binary quantization of unit vectors for unbiased cosine similarity estimation.

Each vector is randomly rotated and stored as its sign bits plus a correction factor, the cosine
between the signs and the rotated vector. Dividing the signs by that factor recovers the vector plus
zero-mean noise of known variance (Gao and Long, "RaBitQ", 2024). Each vector is encoded under two
independent rotations. The dot product of one vector's first decoded code and another's second is
then an unbiased estimate of their cosine similarity that requires neither original vector.
"""

import math
from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 128


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Codes(NamedTuple):
    """Per-vector sign bits (packed into int64) and correction factors for both rotations."""

    signs: np.ndarray
    factors: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(self.signs[indices], self.factors[indices])


class Codec:
    """A binary quantizer with two random rotations, determined by ``dimensions`` and ``seed``."""

    def __init__(self, dimensions: int, seed: int):
        self._bits = max(MIN_CODE_BITS, 32 * math.ceil(dimensions / 32))
        gaussian = np.random.default_rng([seed, 0]).standard_normal(
            (2, self._bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        # The sign correction is required for the rotations to be uniformly (Haar) distributed.
        self._rotations = q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        rotated = np.stack(
            [unit_vectors @ rotation.T for rotation in self._rotations], axis=1
        )
        signs = np.packbits(rotated.reshape(len(unit_vectors), -1) > 0, axis=1).view(
            np.int64
        )
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(self._bits)
        return Codes(signs, factors.astype(np.float32))

    def restore(
        self, codes: Codes, rotation_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return unbiased estimates of the vectors and their per-axis noise variance."""
        bits = np.unpackbits(codes.signs.view(np.uint8), axis=1).reshape(
            -1, 2, self._bits
        )
        factors = codes.factors[:, rotation_index]
        signs = bits[:, rotation_index].astype(np.float32) * 2 - 1
        estimates = signs @ self._rotations[rotation_index].astype(np.float32)
        estimates /= factors[:, None] * math.sqrt(self._bits)
        return estimates, np.maximum(factors**-2 - 1, 0) / (self._bits - 1)

    def deviation(
        self, x_var: np.ndarray, y_var: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Return an estimate's maximum standard deviation for a true cosine >= ``min_cosine``."""
        return np.sqrt(
            (x_var + y_var) * (1 - min_cosine**2) + x_var * y_var * self._bits
        )

    def estimate(
        self, left: Codes, right: Codes, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine similarity and its ``deviation`` for each left-right pair."""
        (x, x_var), (y, y_var) = self.restore(left, 0), self.restore(right, 1)
        return x @ y.T, self.deviation(x_var[:, None], y_var, min_cosine)
