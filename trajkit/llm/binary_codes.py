"""Balanced binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys."""

import math
from dataclasses import dataclass

import numpy as np

SKETCH_BITS = 256
# Number of principal components used to learn the codes. Recall is measured after projection; cosines use full vectors.
COMPONENTS = 128

_ROTATION_STEPS = 20
_ROWS_PER_COMPONENT = 32
_TRIAL_PAIRS = 4000
# Centring balances the bits but widens angles, and the distortion is unbounded as the mean approaches the vectors.
_MAX_CENTRE_LENGTH = 0.5


class RecallError(ValueError):
    """Raised when adding hash tables cannot reach the target recall."""


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows, which must be non-zero. Scaling by the largest component first prevents overflow."""
    scaled = vectors / np.abs(vectors, dtype=float).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation by alternating between sign quantisation and an orthogonal Procrustes update."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(steps):
        # Regularise towards the current rotation so that zero-variance directions are well defined.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _make_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case matches by pairing sampled vectors with copies rotated to exactly the ``cosine`` threshold."""
    base, other_a, other_b = sample[rng.integers(len(sample), size=(3, _TRIAL_PAIRS))]
    # Real neighbours differ mostly along the high-variance directions of the data.
    direction = (
        other_a
        - other_b
        + rng.standard_normal(base.shape) / (2 * math.sqrt(base.shape[1]))
    )
    direction = normalize_rows(
        direction - base * (direction * base).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * direction


@dataclass(frozen=True)
class BinaryCoder:
    """Binary encoder using hyperplanes through ``centre``. Each hash table is keyed by ``key_bits`` consecutive bits.

    The leading bits also form the sketch. Pairs whose sketches differ in more than ``sketch_radius`` bits are skipped.
    """

    centre: np.ndarray
    normals: np.ndarray
    key_bits: int
    tables: int
    sketch_radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, cosine: float, recall: float, seed: int
    ) -> "BinaryCoder":
        """Learn rotations of the principal components until there are enough hash tables for the target ``recall``.

        ``sample`` must contain unit vectors. Recall is measured on pairs at exactly the ``cosine`` threshold and is
        higher for closer pairs. Each rotation trains on a different subsample, so the tables do not all miss the same
        pairs. The table count is unbounded; ``RecallError`` is raised if a tenfold increase finds no new pair.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centre = (
            mean * _MAX_CENTRE_LENGTH / max(np.linalg.norm(mean), _MAX_CENTRE_LENGTH)
        )
        components = np.linalg.eigh((sample - centre).T @ (sample - centre))[1][
            :, -COMPONENTS:
        ]
        # A rotation pushes its training rows away from the hyperplanes, so calibrating on them would overestimate recall.
        train = sample[::2]
        holdout = sample[1::2] if len(sample) > 1 else sample
        points, left, right = (
            (rows - centre) @ components
            for rows in (train, *_make_calibration_pairs(holdout, cosine, rng))
        )
        rotations = []

        def extend_bit_diffs(bit_diffs: np.ndarray, min_bits: int) -> np.ndarray:
            """Learn more rotations until the calibration pairs' bit differences span at least ``min_bits`` bits."""
            while bit_diffs.shape[1] < min_bits:
                subsample_idx = rng.permutation(len(points))[
                    : _ROWS_PER_COMPONENT * points.shape[1]
                ]
                rotations.append(learn_rotation(points[subsample_idx], rng))
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        (left @ rotations[-1] > 0) != (right @ rotations[-1] > 0),
                    ]
                )
            return bit_diffs

        unused_diffs = extend_bit_diffs(np.zeros((_TRIAL_PAIRS, 0), bool), SKETCH_BITS)
        distances = unused_diffs[:, :SKETCH_BITS].sum(axis=1)
        radius = math.ceil(np.quantile(distances, 1 - (1 - recall) / 10))
        # Recall is estimated from a sample, so require a margin of two standard errors.
        required_recall = min(
            recall + 2 * math.sqrt(recall * (1 - recall) / _TRIAL_PAIRS),
            (1 + recall) / 2,
        )
        retrieved = np.zeros(_TRIAL_PAIRS, bool)
        n_tables = 0
        last_improvement = 0
        while retrieved.mean() < required_recall:
            if n_tables > 10 * (last_improvement + 10):
                raise RecallError(
                    f"{n_tables} tables find only {retrieved.mean():.1%} of the pairs at the threshold."
                )
            (key_diffs, unused_diffs), n_tables = (
                np.hsplit(extend_bit_diffs(unused_diffs, key_bits), [key_bits]),
                n_tables + 1,
            )
            if (
                new_matches := ~retrieved
                & ~key_diffs.any(axis=1)
                & (distances <= radius)
            ).any():
                retrieved = retrieved | new_matches
                last_improvement = n_tables
        return cls(
            centre, components @ np.hstack(rotations), key_bits, n_tables, radius
        )

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre) @ self.normals > 0

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return the bucket keys, with one row per code and one column per hash table."""
        substrings = codes[:, : self.tables * self.key_bits].reshape(
            len(codes), self.tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))

    @staticmethod
    def sketches(codes: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(codes[:, :SKETCH_BITS], axis=1)).view(
            np.int64
        )
