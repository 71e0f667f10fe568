"""Fit balls around dense vector clusters so that each can be searched relative to its own centre.

Relative to the origin, vectors with a common direction collide in the same LSH cells and binary
codes. Re-centring them on their cluster makes them distinguishable again.

A vector's primary region is the first ball that contains it, or else the default region centred on
the origin. It is also replicated as a guest to every earlier ball within link distance. By the
triangle inequality, two linked vectors both appear in the earlier of their primary regions, and are
compared only there. This holds for any choice of balls, which affects only performance.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

NO_BALL = -1
# Ball radius as a multiple of the cluster's median distance from its centre.
RADIUS_FACTOR = 1.3
# Keep a ball only if that median is at most this fraction of the median from the previous centre.
MIN_SHRINK_RATIO = 0.75
# Well above the rounding error of a distance, even in single precision.
DISTANCE_TOLERANCE = 1e-5


class Ball(NamedTuple):
    """A ball around a cluster. ``space`` separates vectors that never link, e.g. across labels."""

    space: int
    centre: np.ndarray
    radius: float


def _distances(unit_vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(1 - 2 * (unit_vectors @ centre) + centre @ centre, 0))


def assign_to_balls(
    unit_vectors: np.ndarray,
    spaces: np.ndarray,
    balls: Sequence[Ball],
    link_distance: float,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each ball's index, the row indices assigned to it, and a mask marking the guests."""
    unassigned = np.ones(len(unit_vectors), bool)
    for ball_index, (space, centre, radius) in enumerate(balls):
        row_indices = np.flatnonzero(unassigned & (spaces == space))
        if len(row_indices) and len(centre) == unit_vectors.shape[1]:
            distances = _distances(unit_vectors[row_indices], centre)
            in_range = distances <= radius + link_distance + DISTANCE_TOLERANCE
            unassigned[row_indices[distances <= radius]] = False
            yield ball_index, row_indices[in_range], distances[in_range] > radius
    yield NO_BALL, np.flatnonzero(unassigned), np.zeros(unassigned.sum(), bool)


def fit_ball(
    space: int, samples: np.ndarray, current_spread: float, link_distance: float
) -> Ball | None:
    """Fit a ball to most of a dense cell's ``samples``, or return None if spread shrinks too little."""
    medoid = samples[np.median(samples @ samples.T, axis=1).argmax()]
    distances = _distances(samples, medoid)
    centre = samples[distances <= RADIUS_FACTOR * np.median(distances)].mean(axis=0)
    median_distance = np.median(_distances(samples, centre))
    if median_distance > MIN_SHRINK_RATIO * current_spread:
        return None
    return Ball(space, centre, max(RADIUS_FACTOR * median_distance, link_distance / 2))


def deduplicate_balls(balls: Sequence[Ball]) -> list[Ball]:
    """Keep one ball per cluster found in multiple cells, smallest first so that balls can nest."""

    def is_duplicate(a: Ball, b: Ball) -> bool:
        min_radius, max_radius = sorted([a.radius, b.radius])
        return (
            a.space == b.space
            and max_radius < 2 * min_radius
            and np.linalg.norm(a.centre - b.centre) < min_radius
        )

    unique_balls = []
    for ball in balls:
        if not any(is_duplicate(ball, other) for other in unique_balls):
            unique_balls.append(ball)
    return sorted(unique_balls, key=lambda ball: ball.radius)
