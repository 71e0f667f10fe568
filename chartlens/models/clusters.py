"""K-means clustering of tracks by audio features.

Initial centres are sampled from all points as in k-means|| (Bahmani et al., 2012). Sampling is
hash-based, so the clusters depend only on the data and not on its partitioning or order. With a good
initialization, only a few iterations are needed.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.runtime.scratch import create_local_df, materialize, release

DRAWS, CANDIDATES_PER_DRAW = 3, 128
START_TRIALS, START_STEPS = 16, 25
# The fit has converged once at most this fraction of tracks would be reassigned.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 100

SEGMENT_SCHEMA = (
    "cluster_no int, cluster_tracks long, mean array<double>, centre array<double>"
)


class _IterationResult(NamedTuple):
    sizes: np.ndarray
    means: np.ndarray
    moved: int


def _squared_distances(centres: np.ndarray) -> Column:
    def distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - ({coord!r}D), 2)" for axis, coord in enumerate(centre)
        )

    return F.expr(f"array({', '.join(map(distance_sql, centres.tolist()))})").cast(
        "array<double>"
    )


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _nearest_candidate(candidates: np.ndarray) -> Column:
    """Return the ``index`` and squared distance (``gap``) of the nearest in a large candidate set."""

    @F.arrow_udf("struct<index: long, gap: double>")
    def find_nearest(points: pa.Array) -> pa.Array:
        matrix = np.asarray(points.flatten()).reshape(-1, candidates.shape[1])
        index = ((candidates**2).sum(axis=1) - 2 * matrix @ candidates.T).argmin(axis=1)
        squared_dists = ((matrix - candidates[index]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([index, squared_dists], ["index", "gap"])

    return find_nearest("point")


def _sample_candidates(points: DataFrame, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample distinct candidate centres, each weighted by the number of tracks nearest to it.

    Each round samples points in proportion to their track count times their squared distance from
    the existing candidates, so even small clusters are found if they are well separated.
    """
    point_counts = materialize(points.groupBy("point").count(), "distinct-points")
    selected, sample_weight = {}, F.col("count")
    for round_idx in range(DRAWS):
        uniform = (
            F.pmod(F.xxhash64(F.lit(seed), F.lit(round_idx), "point"), F.lit(2**52)) + 1
        ) / 2**52
        sampled = (
            point_counts.select(
                "point", F.try_divide(-F.log(uniform), sample_weight).alias("wait")
            )
            .orderBy(F.asc_nulls_last("wait"), "point")
            .take(CANDIDATES_PER_DRAW)
        )
        selected |= dict.fromkeys(tuple(row.point) for row in sampled)
        sample_weight = (
            F.col("count") * _nearest_candidate(np.array(list(selected)))["gap"]
        )

    candidates = np.array(list(selected))
    weights = np.ones(len(selected))
    for index, count in (
        point_counts.groupBy(_nearest_candidate(candidates)["index"])
        .sum("count")
        .collect()
    ):
        weights[index] = count
    release(point_counts)
    return candidates, weights


def _init_centres(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on the weighted candidates."""
    rng = np.random.default_rng(seed)

    def compute_squared_dists(centres: np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - centres) ** 2).sum(axis=2)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * compute_squared_dists(centres).min(axis=1)

    def run_trial() -> np.ndarray:
        centres = rng.choice(candidates, 1, p=weights / weights.sum())
        while len(centres) < k and (costs := compute_costs(centres)).any():
            centres = np.vstack(
                [centres, rng.choice(candidates, p=costs / costs.sum())]
            )
        for _ in range(START_STEPS):
            nearest = compute_squared_dists(centres).argmin(axis=1)
            for index in np.unique(nearest):
                members = nearest == index
                centres[index] = np.average(
                    candidates[members], axis=0, weights=weights[members]
                )
        return centres

    return min(
        (run_trial() for _ in range(START_TRIALS)),
        key=lambda centres: compute_costs(centres).sum(),
    )


def _run_iteration(
    points: DataFrame, centres: np.ndarray, previous: np.ndarray
) -> _IterationResult:
    """Compute cluster sizes and means, and count tracks reassigned since the ``previous`` centres."""
    mean = F.array(*[F.avg(F.get("point", axis)) for axis in range(centres.shape[1])])
    clusters = (
        points.withColumns(
            {
                "now": _nearest_centre_index(centres),
                "before": _nearest_centre_index(previous),
            }
        )
        .groupBy("now")
        .agg(F.count("*"), mean, F.count_if(F.col("now") != F.col("before")))
        .collect()
    )
    sizes = np.zeros(len(centres), dtype=int)
    means = centres.copy()
    for index, size, cluster_mean, _ in clusters:
        sizes[index], means[index] = size, cluster_mean
    return _IterationResult(
        sizes, means, sum(reassigned for *_, reassigned in clusters)
    )


def fit(points: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Cluster materialized tracks by ``point`` into up to ``k`` non-empty clusters, one row each.

    Each track is assigned to the nearest ``centre``, and ``mean`` is the mean of a cluster's tracks.
    For all but a ``CONVERGENCE_THRESHOLD`` fraction of tracks, that is also the nearest mean. Raises
    ``RuntimeError`` if the fit does not converge within ``MAX_ITERATIONS``.
    """
    candidates, weights = _sample_candidates(points, seed)
    if not len(candidates):
        return create_local_df(points.sparkSession, [], SEGMENT_SCHEMA)

    centres = _init_centres(candidates, weights, k, seed)
    current = _run_iteration(points, centres, centres)
    for _ in range(MAX_ITERATIONS):
        new_centres = current.means.copy()
        if not current.sizes.all():
            distance_and_point = F.struct(
                F.array_min(_squared_distances(new_centres)), "point"
            )
            new_centres[current.sizes.argmin()] = points.agg(
                F.max(distance_and_point)["point"]
            ).first()[0]
        updated = _run_iteration(points, new_centres, centres)
        if (
            current.sizes.all()
            and updated.moved <= CONVERGENCE_THRESHOLD * current.sizes.sum()
        ):
            break
        centres, current = new_centres, updated
    else:
        raise RuntimeError(
            f"The segments have not settled after {MAX_ITERATIONS} passes"
        )

    rows = zip(
        range(k), current.sizes.tolist(), current.means.tolist(), centres.tolist()
    )
    return create_local_df(points.sparkSession, rows, SEGMENT_SCHEMA)


def predict(model: DataFrame, points: DataFrame) -> DataFrame:
    """Return each track's cluster, the cluster size and the distance to the cluster mean."""
    rows = model.orderBy("cluster_no").collect()
    centres, means = (
        np.array([row[name] for row in rows]) for name in ("centre", "mean")
    )
    sizes = F.lit([row.cluster_tracks for row in rows]).cast("array<long>")
    return points.withColumn("cluster_no", _nearest_centre_index(centres)).select(
        "track_id",
        "cluster_no",
        F.get(sizes, "cluster_no").alias("cluster_tracks"),
        F.sqrt(F.get(_squared_distances(means), "cluster_no")).alias("distance"),
    )
