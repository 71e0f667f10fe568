"""Per-market least-squares regression of track streams on audio features and artist followers.

Spark aggregates each market to a covariance matrix in one pass, which is cheap to solve locally.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.numbers import clip
from chartlens.primitives.moments import ScatterStats, compute_scatter_stats
from chartlens.runtime.scratch import collect_bounded, create_local_df
from chartlens.settings import AUDIO_FEATURES

FACTORS = (*AUDIO_FEATURES, "followers")
TERMS = ("intercept", *FACTORS)
SCHEMA = "market string, term string, coefficient double, tracks long, r_squared double"
# Factors are treated as collinear if their correlation matrix has an eigenvalue below this.
SINGULARITY_TOLERANCE = 1e-12


def _solve_least_squares(
    stats: ScatterStats | None,
) -> tuple[list[float | None], float | None]:
    """Return the coefficient of each term and R squared. The last variable is the target."""
    no_fit = [None] * len(TERMS), None
    if stats is None or stats.rows < len(TERMS) or not stats.varies[:-1].all():
        return no_fit
    factor_cov = stats.covariance[:-1, :-1]
    target_cov = stats.covariance[:-1, -1]
    stddevs = np.sqrt(factor_cov.diagonal())
    correlations = factor_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlations).min() < SINGULARITY_TOLERANCE:
        return no_fit

    slopes = np.linalg.solve(correlations, target_cov / stddevs) / stddevs
    coefficients = [
        float(stats.means[-1] - slopes @ stats.means[:-1]),
        *slopes.tolist(),
    ]
    if not stats.varies[-1]:
        return coefficients, None
    return coefficients, float(slopes @ target_cov / stats.covariance[-1, -1])


def fit(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Regress log streams over tracks with no null factors. Return one row per market and term."""
    observations = (
        entries.groupBy("market", "track_id")
        .agg(F.log1p(F.sum("streams")).alias("log_streams"))
        .join(tracks, "track_id")
        .withColumn("followers", F.log1p(clip("artist_followers", 0)))
    )
    stats_by_market = compute_scatter_stats(
        observations, "market", (*FACTORS, "log_streams")
    )

    rows = []
    for (market,) in collect_bounded(entries.select("market").distinct(), "markets"):
        stats = stats_by_market.get(market)
        coefficients, r_squared = _solve_least_squares(stats)
        track_count = stats.rows if stats else 0
        rows += [
            (market, *term, track_count, r_squared) for term in zip(TERMS, coefficients)
        ]
    return create_local_df(entries.sparkSession, rows, SCHEMA)
