"""Genre classification from audio features using linear discriminant analysis.

Fitting takes one pass over the tracks. The model is a table with one row of weights per genre.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import nested_literal
from chartlens.models.holdout import with_prediction
from chartlens.primitives.moments import compute_scatter_stats
from chartlens.runtime.scratch import collect_bounded, create_local_df
from chartlens.settings import AUDIO_FEATURES

MODEL_SCHEMA = "genre string, bias double, weights array<double>"
# Keeps the covariance invertible when a feature is constant or there are few tracks.
L2_PENALTY = 1e-6


def fit(train: DataFrame) -> DataFrame:
    """Fit a model that predicts ``known_genre`` from ``point``. Empty input gives an empty model."""
    features = [
        F.get("point", index).alias(name) for index, name in enumerate(AUDIO_FEATURES)
    ]
    genre_stats = compute_scatter_stats(
        train.select("known_genre", *features), "known_genre", AUDIO_FEATURES
    )
    total_rows = sum(stats.rows for stats in genre_stats.values())
    pooled_covariance = sum(
        stats.rows / total_rows * stats.covariance for stats in genre_stats.values()
    )
    precision = np.linalg.inv(
        pooled_covariance + L2_PENALTY * np.eye(len(AUDIO_FEATURES))
    )

    rows = []
    for genre, stats in genre_stats.items():
        weights = precision @ stats.means
        bias = np.log(stats.rows / total_rows) - weights @ stats.means / 2
        rows.append((genre, float(bias), weights.tolist()))
    return create_local_df(train.sparkSession, rows, MODEL_SCHEMA)


def predict(model: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` and ``confidence`` to tracks with a ``point``."""
    model_rows = sorted(collect_bounded(model, "genres"))
    discriminants = nested_literal(
        [row.asDict() for row in model_rows], f"array<struct<{MODEL_SCHEMA}>>"
    )

    def score(discriminant):
        terms = F.zip_with(
            "point", discriminant["weights"], lambda value, weight: value * weight
        )
        return F.aggregate(terms, discriminant["bias"], lambda acc, term: acc + term)

    scored = points.withColumn("scores", F.transform(discriminants, score))
    return with_prediction(scored, [row.genre for row in model_rows])
