"""Shared classifier utilities for train/test splitting, prediction and evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.settings import OTHER

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Track IDs are random, so splitting on the first character gives a deterministic holdout of about 25%.
TEST_ID_PATTERN = "^[0-9A-F]"


def with_split(tracks: DataFrame, is_labelled: Column) -> DataFrame:
    """Add a ``split`` column that marks each track as unlabelled, test or train."""
    split = F.when(~is_labelled, UNLABELLED).when(
        F.col("track_id").rlike(TEST_ID_PATTERN), TEST
    )
    return tracks.withColumn("split", split.otherwise(TRAIN))


def build_genre_examples(tracks: DataFrame) -> DataFrame:
    """Return the track dimension with ``known_genre`` and ``split``, treating Other as unlabelled."""
    examples = tracks.withColumnRenamed("genre_harmonized", "known_genre")
    return with_split(examples, F.col("known_genre") != OTHER)


def filter_split(examples: DataFrame, split: str) -> DataFrame:
    return examples.filter(F.col("split") == split)


def with_prediction(scored: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Convert the per-genre log-odds in ``scores`` to ``predicted_genre`` and ``confidence``.

    Both are null if ``genres`` is empty.
    """
    scores = F.col("scores")
    max_score = F.array_max("scores")
    best_index = F.array_position(scores, max_score).cast("int") - 1
    sum_exp = F.aggregate(
        scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    genre_names = F.lit(list(genres)).cast("array<string>")
    return scored.withColumns(
        {
            "predicted_genre": F.get(genre_names, best_index),
            "confidence": F.try_divide(F.lit(1.0), sum_exp),
        }
    ).drop("scores")


def compute_test_accuracy(
    predictions: DataFrame, *prediction_cols: str
) -> dict[str, float | None]:
    """Compute each prediction column's accuracy against ``known_genre`` on the test split."""
    label = F.col("known_genre")
    accuracies = [
        F.avg((F.col(name) == label).cast("double")).alias(name)
        for name in prediction_cols
    ]
    return filter_split(predictions, TEST).agg(*accuracies).first().asDict()
