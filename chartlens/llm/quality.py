"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training needs
only the normal equations, which are aggregated across partitions. Summing them per fold provides
cross-validation at no extra cost, along with out-of-fold scores for isotonic calibration.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName
from chartlens.llm.bloom import build_membership_filter
from chartlens.llm.tasks import to_matrix, reduce_partitions
from chartlens.llm.text_statistics import FEATURE_NAMES, text_statistics
from chartlens.runtime.scratch import materialize, release

NUM_FOLDS = 5
RIDGE_PENALTIES = (0.01, 0.1, 1.0, 10.0)
# Minimum standard deviation, so a near-constant feature does not amplify small differences.
MIN_SPREAD = 0.05
# Raw scores are binned into this many steps between 0 and 1 before calibration.
CALIBRATION_STEPS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel plus a bias of 1."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_frequencies: int, seed: int
    ) -> "FourierFeatures":
        noise = np.random.default_rng(seed).standard_normal(
            (len(length_scales), num_frequencies)
        )
        return cls(noise / length_scales[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        phases = rows @ self.frequencies
        sinusoids = np.hstack([np.cos(phases), np.sin(phases)]) / math.sqrt(
            phases.shape[1]
        )
        return np.column_stack([sinusoids, np.ones(len(rows))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the monotonic calibration curve that maps raw scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.interp(raw, self.raw_scores, self.probabilities) * statistics.any(
            axis=1
        )


def fit_isotonic_curve(
    bins: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (score, count, positives) bins by pooling adjacent violators.

    Returns each pool's mean score and positive rate, both strictly increasing.
    """
    pools = []
    for score, count, positives in sorted(bins):
        pool = np.array([score * count, count, positives], float)
        while pools and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    scores, counts, positives = np.transpose(pools)
    return scores / counts, positives / counts


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label as the last column."""

    def accumulate_grams(batches):
        grams = np.zeros((NUM_FOLDS, features.width + 1, features.width + 1))
        for batch in batches:
            statistics = to_matrix(batch["statistics"])
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                labels = batch["label"].to_numpy()[folds == fold]
                augmented = np.column_stack(
                    [features(statistics[folds == fold]), labels]
                )
                grams[fold] += augmented.T @ augmented
        return grams

    return reduce_partitions(examples, accumulate_grams, np.add)


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        gram[:-1, :-1] + penalty * np.eye(len(gram) - 1), gram[:-1, -1]
    )


def _cross_validate(grams: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the penalty with the lowest validation error and its leave-one-fold-out weights."""
    trials, total_gram = [], grams.sum(axis=0)
    for penalty in RIDGE_PENALTIES:
        weights = np.array([_solve_ridge(total_gram - gram, penalty) for gram in grams])
        residual_coefs = np.column_stack([weights, np.full(NUM_FOLDS, -1)])
        error = sum(coefs @ gram @ coefs for coefs, gram in zip(residual_coefs, grams))
        trials.append((error, penalty, weights))
    return min(trials)[1:]


def _fit_calibration(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
):
    @F.arrow_udf("double")
    def out_of_fold_score(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        fold_scores = features(to_matrix(statistics)) @ fold_weights.T
        return pa.array(
            np.clip(fold_scores[np.arange(len(folds)), folds.to_numpy()], 0, 1)
        )

    score_bin = F.round(F.col("raw") * CALIBRATION_STEPS) / CALIBRATION_STEPS
    bins = (
        examples.select(out_of_fold_score("statistics", "fold").alias("raw"), "label")
        .groupBy(score_bin)
        .agg(F.count("*"), F.sum("label"))
    )
    return fit_isotonic_curve(bins.collect())


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize ``statistics``, ``label`` and ``fold``. Duplicate texts share a fold."""
    labels = materialize(
        labels.dropna().groupBy("id").agg(F.avg("label").alias("label")),
        "quality-labels",
    )
    # Compute statistics before the join to avoid shuffling text. The Bloom filter skips that work
    # for most unlabelled documents.
    maybe_labelled = build_membership_filter(labels.select(F.xxhash64("id")))(
        F.xxhash64("id")
    )
    examples = materialize(
        docs.filter(maybe_labelled)
        .select("id", text_statistics("text").alias("statistics"))
        .join(labels, "id")
        .select(
            "statistics",
            "label",
            F.pmod(F.hash("statistics"), F.lit(NUM_FOLDS)).alias("fold"),
        ),
        "quality-examples",
    )
    release(labels)
    return examples


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    num_frequencies: int = 128,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents that have a ``label`` in ``labels``: 1 for good, 0 for poor.

    Null ids and labels are skipped, multiple labels for a document are averaged, and duplicate
    documents all count. With no training examples, every text containing a word scores 0.5.
    """
    join_key = labels[doc_id].cast(docs.schema[doc_id].dataType)
    examples = _build_training_examples(
        docs.select(doc_id, text).toDF("id", "text"),
        labels.select(join_key, labels[label].cast("double")).toDF("id", "label"),
    )
    feature_cols = [F.col("statistics")[index] for index in range(len(FEATURE_NAMES))]
    count, *stddevs = examples.agg(
        F.count("*"), *map(F.stddev_pop, feature_cols)
    ).first()
    stddevs = np.array([max(stddev or 0, MIN_SPREAD) for stddev in stddevs])
    features = FourierFeatures.draw(
        stddevs * math.sqrt(len(FEATURE_NAMES)), num_frequencies, seed
    )

    grams = _normal_equations(examples, features)
    penalty, fold_weights = _cross_validate(grams)
    curve = (
        _fit_calibration(examples, features, fold_weights)
        if count
        else np.array([[0], [0.5]])
    )
    release(examples)
    return QualityModel(features, _solve_ridge(grams.sum(axis=0), penalty), *curve)


def quality_score(model: QualityModel, text: ColumnOrName) -> Column:
    """Return the probability that the full text is labelled good, or 0 if null or without words."""

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(to_matrix(statistics)))

    return score(text_statistics(text))


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add each row's ``quality_score`` as ``score``, replacing any existing column of that name.

    Duplicate rows are preserved, and empty input returns no rows.
    """
    return docs.withColumn("score", quality_score(model, text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``quality_score`` is at least ``min_score``, unchanged."""
    return docs.filter(quality_score(model, text) >= min_score)
