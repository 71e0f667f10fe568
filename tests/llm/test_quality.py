import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlens.llm import queries
from chartlens.llm.quality import (
    NUM_FOLDS,
    RIDGE_PENALTIES,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
    filter_by_quality,
    score_quality,
)
from chartlens.llm.text_statistics import FEATURE_NAMES, text_statistics
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import evaluate, read_raw_rows, rows

LABEL_SCHEMA = "doc_id long, quality int"


def shouting(seed: int, words: int = 200) -> str:
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return prose(seed, words).upper().replace(" ", "!! ")


def make_labeled_examples(spark, num_partitions):
    texts = [(i, (prose if i % 4 else shouting)(i, 20 + 3 * i)) for i in range(120)]
    docs = make_documents_df(
        spark, [*texts, texts[1], (None, "x"), (200, None), (201, "y")], num_partitions
    )
    labels = [(i, int(i % 4 > 0)) for i in range(120)] + [
        (1, 1),
        (None, 0),
        (200, 0),
        (201, None),
    ]
    return with_clashing_columns(docs), with_clashing_columns(
        create_local_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(*make_labeled_examples(spark, 3))


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(sample_dir, "labels")
    }
    result = queries.document_quality(spark, sample_dir).collect()
    assert len(result) == len(read_raw_rows(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in result if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
        assert np.mean([(row.score - label) ** 2 for row in held_out_rows]) < 0.08


def test_model_matches_reference_ridge_and_isotonic_regression(spark):
    texts = [(i, (prose if i % 3 else shouting)(i, 10 + i)) for i in range(150)]
    labels = [(i, int((i % 3 > 0) != (i % 7 == 0))) for i in range(150)]
    docs = make_documents_df(spark, texts)
    y = np.array(labels)[:, 1]
    fitted_model = fit_quality_model(docs, create_local_df(spark, labels, LABEL_SCHEMA))

    stats_col = text_statistics("text")
    records = rows(
        docs.select("doc_id", stats_col, F.pmod(F.hash(stats_col), F.lit(NUM_FOLDS)))
    )
    _, raw_features, folds = map(np.array, zip(*records))
    x = fitted_model.features(raw_features)

    def fit_ridge(train_mask: np.ndarray, penalty: float) -> np.ndarray:
        x_augmented = np.vstack([x[train_mask], penalty**0.5 * np.eye(x.shape[1])])
        return np.linalg.lstsq(x_augmented, np.r_[y[train_mask], np.zeros(x.shape[1])])[
            0
        ]

    def predict_out_of_fold(penalty: float) -> np.ndarray:
        return np.choose(
            folds, [x @ fit_ridge(folds != fold, penalty) for fold in range(NUM_FOLDS)]
        )

    penalty = min(
        RIDGE_PENALTIES,
        key=lambda penalty: ((predict_out_of_fold(penalty) - y) ** 2).sum(),
    )
    binned = np.round(predict_out_of_fold(penalty).clip(0, 1) * 500) / 500
    bins = np.unique(binned)
    means = {
        (a, b): y[(binned >= a) & (binned <= b)].mean()
        for a in bins
        for b in bins
        if a <= b
    }
    calibrated = np.array(
        [
            max(min(means[a, b] for b in bins[bins >= r]) for a in bins[bins <= r])
            for r in binned
        ]
    )
    levels = np.unique(calibrated)
    knots = [binned[calibrated == level].mean() for level in levels]
    expected = np.interp(x @ fit_ridge(folds >= 0, penalty), knots, levels)
    scores = [
        score for _, score in rows(score_quality(docs, fitted_model), "doc_id", "score")
    ]
    assert len(levels) > 2 and scores == pytest.approx(expected, abs=1e-6)


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        " \n",
        shouting(500),
        shouting(1, 300_000),
        prose(501),
        prose(2, 300_000),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*enumerate(texts), *[(None, prose(9))] * 2])
    )
    scores = [score for _, score in rows(score_quality(docs, model), "doc_id", "score")]
    assert scores[:3] == [0, 0, 0] and scores[3] < 0.1 and scores[5] > 0.9
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert rows(filtered_df, "doc_id", "score") == [
        (i, "extra") for i in (5, 6, None, None)
    ]


def test_model_is_independent_of_partitioning(spark, model):
    assert fit_quality_model(*make_labeled_examples(spark, 1)).weights == pytest.approx(
        model.weights, abs=1e-6
    )


def test_handles_empty_inputs_and_single_class_labels(spark, model):
    assert score_quality(make_documents_df(spark, []), model).count() == 0
    docs = make_documents_df(spark, [(1, "text"), (2, None)])
    for labels, expected in [([], 0.5), ([(1, 1)], 1), ([(1, 0)], 0)]:
        fitted_model = fit_quality_model(
            docs, create_local_df(spark, labels, LABEL_SCHEMA)
        )
        assert rows(score_quality(docs, fitted_model), "doc_id", "score") == [
            (1, expected),
            (2, 0),
        ]


def test_text_statistics_match_hand_computed_values(spark):
    (values,) = evaluate(spark, text_statistics("x"), ["Ab ab\nAb ab\n1234"])
    features = dict(zip(FEATURE_NAMES, values, strict=True))
    expected = {
        "upper_case": 1 / 8,
        "digits": 1 / 4,
        "short_words": 4 / 5,
        "repeated_lines": 5 / 16,
    }
    assert {name: features[name] ** 2 for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 5000, seed=1)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features @ features.T - 1 == pytest.approx(kernel, abs=0.05)


def test_isotonic_fit_pools_adjacent_violators():
    scores, positive_rates = fit_isotonic_curve(
        [(0.6, 3, 1), (0.0, 2, 0), (0.2, 1, 1), (0.9, 2, 2)]
    )
    assert scores == pytest.approx([0, 0.5, 0.9]) and positive_rates == pytest.approx(
        [0, 0.5, 1]
    )
