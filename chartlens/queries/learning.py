"""Queries that train and save the models and run batch inference on all tracks."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from chartlens.models import (
    clusters,
    forecast,
    genre_audio,
    genre_title,
    hits,
    stream_factors,
)
from chartlens.models.holdout import (
    TRAIN,
    build_genre_examples,
    compute_test_accuracy,
    filter_split,
)
from chartlens.models.neighbors import find_nearest_tracks
from chartlens.operators.kpis import high_potential_tracks
from chartlens.operators.tracks import build_audio_dimension, build_audio_vectors
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import create_local_df, materialize
from chartlens.settings import DEFAULTS
from chartlens.sources.publishing import OutputFolder

log = logging.getLogger(__name__)


def _save_model_metrics(
    tables: Tables, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's test set metrics and save them alongside the model."""
    log.info("%s: %s", name, metrics)
    tables.store(
        create_local_df(tables.spark, metrics.items(), "measure string, value double"),
        name,
    )


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each high-potential track by audio features."""
    tables = Tables(spark, data_dir)
    # High-potential tracks are selected by streams alone, so no enrichment is needed.
    query_tracks = high_potential_tracks(tables.clean())
    return find_nearest_tracks(
        build_audio_vectors(build_audio_dimension(tables.database)), query_tracks
    )


def audio_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign tracks to eight clusters by audio features and save the centroids."""
    tables = Tables(spark, data_dir, output_dir)
    vectors = materialize(
        build_audio_vectors(build_audio_dimension(tables.database)), "sounds"
    )
    return clusters.predict(
        tables.store(clusters.fit(vectors), "sound_segments"), vectors
    )


def genre_from_audio(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a genre classifier on audio features and predict each track's genre."""
    tables = Tables(spark, data_dir, output_dir)
    vectors = build_audio_vectors(
        build_genre_examples(tables.tracks), "known_genre", "split"
    )
    examples = materialize(vectors, "examples")
    model = tables.store(
        genre_audio.fit(filter_split(examples, TRAIN)), "genre_audio_model"
    )
    predictions = genre_audio.predict(model, examples).drop("point")
    _save_model_metrics(
        tables,
        "genre_audio_accuracy",
        compute_test_accuracy(predictions, "predicted_genre"),
    )
    return predictions


def genre_from_title(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a title and artist genre classifier and compare it with keyword matching."""
    tables = Tables(spark, data_dir, output_dir)
    passthrough_columns = ("track_id", "known_genre", "split")
    model_path = tables.output("genre_title_model")
    examples = materialize(
        build_genre_examples(tables.tracks).select(
            *passthrough_columns, "title", "artist"
        ),
        "texts",
    )
    genre_title.fit(filter_split(examples, TRAIN), tables.keywords).save(model_path)
    model = genre_title.TitleModel.load(spark, model_path)
    predictions = materialize(
        genre_title.predict(model, examples, passthrough_columns), "predictions"
    )
    accuracy = compute_test_accuracy(predictions, "predicted_genre", "keyword_genre")
    _save_model_metrics(tables, "genre_title_accuracy", accuracy)
    return predictions


def hit_likelihood(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that predicts each track's probability of reaching the top 10."""
    tables = Tables(spark, data_dir, output_dir)
    examples = materialize(
        hits.build_hit_examples(build_audio_dimension(tables.database)), "examples"
    )
    model = hits.fit(filter_split(examples, TRAIN))
    predictions = hits.predict(model, examples)
    if model is not None:
        model_folder = OutputFolder(spark, tables.output("hit_model"))
        model_folder.replace(lambda version_dir: model.save(f"{version_dir}/model"))
        _save_model_metrics(
            tables,
            "hit_model_quality",
            {"area_under_roc": hits.compute_test_auc(predictions)},
        )
    return predictions.select("track_id", "is_top10", "split", "probability")


def stream_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well audio features and artist reach jointly explain streams per market."""
    tables = Tables(spark, data_dir)
    return stream_factors.fit(tables.clean(), build_audio_dimension(tables.database))


def genre_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast genre shares per market one year ahead, with backtests on past years."""
    shares = Tables(spark, data_dir).volume_kpis()
    return forecast.forecast_shares(shares, DEFAULTS.last_year + 1)
