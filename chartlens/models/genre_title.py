"""Genre classification using naive Bayes over the words in track and artist names.

The keyword-based prediction is added as an extra token, so the model builds on the keyword rules.
The vocabulary grows with the data, so it stays in a DataFrame that is joined, never collected.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.genres import classify_by_keywords, track_search_text
from chartlens.models.holdout import with_prediction
from chartlens.primitives.joins import salted_join
from chartlens.runtime.scratch import collect_bounded
from chartlens.settings import GenreRule
from chartlens.sources.publishing import read_table_metadata, read_table, write_table

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Additive smoothing: extra occurrences per word, distributed according to the genre priors.
PRIOR_PSEUDOCOUNT = 3.0


class TitleModel(NamedTuple):
    """Genre priors from the training set and each word's contribution to the per-genre log-odds."""

    priors: dict[str, float]
    words: DataFrame
    keywords: Sequence[GenreRule]

    def save(self, path: str) -> None:
        write_table(
            self.words, path, notes={"priors": self.priors, "keywords": self.keywords}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TitleModel":
        words = read_table(spark, path)
        metadata = read_table_metadata(spark, path)
        return cls(
            metadata["priors"],
            words,
            [GenreRule(*rule) for rule in metadata["keywords"]],
        )


def _explode_words(
    tracks: DataFrame, name: str, keywords: Sequence[GenreRule]
) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(track_search_text(name, "artist"), F.lit(WORD_PATTERN), 0)
    )
    keyword_token = F.concat(F.lit("keywords say "), "keyword_genre")
    classified = tracks.withColumn(
        "keyword_genre", classify_by_keywords(name, "artist", keywords)
    )
    return classified.withColumn(
        "word", F.explode(F.array_append(words, keyword_token))
    )


def fit(train: DataFrame, keywords: Sequence[GenreRule]) -> TitleModel:
    """Fit a model that predicts ``known_genre`` from ``title`` and ``artist``."""
    genre_counts = dict(
        sorted(collect_bounded(train.groupBy("known_genre").count(), "genres"))
    )
    priors = {
        genre: count / sum(genre_counts.values())
        for genre, count in genre_counts.items()
    }
    evidence = [
        F.log1p(F.count_if(F.col("known_genre") == genre) / (PRIOR_PSEUDOCOUNT * prior))
        for genre, prior in priors.items()
    ]
    words = (
        _explode_words(train, "title", keywords)
        .groupBy("word")
        .agg(F.array(*evidence).cast("array<double>").alias("evidence"))
    )
    return TitleModel(priors, words, keywords)


def predict(
    model: TitleModel, tracks: DataFrame, key_cols: Sequence[str], name: str = "title"
) -> DataFrame:
    """Predict genres from the ``name`` column and ``artist``; ``key_cols`` must be a unique key.

    Returns the key columns plus ``keyword_genre``, ``predicted_genre`` and ``confidence``.
    """
    scores = [
        math.log(prior) + F.zeroifnull(F.sum(F.get("evidence", index)))
        for index, prior in enumerate(model.priors.values())
    ]
    words = _explode_words(tracks, name, model.keywords).select(
        *key_cols, "keyword_genre", "word"
    )
    scored = (
        salted_join(words, model.words, ["word"], "left")
        .groupBy(*key_cols, "keyword_genre")
        .agg(F.array(*scores).cast("array<double>").alias("scores"))
    )
    return with_prediction(scored, list(model.priors))
