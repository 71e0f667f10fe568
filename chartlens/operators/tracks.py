"""Track dimension tables, with one row per track, built from the two metadata sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.genres import harmonize_genre
from chartlens.functions.numbers import clean_numeric, clip, is_corrupt
from chartlens.functions.text import extract_track_id
from chartlens.primitives.ranking import dedup_first
from chartlens.settings import AUDIO_FEATURES, AUDIO_RANGES, METADATA_RANGES, GenreRule
from chartlens.sources.schemas import RAW_FEATURE_NAMES

METADATA_COLUMNS = (
    "popularity",
    "artist_followers",
    "release_date",
    "top10_dummy",
    "top50_dummy",
)
NUMERIC_COLUMNS = (*AUDIO_FEATURES, "popularity", "artist_followers", "top10_dummy")


def _with_track_id(raw_tracks: DataFrame) -> DataFrame:
    return raw_tracks.withColumn("track_id", extract_track_id("uri"))


def _cast_columns(raw_tracks: DataFrame) -> DataFrame:
    numeric_cols = {
        **{name: clean_numeric(name, *bounds) for name, bounds in AUDIO_RANGES.items()},
        "popularity": clean_numeric("popularity", *METADATA_RANGES["popularity"]),
        "artist_followers": clean_numeric("artist_followers"),
        "top10_dummy": clean_numeric("top10_dummy"),
    }
    renames = {
        "genre": "raw_genre",
        **{raw: name for name, raw in RAW_FEATURE_NAMES.items()},
    }
    corrupt_flags = {f"corrupt_{name}": is_corrupt(name) for name in NUMERIC_COLUMNS}
    return raw_tracks.withColumnsRenamed(renames).withColumns(
        numeric_cols | corrupt_flags
    )


def conform_tracks(raw_tracks: DataFrame) -> DataFrame:
    """Add ``track_id`` to raw track rows, cast numeric columns and enforce feature ranges.

    Each of the ``NUMERIC_COLUMNS`` gets a flag, such as ``corrupt_tempo``, that distinguishes
    unparseable values from missing ones.
    """
    return _cast_columns(_with_track_id(raw_tracks))


def first_listings(raw_tracks: DataFrame) -> DataFrame:
    """Keep and conform the first row per track, without filling its nulls from later rows."""
    tracks_with_id = _with_track_id(raw_tracks).filter(F.isnotnull("track_id"))
    return _cast_columns(dedup_first(tracks_with_id, ["track_id"]))


def build_track_dimension(
    raw_tracks: DataFrame, rules: Sequence[GenreRule]
) -> DataFrame:
    """Return all attributes of each track, with its main genre as ``genre_harmonized``."""
    genre = harmonize_genre("raw_genre", rules)
    return first_listings(raw_tracks).withColumn("genre_harmonized", genre)


def build_audio_dimension(raw_tracks: DataFrame) -> DataFrame:
    """Return the audio features and metadata of each track."""
    return first_listings(raw_tracks).select(
        "track_id", *AUDIO_FEATURES, *METADATA_COLUMNS
    )


def build_genre_dimension(
    raw_tracks: DataFrame, rules: Sequence[GenreRule]
) -> DataFrame:
    """Return the raw and harmonized genre of each track."""
    return build_track_dimension(raw_tracks, rules).select(
        "track_id", "raw_genre", "genre_harmonized"
    )


def build_feature_dimension(features: DataFrame) -> DataFrame:
    """Return the genre and audio features of each track from the secondary, typed source."""
    deduplicated = dedup_first(features.filter(F.isnotnull("track_id")), ["track_id"])
    clipped_cols = [
        clip(F.nanvl(name, F.lit(None)), *bounds).alias(name)
        for name, bounds in AUDIO_RANGES.items()
    ]
    return deduplicated.select("track_id", "track_genre", *clipped_cols)


def unit_feature(name: str) -> Column:
    """Min-max scale an audio feature to [0, 1] so that tempo does not dominate the others."""
    low, high = AUDIO_RANGES[name]
    return (F.col(name) - low) / (high - low)


def build_audio_vectors(tracks: DataFrame, *extra_cols: str) -> DataFrame:
    """Build a scaled feature vector, ``point``, for each track that has all audio features."""
    vector = F.array(*map(unit_feature, AUDIO_FEATURES)).alias("point")
    return tracks.dropna(subset=AUDIO_FEATURES).select("track_id", *extra_cols, vector)
