"""Enrich cleaned chart entries with track metadata, genre and success score."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.scores import TERM_INPUTS, ScoreCeilings, score_terms
from chartlens.operators.tracks import METADATA_COLUMNS
from chartlens.primitives.layout import repartition_bounded
from chartlens.settings import AUDIO_FEATURES, DEFAULTS, OTHER, ScoreWeights

AUDIO_COLUMNS = (*AUDIO_FEATURES, *METADATA_COLUMNS)
TRACK_COLUMNS = (*AUDIO_COLUMNS, "genre_harmonized")
CEILING_CANDIDATE_COUNT = 2000


def _join_track_columns(
    entries: DataFrame, tracks: DataFrame, *columns: str
) -> DataFrame:
    # No broadcast hint: the tracks table grows with the data, so let Spark decide by measured size.
    return entries.join(tracks.select("track_id", *columns), "track_id", "left").select(
        *entries.columns, *columns
    )


def _fill_missing_genre(entries: DataFrame) -> DataFrame:
    return entries.fillna({"genre_harmonized": OTHER})


def enrich_audio(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add audio features and metadata, which are null for unmatched tracks."""
    return _join_track_columns(entries, tracks, *AUDIO_COLUMNS)


def enrich_genre(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``genre_harmonized``, defaulting to Other for unmatched tracks."""
    return _fill_missing_genre(_join_track_columns(entries, tracks, "genre_harmonized"))


def enrich_tracks(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the columns of ``enrich_audio`` and ``enrich_genre`` with a single join."""
    return _fill_missing_genre(_join_track_columns(entries, tracks, *TRACK_COLUMNS))


def compute_score_ceilings(entries: DataFrame) -> ScoreCeilings:
    return ScoreCeilings(
        *entries.agg(F.max("streams"), F.max("artist_followers")).first()
    )


def success_score(
    entries: DataFrame,
    weights: ScoreWeights = DEFAULTS.weights,
    ceilings: ScoreCeilings | None = None,
) -> DataFrame:
    """Add ``success_score``. A missing column contributes zero and the weights are not rescaled.

    Streams and followers are normalized against their maximum in the table unless ``ceilings`` are
    given, so compute scores before filtering by market or year.
    """
    missing_columns = [
        name for name in TERM_INPUTS.values() if name not in entries.columns
    ]
    score_inputs = entries.withColumns(
        {name: F.lit(None).cast("double") for name in missing_columns}
    )
    terms = score_terms(weights, ceilings or compute_score_ceilings(score_inputs))
    return score_inputs.withColumn("success_score", reduce(add, terms.values())).drop(
        *missing_columns
    )


def compute_charted_ceilings(
    entries: DataFrame, tracks: DataFrame, num_candidates: int = CEILING_CANDIDATE_COUNT
) -> ScoreCeilings:
    """Compute the score ceilings the entries will have once enriched, usually without a shuffle.

    The top ``num_candidates`` tracks by followers are broadcast, and the highest one that has
    charted sets the followers ceiling. If none has charted, fall back to a join with all tracks.
    """
    track_followers = tracks.select("track_id", "artist_followers").dropna()
    most_followed = F.broadcast(
        track_followers.orderBy(F.desc("artist_followers")).limit(num_candidates)
    )
    ceilings = compute_score_ceilings(entries.join(most_followed, "track_id", "left"))
    if ceilings.followers is None:
        return compute_score_ceilings(entries.join(track_followers, "track_id", "left"))
    return ceilings


def enrich_charts(
    entries: DataFrame,
    tracks: DataFrame,
    weights: ScoreWeights = DEFAULTS.weights,
    ceilings: ScoreCeilings | None = None,
) -> DataFrame:
    """Add audio features, metadata, genre and success score with a single join of the entries.

    To enrich a subset of the entries, pass the ``compute_charted_ceilings`` result for the full set.
    """
    joined = enrich_tracks(entries, tracks)
    return success_score(
        joined, weights, ceilings or compute_charted_ceilings(entries, tracks)
    )


def repartition_by_track(entries: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Repartition cleaned entries by track into bounded partitions, ready to join and write."""
    return repartition_bounded(entries, ["track_id"], num_rows)


def enrich_by_track(entries: DataFrame, tracks: DataFrame) -> DataFrame:
    """Run ``enrich_charts`` on partitions of bounded size, for entries with text columns."""
    return enrich_charts(
        repartition_by_track(entries),
        tracks,
        ceilings=compute_charted_ceilings(entries, tracks),
    )
