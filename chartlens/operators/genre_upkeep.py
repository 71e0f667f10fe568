"""Genre mapping maintenance: coverage gaps, rule evaluation and backfills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.genres import (
    classify_by_keywords,
    select_best_rule,
    harmonize_genre,
    matching_rules,
)
from chartlens.functions.text import normalize_text, lead_artist, null_to_empty
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.kpis import percent_of_total
from chartlens.primitives.joins import salted_join
from chartlens.primitives.ranking import first_known, with_row_number
from chartlens.runtime.scratch import create_local_df, materialize
from chartlens.settings import OTHER, GenreRule
from chartlens.sources.schemas import GENRE_RULES


def get_most_common_genre(
    df: DataFrame, by: str, weight_col: str | None = None
) -> DataFrame:
    """Return the top ``genre`` per key by row count or summed ``weight_col``; ties break by name."""
    support = F.sum(weight_col) if weight_col else F.count("*")
    genre_support = df.groupBy(by, "genre").agg((-support).alias("against"))
    return genre_support.groupBy(by).agg(
        F.min(F.struct("against", "genre"))["genre"].alias("genre")
    )


def find_unmapped_styles(genres: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the styles that no rule maps to a genre, ranked by total streams."""
    unmapped = genres.filter(F.col("genre_harmonized") == OTHER)
    track_totals = entries.groupBy("track_id").agg(
        F.count("*").alias("entries"), F.sum("streams").alias("streams")
    )
    styles = (
        unmapped.join(track_totals, "track_id", "left")
        .groupBy(null_to_empty(normalize_text("raw_genre")).alias("style"))
        .agg(
            F.count("*").alias("tracks"),
            F.zeroifnull(F.sum("entries")).alias("entries"),
            F.zeroifnull(F.sum("streams")).alias("streams"),
        )
    )
    ranked = with_row_number(styles, [], [F.desc("streams"), F.desc("tracks"), "style"])
    return ranked.withColumn("place", F.col("place").cast("int"))


def count_rule_usage(tracks: DataFrame, rules: Sequence[GenreRule]) -> DataFrame:
    """Count, per rule, the tracks it classifies and the matches where another rule takes precedence."""
    rule, best_rule = F.col("rule"), F.col("winner")
    is_best = rule["priority"] == best_rule["priority"]
    is_exact = rule["pattern"] == F.col("style")
    outcomes = {
        "exact_wins": is_best & is_exact,
        "substring_wins": is_best & ~is_exact,
        "shadowed": ~is_best,
        "overruled": rule["label"] != best_rule["label"],
    }
    usage = (
        tracks.groupBy(normalize_text("raw_genre").alias("style"))
        .agg(F.count("*").alias("tracks"))
        .withColumn("matches", matching_rules("style", rules))
        .withColumn("winner", select_best_rule("style", "matches"))
        .withColumn("rule", F.explode("matches"))
        .groupBy(rule["priority"].alias("priority"))
        .agg(
            *[
                F.sum(F.when(cond, F.col("tracks"))).alias(name)
                for name, cond in outcomes.items()
            ]
        )
    )
    rules_df = create_local_df(tracks.sparkSession, rules, GENRE_RULES)
    return rules_df.join(usage, "priority", "left").fillna(0, list(outcomes))


def build_keyword_confusion_matrix(
    tracks: DataFrame, keywords: Sequence[GenreRule], rules: Sequence[GenreRule]
) -> DataFrame:
    """Count true vs. predicted genres, using keywords alone and with style rules applied first."""
    predictions = F.create_map(
        F.lit("keywords"),
        classify_by_keywords("title", "artist", keywords),
        F.lit("rules_first"),
        classify_by_keywords("title", "artist", keywords, rules),
    )
    return (
        tracks.withColumnRenamed("genre_harmonized", "true_genre")
        .select("true_genre", F.explode(predictions).alias("method", "guessed_genre"))
        .groupBy("method", "true_genre", "guessed_genre")
        .agg(F.count("*").alias("tracks"))
        .withColumn(
            "track_percent", percent_of_total("tracks", ["method", "true_genre"])
        )
    )


def backfill_genres(
    entries: DataFrame,
    genres: DataFrame,
    features: DataFrame,
    rules: Sequence[GenreRule],
) -> DataFrame:
    """Assign each charted track a genre.

    Try the database, then ``features``, then the lead artist's most common genre.
    """
    other = F.lit(OTHER)
    database_genres = genres.select(
        "track_id", F.nullif("genre_harmonized", other).alias("database")
    )
    feature_genres = features.select(
        "track_id",
        F.nullif(harmonize_genre("track_genre", rules), other).alias("features"),
    )
    charted_tracks = materialize(
        entries.groupBy("track_id")
        .agg(first_known("artist").alias("credit"))
        .select("track_id", lead_artist("credit").alias("lead_artist"))
        .join(database_genres, "track_id", "left")
        .join(feature_genres, "track_id", "left"),
        "charted-tracks",
    )
    track_genres = charted_tracks.select(
        "lead_artist", F.coalesce("database", "features").alias("genre")
    )
    artist_genres = get_most_common_genre(
        track_genres.dropna(), "lead_artist"
    ).withColumnRenamed("genre", "artist")

    source_cols = ("database", "features", "artist")
    genre_source = F.coalesce(
        *[F.when(F.isnotnull(name), name) for name in source_cols], F.lit("none")
    )
    return salted_join(charted_tracks, artist_genres, ["lead_artist"], "left").select(
        "track_id",
        "lead_artist",
        F.coalesce(*source_cols, other).alias("genre"),
        genre_source.alias("genre_source"),
    )


def compute_backfill_impact(entries: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Compute each genre's percentage of streams per market and year, before and after backfill."""
    genre, streams = F.col("genre"), F.col("streams")
    original_genre = F.when(F.col("genre_source") == "database", genre).otherwise(OTHER)
    genre_by_view = F.create_map(F.lit("before"), original_genre, F.lit("after"), genre)
    stream_aggs = [
        F.sum(F.when(F.col("view") == view, streams).otherwise(0)).alias(view)
        for view in ("before", "after")
    ]
    return (
        entries.join(backfilled, "track_id")
        .groupBy(*MARKET_YEAR, genre, "genre_source")
        .agg(F.sum(streams).alias("streams"))
        .select(*MARKET_YEAR, streams, F.explode(genre_by_view).alias("view", "genre"))
        .groupBy(*MARKET_YEAR, genre)
        .agg(*stream_aggs)
        .select(
            *MARKET_YEAR,
            genre,
            percent_of_total("before", MARKET_YEAR).alias("share_before"),
            percent_of_total("after", MARKET_YEAR).alias("share_after"),
        )
    )


def summarize_genre_changes(reclassified: DataFrame) -> DataFrame:
    """Summarize changes from ``old_genre`` to ``genre_harmonized`` per market and year."""
    group_cols = (*MARKET_YEAR, "old_genre", "new_genre")
    is_changed = F.col("old_genre") != F.col("new_genre")
    return (
        reclassified.withColumnRenamed("genre_harmonized", "new_genre")
        .groupBy(*group_cols)
        .agg(
            F.count_distinct(F.when(is_changed, F.col("track_id"))).alias("tracks"),
            F.count("*").alias("entries"),
            F.sum("streams").alias("streams"),
        )
        .withColumn("share_points", percent_of_total("streams", MARKET_YEAR))
        .filter(is_changed)
    )
