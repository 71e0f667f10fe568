"""Entity resolution for songs with multiple track ids or no id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.text import extract_track_id, normalize_text
from chartlens.primitives.components import connected_components
from chartlens.primitives.joins import salted_join
from chartlens.runtime.scratch import materialize
from chartlens.settings import OTHER

# Normalized form of the placeholder that chart files use for an unknown title.
PLACEHOLDER_TITLE = "na"
NAME_KEY = ("name_key", "artist_key")


def _drop_empty_name_keys(df: DataFrame) -> DataFrame:
    return df.filter((F.col("name_key") != "") & (F.col("artist_key") != ""))


def group_duplicate_tracks(raw_entries: DataFrame) -> DataFrame:
    """Group track ids that are transitively linked by the same normalized title and artist."""
    name_variants = materialize(
        raw_entries.groupBy(
            extract_track_id("url").alias("track_id"), "title", "artist"
        )
        .agg(F.count("*").alias("lines"))
        .filter(F.isnotnull("track_id"))
        .select(
            "track_id",
            normalize_text("title").alias("name_key"),
            normalize_text("artist").alias("artist_key"),
            "lines",
        ),
        "spellings",
    )
    # Linking each id to the minimum id of its name key gives the same components as linking all pairs.
    valid_names = _drop_empty_name_keys(name_variants).filter(
        F.col("name_key") != PLACEHOLDER_TITLE
    )
    min_ids = (
        valid_names.groupBy(*NAME_KEY)
        .agg(F.min("track_id").alias("a"), F.max("track_id").alias("last"))
        .filter(F.col("a") != F.col("last"))
    )
    links = salted_join(valid_names, min_ids, NAME_KEY).filter(
        F.col("a") != F.col("track_id")
    )
    edges = materialize(links.select("a", F.col("track_id").alias("b")), "edges")
    components = connected_components(edges)

    tracks = materialize(
        name_variants.groupBy("track_id")
        .agg(F.sum("lines").alias("lines"))
        .join(components.withColumnRenamed("node", "track_id"), "track_id", "left")
        .withColumn("component", F.coalesce("component", "track_id")),
        "components",
    )
    groups = tracks.groupBy("component").agg(
        F.min("track_id").alias("group_id"),
        F.count("*").alias("group_tracks"),
        F.sum("lines").alias("group_entries"),
    )
    return salted_join(tracks, groups, ["component"]).drop("component", "lines")


def build_name_keys(title_col: str) -> dict[str, Column]:
    """Return the normalized title and lead artist, used as join keys for songs without an id."""
    return {
        "name_key": normalize_text(title_col),
        "artist_key": normalize_text(F.substring_index("artist", ",", 1)),
    }


def _with_name_keys(df: DataFrame, title_col: str) -> DataFrame:
    return _drop_empty_name_keys(df.withColumns(build_name_keys(title_col)))


def _build_name_lookup(database: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the distinct name keys of each database track, along with its genre."""
    return (
        _with_name_keys(database, "title")
        .select(extract_track_id("uri").alias("track_id"), *NAME_KEY)
        .distinct()
        .join(genres.select("track_id", "genre_harmonized"), "track_id")
    )


def _known_genre() -> Column:
    return F.min_by("genre_harmonized", "track_id").alias("known_genre")


def prefer_known_genres(
    tracks: DataFrame, database: DataFrame, genres: DataFrame
) -> DataFrame:
    """Replace each live track's inferred ``genre`` with its known genre, unless that is Other."""
    genre_lookup = (
        _build_name_lookup(database, genres).groupBy(*NAME_KEY).agg(_known_genre())
    )
    keyed_tracks = materialize(
        tracks.withColumns(build_name_keys("track_name")), "live-tracks"
    )
    genre = F.coalesce(F.nullif("known_genre", F.lit(OTHER)), "genre")
    joined = salted_join(keyed_tracks, genre_lookup, NAME_KEY, "left")
    return joined.withColumn("genre", genre).select(*tracks.columns)


def match_live_tracks(
    live_tracks: DataFrame, database: DataFrame, genres: DataFrame, entries: DataFrame
) -> DataFrame:
    """Match live feed tracks to known tracks by normalized title and lead artist.

    Both sides are aggregated to one row per name key before the join, so hot keys cause no skew.
    """
    mention_counts = (
        _with_name_keys(live_tracks, "track_name")
        .groupBy(*NAME_KEY)
        .agg(F.count("*").alias("mentions"))
    )
    entry_counts = entries.groupBy("track_id").agg(F.count("*").alias("chart_rows"))
    known_tracks = (
        _build_name_lookup(database, genres)
        .join(entry_counts, "track_id", "left")
        .groupBy(*NAME_KEY)
        .agg(
            F.count("*").alias("matches"),
            F.min("track_id").alias("track_id"),
            _known_genre(),
            F.sum("chart_rows").alias("chart_rows"),
        )
    )
    return mention_counts.join(known_tracks, list(NAME_KEY), "left").fillna(
        0, ["matches", "chart_rows"]
    )
