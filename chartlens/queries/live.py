"""Batch analysis of all landed responses from the live feeds.

Comparisons read their historical baseline from the KPI table at ``kpi_path``. If none is provided,
they first build that table from the raw charts.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlens.operators import feed_quality, identity, live
from chartlens.operators.insights import compute_historical_genre_share
from chartlens.operators.selections import make_selection
from chartlens.plans.live_panels import refresh_live_panels
from chartlens.queries.tables import Tables
from chartlens.settings import DEFAULTS
from chartlens.sources import feeds


def _live_tracks(tables: Tables) -> DataFrame:
    return live.infer_live_track_genres(
        live.collect_comparison_responses(tables.responses), tables.keywords
    )


def _historical_shares(tables: Tables) -> DataFrame:
    return compute_historical_genre_share(tables.stored_kpis())


def _genre_deviations(tables: Tables) -> DataFrame:
    return live.genre_deviation(
        live.compute_live_genre_share(_live_tracks(tables)), _historical_shares(tables)
    )


def catalog_feed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog feed responses into one row per track."""
    return feeds.parse_catalog_feed(Tables(spark, data_dir).responses)


def listener_feed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listener feed responses into one weighted row per track."""
    return feeds.parse_listener_feed(Tables(spark, data_dir).responses)


def listener_slot_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listener feed snapshot for each market, request size and 15-minute slot."""
    return live.summarize_snapshots(Tables(spark, data_dir).responses)


def live_track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks from both feeds per 15-minute slot, each with an inferred genre."""
    return _live_tracks(Tables(spark, data_dir))


def live_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's weighted share of the feeds per 15-minute slot and market selection."""
    return live.compute_live_genre_share(_live_tracks(Tables(spark, data_dir)))


def live_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular catalog tracks per 15-minute slot and market selection."""
    return live.live_leaderboard(Tables(spark, data_dir).responses)


def genre_deviation(
    spark: SparkSession, data_dir: str, kpi_path: str | None = None
) -> DataFrame:
    """Rank the genres that rise or fall in the feeds relative to the historical baseline."""
    return live.rank_deviations(
        _genre_deviations(Tables(spark, data_dir, kpi_path=kpi_path))
    )


def matched_genre_deviation(
    spark: SparkSession, data_dir: str, kpi_path: str | None = None
) -> DataFrame:
    """Rank genre deviations using the known genres of matched tracks, falling back to keywords."""
    tables = Tables(spark, data_dir, kpi_path=kpi_path)
    tracks = identity.prefer_known_genres(
        _live_tracks(tables), tables.database, tables.tracks
    )
    deviations = live.genre_deviation(
        live.compute_live_genre_share(tracks), _historical_shares(tables)
    )
    return live.rank_deviations(deviations)


def deviation_summary(
    spark: SparkSession, data_dir: str, kpi_path: str | None = None
) -> DataFrame:
    """Return each live comparison's deviation index and its top rising and falling genres."""
    return live.deviation_summary(
        _genre_deviations(Tables(spark, data_dir, kpi_path=kpi_path))
    )


def listener_weight_sweep(
    spark: SparkSession, data_dir: str, kpi_path: str | None = None
) -> DataFrame:
    """Compare live and historical genre shares for listener weights from 0.5 to 2.0."""
    tables = Tables(spark, data_dir, kpi_path=kpi_path)
    all_markets = make_selection(DEFAULTS.market_codes)
    return live.sweep_listener_weights(
        _live_tracks(tables), _historical_shares(tables), all_markets
    )


def live_panel_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kpi_path: str | None = None,
) -> DataFrame:
    """Write the live panels and return the comparison status per selection and 15-minute slot."""
    tables = Tables(spark, data_dir, output_dir, kpi_path)
    inputs = tables.kpi_path, tables.responses, tables.keywords
    return refresh_live_panels(*inputs, tables.output("live_panels"))["slot_outcomes"]


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure track overlap between the catalog and listener feeds per day and market."""
    return feed_quality.compute_feed_agreement(_live_tracks(Tables(spark, data_dir)))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's usable responses and failure types per day and market."""
    tables = Tables(spark, data_dir)
    market_codes = tables.market_codes
    return feed_quality.feed_health(
        tables.responses, market_codes["catalog_code"], market_codes["listener_country"]
    )


def live_track_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match feed tracks to known tracks by name and add their genre and chart history."""
    tables = Tables(spark, data_dir)
    mentions = feeds.extract_track_mentions(tables.responses)
    return identity.match_live_tracks(
        mentions, tables.database, tables.tracks, tables.clean()
    )
