"""Market, artist and track analyses that support artist signing and market entry decisions."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.operators import (
    artists,
    collaborations,
    identity,
    kpis,
    markets,
    timelines,
)
from chartlens.operators.enrichment import enrich_charts
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import cache_summary
from chartlens.settings import DEFAULTS


def market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each market and year by genre diversity, growth and success rate."""
    kpi_cells = cache_summary(
        kpis.aggregate_kpi_cells(Tables(spark, data_dir).enriched())
    )
    return markets.build_market_profile(
        kpis.compute_kpis_from_cells(kpi_cells, DEFAULTS.first_year), kpi_cells
    )


def monthly_genre_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rising and falling genres for each month of chart history."""
    return markets.compute_monthly_genre_deviation(
        Tables(spark, data_dir).with_genres()
    )


def genre_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tracks by score per market, year and genre."""
    return markets.get_genre_top_tracks(Tables(spark, data_dir).enriched())


def cross_market_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent hits that never charted in a target market, with their genre's potential there."""
    entries, tracks = Tables(spark, data_dir).clean_and_tracks()
    enriched = enrich_charts(entries, tracks)
    high_potential = kpis.high_potential_tracks(enriched, years_of=entries)
    return markets.find_cross_market_opportunities(
        high_potential, entries, kpis.genre_kpis(enriched)
    )


def region_chart_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise chart overlap between regions for each year."""
    raw_charts = Tables(spark, data_dir).lines
    return markets.compute_region_chart_overlap(
        raw_charts, DEFAULTS.first_year, DEFAULTS.last_year
    )


def market_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which market tracks chart in first, and the lag in days, per genre."""
    return markets.compute_market_entry_lag(Tables(spark, data_dir).with_genres())


def artist_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate high-potential tracks by artist into a signing shortlist per market."""
    return artists.compute_artist_potential(
        Tables(spark, data_dir).scouting_list("artist")
    )


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure artist concentration and openness to new artists per market and year."""
    return artists.compute_artist_concentration(Tables(spark, data_dir).clean("artist"))


def artist_genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genre labels through the collaboration graph to artists without metadata."""
    return collaborations.propagate_genres(
        Tables(spark, data_dir).with_genres("artist")
    )


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's consecutive chart runs per market."""
    return timelines.find_chart_runs(Tables(spark, data_dir).clean())


def track_weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's week-over-week growth index and weekly rank per market."""
    return timelines.compute_weekly_momentum(Tables(spark, data_dir).clean())


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the track IDs that are reissues of the same song."""
    return identity.group_duplicate_tracks(Tables(spark, data_dir).lines)
