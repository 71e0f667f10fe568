"""Historical panels for every filter combination, plus score and audio feature statistics."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.operators import audio, insights, kpis, score_analysis
from chartlens.operators.enrichment import (
    AUDIO_COLUMNS,
    compute_charted_ceilings,
    enrich_audio,
    enrich_charts,
    enrich_tracks,
)
from chartlens.plans.panels import build_fallback_trend_with_warning
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import materialize, cache_summary, release_inputs
from chartlens.settings import DEFAULTS


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diversity, growth, success rate and top genre per market selection and scope."""
    kpi_cells = cache_summary(
        kpis.aggregate_kpi_cells(Tables(spark, data_dir).enriched())
    )
    return insights.summarize_kpis(
        kpis.volume_kpis(kpi_cells, DEFAULTS.first_year), kpi_cells
    )


def top_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five genres by market for each market selection and year filter."""
    return insights.top_genre_shares(Tables(spark, data_dir).volume_kpis())


def other_share_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the market selections and years in which too many streams have no known genre."""
    return insights.other_share_alert(Tables(spark, data_dir).volume_kpis())


def market_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market share time series for each market selection and year filter."""
    tables = Tables(spark, data_dir)
    trends = kpis.market_trends(tables.clean())
    return insights.market_trend_series(trends, tables.market_codes["display_name"])


def market_trend_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback series shown when the trend mart is missing."""
    return build_fallback_trend_with_warning(Tables(spark, data_dir).volume_kpis())


def top_tracks_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 high-potential tracks per market selection with labels and search links."""
    tables = Tables(spark, data_dir)
    high_potential = tables.scouting_list("title", "artist")
    return insights.top_tracks_board(
        high_potential, tables.market_codes["display_name"]
    )


def historical_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-run genre shares per market selection as the baseline for live comparisons."""
    return insights.compute_historical_genre_share(
        Tables(spark, data_dir).volume_kpis()
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of success scores for each market."""
    return score_analysis.compute_score_histogram(Tables(spark, data_dir).enriched())


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and exact median of the success score per market selection."""
    enriched = Tables(spark, data_dir).enriched()
    scores = materialize(enriched.select("market", "success_score"), "scores")
    release_inputs(enriched)
    return score_analysis.score_summary(scores)


def score_term_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's contribution to the success score and how many successes depend on it."""
    entries, tracks = Tables(spark, data_dir).clean_and_tracks()
    ceilings = compute_charted_ceilings(entries, tracks)
    enriched = enrich_charts(entries, tracks, ceilings=ceilings)
    return score_analysis.compute_score_term_contributions(enriched, ceilings)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audio feature correlation matrix per market selection."""
    entries, tracks = Tables(spark, data_dir).clean_and_tracks(columns=AUDIO_COLUMNS)
    return audio.compute_feature_correlation(
        enrich_audio(audio.aggregate_track_totals(entries, "market"), tracks)
    )


def scatter_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 1,000 entries for the danceability-energy scatter plot."""
    return audio.scatter_panel(Tables(spark, data_dir).enriched("title", "artist"))


def feature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress energy on danceability for each market, using all entries."""
    return audio.fit_feature_regression(Tables(spark, data_dir).with_audio()).drop(
        "x_low", "x_high"
    )


def feature_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points on each market's danceability-energy regression line."""
    points = audio.build_trend_line(
        audio.fit_feature_regression(Tables(spark, data_dir).with_audio())
    )
    return points.withColumnsRenamed({"x": "danceability", "fitted": "fitted_energy"})


def genre_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audio features per market, year and genre."""
    entries, tracks = Tables(spark, data_dir).clean_and_tracks()
    track_totals = audio.aggregate_track_totals(entries, "market", "year")
    return audio.build_genre_audio_profile(enrich_tracks(track_totals, tracks))


def audio_success_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each audio feature and success per market."""
    return audio.compute_audio_success_correlation(Tables(spark, data_dir).enriched())
