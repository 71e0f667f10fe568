"""The core tables: clean and enriched charts, track dimensions and the marts built on them."""

import logging

from pyspark.sql import DataFrame, SparkSession

from chartlens.operators import kpis, tracks
from chartlens.operators.cleaning import CHART_TEXT_COLUMNS
from chartlens.operators.validation import find_kpi_violations, validate_kpis
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import cache_summary
from chartlens.settings import DEFAULTS

log = logging.getLogger(__name__)


def charts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid chart entry per track, day and configured market."""
    return Tables(spark, data_dir).clean(*CHART_TEXT_COLUMNS)


def track_audio_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned audio features and metadata for each track."""
    return tracks.build_audio_dimension(Tables(spark, data_dir).database)


def track_genre_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary genre of each track in the track database."""
    tables = Tables(spark, data_dir)
    return tracks.build_genre_dimension(tables.database, tables.rules)


def charts_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every clean entry with its audio features, genre and success score."""
    tables = Tables(spark, data_dir, output_dir)
    return tables.store(tables.enriched(*CHART_TEXT_COLUMNS), "charts_enriched")


def genre_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write share, growth, diversity, success rate and potential per market, year and genre."""
    return Tables(spark, data_dir, output_dir).stored_kpis()


def market_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each market's yearly streams and its share of all configured markets."""
    tables = Tables(spark, data_dir, output_dir)
    return tables.store(kpis.market_trends(tables.clean()), "market_trends")


def high_potential_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the high-potential tracks of the latest two years, sorted by descending score."""
    tables = Tables(spark, data_dir, output_dir)
    high_potential = tables.scouting_list("title", "artist")
    return tables.store(
        kpis.sort_high_potential_tracks(high_potential), "high_potential_tracks"
    )


def kpi_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the results of the five KPI validation checks and write any violations to a table."""
    tables = Tables(spark, data_dir, output_dir)
    stored_kpis = tables.stored_kpis()
    checks = cache_summary(validate_kpis(stored_kpis, DEFAULTS.first_year))
    if not all(check.passed for check in checks.collect()):
        tables.store(
            find_kpi_violations(stored_kpis, DEFAULTS.first_year), "kpi_findings"
        )
        log.warning("KPI validation failed; see %s", tables.output("kpi_findings"))
    return checks
