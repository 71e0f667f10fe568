"""Data quality reports for the inputs and the genre taxonomy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators import deliveries, genre_upkeep, quality
from chartlens.operators.cleaning import MARKET_YEAR, first_entries, parse_lines
from chartlens.operators.tracks import build_audio_dimension, build_feature_dimension
from chartlens.primitives.medians import compute_exact_medians
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import materialize
from chartlens.settings import AUDIO_RANGES, CHART_RANGES, METADATA_RANGES
from chartlens.sources.schemas import RAW_FEATURE_NAMES
from chartlens.sources.uploads import parse_chart_records


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the chart data is covered by the track database and the genre rules."""
    entries, genres = Tables(spark, data_dir).clean_and_tracks(
        columns=["genre_harmonized"]
    )
    return quality.build_coverage_report(entries, genres)


def corrupt_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, non-numeric and out-of-range values per numeric column of the raw inputs."""
    tables = Tables(spark, data_dir)
    track_ranges = {
        RAW_FEATURE_NAMES.get(name, name): bounds
        for name, bounds in (AUDIO_RANGES | METADATA_RANGES).items()
    }
    chart_counts = quality.count_corrupt_values(tables.lines, CHART_RANGES)
    track_counts = quality.count_corrupt_values(tables.database, track_ranges)
    return chart_counts.select(F.lit("chart_entries").alias("table_name"), "*").union(
        track_counts.select(F.lit("track_database"), "*")
    )


def chart_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw chart rows dropped by cleaning and return each rejection reason."""
    tables = Tables(spark, data_dir, output_dir)
    quarantined = tables.store(
        quality.find_rejected_lines(tables.lines), "chart_rejects"
    )
    return quarantined.select("row_id", "reason", "kept_row_id")


def chart_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicates and flag where keeping the first loses a valid stream count."""
    return quality.find_duplicate_conflicts(parse_lines(Tables(spark, data_dir).lines))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the medians imputed for missing stream counts and their share of the total."""
    entries = materialize(
        first_entries(Tables(spark, data_dir).lines, text=()), "entries"
    )
    return quality.build_imputation_report(
        entries, compute_exact_medians(entries, "streams", MARKET_YEAR)
    )


def chart_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a market has no valid chart entries."""
    return quality.find_calendar_gaps(Tables(spark, data_dir).clean())


def chart_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late chart rows arrive, showing how long a market's metrics can still change."""
    return deliveries.compute_delivery_delays(
        parse_lines(Tables(spark, data_dir).lines)
    )


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each uploaded chart file with existing entries, reporting new and conflicting rows."""
    tables = Tables(spark, data_dir)
    uploaded = parse_lines(materialize(parse_chart_records(tables.uploads), "records"))
    return deliveries.reconcile_uploads(uploaded, first_entries(tables.lines, text=()))


def audio_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the secondary audio feature source and the track database."""
    tables = Tables(spark, data_dir)
    return quality.compare_audio_sources(
        build_audio_dimension(tables.database), build_feature_dimension(tables.features)
    )


def unmapped_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the styles that match no genre rule, as candidates for new rules."""
    tables = Tables(spark, data_dir)
    return genre_upkeep.find_unmapped_styles(tables.tracks, tables.clean())


def genre_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which genre rules are applied, which are overridden and which are unused."""
    tables = Tables(spark, data_dir)
    return genre_upkeep.count_rule_usage(tables.tracks, tables.rules)


def keyword_genre_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the live-track keyword classifier against known genres."""
    tables = Tables(spark, data_dir)
    return genre_upkeep.build_keyword_confusion_matrix(
        tables.tracks, tables.keywords, tables.rules
    )


def _backfill_entry_genres(tables: Tables, entries: DataFrame) -> DataFrame:
    features = build_feature_dimension(tables.features)
    return genre_upkeep.backfill_genres(entries, tables.tracks, features, tables.rules)


def genre_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill genres from other sources for charted tracks missing from the track database."""
    tables = Tables(spark, data_dir)
    return _backfill_entry_genres(tables, tables.clean("artist"))


def backfilled_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how backfilling missing genres changes the genre shares per market and year."""
    tables = Tables(spark, data_dir)
    entries = tables.clean("artist")
    return genre_upkeep.compute_backfill_impact(
        entries, _backfill_entry_genres(tables, entries)
    )
