"""Data quality reports on the raw inputs and the effects of cleaning."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.dates import parse_chart_date
from chartlens.functions.numbers import clean_numeric, percent
from chartlens.functions.text import (
    extract_track_id,
    region_to_market,
    empty_to_null,
    null_to_empty,
)
from chartlens.operators.cleaning import (
    ENTRY_KEY,
    MARKET_YEAR,
    impute_group_median,
    is_valid_entry,
    parse_lines,
)
from chartlens.primitives.joins import HotKeys, complete_combinations
from chartlens.runtime.scratch import create_local_df, materialize
from chartlens.settings import ALL, AUDIO_FEATURES, DEFAULTS, OTHER, Settings

VALUE_STATES = ("missing", "corrupt", "too_low", "too_high", "in_range")
# Maximum absolute difference at which two values of a feature count as equal.
AGREEMENT_TOLERANCE = 1e-9


def build_coverage_report(entries: DataFrame, genres: DataFrame) -> DataFrame:
    """Report the percentage of entries with a known track and genre, by market, year and total."""
    genre = F.col("genre_harmonized")
    entry_count = F.sum("entries")
    database_other_percent = genres.select(
        percent(F.count_if(genre == OTHER), F.count("*"))
    ).scalar()
    counts = (
        entries.join(genres.select("track_id", "genre_harmonized"), "track_id", "left")
        .groupBy(*MARKET_YEAR)
        .agg(
            F.count("*").alias("entries"),
            F.count(genre).alias("matched"),
            F.count_if(genre != OTHER).alias("known"),
        )
        .withColumn("year_label", F.col("year").cast("string"))
    )
    matched_count = F.sum("matched")
    known_count = F.sum("known")
    return (
        counts.cube("market", "year_label")
        .agg(
            entry_count.alias("entries"),
            percent(matched_count, entry_count).alias("matched_percent"),
            percent(known_count, entry_count).alias("known_genre_percent"),
            percent(matched_count - known_count, entry_count).alias(
                "matched_other_percent"
            ),
            percent(entry_count - known_count, entry_count).alias("all_other_percent"),
        )
        .fillna(ALL, ["market", "year_label"])
        .withColumn("database_other_percent", database_other_percent)
    )


def count_corrupt_values(
    raw_df: DataFrame, ranges: Mapping[str, tuple[float | None, float | None]]
) -> DataFrame:
    """Count the values in each of ``VALUE_STATES`` for every string column in ``ranges``."""
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("text"),
            F.lit(low).cast("double").alias("low"),
            F.lit(high).cast("double").alias("high"),
        )
        for name, (low, high) in ranges.items()
    ]
    parsed_value = F.col("number")
    state = (
        F.when(null_to_empty("text") == "", "missing")
        .when(parsed_value.isNull(), "corrupt")
        .when(parsed_value < F.col("low"), "too_low")
        .when(parsed_value > F.col("high"), "too_high")
        .otherwise("in_range")
    )
    counts = (
        raw_df.select(F.inline(F.array(*column_structs)))
        .withColumn("number", clean_numeric("text"))
        .withColumn("state", state)
        .groupBy("column_name")
        .agg(*[F.count_if(F.col("state") == name).alias(name) for name in VALUE_STATES])
    )
    return complete_combinations(counts, column_name=list(ranges)).fillna(0)


def profile_columns(mart_name: str, mart: DataFrame) -> DataFrame:
    """Compute row count, non-empty count and total text length per column to reconcile marts."""

    def build_profile(column: str, is_string: bool) -> Column:
        length = (
            F.zeroifnull(F.sum(F.length(column)))
            if is_string
            else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(mart_name).alias("mart"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(empty_to_null(column) if is_string else column).alias("filled"),
            length.alias("text_length"),
        )

    profiles = [
        build_profile(column, data_type == "string")
        for column, data_type in mart.dtypes
    ]
    return mart.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def find_rejected_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw lines that cleaning drops, unchanged, with a rejection ``reason``.

    For duplicates, ``kept_row_id`` identifies the line retained by deduplication.
    """
    entries = materialize(
        parse_lines(lines, settings)
        .groupBy(*ENTRY_KEY, "year")
        .agg(
            F.min("row_id").alias("kept_row_id"),
            F.min_by("streams", "row_id").alias("streams"),
            F.count("*").alias("copies"),
        ),
        "entries",
    ).withColumn("key", F.struct(*ENTRY_KEY))
    entry_validity = impute_group_median(entries).select(
        "key", "kept_row_id", is_valid_entry().alias("survives")
    )

    # A struct join key is null-safe per field, which is needed to match null track ids.
    join_key = F.struct(
        extract_track_id("url").alias("track_id"),
        parse_chart_date("chart_date").alias("chart_date"),
        region_to_market("region", settings.markets).alias("market"),
    )
    in_year_range = F.year("key.chart_date").between(
        settings.first_year, settings.last_year
    )
    out_of_scope_reason = (
        F.when(F.isnull("key.market"), "other_region")
        .when(F.isnull("key.chart_date"), "bad_date")
        .when(~in_year_range, "outside_years")
    )
    is_duplicate = F.col("row_id") != F.col("kept_row_id")
    in_scope_reason = (
        F.when(is_duplicate, "duplicate")
        .when(F.isnull("key.track_id"), "no_track_id")
        .when(~F.col("survives"), "no_streams")
    )

    # Out-of-scope lines bypass the join to avoid shuffling them.
    keyed_lines = lines.withColumn("key", join_key).withColumn(
        "reason", out_of_scope_reason
    )
    in_scope_lines = (
        HotKeys(entries, ["key"], "copies")
        .join(keyed_lines.filter(F.isnull("reason")), entry_validity, ["key"])
        .withColumn("reason", in_scope_reason)
        .withColumn("kept_row_id", F.when(is_duplicate, F.col("kept_row_id")))
    )
    return (
        in_scope_lines.unionByName(keyed_lines, allowMissingColumns=True)
        .filter(F.isnotnull("reason"))
        .select(*lines.columns, "reason", "kept_row_id")
    )


def find_duplicate_conflicts(parsed_lines: DataFrame) -> DataFrame:
    """Find entries whose duplicates conflict on streams or rank, flagging lost stream counts."""
    line_count = F.col("copies")
    entry_stats = (
        parsed_lines.filter(F.isnotnull("track_id"))
        .groupBy(*ENTRY_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.min("row_id").alias("kept_row_id"),
            F.min_by("streams", "row_id").alias("kept_streams"),
            F.min("streams").alias("min_streams"),
            F.max("streams").alias("max_streams"),
            F.min("chart_rank").alias("best_rank"),
            F.max("chart_rank").alias("worst_rank"),
            F.count("streams").alias("with_streams"),
            F.count("chart_rank").alias("with_rank"),
        )
    )
    has_conflict = (
        (F.col("min_streams") < F.col("max_streams"))
        | (F.col("best_rank") < F.col("worst_rank"))
        | F.col("with_streams").between(1, line_count - 1)
        | F.col("with_rank").between(1, line_count - 1)
    )
    is_count_lost = (F.zeroifnull("kept_streams") == 0) & (
        F.zeroifnull("max_streams") > 0
    )
    return (
        entry_stats.filter(has_conflict)
        .withColumn("count_lost", is_count_lost)
        .drop("worst_rank", "with_streams", "with_rank")
    )


def count_missing_streams(entries: DataFrame, medians: DataFrame) -> DataFrame:
    """Count known and missing streams in deduplicated entries per market-year, with the median."""
    has_track_id = F.isnotnull("track_id")
    counts = entries.groupBy(*MARKET_YEAR).agg(
        F.count("*").alias("entries"),
        F.count("streams").alias("known_streams"),
        F.count_if(has_track_id & F.isnull("streams")).alias("fillable"),
        F.zeroifnull(F.sum(F.when(has_track_id, F.col("streams")))).alias(
            "known_total"
        ),
    )
    return counts.join(medians, list(MARKET_YEAR), "left")


def build_imputation_report(entries: DataFrame, medians: DataFrame) -> DataFrame:
    """Report the number of median-imputed entries and their percentage of total streams."""
    imputed_count = F.when(F.col("median") > 0, F.col("fillable")).otherwise(0)
    imputed_streams = imputed_count * F.zeroifnull("median")
    return count_missing_streams(entries, medians).select(
        *MARKET_YEAR,
        "entries",
        (F.col("entries") - F.col("known_streams")).alias("missing_streams"),
        F.col("median").alias("median_streams"),
        imputed_count.alias("filled_entries"),
        percent(imputed_streams, F.col("known_total") + imputed_streams).alias(
            "filled_percent"
        ),
    )


def find_calendar_gaps(entries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find ranges of consecutive days in the analysed years on which a market has no entries."""
    # Add a sentinel date just outside each end of the period to detect leading and trailing gaps.
    sentinel_dates = (
        date(settings.first_year - 1, 12, 31),
        date(settings.last_year + 1, 1, 1),
    )
    sentinel_df = create_local_df(
        entries.sparkSession,
        [(market, day) for market in settings.market_codes for day in sentinel_dates],
        "market string, chart_date date",
    )
    market_dates = entries.select("market", "chart_date").union(sentinel_df).distinct()
    next_date = F.lead("chart_date").over(
        Window.partitionBy("market").orderBy("chart_date")
    )
    return market_dates.select(
        "market",
        F.date_add("chart_date", 1).alias("gap_start"),
        F.date_sub(next_date, 1).alias("gap_end"),
        (F.datediff(next_date, "chart_date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compare_audio_sources(primary_df: DataFrame, secondary_df: DataFrame) -> DataFrame:
    """Compare the track coverage and values of two dimension tables, per audio feature."""
    primary_value = F.col("ours")
    secondary_value = F.col("theirs")
    feature_pairs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"database.{name}").alias("ours"),
            F.col(f"second.{name}").alias("theirs"),
        )
        for name in AUDIO_FEATURES
    ]
    abs_diff = F.abs(primary_value - secondary_value)
    count_exprs = {
        "both_sides": F.count(abs_diff),
        "database_only": F.count(primary_value) - F.count(abs_diff),
        "features_only": F.count(secondary_value) - F.count(abs_diff),
        "differing": F.count_if(abs_diff > AGREEMENT_TOLERANCE),
    }
    comparison = (
        primary_df.alias("database")
        .join(secondary_df.alias("second"), "track_id", "full")
        .select(F.inline(F.array(*feature_pairs)))
        .groupBy("feature")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
    return complete_combinations(comparison, feature=AUDIO_FEATURES).fillna(
        0, list(count_exprs)
    )
