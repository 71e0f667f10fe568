"""Approximate aggregations for cases where exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators import cleaning, estimates
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.quality import count_missing_streams
from chartlens.primitives.medians import compute_approximate_medians
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import materialize, cache_summary
from chartlens.settings import DEFAULTS


def approx_median_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute streams with approximate medians, write the clean entries and return the totals."""
    tables = Tables(spark, data_dir, output_dir)
    entries = materialize(cleaning.first_entries(tables.lines), "entries")
    # Sketch merge order is nondeterministic, so cache the medians to keep both uses consistent.
    medians = cache_summary(
        compute_approximate_medians(entries, "streams", MARKET_YEAR)
    )
    imputed = cleaning.fill_from_medians(entries, "streams", MARKET_YEAR, medians)
    tables.store(cleaning.drop_invalid_rows(imputed), "charts_clean")

    total_streams = F.col("known_total") + F.col("fillable") * F.zeroifnull("median")
    return count_missing_streams(entries, medians).select(
        *MARKET_YEAR,
        "known_streams",
        "fillable",
        "known_total",
        F.col("median").alias("approx_median"),
        total_streams.alias("total_streams"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate success score percentiles per market and genre."""
    return estimates.estimate_score_quantiles(Tables(spark, data_dir).enriched())


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of tracks and artist credits per region and year."""
    return estimates.estimate_distinct_counts(Tables(spark, data_dir).lines)


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent artists per year in the raw chart rows of all regions."""
    raw_charts = Tables(spark, data_dir).lines
    return estimates.estimate_frequent_artists(
        raw_charts, DEFAULTS.first_year, DEFAULTS.last_year
    )
