"""Single-pass approximate aggregations. Fixed-size sketches keep the shuffle size bounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.text import (
    extract_track_id,
    lead_artist,
    empty_to_null,
    trim_space,
)
from chartlens.operators.cleaning import filter_years, with_chart_day
from chartlens.settings import ALL

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# 2^14 registers give distinct counts a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# With this many counters a frequency is overestimated by less than 0.035 percent of all rows.
MAX_TRACKED_ARTISTS = 10_000
# Minimum estimated share of a year's lines for an artist to be reported.
MIN_FREQUENT_SHARE = 0.0015


def estimate_score_quantiles(
    enriched: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate success score percentiles per market and genre, and per market under genre ALL."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("success_score", fractions, QUANTILE_ACCURACY)
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        enriched.withColumn("genre", F.explode(F.array("genre_harmonized", F.lit(ALL))))
        .groupBy("market", "genre")
        .agg(F.count("*").alias("entries"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(estimates_by_percentile).alias("percentile_no", "score_estimate"),
        )
        .select("market", "genre", "percentile_no", "entries", "score_estimate")
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Count raw lines and estimate distinct tracks and credits per region and year, with totals.

    Total rows have an empty region or the year ALL, and are computed by merging the HLL sketches.
    """
    sketches = (
        with_chart_day(lines)
        .groupBy(trim_space("region").alias("region"), "year")
        .agg(
            F.count("*").alias("entries"),
            F.hll_sketch_agg(extract_track_id("url"), HLL_LG_CONFIG_K).alias("tracks"),
            F.hll_sketch_agg(empty_to_null("artist"), HLL_LG_CONFIG_K).alias("artists"),
        )
        .filter(F.col("region") != "")
        .withColumn("year_label", F.lpad(F.col("year").cast("string"), 4, "0"))
    )
    return (
        sketches.cube("region", "year_label")
        .agg(
            F.sum("entries").alias("entries"),
            F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("approx_tracks"),
            F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("approx_artists"),
        )
        .fillna({"region": "", "year_label": ALL})
    )


def estimate_frequent_artists(
    lines: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Find the most frequent lead artists in each year's raw lines, with approximate counts."""
    top_k_sketch = F.call_function(
        "approx_top_k",
        F.col("lead"),
        F.lit(MAX_TRACKED_ARTISTS),
        F.lit(MAX_TRACKED_ARTISTS),
    )
    return (
        filter_years(lines, first_year, last_year)
        .withColumn("lead", lead_artist("artist"))
        .filter(F.isnotnull("lead"))
        .groupBy("year")
        .agg(F.count("*").alias("year_entries"), top_k_sketch.alias("leaders"))
        .select(
            "year",
            F.inline("leaders").alias("lead_artist", "approx_entries"),
            "year_entries",
        )
        .filter(F.col("approx_entries") >= MIN_FREQUENT_SHARE * F.col("year_entries"))
    )
