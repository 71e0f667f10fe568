"""Entry statistics that the batch job needs before enrichment.

Score maxima, years, row counts and join coverage are all defined on the cleaned entries, so each
would normally wait for the medians and then need its own scan. However, median imputation only
affects entries with a null stream count, and uses one value per market and year. A single pass
therefore aggregates those entries separately, concurrently with the median computation, and the
small results are combined on the driver.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chartlens.operators.cleaning import MARKET_YEAR, is_valid_entry
from chartlens.plans.diagnostics import PER_ENTRY_FLAGS, PER_TRACK_FLAGS
from chartlens.primitives.medians import compute_exact_medians
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import collect_bounded
from chartlens.settings import OTHER, Settings

VALID = "valid"
UNFILLED = "unfilled"
INVALID = "invalid"
MEDIANS_SCHEMA = "market string, year int, median double"


class EntryProfile(NamedTuple):
    """Entry statistics as JSON-serializable values, so an interrupted job can reuse them."""

    medians: list[tuple[str, int, float]]
    most_streams: float | None
    most_followers: float | None
    recent_years: list[int]
    counts: dict[str, int]


def _aggregate_entry_counts(entries: DataFrame, tracks: DataFrame) -> list[Row]:
    """Aggregate by market, year and ``standing``, pre-aggregating per track before the join."""
    needs_imputation = F.isnotnull("track_id") & F.isnull("streams")
    status = (
        F.when(is_valid_entry(), VALID)
        .when(needs_imputation, UNFILLED)
        .otherwise(INVALID)
    )
    genre = F.col("genre_harmonized")
    count_conditions = {
        "rows": F.lit(True),
        "matched_entries": genre.isNotNull(),
        "known_entries": genre != OTHER,
        **{flag: F.col(flag) for flag in PER_ENTRY_FLAGS},
    }
    stats_df = (
        entries.groupBy("track_id", *MARKET_YEAR, status.alias("standing"))
        .agg(F.count("*").alias("size"), F.max("streams").alias("streams"))
        .join(tracks, "track_id", "left")
        .groupBy(*MARKET_YEAR, "standing")
        .agg(
            F.max("streams").alias("streams"),
            F.max("artist_followers").alias("followers"),
            *[
                F.sum(F.when(condition, F.col("size")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    return collect_bounded(stats_df, "markets and years")


def _count_tracks(tracks: DataFrame) -> dict[str, int]:
    counts = {
        "tracks": F.count("*"),
        "other_tracks": F.count_if(F.col("genre_harmonized") == OTHER),
        **{flag: F.count_if(flag) for flag in PER_TRACK_FLAGS},
    }
    return dict(zip(counts, tracks.agg(*counts.values()).first()))


def stream_medians(entries: DataFrame) -> list[Row]:
    """Return median streams per market and year as ``MEDIANS_SCHEMA`` rows. Needs no track data."""
    return compute_exact_medians(entries, "streams", MARKET_YEAR).collect()


def profile_entries(
    entries: DataFrame,
    tracks: DataFrame,
    settings: Settings,
    compute_medians: Callable[[DataFrame], list] = stream_medians,
) -> EntryProfile:
    """Compute the post-cleaning profile from the materialized ``first_entries`` and tracks."""
    medians, entry_stats, track_counts = run_concurrently(
        entries.sparkSession,
        lambda: compute_medians(entries),
        lambda: _aggregate_entry_counts(entries, tracks),
        lambda: _count_tracks(tracks),
    )
    fill_values = {
        (market, year): median for market, year, median in medians if median > 0
    }
    imputed_stats = [
        row
        for row in entry_stats
        if row.standing == UNFILLED and (row.market, row.year) in fill_values
    ]
    valid_stats = [row for row in entry_stats if row.standing == VALID]
    clean_stats = valid_stats + imputed_stats
    last_year_stats = [row for row in clean_stats if row.year == settings.last_year]

    def sum_metric(rows: list[Row], metric: str) -> int:
        return sum(row[metric] for row in rows)

    coverage_metrics = ("matched_entries", "known_entries", *PER_ENTRY_FLAGS)
    counts = {
        "first_entries": sum_metric(entry_stats, "rows"),
        "charts_clean": sum_metric(clean_stats, "rows"),
        "latest_entries": sum_metric(last_year_stats, "rows"),
        "known_latest_entries": sum_metric(last_year_stats, "known_entries"),
        **{metric: sum_metric(clean_stats, metric) for metric in coverage_metrics},
    }
    streams = [row.streams for row in valid_stats] + [
        fill_values[row.market, row.year] for row in imputed_stats
    ]
    return EntryProfile(
        medians=list(map(tuple, medians)),
        most_streams=max(streams, default=None),
        most_followers=max(
            (row.followers for row in clean_stats if row.followers is not None),
            default=None,
        ),
        recent_years=sorted({row.year for row in clean_stats}, reverse=True)[
            : settings.recent_years
        ],
        counts=counts | track_counts,
    )
