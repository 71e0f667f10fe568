"""Cross-market analysis: market profiles, genre trends, chart overlap and entry lag."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import nested_literal
from chartlens.functions.numbers import round_for_comparison, percent
from chartlens.functions.scores import band_label, deviation_status
from chartlens.functions.text import extract_track_id, empty_to_null, trim_space
from chartlens.operators.cleaning import MARKET_YEAR, filter_years
from chartlens.operators.insights import (
    compute_historical_genre_share,
    aggregate_market_year_metrics,
)
from chartlens.operators.kpis import (
    KPI_KEY,
    genre_share,
    aggregate_genre_totals,
    percent_of_total,
    success_rate,
    filter_min_streams,
    rename_genre_column,
)
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import broadcast_if_small, materialize, cache_summary
from chartlens.settings import DEFAULTS, MIN_STREAMS, OTHER, Settings

# Output column -> (metric column, lower and upper bound of the middle class, class labels).
MARKET_CLASSES = {
    "diversity_class": (
        "diversity",
        1.2,
        1.4,
        ("concentrated", "middle", "fragmented"),
    ),
    "growth_class": ("growth", 90, 120, ("shrinking", "middle", "growing")),
    "success_class": ("success_rate", 25, 35, ("gatekeeper", "middle", "hit")),
}


def build_market_profile(kpis: DataFrame, cells: DataFrame) -> DataFrame:
    """Classify each market and year, and select its known genre with the highest potential."""
    sort_key = F.struct((-F.col("market_potential_score")).alias("shortfall"), "genre")
    best_genre = F.min(F.when(F.col("genre") != OTHER, sort_key))["genre"].alias(
        "best_genre"
    )
    class_cols = [
        band_label(*bands).alias(name) for name, bands in MARKET_CLASSES.items()
    ]
    return (
        aggregate_market_year_metrics(kpis, best_genre)
        .join(success_rate(cells, MARKET_YEAR), list(MARKET_YEAR))
        .select(
            *MARKET_YEAR,
            "diversity",
            "growth",
            "success_rate",
            *class_cols,
            "best_genre",
        )
    )


def compute_monthly_genre_deviation(
    entries: DataFrame, markets: Sequence[str] = DEFAULTS.market_codes
) -> DataFrame:
    """Compare each genre's monthly share of a market with its historical share."""
    with_month = entries.withColumn("month_start", F.trunc("chart_date", "month"))
    monthly_totals = cache_summary(
        aggregate_genre_totals(with_month, by=[*MARKET_YEAR, "month_start"])
    )
    yearly_totals = monthly_totals.groupBy(*KPI_KEY).agg(
        F.sum("streams_total").alias("streams_total")
    )
    history = compute_historical_genre_share(
        genre_share(yearly_totals), {market: [market] for market in markets}
    )
    return (
        monthly_totals.withColumn(
            "month_share", percent_of_total("streams_total", ["market", "month_start"])
        )
        .join(history.withColumnRenamed("selection", "market"), ["market", "genre"])
        .select(
            "market",
            "month_start",
            "genre",
            F.col("streams_total").alias("streams"),
            "month_share",
            "historical_share",
            (F.col("month_share") - F.col("historical_share")).alias("deviation"),
        )
        .withColumn("status", deviation_status("deviation"))
    )


def get_genre_top_tracks(
    enriched: DataFrame, k: int = 20, min_streams: float = MIN_STREAMS
) -> DataFrame:
    """Return the top ``k`` tracks by mean score per KPI cell, with their share of its streams."""
    track_totals = materialize(
        rename_genre_column(enriched)
        .groupBy(*KPI_KEY, "track_id")
        .agg(
            F.count("*").alias("chart_days"),
            F.sum("streams").alias("total_streams"),
            F.avg("success_score").alias("mean_score"),
        ),
        "track-years",
    )
    cell_totals = track_totals.groupBy(*KPI_KEY).agg(
        F.sum("total_streams").alias("streams_total")
    )
    order_by = [round_for_comparison("mean_score").desc(), "track_id"]
    top_tracks = top_k_per_group(
        filter_min_streams(track_totals, min_streams), KPI_KEY, order_by, k
    )
    return top_tracks.join(cell_totals, list(KPI_KEY)).select(
        *KPI_KEY,
        "place",
        "track_id",
        "chart_days",
        "total_streams",
        "mean_score",
        percent("total_streams", "streams_total").alias("genre_share"),
    )


def find_cross_market_opportunities(
    high_potential: DataFrame,
    entries: DataFrame,
    kpis: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pair each recent hit with markets it never charted in, adding its genre's potential there."""
    origin = F.struct(
        F.col("market").alias("source_market"),
        F.col("success_score").alias("source_score"),
        F.col("genre_harmonized").alias("genre"),
    )
    sort_key = F.struct(
        (-round_for_comparison("success_score")).alias("shortfall"), "market"
    )
    hits = (
        high_potential.filter(F.col("success_score") >= settings.success_cutoff)
        .groupBy("track_id")
        .agg(F.min_by(origin, sort_key).alias("origin"))
    )
    charted_markets = entries.groupBy("track_id").agg(
        F.collect_set("market").alias("reached")
    )
    target_markets = F.array_except(F.lit(list(settings.market_codes)), "reached")
    latest_potential = kpis.groupBy(
        F.col("market").alias("target_market"), "genre"
    ).agg(
        F.max_by("market_potential_score", "year").alias("target_potential"),
        F.max("year").alias("potential_year"),
    )
    opportunities = hits.join(charted_markets, "track_id").select(
        "track_id", F.explode(target_markets).alias("target_market"), "origin.*"
    )
    with_potential = opportunities.join(
        broadcast_if_small(latest_potential), ["target_market", "genre"], "left"
    )
    return with_potential.select(
        *opportunities.columns, "target_potential", "potential_year"
    )


def compute_region_chart_overlap(
    lines: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute the yearly Jaccard similarity of the charted tracks for each pair of regions.

    To avoid a self-join on tracks, they are counted per set of regions they charted in, and only
    the distinct sets are exploded into region pairs.
    """
    track_regions = filter_years(lines, first_year, last_year).select(
        "year",
        extract_track_id("url").alias("track_id"),
        empty_to_null(trim_space("region")).alias("region"),
    )
    region_set_counts = (
        track_regions.groupBy("year", "track_id")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
        .groupBy("year", "regions")
        .agg(F.count("track_id").alias("tracks"))
        .filter(F.col("tracks") > 0)
    )
    remaining_regions = F.slice("regions", F.col("position") + 1, F.size("regions"))
    pair_counts = (
        region_set_counts.select(
            "*", F.posexplode("regions").alias("position", "region_a")
        )
        .withColumn("region_b", F.explode(remaining_regions))
        .groupBy("year", "region_a", "region_b")
        .agg(F.sum("tracks").alias("shared_tracks"))
    )
    # Pairing a region with itself gives its total track count.
    is_self_pair = F.col("region_a") == F.col("region_b")
    shared_tracks = F.col("shared_tracks")
    region_track_count = F.max(F.when(is_self_pair, shared_tracks))
    return (
        pair_counts.select(
            "year",
            "region_a",
            "region_b",
            region_track_count.over(Window.partitionBy("year", "region_a")).alias(
                "tracks_a"
            ),
            region_track_count.over(Window.partitionBy("year", "region_b")).alias(
                "tracks_b"
            ),
            shared_tracks,
        )
        .filter(~is_self_pair)
        .withColumn(
            "overlap",
            shared_tracks / (F.col("tracks_a") + F.col("tracks_b") - shared_tracks),
        )
    )


def compute_market_entry_lag(
    entries: DataFrame, markets: Sequence[str] = DEFAULTS.market_codes
) -> DataFrame:
    """Compute the lag in days between track debuts, per ordered market pair and genre."""
    group_cols = ("from_market", "to_market", "genre")
    market_pairs = nested_literal(
        [{"from_market": a, "to_market": b} for a, b in permutations(markets, 2)],
        "array<struct<from_market string, to_market string>>",
    )
    debut_dates = [
        F.min(F.when(F.col("market") == code, F.col("chart_date"))) for code in markets
    ]
    lag, track_count = F.col("lag"), F.col("tracks")
    # Lags are whole days bounded by the analysed period, so this histogram is always small.
    histogram = (
        rename_genre_column(entries)
        .groupBy("track_id", "genre")
        .agg(
            F.map_from_arrays(F.lit(list(markets)), F.array(*debut_dates)).alias(
                "debut"
            )
        )
        .select("genre", "debut", F.inline(market_pairs))
        .withColumn("lag", F.expr("datediff(debut[to_market], debut[from_market])"))
        .filter(lag.isNotNull())
        .groupBy(*group_cols, "lag")
        .agg(F.count("*").alias("tracks"))
    )
    window = Window.partitionBy(*group_cols)
    midpoint_offset = 2 * F.sum(track_count).over(window.orderBy(lag)) - F.sum(
        track_count
    ).over(window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, lag))
    upper_median = F.min(F.when(F.col("past_half") > 0, lag))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*group_cols)
        .agg(
            F.sum(track_count).alias("shared_tracks"),
            F.sum(F.when(lag > 0, track_count).otherwise(0)).alias("led_tracks"),
            F.sum(F.when(lag == 0, track_count).otherwise(0)).alias("same_day_tracks"),
            (F.sum(lag * track_count) / F.sum(track_count)).alias("mean_lag"),
            ((lower_median + upper_median) / 2).alias("median_lag"),
        )
    )
