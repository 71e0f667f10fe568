"""Data marts for genre KPIs, market trends and high-potential tracks.

Each mart aggregates the entries once. Shares, diversity and growth are then computed with window
functions over the aggregate, which has one row per market, year and genre regardless of input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.numbers import entropy_term, percent, round_to
from chartlens.functions.scores import market_potential
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.primitives.ranking import first_known
from chartlens.settings import DEFAULTS, SUCCESS_CUTOFF, Settings
from chartlens.sources.schemas import GENRE_KPIS

KPI_KEY = (*MARKET_YEAR, "genre")
# Epsilon added to each share inside the logarithm of the published diversity metric.
DIVERSITY_SMOOTHING = 1e-12

# Maps each column of the high-potential tracks mart to its (aggregate function, source column).
TRACK_AGGREGATES = {
    "total_streams": (F.sum, "streams"),
    "mean_rank": (F.avg, "chart_rank"),
    "track_name": (first_known, "title"),
    "artist": (first_known, "artist"),
    "genre_harmonized": (first_known, "genre_harmonized"),
    "year": (F.max, "year"),
    "success_score": (F.avg, "success_score"),
    "danceability": (first_known, "danceability"),
    "energy": (first_known, "energy"),
    "valence": (first_known, "valence"),
}


def rename_genre_column(enriched: DataFrame) -> DataFrame:
    """Rename ``genre_harmonized`` to ``genre``, the name used in reports."""
    return enriched.withColumnRenamed("genre_harmonized", "genre")


def percent_of_total(column: str, by: Sequence[str]) -> Column:
    """Return an aggregated column as a percentage of its total within each ``by`` partition."""
    return percent(column, F.sum(column).over(Window.partitionBy(*by)))


def count_successes(cutoff: float = SUCCESS_CUTOFF) -> Column:
    """Return an aggregate expression counting rows with a success score of at least ``cutoff``."""
    return F.count_if(F.col("success_score") >= cutoff)


def aggregate_genre_totals(
    enriched: DataFrame, *extra_aggs: Column, by: Sequence[str] = MARKET_YEAR
) -> DataFrame:
    """Aggregate ``entries``, ``streams_total`` and any ``extra_aggs`` per group and genre."""
    return (
        rename_genre_column(enriched)
        .groupBy(*by, "genre")
        .agg(
            F.count("*").alias("entries"),
            F.sum("streams").alias("streams_total"),
            *extra_aggs
        )
    )


def aggregate_kpi_cells(
    enriched: DataFrame, cutoff: float = SUCCESS_CUTOFF
) -> DataFrame:
    """Aggregate genre totals and ``successes``, the additive measures all KPIs are derived from."""
    return aggregate_genre_totals(enriched, count_successes(cutoff).alias("successes"))


def genre_share(totals: DataFrame) -> DataFrame:
    """Add each genre's percentage of streams per market and year, rounded to 2 decimals."""
    share = percent_of_total("streams_total", MARKET_YEAR)
    return totals.withColumn("market_share_percent", round_to(share, 2))


def shannon_diversity(
    totals: DataFrame, by: Sequence[str] = MARKET_YEAR, smoothing: float = 0.0
) -> DataFrame:
    """Add each group's Shannon ``diversity``, based on category shares of entries (not streams)."""
    window = Window.partitionBy(*by)
    shares = totals.withColumn(
        "diversity", F.col("entries") / F.sum("entries").over(window)
    )
    entropy = F.sum(entropy_term(F.col("diversity"), smoothing)).over(window)
    return shares.withColumn("diversity", entropy)


def growth_index(totals: DataFrame, base_year: int) -> DataFrame:
    """Add streams as a percentage of base-year streams per market and genre, or 100 if there are none."""
    streams_if_base_year = F.when(F.col("year") == base_year, F.col("streams_total"))
    baseline = F.max(streams_if_base_year).over(Window.partitionBy("market", "genre"))
    growth = F.when(baseline > 0, percent("streams_total", baseline)).otherwise(100.0)
    return totals.withColumn("index_growth", growth)


def success_rate(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up KPI cells to the percentage of successful entries per ``by`` group."""
    success_rate = percent(F.sum("successes"), F.sum("entries"))
    return cells.groupBy(*by).agg(success_rate.alias("success_rate"))


def volume_kpis(totals: DataFrame, base_year: int) -> DataFrame:
    """Add the KPIs that do not depend on the success score: share, growth and diversity."""
    # Every window's partition key includes market, so a single shuffle covers them all.
    growth_df = growth_index(totals.repartition("market"), base_year)
    diversity_df = shannon_diversity(growth_df, smoothing=DIVERSITY_SMOOTHING)
    rounded_cols = {
        "shannon_diversity": round_to("diversity", 3),
        "growth_momentum_index": round_to("index_growth", 2),
    }
    return genre_share(diversity_df).withColumns(rounded_cols).drop("diversity")


def compute_kpis_from_cells(cells: DataFrame, base_year: int) -> DataFrame:
    """Compute the KPI table from the output of ``aggregate_kpi_cells``."""
    success_rate = percent("successes", "entries")
    derived_cols = {
        "genre_harmonized": F.col("genre"),
        "success_rate_percent": round_to(success_rate, 2),
        "market_potential_score": market_potential(
            "market_share_percent", success_rate, "index_growth"
        ),
    }
    return (
        volume_kpis(cells, base_year)
        .withColumns(derived_cols)
        .select(*GENRE_KPIS.names)
    )


def genre_kpis(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute share, growth, diversity, success rate and potential per genre, market and year."""
    return compute_kpis_from_cells(
        aggregate_kpi_cells(enriched, settings.success_cutoff), settings.first_year
    )


def market_trends(entries: DataFrame) -> DataFrame:
    """Compute each market's yearly streams and percentage of all markets, rounded to 2 decimals."""
    totals = entries.groupBy("year", "market").agg(
        F.sum("streams").alias("total_streams")
    )
    share = percent_of_total("total_streams", ["year"])
    return totals.withColumn("market_share_percent", round_to(share, 2))


def filter_latest_years(
    entries: DataFrame, n: int = 2, years_of: DataFrame | None = None
) -> DataFrame:
    """Keep rows from the latest ``n`` years present in the data, across all markets.

    ``years_of`` is an optional table with the same years that is cheaper to scan than ``entries``.
    """
    distinct_years = (
        (entries if years_of is None else years_of).select("year").distinct()
    )
    latest_years = [row.year for row in distinct_years.orderBy(F.desc("year")).take(n)]
    return entries.filter(F.col("year").isin(latest_years))


def summarize_tracks(entries: DataFrame) -> DataFrame:
    """Compute ``TRACK_AGGREGATES`` per track and market, skipping any with a missing source column."""
    agg_exprs = [
        agg_func(source_col).alias(name)
        for name, (agg_func, source_col) in TRACK_AGGREGATES.items()
        if source_col in entries.columns
    ]
    return entries.groupBy("track_id", "market").agg(*agg_exprs)


def filter_min_streams(summaries: DataFrame, min_streams: float) -> DataFrame:
    return summaries.filter(F.col("total_streams") >= min_streams)


def high_potential_tracks(
    enriched: DataFrame,
    settings: Settings = DEFAULTS,
    years_of: DataFrame | None = None,
) -> DataFrame:
    """Summarize the latest years per track and market, keeping rows that meet the stream minimum."""
    summaries = summarize_tracks(
        filter_latest_years(enriched, settings.recent_years, years_of)
    )
    return filter_min_streams(summaries, settings.min_streams)


def sort_high_potential_tracks(high_potential: DataFrame) -> DataFrame:
    """Sort high-potential tracks for publication, highest success score first."""
    return high_potential.orderBy(F.desc("success_score"), "track_id", "market")
