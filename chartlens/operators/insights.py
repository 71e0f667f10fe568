"""The figures behind the historical panels, computed from the marts."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import map_codes
from chartlens.functions.numbers import round_for_comparison, sum_of_rounded
from chartlens.functions.text import empty_to_null, percent_encode, truncate_label
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.kpis import success_rate
from chartlens.operators.selections import (
    DEFAULT_SELECTIONS,
    FILTERED,
    GLOBAL,
    Selections,
    explode_selections,
    explode_year_filters,
)
from chartlens.primitives.joins import complete_combinations
from chartlens.primitives.ranking import top_k_per_group
from chartlens.settings import ALL, DEFAULTS, OTHER, SEARCH_URL

# Longest track name and artist credit that fit on a board.
NAME_WIDTH, ARTIST_WIDTH = 35, 25

FILTER_KEY = ("selection", "year_filter")


def _mean_of_rounded(column: str, decimals: int = 2) -> Column:
    return F.try_divide(sum_of_rounded(column, decimals), F.count(column))


def aggregate_market_year_metrics(kpis: DataFrame, *more: Column) -> DataFrame:
    """``diversity`` and mean ``growth`` per market and year, and any further aggregates."""
    return kpis.groupBy(*MARKET_YEAR).agg(
        F.max("shannon_diversity").alias("diversity"),
        _mean_of_rounded("growth_momentum_index").alias("growth"),
        *more,
    )


def compute_historical_genre_share(
    kpis: DataFrame, selections: Selections = DEFAULT_SELECTIONS
) -> DataFrame:
    """Each genre's unweighted mean share over the KPI rows that it has, and its place by that."""
    shares = (
        explode_selections(kpis, selections)
        .groupBy("selection", "genre")
        .agg(
            F.count("*").alias("kpi_rows"),
            _mean_of_rounded("market_share_percent").alias("historical_share"),
        )
    )
    order = Window.partitionBy("selection").orderBy(
        round_for_comparison("historical_share").desc(), "genre"
    )
    return shares.withColumn("place", F.row_number().over(order))


def top_genre(
    kpis: DataFrame, selections: Selections = DEFAULT_SELECTIONS
) -> DataFrame:
    """The genre with the highest long-run share per selection; Other can win."""
    leaders = compute_historical_genre_share(kpis, selections).filter(
        F.col("place") == 1
    )
    return leaders.select("selection", F.col("genre").alias("top_genre"))


def summarize_kpis(
    kpis: DataFrame,
    cells: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    all_markets: Iterable[str] = DEFAULTS.market_codes,
) -> DataFrame:
    """Diversity, growth, success rate and top genre per selection and scope.

    The scope GLOBAL shows the figures of ``all_markets`` whatever is selected. ``cells`` supplies
    the entry counts, which the KPI table does not keep.
    """
    pools = {**selections, GLOBAL: tuple(all_markets)}
    means = (
        explode_selections(aggregate_market_year_metrics(kpis), pools)
        .groupBy("selection")
        .agg(F.avg("diversity").alias("diversity"), F.avg("growth").alias("growth"))
    )
    rates = success_rate(explode_selections(cells, pools), ["selection"])
    is_global = F.col("selection") == GLOBAL
    shown_for = F.when(is_global, F.lit(list(selections))).otherwise(
        F.array("selection")
    )
    cards = (
        means.join(rates, "selection", "left")
        .join(top_genre(kpis, pools), "selection")
        .withColumn("scope", F.when(is_global, GLOBAL).otherwise(FILTERED))
        .withColumn("selection", F.explode(shown_for))
    )
    every_card = complete_combinations(
        cards, selection=list(selections), scope=[FILTERED, GLOBAL]
    )
    return every_card.fillna({"success_rate": 0.0})


def top_genre_shares(
    kpis: DataFrame, selections: Selections = DEFAULT_SELECTIONS, k: int = 5
) -> DataFrame:
    """Mean share, growth and diversity per market for the ``k`` leading genres of each choice."""
    per_market = (
        explode_year_filters(explode_selections(kpis, selections))
        .repartition(*FILTER_KEY)
        .groupBy(*FILTER_KEY, "genre", "market")
        .agg(
            _mean_of_rounded("market_share_percent").alias("mean_share"),
            _mean_of_rounded("growth_momentum_index").alias("mean_growth"),
            _mean_of_rounded("shannon_diversity", 3).alias("mean_diversity"),
        )
    )
    across_markets = F.avg("mean_share").over(Window.partitionBy(*FILTER_KEY, "genre"))
    order = Window.partitionBy(*FILTER_KEY).orderBy(F.desc("strength"), "genre")
    return (
        per_market.withColumn("strength", round_for_comparison(across_markets))
        .withColumn("place", F.dense_rank().over(order))
        .filter(F.col("place") <= k)
        .select(
            *FILTER_KEY,
            "genre",
            "market",
            "place",
            "mean_share",
            "mean_growth",
            "mean_diversity",
        )
    )


def other_share_alert(
    kpis: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    years: Iterable[int] = DEFAULTS.years,
    threshold: float = 40.0,
) -> DataFrame:
    """For every filter choice, whether so many streams lack a genre that shares mislead."""
    unknown = (
        explode_year_filters(
            explode_selections(kpis.filter(F.col("genre") == OTHER), selections)
        )
        .groupBy(*FILTER_KEY)
        .agg(
            F.count("*").alias("kpi_rows"),
            _mean_of_rounded("market_share_percent").alias("other_share"),
        )
        .withColumn("alert", round_for_comparison("other_share") >= threshold)
    )
    choices = complete_combinations(
        unknown, selection=list(selections), year_filter=[ALL, *map(str, years)]
    )
    return choices.fillna({"kpi_rows": 0, "alert": False})


def _market_name(names: Mapping[str, str | None]) -> Column:
    return map_codes("market", names, default=F.col("market")).alias("market_name")


def market_trend_series(
    trends: DataFrame,
    names: Mapping[str, str | None],
    selections: Selections = DEFAULT_SELECTIONS,
) -> DataFrame:
    """The numbered points of the share lines per filter choice. Shares are not rescaled."""
    order = Window.partitionBy(*FILTER_KEY).orderBy(*MARKET_YEAR)
    return explode_year_filters(explode_selections(trends, selections)).select(
        *FILTER_KEY,
        *MARKET_YEAR,
        F.row_number().over(order).alias("point_no"),
        _market_name(names),
        "total_streams",
        "market_share_percent",
    )


def build_fallback_trend(kpis: DataFrame) -> DataFrame:
    """Stand-in for a missing trend mart: about 100 over the number of genres, not a real share."""
    return kpis.groupBy("year", "market").agg(
        F.count("*").alias("genres"),
        _mean_of_rounded("market_share_percent").alias("mean_genre_share"),
    )


def _score_sort_order() -> list[Column]:
    return [
        round_for_comparison("success_score").desc(),
        F.col("track_id"),
        F.col("market"),
    ]


def get_top_track_candidates(high_potential: DataFrame, k: int = 20) -> DataFrame:
    """Each market's ``k`` best rows. No other can be among the ``top_tracks`` of a selection."""
    return top_k_per_group(high_potential, ["market"], _score_sort_order(), k).drop(
        "place"
    )


def get_top_tracks(
    high_potential: DataFrame, selections: Selections = DEFAULT_SELECTIONS, k: int = 20
) -> DataFrame:
    """The ``k`` best-scoring rows per selection; a track can appear for several markets."""
    finalists = explode_selections(
        get_top_track_candidates(high_potential, k), selections
    )
    return top_k_per_group(finalists, ["selection"], _score_sort_order(), k)


def with_track_labels(tracks: DataFrame, search_url: str = SEARCH_URL) -> DataFrame:
    """Add shortened labels for name and artist, and a search link built from the uncut text."""
    name = F.coalesce(empty_to_null("track_name"), F.lit("Unknown"))
    artist = F.coalesce(empty_to_null("artist"), F.lit("Unknown"))
    search_terms = percent_encode(F.concat_ws(" ", name, artist))
    return tracks.withColumns(
        {
            "track_label": truncate_label(name, NAME_WIDTH),
            "artist_label": truncate_label(artist, ARTIST_WIDTH),
            "search_url": F.concat(F.lit(search_url), search_terms),
        }
    )


def top_tracks_board(
    high_potential: DataFrame,
    names: Mapping[str, str | None],
    selections: Selections = DEFAULT_SELECTIONS,
    search_url: str = SEARCH_URL,
) -> DataFrame:
    """``top_tracks`` as they are displayed."""
    return with_track_labels(
        get_top_tracks(high_potential, selections), search_url
    ).select(
        "selection",
        "place",
        "track_id",
        "market",
        _market_name(names),
        "track_label",
        "artist_label",
        "search_url",
        "success_score",
    )
