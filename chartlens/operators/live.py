"""Live feed metrics per time slot and their deviation from chart history.

Responses are deduplicated to one per request and slot, regardless of polling frequency. This uses
an aggregation, so it works in both batch and streaming; later steps see a few dozen rows per slot.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, product, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import nested_literal
from chartlens.functions.dates import slot_start
from chartlens.functions.genres import classify_by_keywords
from chartlens.functions.numbers import round_for_comparison
from chartlens.functions.scores import BOOMING, DECLINING, STABLE_BAND, deviation_status
from chartlens.operators.kpis import percent_of_total
from chartlens.operators.selections import (
    DEFAULT_SELECTIONS,
    Selections,
    explode_selections,
)
from chartlens.primitives.joins import complete_combinations
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import broadcast_if_small, cache_summary
from chartlens.settings import DEFAULTS, LISTENER_WEIGHT, GenreRule
from chartlens.sources.feeds import (
    CATALOG,
    LISTENER,
    explode_tracks,
    parse_valid_responses,
)

COMPARISON_KEY = ("selection", "slot_start")
SNAPSHOT_KEY = ("slot_start", "market", "requested")
LEADERBOARD_COLUMNS = ("track_name", "artist", "popularity", "image_url")

# Number of tracks requested per feed and market for the genre comparison.
COMPARISON_REQUEST_SIZE = 10
# Number of catalog tracks requested per market for single-market and multi-market leaderboards.
SOLO_BOARD_REQUEST, SHARED_BOARD_REQUEST = 12, 7
# Placeholder shown when no genre is booming or declining.
NO_GENRE = "Keines"


class FeedRequest(NamedTuple):
    """Parameters of a feed poll. One response is kept per request and slot."""

    feed: str
    market: str
    requested: int


def assign_response_slots(
    responses: DataFrame, requests: Iterable[FeedRequest] | None = None
) -> DataFrame:
    """Add ``slot_start`` to valid responses, filtered to the markets and sizes of any ``requests``."""
    if requests is not None:
        _, markets, sizes = map(set, zip(*requests))
        responses = responses.filter(
            F.col("requested").isin(sizes) & F.col("market").isin(markets)
        )
    return parse_valid_responses(responses).withColumn(
        "slot_start", slot_start("fetched_at")
    )


def _preferred_response(
    feed: str, market: str | None = None, requested: int | None = None
) -> Column:
    """Return an aggregate that selects the earliest listener or latest catalog response.
    Listener charts are cached from their first fetch in a slot; the catalog is always refetched.
    """
    is_eligible = F.col("feed") == feed
    if market is not None:
        is_eligible &= (F.col("market") == market) & (F.col("requested") == requested)
    agg_func = F.min_by if feed == LISTENER else F.max_by
    response = F.struct(
        "market", "feed", "requested", "response_id", "fetched_at", "tracks"
    )
    return agg_func(
        response, F.when(is_eligible, F.struct("fetched_at", "response_id"))
    )


def standing_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate the output of ``assign_response_slots`` to one response per slot and request.

    Safe to run incrementally: applying it to earlier results plus new responses equals a full recompute.
    """
    preferred = F.coalesce(
        _preferred_response(CATALOG), _preferred_response(LISTENER)
    ).alias("answer")
    deduplicated = answers.groupBy("slot_start", *FeedRequest._fields).agg(preferred)
    return deduplicated.select("slot_start", "answer.*")


def get_listener_responses(responses: DataFrame) -> DataFrame:
    return assign_response_slots(responses.filter(F.col("feed") == LISTENER))


def build_slot_snapshots(responses: DataFrame) -> DataFrame:
    """Return the earliest valid listener response and its tracks per slot, market and request size."""
    snapshots = standing_answers(get_listener_responses(responses))
    return snapshots.select(*SNAPSHOT_KEY, "response_id", "tracks")


def summarize_snapshots(responses: DataFrame) -> DataFrame:
    """Count the tracks and distinct candidate responses for each ``build_slot_snapshots`` row."""
    response_fields = ("answer.response_id", "answer.fetched_at", "answer.tracks")
    return (
        get_listener_responses(responses)
        .withColumn("tracks", F.size("tracks").cast("long"))
        .distinct()
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            _preferred_response(LISTENER).alias("answer"),
            F.count("*").alias("usable_responses"),
        )
        .select(*SNAPSHOT_KEY, *response_fields, "usable_responses")
    )


def build_comparison_requests(markets: Iterable[str]) -> dict[str, list[FeedRequest]]:
    """Build the genre comparison requests, one per market and feed, under the ``answers`` key."""
    pairs = product(markets, (CATALOG, LISTENER))
    return {
        "answers": [
            FeedRequest(feed, market, COMPARISON_REQUEST_SIZE) for market, feed in pairs
        ]
    }


def build_panel_requests(selections: Selections) -> dict[str, list[FeedRequest]]:
    """Extend ``build_comparison_requests`` with leaderboard requests under ``board_answers``."""
    leaderboard_requests = {
        FeedRequest(CATALOG, market, board_request(markets))
        for markets in selections.values()
        for market in markets
    }
    comparison_requests = build_comparison_requests(
        sorted({request.market for request in leaderboard_requests})
    )
    return comparison_requests | {"board_answers": sorted(leaderboard_requests)}


def group_responses_by_slot(
    answers: DataFrame, requests_by_col: Mapping[str, Sequence[FeedRequest]]
) -> DataFrame:
    """Return one row per slot, with an array column of preferred responses for each request list."""
    agg_exprs = [
        F.array(*starmap(_preferred_response, reqs)).alias(name)
        for name, reqs in requests_by_col.items()
    ]
    truncated = answers.withColumn("tracks", F.slice("tracks", 1, F.col("requested")))
    return truncated.groupBy("slot_start").agg(*agg_exprs)


def _collect_slot_responses(
    responses: DataFrame, requests_by_col: Mapping[str, Sequence[FeedRequest]]
) -> DataFrame:
    return group_responses_by_slot(
        assign_response_slots(responses, chain(*requests_by_col.values())),
        requests_by_col,
    )


def collect_comparison_responses(
    responses: DataFrame, markets: Sequence[str] = DEFAULTS.market_codes
) -> DataFrame:
    """Group the responses to ``build_comparison_requests`` into one row per slot."""
    return _collect_slot_responses(responses, build_comparison_requests(markets))


def collect_panel_responses(responses: DataFrame, selections: Selections) -> DataFrame:
    """Group the responses to ``build_panel_requests`` into one row per slot."""
    return _collect_slot_responses(responses, build_panel_requests(selections))


def _feed_weight(listener_weight: Column | float) -> Column:
    return (
        F.when(F.col("feed") == LISTENER, listener_weight)
        .otherwise(1.0)
        .alias("weight")
    )


def union_feeds(
    slots: DataFrame, listener_weight: float = LISTENER_WEIGHT
) -> DataFrame:
    """Explode the output of ``collect_comparison_responses`` into weighted tracks.

    Duplicates across feeds or markets are kept.
    """
    return explode_tracks(slots.select("slot_start", F.inline("answers"))).select(
        "slot_start",
        "market",
        "feed",
        "item_no",
        "response_id",
        "track_name",
        "artist",
        _feed_weight(listener_weight),
    )


def infer_live_track_genres(
    slots: DataFrame,
    keywords: Sequence[GenreRule],
    listener_weight: float = LISTENER_WEIGHT,
) -> DataFrame:
    """Return ``union_feeds`` tracks with a ``genre`` inferred from the track name and artist."""
    genre = classify_by_keywords("track_name", "artist", keywords)
    return union_feeds(slots, listener_weight).withColumn("genre", genre)


def compute_live_genre_share(
    tracks: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    by: Sequence[str] = COMPARISON_KEY,
) -> DataFrame:
    """Compute each genre's percentage of the total track weight per selection and slot."""
    return (
        explode_selections(tracks, selections)
        .groupBy(*by, "genre")
        .agg(F.count("*").alias("tracks"), F.sum("weight").alias("total_weight"))
        .withColumn("current_share", percent_of_total("total_weight", by))
    )


def genre_deviation(
    live_shares: DataFrame, history: DataFrame, band: float = STABLE_BAND
) -> DataFrame:
    """Add ``deviation`` in percentage points and ``status``, dropping genres not in ``history``."""
    baseline = broadcast_if_small(
        history.select("selection", "genre", "historical_share")
    )
    return (
        live_shares.join(baseline, ["selection", "genre"])
        .withColumn("deviation", F.col("current_share") - F.col("historical_share"))
        .withColumn("status", deviation_status("deviation", band))
    )


def rank_deviations(deviations: DataFrame) -> DataFrame:
    """Rank genres by absolute deviation per selection and slot, and select the report columns."""
    window = Window.partitionBy(*COMPARISON_KEY).orderBy(
        round_for_comparison(F.abs("deviation")).desc(), "genre"
    )
    metric_cols = ("historical_share", "current_share", "deviation", "status")
    return deviations.select(
        *COMPARISON_KEY,
        "genre",
        *metric_cols,
        F.row_number().over(window).alias("place"),
    )


def deviation_summary(
    deviations: DataFrame, by: Sequence[str] = COMPARISON_KEY
) -> DataFrame:
    """Compute the mean absolute deviation and top booming and declining genres per comparison."""
    sort_key = F.struct(
        (-round_for_comparison(F.abs("deviation"))).alias("size"), "genre"
    )

    def build_top_genre_aggs(status: str, output_col: str) -> list[Column]:
        status_sort_key = F.when(F.col("status") == status, sort_key)
        return [
            F.coalesce(F.min_by("genre", status_sort_key), F.lit(NO_GENRE)).alias(
                output_col
            ),
            F.coalesce(F.min_by("deviation", status_sort_key), F.lit(0.0)).alias(
                f"{output_col}_deviation"
            ),
        ]

    return deviations.groupBy(*by).agg(
        F.count("*").alias("genres"),
        F.avg(F.abs("deviation")).alias("deviation_index"),
        *build_top_genre_aggs(BOOMING, "top_booming"),
        *build_top_genre_aggs(DECLINING, "top_declining"),
    )


def sweep_listener_weights(
    tracks: DataFrame,
    history: DataFrame,
    selection: Selections,
    weight_tenths: Iterable[int] = range(5, 21),
) -> DataFrame:
    """Measure how far live shares deviate from history for each listener weight, given in tenths."""
    weight_tenths = list(weight_tenths)
    exploded = tracks.withColumn(
        "weight_tenths", F.explode(nested_literal(weight_tenths, "array<int>"))
    )
    group_cols = ("weight_tenths", *COMPARISON_KEY)
    weighted = exploded.withColumn("weight", _feed_weight(F.col("weight_tenths") / 10))
    deviations = genre_deviation(
        compute_live_genre_share(weighted, selection, group_cols), history
    )
    weight_stats = cache_summary(
        deviation_summary(deviations, group_cols)
        .groupBy("weight_tenths")
        .agg(
            F.count("*").alias("slots"),
            F.avg("deviation_index").alias("mean_index"),
            F.max("deviation_index").alias("max_index"),
        )
    )
    min_mean_index = weight_stats.select(F.min("mean_index")).scalar()
    return (
        complete_combinations(weight_stats, weight_tenths=weight_tenths)
        .fillna({"slots": 0})
        .withColumn("excess_index", F.col("mean_index") - min_mean_index)
    )


def board_request(markets: Sequence[str]) -> int:
    """Return the catalog request size for a leaderboard covering ``markets``."""
    return SOLO_BOARD_REQUEST if len(markets) == 1 else SHARED_BOARD_REQUEST


def get_latest_catalog_responses(responses: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the latest valid catalog response per group; ``by`` may include ``slot_start``."""
    return (
        assign_response_slots(responses.filter(F.col("feed") == CATALOG))
        .groupBy(*by)
        .agg(_preferred_response(CATALOG).alias("answer"))
        .select(*by, "answer.response_id", "answer.fetched_at", "answer.tracks")
    )


def rank_by_popularity(
    answers: DataFrame, by: Sequence[str], markets: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the ``k`` most popular distinct tracks per group of responses.

    Both deduplication and popularity ties are resolved by position in ``markets``, then ``item_no``.
    """
    tiebreakers = [F.array_position(F.lit(list(markets)), F.col("market")), "item_no"]
    tracks = explode_tracks(answers).withColumn(
        "song", F.concat_ws("_", "track_name", "artist")
    )
    deduplicated = top_k_per_group(tracks, [*by, "song"], tiebreakers, 1)
    return top_k_per_group(
        deduplicated, by, [F.desc("popularity"), *tiebreakers], k
    ).drop("song")


def build_selection_leaderboards(
    answers: DataFrame, selections: Selections, markets: Sequence[str]
) -> DataFrame:
    """Build leaderboards from the latest catalog response per slot, market and request size."""
    request_sizes = {
        name: board_request(selected_markets)
        for name, selected_markets in selections.items()
    }
    matching_responses = explode_selections(
        answers.repartition("slot_start"), selections
    ).filter(
        F.col("requested")
        == F.try_element_at(
            nested_literal(request_sizes, "map<string, int>"), "selection"
        )
    )
    leaderboards = rank_by_popularity(matching_responses, COMPARISON_KEY, markets)
    return leaderboards.select(*COMPARISON_KEY, "place", "market", *LEADERBOARD_COLUMNS)


def live_leaderboard(
    responses: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    markets: Sequence[str] = DEFAULTS.market_codes,
) -> DataFrame:
    """Return the most popular catalog tracks per selection and slot."""
    request_sizes = set(map(board_request, selections.values()))
    matching_responses = responses.filter(
        F.col("requested").isin(*request_sizes) & F.col("market").isin(*markets)
    )
    latest_responses = get_latest_catalog_responses(
        matching_responses, ["slot_start", "market", "requested"]
    )
    return build_selection_leaderboards(latest_responses, selections, markets)
