"""Live reporting job that builds the live panels from landed feed responses and stored KPIs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.dates import slot_start
from chartlens.operators import live
from chartlens.operators.insights import compute_historical_genre_share
from chartlens.operators.selections import (
    Selections,
    enumerate_market_selections,
    explode_selections,
)
from chartlens.plans.panels import write_panels
from chartlens.runtime.scratch import cache_summary, temporary_table
from chartlens.settings import DEFAULTS, GenreRule, Settings
from chartlens.sources.feeds import CATALOG, LISTENER
from chartlens.sources.marts import read_kpis


def build_live_panels(
    slot_responses: DataFrame,
    historical_shares: DataFrame,
    keyword_rules: Sequence[GenreRule],
    selections: Selections,
    settings: Settings,
) -> dict[str, DataFrame]:
    """Build the three live panels per selection from stored ``live.collect_panel_responses`` rows."""
    tracks = live.infer_live_track_genres(
        slot_responses, keyword_rules, settings.listener_weight
    )
    deviations = live.genre_deviation(
        live.compute_live_genre_share(tracks, selections), historical_shares
    )
    leaderboard_responses = slot_responses.select(
        "slot_start", F.inline("board_answers")
    )
    return {
        "genre_deviation": live.rank_deviations(deviations),
        "deviation_summary": live.deviation_summary(deviations),
        "live_leaderboard": live.build_selection_leaderboards(
            leaderboard_responses, selections, settings.market_codes
        ),
    }


def summarize_slot_outcomes(
    responses: DataFrame,
    slot_responses: DataFrame,
    panels: dict[str, DataFrame],
    selections: Selections,
) -> DataFrame:
    """Return feed track counts and the comparison outcome per selection and slot with a response."""
    join_keys = list(live.COMPARISON_KEY)
    polled_slots = responses.select(
        "market", slot_start("fetched_at").alias("slot_start")
    ).distinct()
    track_counts = (
        explode_selections(live.union_feeds(slot_responses), selections)
        .groupBy(join_keys)
        .agg(
            *[
                F.count_if(F.col("feed") == f).alias(f"{f}_tracks")
                for f in (CATALOG, LISTENER)
            ]
        )
    )
    deviation_summary = panels["deviation_summary"].withColumnRenamed(
        "genres", "compared_genres"
    )
    leaderboard_counts = (
        panels["live_leaderboard"]
        .groupBy(join_keys)
        .agg(F.count("*").alias("board_rows"))
    )
    count_columns = [
        "catalog_tracks",
        "listener_tracks",
        "compared_genres",
        "board_rows",
    ]
    outcome = (
        F.when(F.col("catalog_tracks") + F.col("listener_tracks") == 0, "no_live_data")
        .when(F.col("compared_genres") == 0, "no_common_genre")
        .otherwise("compared")
    )
    return (
        explode_selections(polled_slots, selections)
        .select(join_keys)
        .distinct()
        .join(track_counts, join_keys, "left")
        .join(deviation_summary, join_keys, "left")
        .join(leaderboard_counts, join_keys, "left")
        .fillna(0, count_columns)
        .select(*join_keys, *count_columns, "deviation_index", outcome.alias("outcome"))
    )


def refresh_live_panels(
    kpi_path: str,
    responses: DataFrame,
    keyword_rules: Sequence[GenreRule],
    panel_folder: str,
    settings: Settings = DEFAULTS,
    selections: Selections | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite the live panels and ``slot_outcomes``, and return the stored tables.

    Chart lines and the track table are not read. If one feed failed in a slot, the comparison uses
    only the other feed.
    """
    spark = responses.sparkSession
    selections = selections or enumerate_market_selections(settings.market_codes)
    historical_shares = cache_summary(
        compute_historical_genre_share(read_kpis(spark, kpi_path), selections)
    )
    with temporary_table(
        spark, live.collect_panel_responses(responses, selections)
    ) as slot_responses:
        panels = build_live_panels(
            slot_responses, historical_shares, keyword_rules, selections, settings
        )
        panels["slot_outcomes"] = summarize_slot_outcomes(
            responses, slot_responses, panels, selections
        )
        builders = {name: partial(panels.get, name) for name in panels}
        return write_panels(spark, builders, panel_folder)
