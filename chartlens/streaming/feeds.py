"""Streaming jobs over landed feed responses.

They run the same aggregations as the batch operators. Only the leaderboard uses streaming state,
one row per market; the others merge each micro-batch with their stored time slots.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlens.functions.dates import slot_start, utc_day
from chartlens.operators import live
from chartlens.operators.feed_quality import (
    OUTAGE_GAP_MINUTES,
    filter_failed_polls,
    aggregate_failure_bursts,
    sessionize_outages,
)
from chartlens.operators.insights import compute_historical_genre_share
from chartlens.operators.selections import (
    Selections,
    enumerate_market_selections,
    make_selection,
)
from chartlens.plans.live_panels import build_live_panels
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import broadcast_if_small, cache_summary
from chartlens.settings import DEFAULTS, GenreRule, Settings
from chartlens.sources.feeds import explode_tracks
from chartlens.sources.marts import read_kpis
from chartlens.sources.publishing import PartitionedTable, read_table, write_table
from chartlens.streaming.runner import LIVE_REFRESH, for_each_batch
from chartlens.streaming.slots import SLOT, ChangedSlots, for_each_changed_slot

POLL_KEY_COLUMNS = ["feed", "market"]


def _start_panel_monitor(
    responses: DataFrame,
    requests: Mapping[str, Sequence[live.FeedRequest]],
    build_panels: Callable[[DataFrame], Mapping[str, DataFrame]],
    folder: str,
    refresh: str | None,
) -> StreamingQuery:
    """Maintain one table per panel, recomputing each changed slot from its selected responses."""

    def upsert_panels(changed_slots: ChangedSlots) -> None:
        panels = build_panels(
            live.group_responses_by_slot(changed_slots.rows, requests)
        )
        upserts = [
            partial(changed_slots.restate, f"{folder}/{name}", panels[name])
            for name in panels
        ]
        run_concurrently(responses.sparkSession, *upserts)

    slotted_responses = live.assign_response_slots(responses, chain(*requests.values()))
    return for_each_changed_slot(
        slotted_responses, live.standing_answers, upsert_panels, folder, refresh
    )


def deviation_monitor(
    responses: DataFrame,
    kpis: DataFrame,
    keywords: Sequence[GenreRule],
    folder: str,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Maintain the ``deviations`` and ``summaries`` tables of live vs. historical genre shares."""
    markets = settings.market_codes
    selection = make_selection(markets)
    historical_shares = cache_summary(compute_historical_genre_share(kpis, selection))

    def build_panels(slots: DataFrame) -> dict[str, DataFrame]:
        tracks = live.infer_live_track_genres(slots, keywords, settings.listener_weight)
        deviations = live.genre_deviation(
            live.compute_live_genre_share(tracks, selection), historical_shares
        )
        deviation_index = F.avg(F.abs("deviation")).over(
            Window.partitionBy(*live.COMPARISON_KEY)
        )
        return {
            "deviations": live.rank_deviations(deviations).withColumn(
                "deviation_index", deviation_index
            ),
            "summaries": live.deviation_summary(deviations),
        }

    return _start_panel_monitor(
        responses,
        live.build_comparison_requests(markets),
        build_panels,
        folder,
        refresh,
    )


def selection_monitor(
    responses: DataFrame,
    kpi_path: str,
    keywords: Sequence[GenreRule],
    folder: str,
    selections: Selections | None = None,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Maintain one table per live panel for all ``selections`` in a single query."""
    selections = selections or enumerate_market_selections(settings.market_codes)
    historical_shares = cache_summary(
        compute_historical_genre_share(
            read_kpis(responses.sparkSession, kpi_path), selections
        )
    )

    def build_panels(slots: DataFrame) -> dict[str, DataFrame]:
        return build_live_panels(
            slots, historical_shares, keywords, selections, settings
        )

    return _start_panel_monitor(
        responses, live.build_panel_requests(selections), build_panels, folder, refresh
    )


def read_monitored_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Read a ``selection_monitor``'s leaderboards and deviations, flagging the latest of each."""

    def read_panel(
        table_name: str,
        panel_name: str,
        label_col: str,
        value_col: str,
        *extra_cols: str,
    ) -> DataFrame:
        return read_table(spark, f"{folder}/{table_name}").select(
            *live.COMPARISON_KEY,
            F.lit(panel_name).alias("panel"),
            "place",
            F.col(label_col).alias("label"),
            F.col(value_col).cast("double").alias("figure"),
            *extra_cols,
        )

    leaderboards = read_panel(
        "live_leaderboard", "board", "track_name", "popularity", "market", "artist"
    )
    deviations = read_panel(
        "genre_deviation", "deviation", "genre", "deviation", "status"
    )
    panels_df = leaderboards.unionByName(deviations, allowMissingColumns=True)
    latest_slots = panels_df.groupBy("selection", "panel").agg(
        F.max("slot_start").alias("latest")
    )
    return panels_df.join(
        broadcast_if_small(latest_slots), ["selection", "panel"]
    ).select(
        *panels_df.columns, (F.col("slot_start") == F.col("latest")).alias("is_current")
    )


def leaderboard_monitor(
    responses: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Maintain the ``board`` table of top tracks from each market's latest catalog response."""
    markets = settings.market_codes
    is_leaderboard_request = (
        F.col("requested") == live.board_request(markets)
    ) & F.col("market").isin(*markets)
    latest_responses = live.get_latest_catalog_responses(
        responses.filter(is_leaderboard_request), ["market"]
    )

    def overwrite_leaderboard(batch_df: DataFrame, _: int) -> None:
        leaderboard = live.rank_by_popularity(batch_df, [], markets)
        columns = (
            "place",
            "market",
            "response_id",
            "fetched_at",
            *live.LEADERBOARD_COLUMNS,
        )
        write_table(leaderboard.select(*columns), f"{folder}/board")

    return for_each_batch(
        latest_responses, "complete", overwrite_leaderboard, folder, refresh
    )


def listener_history(
    responses: DataFrame, folder: str, refresh: str | None = LIVE_REFRESH
) -> StreamingQuery:
    """Maintain the ``snapshots`` table of tracks from each slot's selected listener response."""

    def upsert_snapshots(changed_slots: ChangedSlots) -> None:
        tracks = explode_tracks(changed_slots.rows).select(
            *live.SNAPSHOT_KEY,
            "item_no",
            "response_id",
            "track_name",
            "artist",
            "playcount",
        )
        changed_slots.restate(f"{folder}/snapshots", tracks)

    listener_responses = live.get_listener_responses(responses)
    return for_each_changed_slot(
        listener_responses, live.standing_answers, upsert_snapshots, folder, refresh
    )


def _partition_by_last_day(
    path: str, df: DataFrame
) -> tuple[PartitionedTable, DataFrame]:
    df = df.withColumn("last_day", utc_day("last_failure"))
    return (
        PartitionedTable(df.sparkSession, path, df.schema, partition_by="last_day"),
        df,
    )


def _read_nearby_intervals(
    table: PartitionedTable, reference_df: DataFrame, minutes: int
) -> DataFrame:
    """Read stored intervals within ``minutes`` of each feed and market's ``reference_df`` range."""
    time_ranges = broadcast_if_small(
        reference_df.groupBy(POLL_KEY_COLUMNS).agg(
            (F.min("first_failure") - timedelta(minutes=minutes)).alias("since"),
            (F.max("last_failure") + timedelta(minutes=minutes)).alias("until"),
        )
    )
    earliest_day = str(
        time_ranges.select(utc_day(F.min("since"))).first()[0] or date.max
    )
    recent_df = table.read([day for day in table.partitions() if day >= earliest_day])
    overlapping_df = recent_df.join(time_ranges, POLL_KEY_COLUMNS).filter(
        "last_failure >= since AND first_failure <= until"
    )
    return overlapping_df.select(*recent_df.columns)


def _restate_outages(folder: str, slots: ChangedSlots) -> None:
    bursts_table, changed_bursts = _partition_by_last_day(
        f"{folder}/bursts", cache_summary(aggregate_failure_bursts(slots.rows))
    )
    bursts_table.upsert(
        changed_bursts, [*POLL_KEY_COLUMNS, "stretch"], changed_bursts, slots.days
    )

    outages_table, _ = _partition_by_last_day(
        f"{folder}/spells", sessionize_outages(changed_bursts)
    )
    old_outages = cache_summary(
        _read_nearby_intervals(outages_table, changed_bursts, OUTAGE_GAP_MINUTES)
    )
    affected_bursts = _read_nearby_intervals(
        bursts_table, old_outages.unionByName(changed_bursts.drop("stretch")), minutes=0
    )
    new_outages = cache_summary(
        _partition_by_last_day(f"{folder}/spells", sessionize_outages(affected_bursts))[
            1
        ]
    )
    updates_df = new_outages.exceptAll(old_outages)
    outages_table.upsert(
        updates_df,
        [*POLL_KEY_COLUMNS, "first_failure"],
        updates_df.union(old_outages.exceptAll(new_outages)),
    )


def outage_monitor(
    responses: DataFrame, folder: str, refresh: str | None = LIVE_REFRESH
) -> StreamingQuery:
    """Maintain the ``spells`` table of outages; a late-arriving failed poll can merge two outages.

    A micro-batch skips partitions that precede its outages and rewrites only the days on which they
    end. Failed polls are deduplicated against those stored for their slot, however late they land.
    """
    failed_polls = filter_failed_polls(responses).withColumn(
        SLOT, slot_start("fetched_at", OUTAGE_GAP_MINUTES)
    )
    upsert_outages = partial(_restate_outages, folder)
    return for_each_changed_slot(
        failed_polls, lambda polls: polls.distinct(), upsert_outages, folder, refresh
    )
