"""Streaming jobs over incoming chart rows.

A duplicate can arrive years late and still supersede the stored row, so the deduplication state is
as large as the chart history. It is therefore kept in a table rather than in executor memory, and
each micro-batch recomputes totals only for the affected days.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlens.functions.dates import date_in, parse_chart_date
from chartlens.functions.text import extract_track_id
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.enrichment import enrich_genre
from chartlens.operators.kpis import (
    KPI_KEY,
    aggregate_genre_totals,
    shannon_diversity,
    percent_of_total,
)
from chartlens.plans.entry_store import ChangeId, EntryStore
from chartlens.settings import DEFAULTS, Settings
from chartlens.sources.publishing import PartitionedTable
from chartlens.streaming.runner import LIVE_REFRESH, for_each_batch, build_stream_writer


def _for_each_changed_day(
    lines: DataFrame,
    handlers: Sequence[Callable[[DataFrame, list[date], str], None]],
    folder: str,
    settings: Settings,
    refresh: str | None,
) -> StreamingQuery:
    """Merge each micro-batch into ``entries``, then run ``handlers`` on the affected days."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = EntryStore(lines.sparkSession, f"{folder}/entries", settings)
        days = store.merge(batch_df, batch_id, ChangeId("stream", batch_id))
        for handler in handlers:
            handler(store.identified(days), days, folder)

    return for_each_batch(lines, "append", merge_batch, folder, refresh)


def _distinct_years(days: list[date]) -> list[str]:
    return sorted({str(day.year) for day in days})


def _overwrite_days(
    path: str, totals_df: DataFrame, days: list[date]
) -> PartitionedTable:
    """Overwrite the totals for ``days``. With a few rows per day, rewriting a year is cheap."""
    table = PartitionedTable(
        totals_df.sparkSession, path, totals_df.schema, partition_by="year"
    )
    unchanged_df = table.read(_distinct_years(days)).filter(
        ~date_in("chart_date", days)
    )
    table.replace_partitions(
        _distinct_years(days), unchanged_df.union(totals_df).hint("rebalance", "year")
    )
    return table


def _restate_daily_totals(entries: DataFrame, days: list[date], folder: str) -> None:
    totals_df = entries.groupBy("market", "chart_date", "year").agg(
        F.sum("lines").alias("accepted_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.count("*").alias("entries"),
        F.count_if(F.isnull("streams")).alias("missing_streams"),
        F.zeroifnull(F.sum("streams")).alias("total_streams"),
    )
    _overwrite_days(f"{folder}/daily_totals", totals_df, days)


def _restate_shares(
    genres: DataFrame, entries: DataFrame, days: list[date], folder: str
) -> None:
    enriched_df = enrich_genre(entries.filter(F.col("streams") > 0), genres)
    daily_df = aggregate_genre_totals(enriched_df, by=[*MARKET_YEAR, "chart_date"])
    yearly_df = (
        _overwrite_days(f"{folder}/daily_genre_totals", daily_df, days)
        .read(_distinct_years(days))
        .groupBy(*KPI_KEY)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("streams_total").alias("streams_total"),
        )
        .withColumn("share_percent", percent_of_total("streams_total", MARKET_YEAR))
    )
    shares_df = shannon_diversity(yearly_df)
    table = PartitionedTable(
        entries.sparkSession, f"{folder}/genre_shares", shares_df.schema, "year"
    )
    table.replace_partitions(_distinct_years(days), shares_df)


def daily_totals_monitor(
    lines: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Maintain the ``entries`` and ``daily_totals`` (per market and day) tables."""
    return _for_each_changed_day(
        lines, [_restate_daily_totals], folder, settings, refresh
    )


def quarantine_lines(
    lines: DataFrame, folder: str, refresh: str | None = LIVE_REFRESH
) -> StreamingQuery:
    """Append rows with an invalid date or no track id to the ``quarantine`` Parquet folder."""
    reason = F.when(F.isnull(parse_chart_date("chart_date")), "bad_date").when(
        F.isnull(extract_track_id("url")), "no_track_id"
    )
    invalid_df = lines.withColumn("reason", reason).filter(F.isnotnull("reason"))
    writer = build_stream_writer(invalid_df, f"{folder}/quarantine-checkpoint", refresh)
    return writer.start(f"{folder}/quarantine", format="parquet")


def genre_share_monitor(
    lines: DataFrame,
    genres: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Maintain the ``genre_shares`` table. Missing stream counts are not imputed.

    Yearly totals are rolled up from stored daily totals, so a micro-batch never rescans a full year
    of entries. Every micro-batch reads ``genres``, so pass a materialized table.
    """
    return _for_each_changed_day(
        lines, [partial(_restate_shares, genres)], folder, settings, refresh
    )


def chart_monitor(
    lines: DataFrame,
    genres: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    refresh: str | None = LIVE_REFRESH,
) -> StreamingQuery:
    """Run ``daily_totals_monitor`` and ``genre_share_monitor`` as one query sharing ``entries``."""
    handlers = [_restate_daily_totals, partial(_restate_shares, genres)]
    return _for_each_changed_day(lines, handlers, folder, settings, refresh)
