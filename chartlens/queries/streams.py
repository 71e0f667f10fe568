"""Streaming jobs that process all available input and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from chartlens.queries.tables import Tables
from chartlens.sources.publishing import read_table
from chartlens.sources.schemas import CHART_ENTRIES, FEED_RESPONSES
from chartlens.streaming import charts, feeds
from chartlens.streaming.runner import await_all


def _read_response_stream(tables: Tables) -> DataFrame:
    return tables.stream("feed_responses", FEED_RESPONSES)


def stream_deviation_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kpi_path: str | None = None,
) -> DataFrame:
    """Update the comparison of live and historical genre shares as feed responses arrive."""
    tables = Tables(spark, data_dir, output_dir, kpi_path)
    historical_kpis = tables.stored_kpis()
    job_dir = tables.output("deviation_monitor")
    await_all(
        feeds.deviation_monitor(
            _read_response_stream(tables),
            historical_kpis,
            tables.keywords,
            job_dir,
            refresh=None,
        )
    )
    return read_table(spark, f"{job_dir}/deviations").drop(
        "selection", "place", "slot_day"
    )


def stream_selection_monitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kpi_path: str | None = None,
) -> DataFrame:
    """Update the leaderboard and genre comparison for every market selection in a single job."""
    tables = Tables(spark, data_dir, output_dir, kpi_path)
    inputs = _read_response_stream(tables), tables.kpi_path, tables.keywords
    await_all(
        feeds.selection_monitor(
            *inputs, tables.output("selection_monitor"), refresh=None
        )
    )
    return feeds.read_monitored_panels(spark, tables.output("selection_monitor"))


def stream_live_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the catalogue feed's top 20 as responses arrive."""
    tables = Tables(spark, data_dir, output_dir)
    job_dir = tables.output("leaderboard_monitor")
    await_all(
        feeds.leaderboard_monitor(_read_response_stream(tables), job_dir, refresh=None)
    )
    return read_table(spark, f"{job_dir}/board")


def stream_listener_slots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the listener chart history from the stream, with one snapshot per time slot."""
    tables = Tables(spark, data_dir, output_dir)
    job_dir = tables.output("listener_history")
    await_all(
        feeds.listener_history(_read_response_stream(tables), job_dir, refresh=None)
    )
    return read_table(spark, f"{job_dir}/snapshots").drop("slot_day")


def stream_feed_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track outages (consecutive failed polls) per feed and market as responses arrive."""
    tables = Tables(spark, data_dir, output_dir)
    job_dir = tables.output("outage_monitor")
    await_all(
        feeds.outage_monitor(_read_response_stream(tables), job_dir, refresh=None)
    )
    return read_table(spark, f"{job_dir}/spells").drop("last_day")


def stream_chart_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate incoming chart entries and update the daily totals."""
    tables = Tables(spark, data_dir, output_dir)
    raw_entries = tables.stream("chart_entries", CHART_ENTRIES)
    job_dir = tables.output("chart_ingest")
    await_all(
        charts.daily_totals_monitor(raw_entries, job_dir, refresh=None),
        charts.quarantine_lines(raw_entries, job_dir, refresh=None),
    )
    return read_table(spark, f"{job_dir}/daily_totals").drop("year")


def stream_genre_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update genre shares and diversity per market and year as chart entries arrive."""
    tables = Tables(spark, data_dir, output_dir)
    raw_entries = tables.stream("chart_entries", CHART_ENTRIES)
    job_dir = tables.output("share_monitor")
    genres = tables.stored_tracks(["genre_harmonized"])
    await_all(charts.genre_share_monitor(raw_entries, genres, job_dir, refresh=None))
    return read_table(spark, f"{job_dir}/genre_shares")
