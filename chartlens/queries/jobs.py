"""End-to-end batch jobs, each returning a DataFrame that reports its results."""

import logging
from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.dates import utc_day
from chartlens.operators.cleaning import ENTRY_KEY, CHART_TEXT_COLUMNS, clean_charts
from chartlens.operators.enrichment import enrich_by_track
from chartlens.operators.kpis import genre_kpis, high_potential_tracks
from chartlens.operators.quality import profile_columns
from chartlens.operators.selections import GLOBAL
from chartlens.operators.tracks import (
    conform_tracks,
    build_genre_dimension,
    build_track_dimension,
)
from chartlens.plans import maintenance
from chartlens.plans.audit import audit_marts
from chartlens.plans.entry_store import EntryStore
from chartlens.plans.etl import EtlRun, try_run_etl
from chartlens.plans.panels import unpivot_panels, refresh_panels
from chartlens.plans.reader import PanelFilter, ReaderSession, query_panels
from chartlens.queries.tables import Tables
from chartlens.runtime import files
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import materialize, release_inputs, scratch_path
from chartlens.settings import AUDIO_FEATURES, DEFAULTS, Settings
from chartlens.sources import uploads
from chartlens.sources.inputs import read_rules
from chartlens.sources.marts import read_marts, write_marts
from chartlens.sources.publishing import OutputFolder, PartitionedTable

log = logging.getLogger(__name__)

# The column of each panel that is summed as a control total to reconcile two refreshes.
CONTROL_TOTAL_COLUMNS = {
    "kpi_cards": "success_rate",
    "top_genre_shares": "mean_share",
    "other_share_alert": "other_share",
    "market_trend_series": "total_streams",
    "top_tracks_board": "success_score",
    "feature_correlation": "pairs",
    "score_histogram": "entries",
    "score_summary": "median_score",
    "scatter_panel": "highlight",
}


def market_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL and return each mart's row, column and stream counts and write status."""
    tables = Tables(spark, data_dir, output_dir)
    return try_run_etl(spark, tables.etl_paths, tables.rules).summary()


def etl_journal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL and return its run log without the timestamp and extra info columns."""
    tables = Tables(spark, data_dir, output_dir)
    journal = try_run_etl(spark, tables.etl_paths, tables.rules).journal
    return journal.drop("timestamp", "extra_info")


def etl_without_track_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL with both track metadata files missing and return the genre KPIs."""
    paths = replace(
        Tables(spark, data_dir, output_dir).etl_paths,
        track_database=scratch_path(spark, "no-track-database"),
        track_features=scratch_path(spark, "no-track-features"),
    )
    return try_run_etl(spark, paths, rules=()).marts["genre_kpis"]


def etl_gate_refusal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL for one year, where constant growth fails validation, and return the checks."""
    tables = Tables(spark, data_dir, output_dir)
    last_year_only = Settings(first_year=DEFAULTS.last_year)
    result = try_run_etl(spark, tables.etl_paths, tables.rules, last_year_only)
    written_count = len(result.marts) if result.written else 0
    return result.checks.withColumn("outputs_written", F.lit(written_count))


def etl_all_markets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL from 2018 onward for every market in the lookup table and return the KPIs."""
    tables = Tables(spark, data_dir, output_dir)
    markets = {
        region: code for code, region in sorted(tables.market_codes["region"].items())
    }
    settings = Settings(markets=markets, first_year=2018)
    return try_run_etl(spark, tables.etl_paths, tables.rules, settings).marts[
        "genre_kpis"
    ]


def etl_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop the ETL after enrichment, resume it and reconcile the export by market and year."""
    tables = Tables(spark, data_dir, output_dir)
    paths = replace(tables.etl_paths, work=tables.output("work"))
    interrupted_run = EtlRun(spark, paths, tables.rules)
    log.info(
        "Stopping with %d enriched entries stored", interrupted_run.enriched.count()
    )
    result = try_run_etl(spark, paths, tables.rules)

    if result.written:
        marts = read_marts(spark, paths.output)
    else:
        marts = {name: mart.limit(0) for name, mart in result.marts.items()}
    keys = ["market", "year"]

    def count_rows(mart_name: str, alias: str) -> DataFrame:
        return marts[mart_name].groupBy(keys).agg(F.count("*").alias(alias))

    return (
        marts["charts_enriched"]
        .groupBy(keys)
        .agg(F.count("*").alias("entries"), F.avg("success_score").alias("mean_score"))
        .join(marts["market_trends"].drop("market_share_percent"), keys, "left")
        .join(count_rows("genre_kpis", "kpi_rows"), keys, "left")
        .join(count_rows("high_potential_tracks", "high_potential_rows"), keys, "left")
        .fillna(0, ["kpi_rows", "high_potential_rows"])
    )


def _export_without_validation(tables: Tables, settings: Settings = DEFAULTS) -> str:
    run = EtlRun(tables.spark, tables.etl_paths, tables.rules, settings)
    write_marts(run.marts, run.paths.output)
    files.discard(tables.spark, run.stages.folder)
    return run.paths.output


def marts_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the marts as CSV, read them back and profile each reloaded column."""
    marts = read_marts(
        spark, _export_without_validation(Tables(spark, data_dir, output_dir))
    )
    return reduce(
        DataFrame.union, [profile_columns(name, mart) for name, mart in marts.items()]
    )


def panel_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the marts, refresh all panels and return each panel's row count and control total."""
    tables = Tables(spark, data_dir, output_dir)
    market_names = tables.market_codes["display_name"]
    panels = refresh_panels(
        spark, _export_without_validation(tables), tables.output("panels"), market_names
    )
    totals = [
        panels[name].agg(
            F.lit(name).alias("panel"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(column)).cast("double").alias("control_total"),
        )
        for name, column in CONTROL_TOTAL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, totals)


def filter_choice_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the marts, then query the panels for Germany and Brazil in 2020 from them alone."""
    tables = Tables(spark, data_dir, output_dir)
    marts_dir = _export_without_validation(tables)
    market_names = tables.market_codes["display_name"]
    return unpivot_panels(
        query_panels(spark, marts_dir, ["DE", "BR"], 2020, market_names=market_names)
    )


def reader_session(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run four panel queries in one session while a new year is exported and then reloaded."""
    tables = Tables(spark, data_dir, output_dir)
    marts_dir = _export_without_validation(
        tables, Settings(last_year=DEFAULTS.last_year - 1)
    )
    new_year_filter = PanelFilter(["UK", "BR"], DEFAULTS.last_year)
    with ReaderSession(
        spark, marts_dir, tables.market_codes["display_name"]
    ) as session:
        results = [session.answer(PanelFilter(DEFAULTS.market_codes))]
        results.append(session.answer(PanelFilter(["DE"], 2019, GLOBAL)))
        _export_without_validation(tables)
        results.append(session.answer(new_year_filter))
        session.reload()
        results.append(session.answer(new_year_filter))
    numbered_results = [
        unpivot_panels(panels).select(F.lit(request_no).alias("request_no"), "*")
        for request_no, panels in enumerate(results, start=1)
    ]
    return reduce(DataFrame.union, numbered_results)


def _export_draft_entries(tables: Tables, cutoff: datetime) -> str:
    """Export entries as of ``cutoff``, enriched with the draft rules, and return their path."""
    draft_rules = read_rules(tables.spark, tables.path("genre_rule_drafts"))
    entries = clean_charts(tables.lines.filter(F.col("delivered_at") < cutoff))
    tracks = materialize(build_track_dimension(tables.database, draft_rules), "tracks")
    enriched = enrich_by_track(entries, tracks)
    export_dir = tables.output("draft_entries")
    write_marts({"charts_enriched": enriched}, export_dir)
    release_inputs(enriched)
    return OutputFolder(tables.spark, export_dir).locations()["charts_enriched"]


def marts_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2022, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Reconcile the summary marts with the enriched table of an earlier run using draft rules."""
    tables = Tables(spark, data_dir, output_dir)
    marts_dir, enriched_path = run_concurrently(
        spark,
        lambda: _export_without_validation(tables),
        lambda: _export_draft_entries(tables, cutoff),
    )
    return audit_marts(spark, marts_dir, charts_enriched=enriched_path).findings


def chart_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded chart files into one table and quarantine their malformed records."""
    tables = Tables(spark, data_dir, output_dir)
    records = materialize(uploads.parse_chart_records(tables.uploads), "records")
    well_formed = records.filter(~F.col("malformed")).drop("malformed", "raw_record")
    malformed = records.filter("malformed").select("file_id", "record_no", "raw_record")
    tables.store(well_formed, "chart_records")
    tables.store(malformed, "malformed_records")
    return records.drop("raw_record")


def track_csv_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform uploaded track files to one typed schema, regardless of their headers."""
    conformed = conform_tracks(
        uploads.parse_track_records(Tables(spark, data_dir).uploads)
    )
    return conformed.select(
        "file_id", "record_no", "track_id", "raw_genre", *AUDIO_FEATURES
    )


def _build_yearly_entry_store(tables: Tables) -> EntryStore:
    store = EntryStore(tables.spark, tables.output("entries"))
    store.merge_deliveries(
        tables.lines.withColumn("delivery", F.year(utc_day("delivered_at")))
    )
    return store


def charts_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge raw chart rows into the entry store, one batch per delivery year."""
    store = _build_yearly_entry_store(Tables(spark, data_dir, output_dir))
    return store.identified().select(
        *ENTRY_KEY, "row_id", "chart_rank", "streams", "first_delivery", "kept_delivery"
    )


def upload_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge uploaded chart files into the entry store and return each entry with its lineage."""
    tables = Tables(spark, data_dir, output_dir)
    store = _build_yearly_entry_store(tables)
    store.merge_uploads(tables.uploads)
    return store.identified().select(
        *ENTRY_KEY,
        "row_id",
        "file_id",
        "record_no",
        "chart_rank",
        "streams",
        "upload_records"
    )


def kpi_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2021, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the KPIs as of ``cutoff``, refresh them with later rows and return the changes."""
    tables = Tables(spark, data_dir, output_dir)
    store = EntryStore(spark, tables.output("entries"))
    kpi_table = maintenance.get_kpi_table(spark, tables.output("genre_kpis"))
    tracks = tables.stored_tracks()
    is_before_cutoff = F.col("delivered_at") < cutoff

    store.merge(tables.lines.filter(is_before_cutoff), delivery=0)
    maintenance.refresh_kpis(store, tracks, kpi_table)
    store.merge(tables.lines.filter(~is_before_cutoff), delivery=1)
    return maintenance.refresh_kpis(store, tracks, kpi_table)


def _write_mart_tables(
    tables: Tables, entries: DataFrame
) -> tuple[PartitionedTable, PartitionedTable]:
    enriched_table = maintenance.get_enriched_table(
        tables.spark, tables.output("charts_enriched")
    )
    kpi_table = maintenance.get_kpi_table(tables.spark, tables.output("genre_kpis"))
    years = [str(year) for year in DEFAULTS.years]
    enriched_table.replace_partitions(years, entries)
    release_inputs(entries)
    kpi_table.replace_partitions(years, genre_kpis(enriched_table.read()))
    return enriched_table, kpi_table


def genre_rule_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write entries and KPIs, apply the draft genre rules and return the reclassified streams."""
    tables = Tables(spark, data_dir, output_dir)
    enriched_table, kpi_table = _write_mart_tables(
        tables, enrich_by_track(*tables.clean_and_tracks(*CHART_TEXT_COLUMNS))
    )
    draft_rules = read_rules(spark, tables.path("genre_rule_drafts"))
    genres = materialize(build_genre_dimension(tables.database, draft_rules), "genres")
    return maintenance.restate_genres(enriched_table, kpi_table, genres)


def track_upload_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tracks and marts, add uploaded track files and return the KPIs before and after."""
    tables = Tables(spark, data_dir, output_dir)
    entries, tracks = tables.clean_and_tracks(*CHART_TEXT_COLUMNS)
    enriched_table, kpi_table = _write_mart_tables(
        tables, enrich_by_track(entries, tables.store(tracks, "tracks"))
    )
    tables.store(high_potential_tracks(enriched_table.read()), "high_potential_tracks")

    tracks = maintenance.add_uploaded_tracks(
        tables.output("tracks"), tables.uploads, tables.rules
    )
    high_potential_path = tables.output("high_potential_tracks")
    return maintenance.restate_tracks(
        enriched_table, kpi_table, high_potential_path, tracks
    )
