"""Batch ETL job that builds four validated marts and a journal from raw charts and track metadata."""

import logging
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.scores import ScoreCeilings
from chartlens.operators import cleaning, kpis
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.enrichment import (
    TRACK_COLUMNS,
    repartition_by_track,
    enrich_charts,
)
from chartlens.operators.tracks import build_track_dimension
from chartlens.operators.validation import find_kpi_violations, validate_kpis
from chartlens.plans import diagnostics
from chartlens.plans.journal import (
    build_steps,
    build_export_steps,
    build_pipeline_journal,
)
from chartlens.plans.profile import (
    MEDIANS_SCHEMA,
    EntryProfile,
    profile_entries,
    stream_medians,
)
from chartlens.plans.stages import StageCache, fingerprint
from chartlens.runtime import files
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import (
    collect_bounded,
    create_local_df,
    cache_summary,
    pin_in_one_task,
    release_inputs,
    scratch_path,
)
from chartlens.settings import DEFAULTS, GenreRule, Settings
from chartlens.sources.inputs import (
    RawInput,
    load_charts,
    load_optional,
    load_track_database,
)
from chartlens.sources.marts import write_marts
from chartlens.sources.publishing import OutputFolder
from chartlens.sources.schemas import TRACK_FEATURES
from chartlens.vocabulary import DEFAULT_RULES

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = """output_name string, row_count long, column_count int, streams_sum double,
    written boolean"""


class Totals(NamedTuple):
    rows: int
    streams: float


@dataclass(frozen=True)
class EtlPaths:
    """Input and output paths of the job. Set ``work`` to make an interrupted job resumable."""

    charts: str
    output: str
    track_database: str | None = None
    track_features: str | None = None
    work: str | None = None
    output_format: str = "csv"


@dataclass(frozen=True)
class EtlResult:
    """Marts, validation results and export status of a run.

    ``figures`` holds data quality metrics for the inputs. ``leftovers`` maps the path of each
    superseded export to its size; this run must not delete them because another process wrote them.
    """

    marts: dict[str, DataFrame]
    totals: dict[str, Totals]
    checks: DataFrame
    journal: DataFrame
    written: bool
    figures: dict[str, float | None]
    leftovers: dict[str, int]

    def diagnostics(self) -> DataFrame:
        """Return one row per data quality metric, plus one for the number of outputs written."""
        metrics = self.figures | {"outputs_written": len(self.marts) * self.written}
        spark = self.checks.sparkSession
        return create_local_df(spark, metrics.items(), "measure string, figure double")

    def summary(self) -> DataFrame:
        """Return the row count, column count and total streams of each mart."""
        totals = self.totals
        rows = [
            (
                name,
                totals[name].rows,
                len(mart.columns),
                totals[name].streams,
                self.written,
            )
            for name, mart in self.marts.items()
        ]
        return create_local_df(self.checks.sparkSession, rows, SUMMARY_SCHEMA)


class ExportValidationError(Exception):
    """Raised when the KPIs fail validation. The output folder is left unchanged."""

    def __init__(self, result: EtlResult, findings: DataFrame):
        failed_checks = [check for check in result.checks.collect() if not check.passed]
        reasons = [
            f"{c.check_name} ({c.violations} found, observed {c.observed})"
            for c in failed_checks
        ]
        super().__init__(f"Nothing was exported. Failed checks: {', '.join(reasons)}")
        self.result = result
        self.findings = findings


class LoadedStages(NamedTuple):
    """Staging tables holding all the input data that the marts need."""

    entries: DataFrame
    tracks: DataFrame


class InputReport(NamedTuple):
    """Raw input statistics for the journal and diagnostics. No mart depends on them."""

    counts: dict[str, int]
    # Quarantined CSV records keyed by output name; empty if there are none.
    quarantine: dict[str, DataFrame]


class Aggregates(NamedTuple):
    """The two aggregations of the enriched entries that all other marts and counts derive from."""

    cells: DataFrame
    summaries: DataFrame


class ChartStageCache(StageCache):
    """Temporary cache for stages that depend only on the charts: entries, line counts and medians.

    Sequential runs that differ only in metadata or rules can share it, so the charts are cleaned
    only once. The chart files must not change between runs.
    """

    def __init__(self, spark: SparkSession, charts: str, settings: Settings = DEFAULTS):
        super().__init__(spark, scratch_path(spark, "chart-stages"), "")
        self.made_for = (charts, settings)


class EtlRun:
    """The tables of one ETL run, each built lazily and persisted, or reused if already cached."""

    def __init__(
        self,
        spark: SparkSession,
        paths: EtlPaths,
        rules: Sequence[GenreRule] = DEFAULT_RULES,
        settings: Settings = DEFAULTS,
        chart_stages: ChartStageCache | None = None,
    ):
        if chart_stages and chart_stages.made_for != (paths.charts, settings):
            raise ValueError("The chart stages were made for other charts or settings")
        self.spark = spark
        self.paths = paths
        self.rules = rules
        self.settings = settings
        input_paths = (paths.charts, paths.track_database, paths.track_features)
        cache_key = (
            fingerprint(spark, input_paths, sorted(rules), settings)
            if paths.work
            else ""
        )
        self.stages = StageCache(
            spark, paths.work or scratch_path(spark, "etl"), cache_key
        )
        self.chart_stages = chart_stages or self.stages
        self._raw: dict[str, RawInput] = {}
        self._reading = threading.Lock()

    def _inputs(self) -> dict[str, RawInput]:
        """Load the raw inputs lazily, so that a resumed run can skip parsing the CSV files."""
        spark, paths = self.spark, self.paths
        with self._reading:
            self._raw = self._raw or {
                "raw_lines": load_charts(
                    spark,
                    paths.charts,
                    cleaning.market_pushdown_filter(self.settings.markets),
                ),
                "track_database": load_track_database(spark, paths.track_database),
                "track_features": load_optional(
                    spark, paths.track_features, TRACK_FEATURES
                ),
            }
            return self._raw

    def _build_entries(self) -> DataFrame:
        return cleaning.first_entries(self._inputs()["raw_lines"].rows, self.settings)

    def _build_tracks(self) -> DataFrame:
        tracks = build_track_dimension(
            self._inputs()["track_database"].rows, self.rules
        )
        return tracks.select("track_id", *TRACK_COLUMNS, *diagnostics.TRACK_FLAGS)

    def _count_inputs(self, *names: str) -> dict[str, int]:
        inputs = self._inputs()
        return diagnostics.input_counts(
            {name: inputs[name] for name in names}, self.settings
        )

    def _build_quarantine(self) -> DataFrame:
        inputs = self._inputs().items()
        malformed_dfs = [
            raw.malformed.select(F.lit(name).alias("input"), "*")
            for name, raw in inputs
        ]
        return reduce(DataFrame.union, malformed_dfs)

    @cached_property
    def input_report(self) -> InputReport:
        """Raw input statistics. Best accessed before any table: ``loaded`` releases the parsed CSVs."""
        count_lines = partial(self._count_inputs, "raw_lines")
        count_metadata = partial(self._count_inputs, "track_database", "track_features")
        line_counts, metadata_counts = run_concurrently(
            self.spark,
            lambda: self.chart_stages.figures("line_counts", count_lines),
            lambda: self.stages.figures("input_counts", count_metadata),
        )
        counts = line_counts | metadata_counts
        quarantine = {}
        if any(
            count for name, count in counts.items() if name.startswith("malformed_")
        ):
            quarantine["malformed_records"] = self.stages.table(
                "malformed", self._build_quarantine
            )
        return InputReport(counts, quarantine)

    @cached_property
    def loaded(self) -> LoadedStages:
        entries, tracks = run_concurrently(
            self.spark,
            lambda: self.chart_stages.table("entries", self._build_entries),
            lambda: self.stages.table("tracks", self._build_tracks),
        )
        release_inputs(*(raw.rows for raw in self._raw.values()))
        self._raw = {}
        return LoadedStages(entries, tracks)

    def _medians(self, entries: DataFrame) -> list:
        medians = self.chart_stages.figures(
            "medians", lambda: {"streams": stream_medians(entries)}
        )
        return medians["streams"]

    @cached_property
    def profile(self) -> EntryProfile:
        def build_profile() -> dict:
            entries, tracks = self.loaded
            return profile_entries(
                entries, tracks, self.settings, self._medians
            )._asdict()

        return EntryProfile(**self.stages.figures("profile", build_profile))

    def _build_enriched(self) -> DataFrame:
        profile, loaded = self.profile, self.loaded
        medians = create_local_df(self.spark, profile.medians, MEDIANS_SCHEMA)
        imputed = cleaning.fill_from_medians(
            loaded.entries, "streams", MARKET_YEAR, medians
        )
        clean_entries = repartition_by_track(
            cleaning.drop_invalid_rows(imputed), profile.counts["charts_clean"]
        )
        ceilings = ScoreCeilings(profile.most_streams, profile.most_followers)
        return enrich_charts(
            clean_entries, loaded.tracks, self.settings.weights, ceilings
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return self.stages.table("enriched", self._build_enriched)

    @cached_property
    def aggregates(self) -> Aggregates:
        enriched = self.enriched
        cache_stage = self.stages.table
        cells = kpis.aggregate_kpi_cells(enriched, self.settings.success_cutoff)
        recent_entries = enriched.filter(F.col("year").isin(self.profile.recent_years))
        return Aggregates(
            *run_concurrently(
                self.spark,
                lambda: pin_in_one_task(cache_stage("kpi_cells", lambda: cells)),
                lambda: cache_stage(
                    "summaries", lambda: kpis.summarize_tracks(recent_entries)
                ),
            )
        )

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        cells, summaries = self.aggregates
        genre_kpis = pin_in_one_task(
            kpis.compute_kpis_from_cells(cells, self.settings.first_year)
        )
        trends = kpis.market_trends(cells.withColumnRenamed("streams_total", "streams"))
        high_potential_tracks = kpis.filter_min_streams(
            summaries, self.settings.min_streams
        )
        return {
            "genre_kpis": genre_kpis.orderBy("year", "market", "genre"),
            "charts_enriched": self.enriched,
            "high_potential_tracks": kpis.sort_high_potential_tracks(
                high_potential_tracks
            ),
            "market_trends": trends.orderBy("year", "market"),
        }

    @cached_property
    def totals(self) -> dict[str, Totals]:
        """Row and stream totals of each mart and intermediate table, using only ``aggregates``."""
        cells, summaries = self.aggregates
        by_market_year = cells.groupBy(*MARKET_YEAR).agg(
            F.count("*").alias("cells"),
            F.sum("entries").alias("entries"),
            F.sum("streams_total").alias("streams"),
        )
        meets_min_streams = F.col("total_streams") >= self.settings.min_streams
        by_threshold = summaries.groupBy(meets_min_streams.alias("listed")).agg(
            F.count("*").alias("tracks"), F.sum("total_streams").alias("streams")
        )
        market_year_groups, threshold_groups = run_concurrently(
            self.spark,
            lambda: collect_bounded(by_market_year, "markets and years"),
            by_threshold.collect,
        )

        def sum_groups(groups: list[Row], count_column: str | None) -> Totals:
            count = (
                sum(group[count_column] for group in groups)
                if count_column
                else len(groups)
            )
            return Totals(count, sum((group.streams for group in groups), 0.0))

        recent_groups = [
            group
            for group in market_year_groups
            if group.year in self.profile.recent_years
        ]
        return {
            "genre_kpis": sum_groups(market_year_groups, "cells"),
            "charts_enriched": sum_groups(market_year_groups, "entries"),
            "market_trends": sum_groups(market_year_groups, None),
            "recent_entries": sum_groups(recent_groups, "entries"),
            "track_summaries": sum_groups(threshold_groups, "tracks"),
            "high_potential_tracks": sum_groups(
                [group for group in threshold_groups if group.listed], "tracks"
            ),
        }

    @cached_property
    def counts(self) -> dict[str, int]:
        """Row counts of every table, plus the other counts used by the journal and diagnostics."""
        row_counts = {name: totals.rows for name, totals in self.totals.items()}
        return self.input_report.counts | self.profile.counts | row_counts

    def _finished_at(self, stage: str) -> str | None:
        return (self.chart_stages if stage == "entries" else self.stages).finished_at(
            stage
        )

    def journal(self, exported_at: Mapping[str, str]) -> DataFrame:
        """Build the run's journal, with an export step for each mart in ``exported_at``."""
        paths = self.paths
        sources = (
            paths.charts,
            paths.track_database or "none",
            paths.track_features or "none",
        )
        steps = build_steps(
            sources, self.settings, len(self.rules), self._finished_at, self.counts
        )
        export_steps = build_export_steps(
            exported_at, paths.output, paths.output_format
        )
        return build_pipeline_journal(self.spark, steps + export_steps, self.counts)


def _get_leftover_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    paths = OutputFolder(spark, folder).leftovers()
    sizes = {path: files.size_in_bytes(spark, path) for path in paths}
    for path, size in sizes.items():
        log.warning(
            "An earlier process left %d bytes in %s, which nothing reads now",
            size,
            path,
        )
    return sizes


def run_etl(
    spark: SparkSession,
    paths: EtlPaths,
    rules: Sequence[GenreRule] = DEFAULT_RULES,
    settings: Settings = DEFAULTS,
    chart_stages: ChartStageCache | None = None,
) -> EtlResult:
    """Build the marts, validate the KPIs, and publish the marts and journal atomically.

    CSV records with too many fields are published alongside them as ``malformed_records``. If any
    check fails, the journal and malformed records are written to the work folder instead and
    ``ExportValidationError`` is raised.
    """
    run = EtlRun(spark, paths, rules, settings, chart_stages)
    quarantine = run.input_report.quarantine
    marts = run.marts
    genre_kpis = run.marts["genre_kpis"]
    checks, counts = run_concurrently(
        spark,
        lambda: cache_summary(validate_kpis(genre_kpis, settings.first_year)),
        lambda: run.counts,
    )
    metrics = diagnostics.compute_quality_metrics(counts, settings)
    diagnostics.log_quality_metrics(metrics)

    if not all(check.passed for check in checks.collect()):
        result = EtlResult(
            marts, run.totals, checks, run.journal({}), False, metrics, {}
        )
        write_marts(
            {"journal": result.journal, **quarantine}, f"{run.stages.folder}/refused"
        )
        raise ExportValidationError(
            result, find_kpi_violations(genre_kpis, settings.first_year)
        )
    exported_at = write_marts(
        marts | quarantine, paths.output, paths.output_format, run.journal
    )
    leftover_sizes = _get_leftover_sizes(spark, paths.output)
    return EtlResult(
        marts,
        run.totals,
        checks,
        run.journal(exported_at),
        True,
        metrics,
        leftover_sizes,
    )


def try_run_etl(
    spark: SparkSession,
    paths: EtlPaths,
    rules: Sequence[GenreRule],
    settings: Settings = DEFAULTS,
    chart_stages: ChartStageCache | None = None,
) -> EtlResult:
    """Call ``run_etl`` and return its result for reporting, even if validation blocks the export."""
    try:
        return run_etl(spark, paths, rules, settings, chart_stages)
    except ExportValidationError as error:
        log.warning("%s", error)
        return error.result
