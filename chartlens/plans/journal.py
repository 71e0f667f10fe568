"""Audit trail of the batch job, with row counts before and after each step."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chartlens.operators.cleaning import ENTRY_KEY
from chartlens.plans import diagnostics
from chartlens.runtime.scratch import create_local_df
from chartlens.settings import Settings
from chartlens.sources.marts import MART_SCHEMAS

JOURNAL_SCHEMA = """step int, timestamp string, action string, source string, target string,
    description string, rows_before long, rows_after long, rows_removed long, extra_info string"""


class JournalStep(NamedTuple):
    """A pipeline step that produces the ``target`` table from ``source``."""

    action: str
    source: str
    target: str
    finished_at: str
    description: str
    notes: str


# These actions produce new rows instead of filtering the source, so they have no input row count.
_ACTIONS_WITHOUT_INPUT_COUNT = {"load", "aggregate", "export"}


def build_steps(
    sources: tuple[str, str, str],
    settings: Settings,
    n_rules: int,
    get_finished_at: Callable[[str], str],
    counts: Mapping[str, int],
) -> list[JournalStep]:
    """Build the journal steps from loading the inputs through to building the marts.

    ``sources`` holds the paths of the charts, track database and track features. Steps that Spark
    runs as one stage share that stage's completion time.
    """
    charts_path, database_path, features_path = sources
    entries_ts, tracks_ts, enriched_ts, kpis_ts, summaries_ts = map(
        get_finished_at, ("entries", "tracks", "enriched", "kpi_cells", "summaries")
    )
    metrics = {**counts, **diagnostics.compute_quality_metrics(counts, settings)}

    def format_notes(*names: str) -> str:
        return diagnostics.format_metrics({name: metrics[name] for name in names})

    return [
        JournalStep(
            "load",
            charts_path,
            "raw_lines",
            entries_ts,
            "Load the chart lines.",
            format_notes("malformed_raw_lines"),
        ),
        JournalStep(
            "filter",
            "raw_lines",
            "market_lines",
            entries_ts,
            "Keep the analysed regions.",
            f"Regions: {', '.join(settings.markets)}",
        ),
        JournalStep(
            "filter",
            "market_lines",
            "dated_lines",
            entries_ts,
            "Keep real days of the analysed years.",
            f"Years {settings.first_year} to {settings.last_year}",
        ),
        JournalStep(
            "feature_engineering",
            "dated_lines",
            "dated_lines",
            entries_ts,
            "Read streams and rank as numbers, and the track id from the link.",
            format_notes(*diagnostics.LINE_FLAGS),
        ),
        JournalStep(
            "drop_duplicates",
            "dated_lines",
            "first_entries",
            entries_ts,
            "Keep the first line of each entry.",
            f"Key: {', '.join(ENTRY_KEY)}",
        ),
        JournalStep(
            "imputation",
            "first_entries",
            "first_entries",
            enriched_ts,
            "Fill missing stream counts.",
            "Exact median per market and year",
        ),
        JournalStep(
            "clean_nulls",
            "first_entries",
            "charts_clean",
            enriched_ts,
            "Drop invalid entries.",
            "An entry needs a track id and positive streams",
        ),
        JournalStep(
            "load",
            database_path,
            "track_database",
            tracks_ts,
            "Load the track database.",
            format_notes("malformed_track_database", "id_column_missing"),
        ),
        JournalStep(
            "load",
            features_path,
            "track_features",
            tracks_ts,
            "Load the second source of audio features, which changes no output.",
            format_notes("malformed_track_features"),
        ),
        JournalStep(
            "clean_nulls",
            "track_database",
            "tracks",
            tracks_ts,
            "Keep the first row of each track that has an id.",
            "Key: track_id",
        ),
        JournalStep(
            "clean_numeric",
            "tracks",
            "tracks",
            tracks_ts,
            "Clip audio features and popularity to their ranges.",
            format_notes(*diagnostics.PER_TRACK_FLAGS),
        ),
        JournalStep(
            "harmonize",
            "tracks",
            "tracks",
            tracks_ts,
            f"Map styles to main genres by {n_rules} rules.",
            format_notes("database_other_percent"),
        ),
        JournalStep(
            "merge",
            "charts_clean",
            "charts_enriched",
            enriched_ts,
            "Add audio features and metadata by a left join.",
            format_notes("matched_percent"),
        ),
        JournalStep(
            "merge",
            "charts_enriched",
            "charts_enriched",
            enriched_ts,
            "Add the genre.",
            format_notes(
                "known_genre_percent",
                "matched_other_percent",
                f"other_percent_{settings.last_year}",
            ),
        ),
        JournalStep(
            "feature_engineering",
            "charts_enriched",
            "charts_enriched",
            enriched_ts,
            f"Score every entry; a success has at least {settings.success_cutoff:g}.",
            format_notes(*diagnostics.PER_ENTRY_FLAGS),
        ),
        JournalStep(
            "aggregate",
            "charts_enriched",
            "genre_kpis",
            kpis_ts,
            "Rate each genre per market and year.",
            f"Base year {settings.first_year}",
        ),
        JournalStep(
            "aggregate",
            "genre_kpis",
            "market_trends",
            kpis_ts,
            "Total the streams per year and market.",
            "Shares are of the analysed markets",
        ),
        JournalStep(
            "filter",
            "charts_enriched",
            "recent_entries",
            summaries_ts,
            f"Keep the {settings.recent_years} latest years.",
            "Only years with entries count",
        ),
        JournalStep(
            "filter",
            "track_summaries",
            "high_potential_tracks",
            summaries_ts,
            "Keep tracks with enough streams.",
            f"At least {settings.min_streams:g} in a market",
        ),
    ]


def build_export_steps(
    exported_at: Mapping[str, str], folder: str, file_format: str
) -> list[JournalStep]:
    """Build an export step for each mart with a completion timestamp in ``exported_at``."""
    return [
        JournalStep(
            "export",
            name,
            folder,
            exported_at[name],
            "Export the mart.",
            f"{len(schema)} columns as {file_format}",
        )
        for name, schema in MART_SCHEMAS.items()
        if name in exported_at
    ]


def build_pipeline_journal(
    spark: SparkSession, steps: Sequence[JournalStep], counts: Mapping[str, int]
) -> DataFrame:
    """Return one numbered row per step, with the row counts of its source and target tables."""
    rows = []
    for step_number, step in enumerate(steps, start=1):
        rows_after = counts[step.source if step.action == "export" else step.target]
        rows_before = (
            None if step.action in _ACTIONS_WITHOUT_INPUT_COUNT else counts[step.source]
        )
        rows_removed = None if rows_before is None else rows_before - rows_after
        step_fields = (
            step.finished_at,
            step.action,
            step.source,
            step.target,
            step.description,
        )
        rows.append(
            (
                step_number,
                *step_fields,
                rows_before,
                rows_after,
                rows_removed,
                step.notes,
            )
        )
    return create_local_df(spark, rows, JOURNAL_SCHEMA).coalesce(1)
