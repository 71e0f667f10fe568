"""Reconcile stored summary marts with the stored enriched table.

The enriched table is large and often shipped separately, so it can come from a different run than
the summaries. Dashboard panels that read both would then silently show inconsistent results.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators import kpis
from chartlens.operators.comparison import AGREES, compare_rows
from chartlens.runtime.scratch import materialize, pin_in_one_task, release_inputs
from chartlens.settings import DEFAULTS, Settings
from chartlens.sources.marts import read_marts

log = logging.getLogger(__name__)

SUMMARY_KEYS = {
    "genre_kpis": kpis.KPI_KEY,
    "market_trends": ("year", "market"),
    "high_potential_tracks": ("track_id", "market"),
}
# Titles and artists are excluded: CSV does not distinguish empty strings from nulls, so a track's
# first non-null name can change after an export.
ENTRY_COLUMNS = (
    *("row_id", "track_id", "market", "year", "genre_harmonized"),
    *("streams", "chart_rank", "success_score", "danceability", "energy", "valence"),
)


@dataclass(frozen=True)
class AuditResult:
    """Audit ``findings``, one row per mart and item, with ``counts`` keyed by (mart, finding)."""

    findings: DataFrame
    counts: Mapping[tuple[str, str], int]

    @property
    def belong_together(self) -> bool:
        return all(finding == AGREES for _, finding in self.counts)


def derive_summaries(
    enriched: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Build the summary marts with one scan of all scored entries and one of the latest years."""
    cells = pin_in_one_task(kpis.aggregate_kpi_cells(enriched, settings.success_cutoff))
    return {
        "genre_kpis": kpis.compute_kpis_from_cells(cells, settings.first_year),
        "market_trends": kpis.market_trends(
            cells.withColumnRenamed("streams_total", "streams")
        ),
        "high_potential_tracks": kpis.high_potential_tracks(
            enriched, settings, years_of=cells
        ),
    }


def _compare_mart(mart_name: str, stored: DataFrame, derived: DataFrame) -> DataFrame:
    key_cols = SUMMARY_KEYS[mart_name]
    return compare_rows(stored, derived, key_cols).select(
        F.lit(mart_name).alias("mart"),
        F.array_join(
            F.array(*(F.col(name).cast("string") for name in key_cols)), "|", ""
        ).alias("item"),
        "finding",
        F.array_join("differing_columns", "|").alias("differing_columns"),
    )


def audit_marts(
    spark: SparkSession,
    folder: str | None = None,
    settings: Settings = DEFAULTS,
    **path_overrides: str
) -> AuditResult:
    """Recompute the summaries from the enriched table, without rescoring, and compare to the marts.

    Marts are read from ``folder`` unless ``path_overrides`` gives a path for the mart's name, and
    are never modified. ``settings`` must match the batch job. Market trends are skipped if absent.
    """
    marts = read_marts(
        spark, folder, {"charts_enriched": ENTRY_COLUMNS}, **path_overrides
    )
    derived = derive_summaries(marts["charts_enriched"], settings)
    comparisons = [
        _compare_mart(name, marts[name], derived[name])
        for name in derived
        if name in marts
    ]
    findings = materialize(reduce(DataFrame.union, comparisons), "audit")
    release_inputs(*marts.values(), *derived.values())

    finding_counts = sorted(findings.groupBy("mart", "finding").count().collect())
    for mart, finding, count in finding_counts:
        if finding != AGREES:
            log.warning(
                "%s does not follow from charts_enriched: %s, %d rows",
                mart,
                finding,
                count,
            )
    return AuditResult(
        findings, {(mart, finding): count for mart, finding, count in finding_counts}
    )
