"""Incremental mart updates for late-arriving chart lines or metadata and for genre rule changes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.cleaning import drop_invalid_rows, impute_group_median
from chartlens.operators.enrichment import (
    TRACK_COLUMNS,
    repartition_by_track,
    compute_charted_ceilings,
    enrich_charts,
    enrich_genre,
)
from chartlens.operators.genre_upkeep import summarize_genre_changes
from chartlens.operators.kpis import (
    KPI_KEY,
    genre_kpis,
    high_potential_tracks,
    rename_genre_column,
)
from chartlens.operators.tracks import build_track_dimension
from chartlens.plans.entry_store import EntryStore
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import cache_summary
from chartlens.settings import DEFAULTS, GenreRule, Settings
from chartlens.sources.publishing import PartitionedTable, read_table, write_table
from chartlens.sources.schemas import CHARTS_CLEAN, CHARTS_ENRICHED, DOUBLE, GENRE_KPIS
from chartlens.sources.uploads import parse_track_records

# Floating-point sums can differ by about this relative error depending on summation order.
RELATIVE_TOLERANCE = 1e-14
RESTATED_METRICS = {
    "streams": "streams_total",
    "success_rate": "success_rate_percent",
    "potential": "market_potential_score",
}


def get_kpi_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, GENRE_KPIS, partition_by="year")


def get_enriched_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, CHARTS_ENRICHED, partition_by="year")


def _is_metric_unchanged(column: str) -> Column:
    old = F.col(f"old.{column}")
    new = F.col(f"new.{column}")
    return old.eqNullSafe(new) | (F.abs(old - new) <= RELATIVE_TOLERANCE * F.abs(new))


def diff_kpis(old_kpis: DataFrame, new_kpis: DataFrame) -> DataFrame:
    """Classify each cell in either KPI table as inserted, deleted, updated or unchanged."""
    is_unchanged = reduce(
        and_, [_is_metric_unchanged(f.name) for f in GENRE_KPIS if f.dataType == DOUBLE]
    )
    change_kind = (
        F.when(F.isnull("old.genre_harmonized"), "inserted")
        .when(F.isnull("new.genre_harmonized"), "deleted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        old_kpis.alias("old")
        .join(new_kpis.alias("new"), list(KPI_KEY), "full")
        .select(
            *KPI_KEY,
            F.col("old.streams_total").alias("old_streams"),
            F.col("new.streams_total").alias("new_streams"),
            F.col("old.market_potential_score").alias("old_potential"),
            F.col("new.market_potential_score").alias("new_potential"),
            change_kind.alias("change_kind"),
        )
    )


def sync_kpis(kpi_table: PartitionedTable, new_kpis: DataFrame) -> DataFrame:
    """Upsert and delete cells so that ``kpi_table`` matches ``new_kpis``, and return the diff."""
    new_kpis = cache_summary(new_kpis)
    diff = cache_summary(diff_kpis(kpi_table.read(), new_kpis))
    changed_cells = diff.filter(F.col("change_kind") != "unchanged")
    kpi_table.upsert(
        new_kpis.join(changed_cells, list(KPI_KEY), "left_semi"), KPI_KEY, changed_cells
    )
    return diff


def refresh_kpis(
    store: EntryStore, tracks: DataFrame, kpi_table: PartitionedTable
) -> DataFrame:
    """Recompute the stored KPIs from the entries merged so far and return the diff.

    Earlier raw lines are not reread, but all entries are: one late line can shift a median, a score
    ceiling or a base-year total, which also affects cells that received no new lines.
    """
    clean_entries = drop_invalid_rows(impute_group_median(store.entries()))
    enriched = enrich_charts(clean_entries, tracks, store.settings.weights)
    return sync_kpis(kpi_table, genre_kpis(enriched, store.settings))


def restate_genres(
    enriched_table: PartitionedTable,
    kpi_table: PartitionedTable,
    genres: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply a new genre dimension to stored entries, restate the KPIs and return the genre changes.

    Only year partitions with a genre change are rewritten. The KPIs are always synced, so a run
    that was interrupted between the two table writes can be completed by rerunning it.
    """

    def reassign_genres(entries: DataFrame) -> DataFrame:
        with_old_genre = repartition_by_track(entries).withColumnRenamed(
            "genre_harmonized", "old_genre"
        )
        return enrich_genre(with_old_genre, genres)

    genre_changes = cache_summary(
        summarize_genre_changes(reassign_genres(enriched_table.read()))
    )
    if years := enriched_table.partitions_of(genre_changes):
        enriched_table.replace_partitions(
            years, reassign_genres(enriched_table.read(years))
        )
    sync_kpis(kpi_table, genre_kpis(enriched_table.read(), settings))
    return genre_changes


def add_uploaded_tracks(
    path: str, uploads: DataFrame, rules: Sequence[GenreRule]
) -> DataFrame:
    """Add tracks found only in uploaded files to the track table at ``path`` and return the table.

    Each added track keeps the ``file_id`` and ``record_no`` of its first record, which makes the
    operation idempotent and independent of file order.
    """
    lineage_columns = ["file_id", "record_no"]
    records = parse_track_records(uploads).withColumn(
        "row_id", F.struct(*lineage_columns)
    )
    uploaded_tracks = build_track_dimension(records, rules).select(
        "track_id", *TRACK_COLUMNS, *lineage_columns
    )
    all_tracks = uploaded_tracks.unionByName(
        read_table(uploads.sparkSession, path), allowMissingColumns=True
    )
    deduplicated = top_k_per_group(
        all_tracks, ["track_id"], list(map(F.asc_nulls_first, lineage_columns)), 1
    )
    return write_table(deduplicated.drop("place"), path)


def restate_tracks(
    enriched_table: PartitionedTable,
    kpi_table: PartitionedTable,
    high_potential_path: str,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Restate entries, KPIs and high-potential tracks using the result of ``add_uploaded_tracks``.

    Only year partitions with a changed entry are rewritten; a new maximum follower count affects
    all of them. Returns the old and new metrics of each KPI cell, with the number of uploaded
    tracks that contribute to it.
    """
    ceilings = compute_charted_ceilings(
        enriched_table.read().select("track_id", "streams"), tracks
    )
    derived_columns = [*TRACK_COLUMNS, "success_score"]

    def re_enrich(entries: DataFrame) -> DataFrame:
        clean_entries = entries.select(
            *CHARTS_CLEAN.names, F.struct(*derived_columns).alias("before")
        )
        return enrich_charts(
            repartition_by_track(clean_entries), tracks, settings.weights, ceilings
        )

    changed_entries = re_enrich(enriched_table.read()).filter(
        F.col("before") != F.struct(*derived_columns)
    )
    if years := enriched_table.partitions_of(changed_entries):
        enriched_table.replace_partitions(years, re_enrich(enriched_table.read(years)))
    write_table(
        high_potential_tracks(enriched_table.read(), settings), high_potential_path
    )
    old_kpis = cache_summary(kpi_table.read())
    sync_kpis(kpi_table, genre_kpis(enriched_table.read(), settings))

    added_track_counts = (
        rename_genre_column(enriched_table.read())
        .join(tracks.filter(F.isnotnull("file_id")), "track_id", "left_semi")
        .groupBy(*KPI_KEY)
        .agg(F.count_distinct("track_id").alias("added_tracks"))
    )
    metric_columns = [
        F.col(f"{side}.{column}").alias(f"{side}_{name}")
        for name, column in RESTATED_METRICS.items()
        for side in ("old", "new")
    ]
    return (
        old_kpis.alias("old")
        .join(kpi_table.read().alias("new"), list(KPI_KEY), "full")
        .join(added_track_counts, list(KPI_KEY), "left")
        .select(
            *KPI_KEY,
            *metric_columns,
            F.zeroifnull("added_tracks").alias("added_tracks"),
        )
    )
