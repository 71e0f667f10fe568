"""Reporting jobs that build the historical panel tables from the stored marts."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import as_column
from chartlens.operators import audio, insights, score_analysis
from chartlens.operators.kpis import aggregate_kpi_cells
from chartlens.operators.selections import (
    Selections,
    enumerate_market_selections,
    filter_by_scope,
)
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import (
    collect_bounded,
    materialize,
    pin_in_one_task,
    release,
    release_inputs,
)
from chartlens.settings import AUDIO_FEATURES, DEFAULTS, Settings
from chartlens.sources.marts import PARTITION_COLUMNS, copy_marts, resolve_mart_paths
from chartlens.sources.publishing import OutputFolder

log = logging.getLogger(__name__)

PanelBuilders = dict[str, Callable[[], DataFrame]]

# Columns that uniquely identify a panel's rows for a given filter.
PANEL_KEYS = {
    "kpi_cards": (),
    "top_genre_shares": ("genre", "market"),
    "other_share_alert": (),
    "market_trend_series": ("market", "year"),
    "market_trend_fallback": ("year", "market"),
    "top_tracks_board": ("place",),
    "feature_correlation": ("feature_a", "feature_b"),
    "score_summary": (),
    "score_histogram": ("market", "bin_no"),
}
# The only columns of the enriched entries that the panels read.
ENTRY_COLUMNS = (
    *("row_id", "track_id", "market", "year", "title", "artist"),
    *("streams", "genre_harmonized", "success_score", *AUDIO_FEATURES),
)


def build_fallback_trend_with_warning(kpis_df: DataFrame) -> DataFrame:
    """Build the fallback trend and log a warning so it is not mistaken for market shares."""
    log.warning("Using mean genre shares as a substitute for market trends")
    return insights.build_fallback_trend(kpis_df)


@dataclass(frozen=True)
class LoadedMarts:
    """A snapshot of one export that serves any market selection without its source files.

    ``summaries`` holds mergeable per-market aggregates. ``extracts`` holds a bounded number of rows
    per market, used to derive the leaderboard, the sample and the score summary. Only the exact
    median needs to rescan ``entries``. The entries and extracts are partitioned by market.
    """

    paths: Mapping[str, str]
    entries: DataFrame
    extracts: Mapping[str, DataFrame]
    summaries: Mapping[str, DataFrame]
    markets: Sequence[str]
    settings: Settings

    def builders(
        self,
        market_names: Mapping[str, str | None],
        selections: Selections,
        years: Iterable[int],
    ) -> PanelBuilders:
        """Return a builder per panel for ``selections``. ``market_names`` holds display names."""
        markets = sorted(
            {market for selected in selections.values() for market in selected}
        )
        tables = {**self.extracts, **self.summaries}
        filtered = {
            name: filter_by_scope(table, markets) for name, table in tables.items()
        }
        filtered |= {name: filtered[name].coalesce(1) for name in self.extracts}
        kpis_df = filtered["genre_kpis"]
        entries_df = filter_by_scope(self.entries, markets)
        builders = {
            "kpi_cards": lambda: insights.summarize_kpis(
                tables["genre_kpis"], tables["cells"], selections, self.markets
            ),
            "top_genre_shares": lambda: insights.top_genre_shares(kpis_df, selections),
            "other_share_alert": lambda: insights.other_share_alert(
                kpis_df, selections, years
            ),
            "top_tracks_board": lambda: insights.top_tracks_board(
                filtered["finalists"],
                market_names,
                selections,
                self.settings.search_url,
            ),
            "feature_correlation": lambda: audio.build_correlation_matrix(
                filtered["moments"], selections
            ),
            "score_histogram": lambda: filtered["histogram"],
            "score_summary": lambda: score_analysis.score_summary(
                entries_df, selections, filtered["score_buckets"]
            ),
            "scatter_panel": lambda: audio.scatter_panel(filtered["candidates"]),
        }
        if "market_trends" not in tables:
            return builders | {
                "market_trend_fallback": lambda: build_fallback_trend_with_warning(
                    kpis_df
                )
            }
        build_series = partial(
            insights.market_trend_series,
            filtered["market_trends"],
            market_names,
            selections,
        )
        return builders | {"market_trend_series": build_series}

    def close(self) -> None:
        """Release the storage used by this snapshot."""
        release_inputs(self.entries, *self.extracts.values(), *self.summaries.values())


def load_marts(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    markets: Collection[str] | None = None,
) -> LoadedMarts:
    """Load the current export in ``folder``, optionally restricted to ``markets``."""
    paths = resolve_mart_paths(spark, folder)
    marts = copy_marts(spark, paths, {"charts_enriched": ENTRY_COLUMNS}, markets)
    entries_df = marts["charts_enriched"]
    summaries = {
        name: mart for name, mart in marts.items() if name not in PARTITION_COLUMNS
    } | {
        "cells": aggregate_kpi_cells(entries_df, settings.success_cutoff),
        "moments": audio.compute_market_moments(
            audio.aggregate_track_totals(entries_df, "market", *AUDIO_FEATURES)
        ),
    }
    extracts = {
        "finalists": insights.get_top_track_candidates(marts["high_potential_tracks"]),
        "candidates": audio.sample_scatter_candidates(entries_df),
    }

    def materialize_table(name: str) -> None:
        if name in extracts:
            extracts[name] = materialize(extracts[name], name, ["market"])
        else:
            summaries[name] = pin_in_one_task(summaries[name])

    def materialize_score_tables() -> None:
        buckets_df, histogram_df = score_analysis.compute_score_distribution(entries_df)
        extracts["score_buckets"], summaries["histogram"] = buckets_df, histogram_df
        materialize_table("score_buckets")
        materialize_table("histogram")
        release(buckets_df)

    try:
        run_concurrently(
            spark,
            materialize_score_tables,
            *[partial(materialize_table, name) for name in summaries | extracts],
        )
        kpi_markets = summaries["genre_kpis"].select("market").dropna().distinct()
        kpi_markets = sorted(
            row.market for row in collect_bounded(kpi_markets, "markets")
        )
    except Exception:
        release_inputs(*marts.values(), *extracts.values(), *summaries.values())
        raise
    release_inputs(*(mart for mart in marts.values() if mart is not entries_df))
    return LoadedMarts(paths, entries_df, extracts, summaries, kpi_markets, settings)


def write_panels(
    spark: SparkSession, builders: PanelBuilders, folder: str
) -> dict[str, DataFrame]:
    """Build the panels, atomically replace the tables in ``folder``, and read them back."""
    written_panels = {}

    def write_panel(name: str, path: str) -> None:
        panel_df = builders[name]()
        panel_df.write.parquet(path)
        written_panels[name] = spark.read.schema(panel_df.schema).parquet(path)

    def write_all(version_path: str) -> None:
        run_concurrently(
            spark,
            *[
                partial(write_panel, name, f"{version_path}/{name}")
                for name in builders
            ],
        )

    OutputFolder(spark, folder).replace(write_all)
    return {name: written_panels[name] for name in builders}


def refresh_panels(
    spark: SparkSession,
    mart_folder: str,
    panel_folder: str,
    market_names: Mapping[str, str | None] | None = None,
    settings: Settings = DEFAULTS,
    selections: Selections | None = None,
) -> dict[str, DataFrame]:
    """Atomically replace all panel tables and return the written tables.

    The panels cover every subset of the markets unless ``selections`` is given.
    """
    selections = selections or enumerate_market_selections(settings.market_codes)
    with closing(load_marts(spark, mart_folder, settings)) as loaded_marts:
        builders = loaded_marts.builders(market_names or {}, selections, settings.years)
        return write_panels(spark, builders, panel_folder)


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot one filter's panels, except the sample, to one row per ``item`` and ``field``."""

    def build_field_struct(field: str, data_type: str):
        text, number = (
            (field, F.lit(None)) if data_type == "string" else (F.lit(None), field)
        )
        return F.struct(
            F.lit(field).alias("field"),
            as_column(text).cast("string").alias("text_value"),
            as_column(number).cast("double").alias("number_value"),
        )

    def unpivot_panel(name: str, key_columns: Sequence[str]) -> DataFrame:
        fields = [
            build_field_struct(*column)
            for column in panels[name].dtypes
            if column[0] not in key_columns
        ]
        item = F.concat_ws(
            "|", *[F.col(column).cast("string") for column in key_columns]
        )
        return panels[name].select(
            F.lit(name).alias("panel"), item.alias("item"), F.inline(F.array(*fields))
        )

    unpivoted_dfs = [
        unpivot_panel(name, key_columns)
        for name, key_columns in PANEL_KEYS.items()
        if name in panels
    ]
    return reduce(DataFrame.union, unpivoted_dfs)
