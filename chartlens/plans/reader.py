"""Serve successive panel queries from a single load of the marts."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.operators.selections import (
    FILTERED,
    GLOBAL,
    make_selection,
    filter_by_scope,
)
from chartlens.plans.panels import PanelBuilders, LoadedMarts, load_marts
from chartlens.runtime.concurrency import run_concurrently
from chartlens.runtime.scratch import cache_summary
from chartlens.settings import ALL, DEFAULTS, Settings
from chartlens.sources.marts import resolve_mart_paths

# The panels affected by the year filter, and the one affected by the scope filter.
YEARLY_PANELS = (
    "top_genre_shares",
    "other_share_alert",
    "market_trend_series",
    "market_trend_fallback",
)
SCOPED_PANEL = "kpi_cards"
# Maximum number of panels cached per session. The largest is the sample, with 1,000 rows.
KEPT_PANELS = 256


@dataclass(frozen=True)
class PanelFilter:
    """The markets, year and scope of a panel query.

    ``year`` applies to genre shares, the alert and the trend; if omitted, they cover all years. The
    GLOBAL scope computes the KPI cards over all stored markets.
    """

    markets: Sequence[str]
    year: int | None = None
    scope: str = FILTERED

    def __post_init__(self) -> None:
        if (
            not self.markets
            or not all(self.markets)
            or self.scope not in (FILTERED, GLOBAL)
        ):
            raise ValueError(
                f"A choice needs a market, and the scope {FILTERED} or {GLOBAL}"
            )

    @classmethod
    def from_text(cls, markets: str, year: str = ALL, scope: str = FILTERED) -> Self:
        """Parse a filter from strings: markets (``DE+BR``), year (``2020`` or ``ALL``), scope."""
        return cls(markets.split("+"), None if year == ALL else int(year), scope)

    def view_of(self, panel_name: str) -> tuple:
        """Return a panel's cache key, built from only the filter fields that affect it."""
        is_global = panel_name == SCOPED_PANEL and self.scope == GLOBAL
        markets = GLOBAL if is_global else frozenset(self.markets)
        return panel_name, markets, self.year if panel_name in YEARLY_PANELS else None


class ReaderSession:
    """Loads a mart folder once and serves any number of successive panel queries.

    Results come from the export that was current at the last load, even if a newer one has been
    published since. They remain valid after a reload and after the session is closed. A session
    restricted to ``markets`` loads only those, so it cannot serve other markets or the GLOBAL scope.
    """

    def __init__(
        self,
        spark: SparkSession,
        mart_folder: str,
        market_names: Mapping[str, str | None] | None = None,
        settings: Settings = DEFAULTS,
        markets: Collection[str] | None = None,
    ):
        self._spark = spark
        self._folder = mart_folder
        self._markets = markets
        self._names = market_names or {}
        self._load = partial(load_marts, spark, mart_folder, settings, markets)
        self._loaded: LoadedMarts | None = self._load()
        self._kept: dict[tuple, DataFrame] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Release the loaded marts and clear the panel cache."""
        loaded_marts, self._loaded, self._kept = self._loaded, None, {}
        if loaded_marts:
            loaded_marts.close()

    def reload(self) -> None:
        """Atomically switch to the current export. If loading fails, the session is unchanged."""
        new_marts = self._load()
        self.close()
        self._loaded = new_marts

    def _current(self) -> LoadedMarts:
        if self._loaded is None:
            raise ValueError("The session is closed")
        return self._loaded

    def has_newer_export(self) -> bool:
        """Return whether the batch job has published to the folder since the last load."""
        return resolve_mart_paths(self._spark, self._folder) != self._current().paths

    def plan(self, panel_filter: PanelFilter) -> PanelBuilders:
        """Return a builder per panel for a filter, so callers can compute only those they need."""
        if self._markets is not None and (
            panel_filter.scope == GLOBAL
            or not set(panel_filter.markets) <= set(self._markets)
        ):
            raise ValueError(f"This session has loaded only {', '.join(self._markets)}")
        years = [panel_filter.year] if panel_filter.year else []
        builders = self._current().builders(
            self._names, make_selection(panel_filter.markets), years
        )
        column_filters = {
            "scope": panel_filter.scope,
            "year_filter": str(panel_filter.year or ALL),
        }

        def build_filtered_panel(name: str) -> DataFrame:
            panel_df = builders[name]()
            for column in column_filters.keys() & panel_df.columns:
                panel_df = panel_df.filter(F.col(column) == column_filters[column])
            if name == "market_trend_fallback":
                panel_df = filter_by_scope(panel_df, year=panel_filter.year)
            return panel_df.drop("selection", *column_filters)

        return {name: partial(build_filtered_panel, name) for name in builders}

    def answer(self, panel_filter: PanelFilter) -> dict[str, DataFrame]:
        """Return all panels for a filter, without recomputing or rescaling scores.

        Panels are held in an LRU cache, so changing the year or scope recomputes only those affected.
        """
        builders = self.plan(panel_filter)

        def get_or_compute(name: str) -> DataFrame:
            cached_df = self._kept.pop(panel_filter.view_of(name), None)
            return cache_summary(builders[name]()) if cached_df is None else cached_df

        panels = run_concurrently(
            self._spark, *[partial(get_or_compute, name) for name in builders]
        )
        lru_items = [
            *self._kept.items(),
            *zip(map(panel_filter.view_of, builders), panels),
        ]
        self._kept = dict(lru_items[-KEPT_PANELS:])
        return dict(zip(builders, panels))


def query_panels(
    spark: SparkSession,
    mart_folder: str,
    markets: Sequence[str],
    year: int | None = None,
    scope: str = FILTERED,
    market_names: Mapping[str, str | None] | None = None,
    settings: Settings = DEFAULTS,
) -> dict[str, DataFrame]:
    """Return the panels for a single ``PanelFilter``, loading only the markets it needs."""
    panel_filter = PanelFilter(markets, year, scope)
    required_markets = markets if scope == FILTERED else None
    with ReaderSession(
        spark, mart_folder, market_names, settings, required_markets
    ) as session:
        return session.answer(panel_filter)
