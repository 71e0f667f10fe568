"""The figures by which the batch job keeps poor input from passing unnoticed."""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.dates import parse_chart_date
from chartlens.functions.numbers import is_corrupt
from chartlens.functions.text import region_to_market
from chartlens.settings import AUDIO_FEATURES, CHART_RANGES, Settings
from chartlens.sources.inputs import RawInput

log = logging.getLogger(__name__)

# Corrupt values are counted where they do harm: per line, per track, or per entry that they score.
LINE_FLAGS = tuple(f"corrupt_{name}" for name in CHART_RANGES)
PER_TRACK_FLAGS = tuple(f"corrupt_{name}" for name in ("popularity", *AUDIO_FEATURES))
PER_ENTRY_FLAGS = ("corrupt_artist_followers", "corrupt_top10_dummy")
TRACK_FLAGS = (*PER_TRACK_FLAGS, *PER_ENTRY_FLAGS)


def _line_flags(lines: DataFrame, settings: Settings) -> DataFrame:
    in_markets = F.col("market_lines")
    in_years = F.col("dated_lines")
    year = F.year(parse_chart_date("chart_date"))
    analysed = year.between(settings.first_year, settings.last_year)
    return (
        lines.withColumn(
            "market_lines",
            F.isnotnull(region_to_market(F.col("region"), settings.markets)),
        )
        .withColumn("dated_lines", in_markets & analysed)
        .withColumns(
            {f"corrupt_{name}": in_years & is_corrupt(name) for name in CHART_RANGES}
        )
        .select(in_markets, in_years, *LINE_FLAGS)
    )


def input_counts(inputs: Mapping[str, RawInput], settings: Settings) -> dict[str, int]:
    """Rows and malformed records of the given inputs, and what a single pass over the lines tells.

    Unlike metrics observed along the way, these counts stay exact when a lost stage is rerun.
    """
    tables = {name: raw.rows.select() for name, raw in inputs.items()}
    if "raw_lines" in inputs:
        tables["raw_lines"] = _line_flags(inputs["raw_lines"].rows, settings)
    tables |= {
        f"malformed_{name}": raw.malformed.select() for name, raw in inputs.items()
    }
    flags = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [rows.withColumn(name, F.lit(True)) for name, rows in tables.items()],
    )
    counts = dict(
        zip(flags.columns, flags.agg(*map(F.count_if, flags.columns)).first())
    )
    if "track_database" in inputs:
        counts["id_column_missing"] = int(inputs["track_database"].lacks("uri"))
    return counts


def compute_quality_metrics(
    counts: Mapping[str, int], settings: Settings
) -> dict[str, float | None]:
    """Corrupt values, coverage and Other rates. Without entries, the rates are None."""
    entries, matched, known, latest = (
        counts[name]
        for name in (
            "charts_enriched",
            "matched_entries",
            "known_entries",
            "latest_entries",
        )
    )

    def percent(part: int, whole: int) -> float | None:
        return part / whole * 100 if whole and entries else None

    unknown_latest = latest - counts["known_latest_entries"]
    return {
        **{flag: counts[flag] for flag in (*LINE_FLAGS, *TRACK_FLAGS)},
        "matched_percent": percent(matched, entries),
        "known_genre_percent": percent(known, entries),
        "matched_other_percent": percent(matched - known, entries),
        "database_other_percent": percent(counts["other_tracks"], counts["tracks"]),
        f"other_percent_{settings.last_year}": percent(unknown_latest, latest),
        "id_column_missing": counts["id_column_missing"],
    }


def format_metrics(figures: Mapping[str, float | None]) -> str:
    """Figures as a line of text."""
    shown = {
        name: "n/a" if value is None else round(value, 1)
        for name, value in figures.items()
    }
    return "; ".join(f"{name}: {value}" for name, value in shown.items())


def log_quality_metrics(figures: Mapping[str, float | None]) -> None:
    """Log the ``measures``, with a warning for each flaw."""
    for flag in (*LINE_FLAGS, *TRACK_FLAGS):
        if figures[flag]:
            log.warning(
                "%d values of %s are corrupt",
                figures[flag],
                flag.removeprefix("corrupt_"),
            )
    if figures["id_column_missing"]:
        log.warning("The track database has no id column, so no track is known")
    log.info(
        "%s",
        format_metrics(
            {name: value for name, value in figures.items() if "percent" in name}
        ),
    )
