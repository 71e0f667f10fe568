"""Clean and deduplicate raw chart lines into one valid entry per track, day and market."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.functions.columns import nested_literal
from chartlens.functions.dates import parse_chart_date
from chartlens.functions.numbers import clean_numeric
from chartlens.functions.text import extract_track_id, region_to_market, trim_space
from chartlens.primitives.layout import dedup_clustered
from chartlens.primitives.medians import compute_exact_medians
from chartlens.primitives.ranking import dedup_first
from chartlens.runtime.scratch import collect_bounded, materialize
from chartlens.settings import CHART_RANGES, DEFAULTS, Settings
from chartlens.sources.schemas import CHARTS_CLEAN

ENTRY_KEY = ("track_id", "chart_date", "market")
MARKET_YEAR = ("market", "year")
# These dominate the row size. Pruning them when unused makes cleaning several times cheaper.
CHART_TEXT_COLUMNS = ("region", "title", "artist", "url", "chart", "trend")


def market_pushdown_filter(markets: Mapping[str, str]) -> Column:
    """Build a coarse ``select_markets`` filter that, unlike the exact one, can be pushed down."""
    return reduce(or_, map(F.col("region").contains, markets), F.lit(False))


def select_markets(lines: DataFrame, markets: Mapping[str, str]) -> DataFrame:
    """Keep the lines whose trimmed region is in ``markets``, and add its code as ``market``."""
    region = F.col("region")
    return (
        lines.filter(market_pushdown_filter(markets))
        .withColumns(
            {"region": trim_space(region), "market": region_to_market(region, markets)}
        )
        .filter(F.isnotnull("market"))
    )


def with_chart_day(lines: DataFrame) -> DataFrame:
    """Keep the lines with a valid ``chart_date``, cast it to a date and add its ``year``."""
    chart_date = F.col("chart_date").try_cast("date")
    valid_lines = lines.filter(F.isnotnull(parse_chart_date("chart_date")))
    return valid_lines.withColumns(
        {"chart_date": chart_date, "year": F.year(chart_date)}
    )


def filter_years(lines: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Filter to an inclusive range of years and apply ``with_chart_day``."""
    # Valid date strings sort chronologically, so this range lets the scan skip whole row groups.
    in_range = F.col("chart_date").between(
        f"{first_year:04d}-01-01", f"{last_year:04d}-12-31"
    )
    return with_chart_day(lines.filter(in_range))


def parse_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter to the configured markets and years, clip numeric columns and add ``track_id``."""
    in_scope = filter_years(
        select_markets(lines, settings.markets), settings.first_year, settings.last_year
    )
    numeric_columns = {
        name: clean_numeric(name, *bounds) for name, bounds in CHART_RANGES.items()
    }
    return in_scope.withColumns(
        {**numeric_columns, "track_id": extract_track_id("url")}
    )


def first_entries(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    text: Sequence[str] = CHART_TEXT_COLUMNS,
) -> DataFrame:
    """Keep the first parsed line per track, day and market, with the listed ``text`` columns.

    Lines with a null track id or streams are retained, since they are inputs to median imputation.
    With text columns, entries are clustered by track, which greatly reduces storage and shuffle size.
    """
    columns = [
        name
        for name in CHARTS_CLEAN.names
        if name in text or name not in CHART_TEXT_COLUMNS
    ]
    parsed = parse_lines(lines, settings).select(*columns)
    if text:
        return dedup_clustered(parsed, ENTRY_KEY, ["track_id"])
    return dedup_first(parsed, ENTRY_KEY)


def fill_from_medians(
    df: DataFrame, column: str, by: Sequence[str], medians: DataFrame
) -> DataFrame:
    """Fill nulls with their group's ``median`` from a small lookup table, if it is positive."""
    median_rows = collect_bounded(
        medians.filter(F.col("median") > 0).select(*by, "median"), "medians"
    )
    key_type = StructType([df.schema[name] for name in by]).simpleString()
    # A map lookup is evaluated only for the few null values, whereas a join would probe every row.
    lookup = F.map_from_arrays(
        nested_literal(
            [dict(zip(by, row)) for row in median_rows], f"array<{key_type}>"
        ),
        nested_literal([row.median for row in median_rows], "array<double>"),
    )
    return df.withColumn(
        column, F.coalesce(column, F.try_element_at(lookup, F.struct(*by)))
    )


def impute_group_median(
    df: DataFrame, column: str = "streams", by: Sequence[str] = MARKET_YEAR
) -> DataFrame:
    """Fill nulls with the exact median of their group, if it is positive."""
    return fill_from_medians(df, column, by, compute_exact_medians(df, column, by))


def is_valid_entry() -> Column:
    """Check that an entry has non-null key columns and positive streams. Never returns null."""
    has_key = (
        F.isnotnull("track_id") & F.isnotnull("chart_date") & F.isnotnull("market")
    )
    return has_key & F.isnotnull("streams") & (F.col("streams") > 0)


def drop_invalid_rows(entries: DataFrame) -> DataFrame:
    return entries.filter(is_valid_entry())


def clean_charts(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    text: Sequence[str] = CHART_TEXT_COLUMNS,
) -> DataFrame:
    """Parse, deduplicate, impute missing streams and drop the remaining invalid rows.

    The raw lines are shuffled once; the medians and the result both read the materialized entries.
    No track is a hot key downstream, since each has at most one row per day and market.
    """
    entries = materialize(first_entries(lines, settings, text), "entries")
    return drop_invalid_rows(impute_group_median(entries))
