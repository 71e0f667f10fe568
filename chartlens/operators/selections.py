"""Report filters: market selection, year and scope.

Reports precompute every filter combination. They aggregate per market first and then explode the
small result across the matching filters, so entries are scanned once rather than once per filter.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.functions.columns import nested_literal
from chartlens.runtime.scratch import create_local_df
from chartlens.settings import ALL, DEFAULTS

Selections = Mapping[str, Sequence[str]]

FILTERED, GLOBAL = "FILTERED", "GLOBAL"
MAX_MARKETS_FOR_ALL_SUBSETS = 8


def make_selection(markets: Sequence[str]) -> dict[str, Sequence[str]]:
    """Build a single selection of the distinct markets, with a name such as ``DE+UK``."""
    distinct_markets = tuple(dict.fromkeys(markets))
    return {"+".join(distinct_markets): distinct_markets}


def enumerate_market_selections(markets: Sequence[str]) -> dict[str, Sequence[str]]:
    """Return every non-empty subset of ``markets``. The number of subsets grows exponentially."""
    if len(markets) > MAX_MARKETS_FOR_ALL_SUBSETS:
        raise ValueError(
            f"{len(markets)} markets have too many subsets; name the selections"
        )
    sizes = range(1, len(markets) + 1)
    return {
        "+".join(subset): subset
        for size in sizes
        for subset in combinations(markets, size)
    }


DEFAULT_SELECTIONS = enumerate_market_selections(DEFAULTS.market_codes)


def explode_selections(df: DataFrame, selections: Selections) -> DataFrame:
    """Explode each row into one row per ``selection`` that includes its market."""
    names_by_market = defaultdict(list)
    for name, markets in selections.items():
        for market in markets:
            names_by_market[market].append(name)
    names = F.try_element_at(
        nested_literal(names_by_market, "map<string, array<string>>"), "market"
    )
    return df.select(F.explode(names).alias("selection"), "*")


def build_selection_table(spark: SparkSession, selections: Selections) -> DataFrame:
    """Build a lookup table with one row per ``selection`` and ``market``."""
    rows = [
        (name, market) for name, markets in selections.items() for market in markets
    ]
    return create_local_df(spark, rows, "selection string, market string")


def explode_year_filters(df: DataFrame) -> DataFrame:
    """Explode each row into two, with ``year_filter`` set to ``ALL`` and to the row's year."""
    year_filters = F.array(F.lit(ALL), F.col("year").cast("string"))
    return df.withColumn("year_filter", F.explode(year_filters))


def filter_by_scope(
    df: DataFrame,
    markets: Collection[str] | None = None,
    year: int | str | None = None,
    scope: str = FILTERED,
) -> DataFrame:
    """Filter by market and year. Scope ``GLOBAL`` ignores ``markets``; year ``ALL`` matches any."""
    if markets is not None and scope != GLOBAL:
        df = df.filter(F.col("market").isin(list(markets)))
    if year not in (None, ALL):
        df = df.filter(F.col("year") == int(year))
    return df
