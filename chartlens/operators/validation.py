"""Validation checks that a KPI table must pass before it is published."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.numbers import round_for_comparison
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.kpis import KPI_KEY
from chartlens.runtime.scratch import create_local_df

CHECKS = (
    "unique_cells",
    "share_total",
    "growth_varies",
    "base_growth",
    "potential_range",
)

# Tolerance for rounded shares summing to 100, and the highest plausible potential score.
SHARE_TOTAL_RANGE = (99.8, 100.2)
MAX_POTENTIAL = 150.0


def _build_check_results(
    df: DataFrame,
    check_name: str,
    observed: Column,
    is_valid: Column,
    checked: Column | None = None,
) -> DataFrame:
    key_cols = [name for name in KPI_KEY if name in df.columns]
    return df.select(
        F.lit(check_name).alias("check_name"),
        *key_cols,
        (F.lit(1) if checked is None else checked).cast("long").alias("checked"),
        observed.cast("double").alias("observed"),
        (~is_valid).alias("violated"),
    )


def _run_all_checks(kpis: DataFrame, base_year: int) -> DataFrame:
    """Return each check's results at its own grain: cell, market-year or whole table."""
    value, growth, potential = map(
        F.col, ("value", "index_growth", "market_potential_score")
    )
    share_total = F.coalesce(
        round_for_comparison(F.sum("market_share_percent")), F.lit(0.0)
    )

    key_counts = kpis.groupBy(*KPI_KEY).agg(F.count("*").alias("value"))
    share_totals = kpis.groupBy(*MARKET_YEAR).agg(share_total.alias("value"))
    growth_stats = kpis.agg(
        F.count("*").alias("rows"), F.count_distinct(growth).alias("value")
    )
    base_year_cells = kpis.filter(F.col("year") == base_year)
    results = [
        _build_check_results(key_counts, "unique_cells", value, value == 1),
        _build_check_results(
            share_totals, "share_total", value, value.between(*SHARE_TOTAL_RANGE)
        ),
        _build_check_results(
            growth_stats, "growth_varies", value, value >= 2, checked=F.col("rows")
        ),
        _build_check_results(
            base_year_cells, "base_growth", growth, growth.eqNullSafe(100.0)
        ),
        _build_check_results(
            kpis, "potential_range", potential, potential <= MAX_POTENTIAL
        ),
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )


def validate_kpis(kpis: DataFrame, base_year: int) -> DataFrame:
    """Summarize each check: items checked, violations, maximum observed value and ``passed``.

    Cells must be unique, shares must sum to 100 per market-year, growth must vary and be exactly
    100 in the base year, and potential must not exceed ``MAX_POTENTIAL``. ``kpis`` is scanned once
    per check.
    """
    placeholder_rows = create_local_df(
        kpis.sparkSession,
        [(name, 0) for name in CHECKS],
        "check_name string, checked long",
    )
    return (
        _run_all_checks(kpis, base_year)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(
            F.sum("checked").alias("checked"),
            F.count_if("violated").alias("violations"),
            F.max(F.when(F.col("checked") > 0, F.col("observed"))).alias("observed"),
        )
        .withColumn("passed", F.col("violations") == 0)
    )


def find_kpi_violations(kpis: DataFrame, base_year: int) -> DataFrame:
    """Return every violation with the failing cell or market-year and the observed value."""
    violations = _run_all_checks(kpis, base_year).filter("violated")
    return violations.select("check_name", *KPI_KEY, "observed")
