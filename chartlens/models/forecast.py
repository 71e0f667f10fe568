"""Forecast next year's genre shares by exponential smoothing of prior years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.operators.kpis import percent_of_total

# Weight of each year relative to the next. Genre preferences persist, so the latest year dominates.
DECAY = 0.15


def forecast_shares(
    shares: DataFrame, last_target_year: int, decay: float = DECAY
) -> DataFrame:
    """Forecast each year's shares from prior years only, and return them with the actual shares.

    ``shares`` has ``market_share_percent`` per market, year and genre. A genre is forecast once it
    has charted in the market; ``actual_share`` is null if the market has no chart data for that year.
    """
    year = F.col("year")
    target_year = F.col("target_year")
    share = F.col("market_share_percent")
    group_cols = ("market", "target_year")
    smoothed = F.sum(
        F.when(year < target_year, share * F.pow(F.lit(decay), target_year - year - 1))
    )
    has_charts = F.count("actual").over(Window.partitionBy(*group_cols)) > 0
    return (
        shares.filter(year <= last_target_year)
        .withColumn("target_year", F.explode(F.sequence(year, F.lit(last_target_year))))
        .groupBy(*group_cols, "genre")
        .agg(
            smoothed.alias("smoothed"),
            F.max(F.when(year == target_year, share)).alias("actual"),
        )
        .select(
            *group_cols,
            "genre",
            percent_of_total("smoothed", group_cols).alias("forecast_share"),
            F.when(has_charts, F.zeroifnull("actual")).alias("actual_share"),
        )
        .filter(F.isnotnull("forecast_share"))
    )
