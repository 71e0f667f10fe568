"""Chart history per track and market: consecutive runs and weekly momentum.

History windows are partitioned by track and market, with at most one cleaned entry per day in each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.numbers import percent
from chartlens.primitives.ranking import with_row_number

TRACK_MARKET_KEY = ("track_id", "market")


def find_chart_runs(entries: DataFrame) -> DataFrame:
    """Find runs of consecutive chart days per track and market, with peak rank and streams."""
    window = Window.partitionBy(*TRACK_MARKET_KEY)
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_key = F.unix_date("chart_date") - F.row_number().over(
        window.orderBy("chart_date")
    )
    rank_and_date = F.when(
        F.isnotnull("chart_rank"), F.struct("chart_rank", "chart_date")
    )
    runs = (
        entries.withColumn("stay", run_key)
        .groupBy(*TRACK_MARKET_KEY, "stay")
        .agg(
            F.min("chart_date").alias("run_start"),
            F.max("chart_date").alias("run_end"),
            F.min(rank_and_date).alias("peak"),
            F.sum("streams").alias("total_streams"),
        )
    )
    return runs.select(
        *TRACK_MARKET_KEY,
        "run_start",
        "run_end",
        F.row_number().over(window.orderBy("stay")).alias("run_no"),
        (F.datediff("run_end", "run_start") + 1).alias("run_days"),
        F.col("peak.chart_rank").alias("best_rank"),
        F.col("peak.chart_date").alias("peak_date"),
        "total_streams",
    )


def compute_weekly_momentum(entries: DataFrame) -> DataFrame:
    """Compute weekly streams, week-over-week growth index and rank per track and market."""
    window = Window.partitionBy(*TRACK_MARKET_KEY).orderBy("week_start")
    is_consecutive_week = F.lag("week_start").over(window) == F.date_sub(
        "week_start", 7
    )
    weekly_totals = (
        entries.groupBy(
            *TRACK_MARKET_KEY, F.trunc("chart_date", "week").alias("week_start")
        )
        .agg(
            F.count("*").cast("int").alias("chart_days"),
            F.sum("streams").alias("streams"),
        )
        .withColumn(
            "previous_streams",
            F.when(is_consecutive_week, F.lag("streams").over(window)),
        )
        .withColumn("growth_index", percent("streams", "previous_streams"))
        .fillna({"growth_index": 100.0})
    )
    return with_row_number(
        weekly_totals, ["market", "week_start"], [F.desc("streams"), "track_id"]
    )
