"""Delivery delay metrics for chart lines, and reconciliation of uploaded files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.dates import LATE_THRESHOLD_DAYS, utc_day
from chartlens.functions.numbers import percent
from chartlens.operators.cleaning import ENTRY_KEY, MARKET_YEAR
from chartlens.primitives.joins import salted_join
from chartlens.runtime.scratch import materialize


def compute_delivery_delays(parsed: DataFrame, percentile: int = 99) -> DataFrame:
    """Compute the late rate and the ``percentile`` and max delay in days per market and year."""
    delay, lines = F.col("delay"), F.col("lines")
    window = Window.partitionBy(*MARKET_YEAR)
    cumulative_lines = F.sum(lines).over(window.orderBy(delay))
    total_lines = F.sum(lines).over(window)
    late_lines = F.sum(F.when(delay > LATE_THRESHOLD_DAYS, lines).otherwise(0))
    return (
        parsed.withColumn("delay", F.datediff(utc_day("delivered_at"), "chart_date"))
        .groupBy(*MARKET_YEAR, delay)
        .agg(F.count("*").alias("lines"))
        .withColumn("settled", 100 * cumulative_lines >= percentile * total_lines)
        .groupBy(*MARKET_YEAR)
        .agg(
            F.sum(lines).alias("lines"),
            percent(late_lines, F.sum(lines)).alias("late_percent"),
            F.min(F.when(F.col("settled"), delay)).alias("settled_after_days"),
            F.max(delay).alias("longest_delay"),
        )
    )


def reconcile_uploads(uploaded: DataFrame, entries: DataFrame) -> DataFrame:
    """Count each file's parsed lines that are new to, match or conflict with deduplicated entries.

    A line is counted as ``filling`` if it has a stream count and the existing entry's is null.
    """
    incoming = materialize(
        uploaded.filter(F.isnotnull("track_id"))
        .groupBy("file_id", *ENTRY_KEY, "streams")
        .agg(F.count("*").alias("lines")),
        "uploaded",
    )
    existing = entries.select(
        *ENTRY_KEY, "row_id", F.col("streams").alias("held_streams")
    )
    status = (
        F.when(F.isnull("row_id"), "new")
        .when(F.isnull("held_streams") & F.isnotnull("streams"), "filling")
        .when(F.col("held_streams") != F.col("streams"), "conflicting")
        .otherwise("confirming")
    )
    status_counts = [
        F.sum(F.when(status == name, F.col("lines")).otherwise(0)).alias(
            f"{name}_lines"
        )
        for name in ("new", "confirming", "filling", "conflicting")
    ]
    return (
        salted_join(incoming, existing, ENTRY_KEY, "left")
        .groupBy("file_id")
        .agg(*status_counts)
    )
