"""Distributed medians for a small number of very large groups.

Spark's built-in ``median`` collects every distinct value of a group in one task. This module only
keeps a fixed-resolution histogram per group: each pass finds the bucket that contains the middle
row, and the next pass refines that bucket. Real data converges in two or three passes.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chartlens.runtime.scratch import collect_bounded, create_local_df

# The first pass aggregates every row, so it uses coarse buckets (each under one percent wide) to
# keep the shuffle small. Later passes subdivide a single bucket at a much finer resolution.
BUCKETS_PER_LOG_UNIT = 128
NUM_BUCKETS = 2**16
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    return values_df.groupBy(*keys, bucket).agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _coarse_bucket(value: Column) -> Column:
    """Return a logarithmic bucket index, which avoids an extra pass to find the value range."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def compute_value_buckets(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Precompute the first pass of ``compute_exact_medians``, for groups that are pooled repeatedly.

    Returns ``rows``, ``low``, ``high`` and ``total`` per group and ``bucket``. Nulls get their own
    bucket.
    """
    value = F.col(column).cast("double")
    return df.groupBy(*by, _coarse_bucket(value).alias("bucket")).agg(
        F.count("*").alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum(value).alias("total"),
    )


def _merge_histograms(
    histogram_df: DataFrame, pools: DataFrame, by: Sequence[str]
) -> DataFrame:
    return (
        histogram_df.join(F.broadcast(pools), list(by))
        .groupBy(*pools.drop(*by).columns, "_coarse")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
        )
    )


def _with_cumulative_counts(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_low"))
    return histogram_df.withColumn("_before", cumulative_count - F.col("_rows"))


def _locate_median_buckets(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the bucket containing each target rank, and the value if its bounds determine it."""
    position, row_count, low, high = map(F.col, ("_position", "_rows", "_low", "_high"))
    resolved_value = F.when((position == 1) | (low == high), low).when(
        position == row_count, high
    )
    return (
        histogram_df.withColumn("_position", position - F.col("_before"))
        .filter(position.between(1, row_count))
        .select(
            *by, "_side", "_coarse", position, low, high, resolved_value.alias("found")
        )
    )


def compute_exact_medians(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    num_buckets: int = NUM_BUCKETS,
    pools: DataFrame | None = None,
    first_pass: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact ``median`` of a column of finite numbers for each group that has a value.

    ``df`` is scanned once per pass, so it should be materialized. The groups must be few enough to
    collect to the driver, such as markets by years. Rows with a null grouping key are ignored.

    ``pools`` is a small table that maps groups to pools, which may overlap. If given, medians are
    computed per pool by merging the groups' histograms rather than duplicating their rows.
    ``first_pass`` accepts the precomputed output of ``compute_value_buckets`` for ``df``.
    """
    spark = df.sparkSession
    values_df = df.select(*by, F.col(column).cast("double").alias("_value")).dropna()
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")

    values_df = values_df.withColumn("_coarse", _coarse_bucket(value))
    histogram_df = _build_histogram(values_df, by, F.col("_coarse"))
    keys = list(by)
    if first_pass is not None:
        precomputed_df = first_pass.select(*by, "bucket", "rows", "low", "high")
        histogram_df = precomputed_df.dropna().toDF(*histogram_df.columns)
    if pools is not None:
        histogram_df = _merge_histograms(histogram_df, pools, by)
        keys = pools.drop(*by).columns
    median_positions = F.array(F.expr("(_size + 1) div 2"), F.expr("_size div 2 + 1"))
    histogram_df = (
        _with_cumulative_counts(histogram_df, keys)
        .withColumn("_size", F.sum("_rows").over(Window.partitionBy(*keys)))
        .select("*", F.posexplode(median_positions).alias("_side", "_position"))
    )

    medians = defaultdict(float)
    while True:
        median_buckets_df = _locate_median_buckets(histogram_df, keys)
        unresolved = []
        for row in collect_bounded(median_buckets_df, "median searches"):
            if row.found is None:
                unresolved.append(row)
            else:
                medians[row[: len(keys)]] += row.found / 2
        if not unresolved:
            break
        ranges_df = create_local_df(spark, unresolved, median_buckets_df.schema)
        ranges_df = F.broadcast(
            ranges_df if pools is None else ranges_df.join(pools, keys)
        )
        in_range_df = values_df.join(ranges_df, [*by, "_coarse"]).filter(
            value.between(low, high)
        )
        search_keys = [*keys, "_side", "_coarse", "_position"]
        bucket = F.floor((value - low) / (high - low) * num_buckets)
        histogram_df = _with_cumulative_counts(
            _build_histogram(in_range_df, search_keys, bucket), search_keys
        )

    schema = StructType(
        [
            *median_buckets_df.schema.fields[: len(keys)],
            StructField("median", DoubleType()),
        ]
    )
    return create_local_df(
        spark, [(*group, median) for group, median in medians.items()], schema
    )


def compute_approximate_medians(
    df: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Compute the approximate ``median`` of each group with a single-pass quantile sketch."""
    return df.groupBy(*by).agg(
        F.percentile_approx(column, 0.5, SKETCH_ACCURACY).alias("median")
    )
