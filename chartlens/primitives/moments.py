"""Means, variances and covariances of column pairs, and statistics derived from them.

Central moments are numerically stable and can be merged across groups without rescanning the rows.
Constant columns are detected by comparing min and max, because their computed variance may not be
exactly zero.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, as_column, nested_literal
from chartlens.functions.numbers import clip
from chartlens.runtime.scratch import collect_bounded

FEATURE_PAIR_KEY = ("feature_a", "feature_b")
MIN_POINTS_FOR_FIT = 3


def moment_aggregates(a: ColumnOrName, b: ColumnOrName) -> dict[str, Column]:
    """Return aggregate expressions for the moments of rows where both columns are non-null."""
    both_not_null = F.isnotnull(a) & F.isnotnull(b)
    a = F.when(both_not_null, as_column(a))
    b = F.when(both_not_null, as_column(b))
    moments = {"pairs": F.count(a), "covariance": F.covar_pop(a, b)}
    for side, values in (("a", a), ("b", b)):
        moments[f"mean_{side}"] = F.avg(values)
        moments[f"variance_{side}"] = F.var_pop(values)
        moments[f"min_{side}"] = F.min(values)
        moments[f"max_{side}"] = F.max(values)
    return moments


def moments_to_struct(moments: dict[str, Column]) -> Column:
    """Pack the moments into the struct expected by ``correlation`` and ``fit_line``."""
    return F.struct(*[moment.alias(name) for name, moment in moments.items()])


def compute_pair_moments(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``moments`` per group for each unordered feature pair, including the diagonal."""
    index_pairs = combinations_with_replacement(range(len(features)), 2)
    pairs = nested_literal(
        [{"a": a, "b": b} for a, b in index_pairs], "array<struct<a int, b int>>"
    )
    names = nested_literal(list(features), "array<string>")
    values = F.col("values")
    return (
        df.select(*by, F.array(*features).alias("values"))
        .select(*by, values, F.inline(pairs))
        .select(
            *by, "a", "b", F.get(values, "a").alias("x"), F.get(values, "b").alias("y")
        )
        .groupBy(*by, "a", "b")
        .agg(moments_to_struct(moment_aggregates("x", "y")).alias("moments"))
        .select(
            *by,
            F.get(names, "a").alias(FEATURE_PAIR_KEY[0]),
            F.get(names, "b").alias(FEATURE_PAIR_KEY[1]),
            "moments",
        )
    )


def merge_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the ``moments`` of all rows with the same ``by`` key."""
    window = Window.partitionBy(*by)
    pair_count = F.col("pairs")

    def weighted_mean(value: Column) -> Column:
        return F.sum(pair_count * value) / F.sum(pair_count)

    def mean_offset(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(pair_count * mean).over(window) / F.sum(pair_count).over(
            window
        )

    covariance = weighted_mean(
        F.col("covariance") + F.col("offset_a") * F.col("offset_b")
    )
    merged_moments = {"pairs": F.sum(pair_count), "covariance": covariance}
    for side in "ab":
        mean_squared_deviation = (
            F.col(f"variance_{side}") + F.col(f"offset_{side}") ** 2
        )
        merged_moments[f"mean_{side}"] = weighted_mean(F.col(f"mean_{side}"))
        merged_moments[f"variance_{side}"] = weighted_mean(mean_squared_deviation)
        merged_moments[f"min_{side}"] = F.min(f"min_{side}")
        merged_moments[f"max_{side}"] = F.max(f"max_{side}")
    return (
        moments_df.select(*by, "moments.*")
        .filter(pair_count > 0)
        .withColumns({"offset_a": mean_offset("a"), "offset_b": mean_offset("b")})
        .groupBy(*by)
        .agg(moments_to_struct(merged_moments).alias("moments"))
    )


def compute_weighted_pair_moments(
    df: DataFrame, by: Sequence[str], features: Sequence[str], weight_col: str
) -> DataFrame:
    """Like ``compute_pair_moments``, but with frequency weights taken from ``weight_col``.

    Rows are first grouped by weight, so Spark's unweighted aggregates apply within each group.
    """
    per_weight_df = compute_pair_moments(df, [*by, weight_col], features)
    weighted_moments = F.col("moments").withField(
        "pairs", F.col("moments.pairs") * F.col(weight_col)
    )
    return merge_moments(
        per_weight_df.withColumn("moments", weighted_moments), [*by, *FEATURE_PAIR_KEY]
    )


def _has_variance(moments: Column, side: str) -> Column:
    return moments[f"min_{side}"] < moments[f"max_{side}"]


def correlation(moments: Column) -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant."""
    stddev_product = F.sqrt(moments["variance_a"]) * F.sqrt(moments["variance_b"])
    coefficient = clip(F.try_divide(moments["covariance"], stddev_product), -1, 1)
    return F.when(
        _has_variance(moments, "a") & _has_variance(moments, "b"), coefficient
    )


def fit_line(moments: Column) -> dict[str, Column]:
    """Fit a least-squares line of b on a. Requires at least three points and a non-constant a."""
    can_fit = (moments["pairs"] >= MIN_POINTS_FOR_FIT) & _has_variance(moments, "a")
    raw_slope = F.try_divide(moments["covariance"], moments["variance_a"])
    slope = F.when(
        can_fit, F.when(_has_variance(moments, "b"), raw_slope).otherwise(0.0)
    )
    return {
        "slope": slope,
        "intercept": moments["mean_b"] - slope * moments["mean_a"],
        "r_squared": F.when(can_fit, correlation(moments) ** 2),
    }


class ScatterStats(NamedTuple):
    """Sufficient statistics for fitting a linear model to a group of rows without nulls."""

    rows: int
    means: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray


def compute_scatter_stats(
    df: DataFrame, by: str, features: Sequence[str]
) -> dict[str, ScatterStats]:
    """Collect ``ScatterStats`` for a small number of groups, ignoring rows with a missing feature."""
    num_features = len(features)
    moments_df = compute_pair_moments(df.dropna(subset=list(features)), [by], features)
    stats_by_group: dict[str, ScatterStats] = {}
    for group, feature_a, feature_b, moments in collect_bounded(
        moments_df, "pairs of features"
    ):
        if group not in stats_by_group:
            zero_arrays = (
                np.zeros(num_features),
                np.zeros((num_features, num_features)),
                np.zeros(num_features, dtype=bool),
            )
            stats_by_group[group] = ScatterStats(moments.pairs, *zero_arrays)
        stats = stats_by_group[group]
        i = features.index(feature_a)
        j = features.index(feature_b)
        stats.covariance[i, j] = stats.covariance[j, i] = moments.covariance
        if i == j:
            stats.means[i], stats.varies[i] = (
                moments.mean_a,
                moments.min_a < moments.max_a,
            )
    return dict(sorted(stats_by_group.items()))
