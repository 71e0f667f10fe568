"""Partition wide rows so that they compress well and per-task sorts stay small."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from chartlens.primitives.joins import find_hot_keys_and_row_count
from chartlens.primitives.ranking import dedup_first

# Sorting this many enriched entries takes about 250 MB.
ROWS_PER_TASK = 500_000


def _repartition_for_row_count(
    df: DataFrame, by: Sequence[str], rows: int
) -> DataFrame:
    if rows <= ROWS_PER_TASK:
        return df.repartition(*by)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(rows / ROWS_PER_TASK)), *by)


def repartition_bounded(
    df: DataFrame, by: Sequence[str], rows: int | None = None
) -> DataFrame:
    """Repartition small groups so that each task gets at most about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory that repetitive
    rows need. A join on ``by`` reuses this shuffle. ``df`` is counted unless ``rows`` is given.
    """
    rows = df.count() if rows is None else rows
    return df if rows <= ROWS_PER_TASK else _repartition_for_row_count(df, by, rows)


def dedup_clustered(df: DataFrame, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dedup_first``, keeping rows clustered by group in the shuffle and result.

    Strings repeated within a group then compress very well. ``by`` must be a prefix of ``keys``
    that leaves few distinct keys per group. Skewed groups are deduplicated before repartitioning.
    """
    hot_keys, row_count = find_hot_keys_and_row_count(df, by)
    with_slices_df = hot_keys.with_slices(df, by, "_slices")
    regular_df, skewed_df = (
        with_slices_df.filter(condition).drop("_slices")
        for condition in ("_slices = 1", "_slices > 1")
    )
    clustered_df = regular_df.union(dedup_first(skewed_df, keys)).sortWithinPartitions(
        *by
    )
    return dedup_first(_repartition_for_row_count(clustered_df, by, row_count), keys)
