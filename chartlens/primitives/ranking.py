"""Deduplication, top-k, row numbering and sampling for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from chartlens.functions.columns import ColumnOrName
from chartlens.runtime.scratch import broadcast_if_small, materialize, release

FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def dedup_first(df: DataFrame, keys: Sequence[str], order: str = "row_id") -> DataFrame:
    """Keep the row with the lowest ``order`` per key, treating null keys as equal.

    A heavily duplicated key is reduced to one row per task before the shuffle. ``order`` must be
    unique within a key.
    """
    non_key_fields = [field for field in df.schema if field.name not in keys]
    # A hash aggregate is twice as fast as sorting, but only supports fixed-width values.
    if all(isinstance(field.dataType, FIXED_WIDTH_TYPES) for field in non_key_fields):
        first_values = [
            F.min_by(field.name, order).alias(field.name) for field in non_key_fields
        ]
        return df.groupBy(*keys).agg(*first_values).select(*df.columns)
    return top_k_per_group(df, keys, [order], 1, "_place").drop("_place")


def first_known(column: str, order: str = "row_id") -> Column:
    """Return an aggregate that selects the non-null ``column`` value with the lowest ``order``."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(order)))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark limits each task to ``k`` rows per group before the shuffle.
    """
    if not by:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "place",
) -> DataFrame:
    """Number the rows of each group from 1, without shuffling a whole group into one task.

    The rows are range-partitioned on the full sort key, so even a group that ties on all but the
    last sort column is spread across partitions. ``order`` must be unique within a group.
    """
    sort_keys = [*by, *order]
    # Materialize first: if the input were recomputed after a failure, a floating-point sum could
    # differ slightly and move its row across a partition boundary.
    unsorted_df = materialize(df, "unsorted")
    sorted_df = (
        unsorted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_chunk": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    sorted_df = materialize(sorted_df, "sorted")
    release(unsorted_df)
    return with_row_number_from_chunks(sorted_df, by, "_chunk", "_serial", output_col)


def with_row_number_from_chunks(
    df: DataFrame, by: Sequence[str], chunk_col: str, sequence_col: str, output_col: str
) -> DataFrame:
    """Convert consecutive sequence numbers within ordered chunks into per-group row numbers."""
    preceding_chunks = (
        Window.partitionBy(*by)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows_before = F.coalesce(F.sum("_rows").over(preceding_chunks), F.lit(0))
    # A struct join key is null-safe on its fields, so groups with null keys are numbered too.
    join_key = F.struct(*by, chunk_col)
    offsets_df = (
        df.groupBy(*by, chunk_col)
        .agg(F.count("*").alias("_rows"), F.min(sequence_col).alias("_first"))
        .select(
            join_key.alias("_run"), (rows_before - F.col("_first") + 1).alias("_shift")
        )
    )
    return (
        df.withColumn("_run", join_key)
        .join(broadcast_if_small(offsets_df), "_run")
        .withColumn(output_col, F.col(sequence_col) + F.col("_shift"))
        .drop("_run", "_shift", chunk_col, sequence_col)
    )


def _sampling_order(seed: int, key: str) -> list[ColumnOrName]:
    return [F.xxhash64(F.lit(seed), key), key]


def sample_rows(
    df: DataFrame, n: int = 1000, seed: int = 42, key: str = "row_id"
) -> DataFrame:
    """Uniformly sample exactly min(n, row count) rows, determined by ``seed`` and a unique ``key``."""
    return df.orderBy(*_sampling_order(seed, key)).limit(n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], n: int = 1000, seed: int = 42, key: str = "row_id"
) -> DataFrame:
    """Apply ``sample_rows`` per group. The result contains the sample of any union of groups."""
    return top_k_per_group(df, by, _sampling_order(seed, key), n, "_place").drop(
        "_place"
    )
