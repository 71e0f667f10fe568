"""Join helpers for skewed keys and missing key combinations."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.functions.columns import index_range
from chartlens.runtime.scratch import (
    SMALL_ROWS,
    create_local_df,
    cache_summary,
    release,
)

# A key with more rows than this is split into slices of about this size.
ROWS_PER_SLICE = 50_000
# Replication factor for a hot key table that is too large to broadcast.
SALT_BUCKETS = 1024


class HotKeys:
    """The skewed keys of a table, which have too many rows for a single task."""

    def __init__(
        self,
        key_counts_df: DataFrame,
        keys: Sequence[str],
        count_col: str = "count",
        rows_per_slice: int | None = None,
    ):
        """``key_counts_df`` has one row per key, with the key's row count in ``count_col``."""
        num_slices = F.ceil(F.col(count_col) / (rows_per_slice or ROWS_PER_SLICE))
        slice_counts_df = key_counts_df.select(
            F.struct(*keys).alias("_key"), num_slices.alias("_slices")
        )
        self._slices = cache_summary(slice_counts_df.filter("_slices > 1"), SMALL_ROWS)
        self._none = self._slices.isEmpty()

    def with_slices(self, rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        """Add a column with the slice count of each row's key, which is 1 unless the key is hot."""
        if self._none:
            return rows.withColumn(name, F.lit(1).cast("long"))
        join_key = F.struct(*keys).cast(self._slices.schema["_key"].dataType)
        keyed_df = rows.withColumn("_key", join_key)
        if self._slices.isLocal():
            joined_df = keyed_df.join(F.broadcast(self._slices), "_key", "left")
        else:
            replicated_df = self._slices.withColumn(
                "_lane", F.explode(index_range(SALT_BUCKETS))
            )
            keyed_df = keyed_df.withColumn(
                "_lane", F.pmod(F.hash(*rows.columns), F.lit(SALT_BUCKETS))
            )
            joined_df = keyed_df.join(replicated_df, ["_key", "_lane"], "left")
        return joined_df.select(
            *rows.columns, F.coalesce("_slices", F.lit(1)).alias(name)
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or any left join, salting hot keys to spread their distinct ``rows``.

        The salt is a hash of the row, so a retried task sends each row to the same slice.
        """
        if self._none:
            return rows.join(lookup_df, list(keys), how)
        salted_df = self.with_slices(rows, keys, "_salt").withColumn(
            "_salt", F.pmod(F.xxhash64(*rows.columns), "_salt")
        )
        replicated_df = self.with_slices(lookup_df, keys, "_salt").withColumn(
            "_salt", F.explode(index_range(F.col("_salt")))
        )
        return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys_and_row_count(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[HotKeys, int]:
    """Return a table's ``HotKeys`` and total row count, computed in a single pass."""
    is_hot = F.col("count") > ROWS_PER_SLICE
    # Collapse all non-hot keys into a single row to keep the result small.
    key_if_hot = [F.when(is_hot, F.col(name)).alias(name) for name in keys]
    key_counts_df = cache_summary(
        rows.groupBy(*keys)
        .count()
        .groupBy(is_hot.alias("_hot"), *key_if_hot)
        .agg(F.sum("count").alias("count"))
    )
    hot_keys = HotKeys(key_counts_df.filter("_hot"), keys)
    total_rows = sum(
        row_count for (row_count,) in key_counts_df.select("count").collect()
    )
    release(key_counts_df)
    return hot_keys, total_rows


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and run ``HotKeys.join``. ``rows`` is rescanned, so should be cheap to read."""
    return HotKeys(rows.groupBy(*keys).count(), keys).join(rows, lookup_df, keys, how)


def complete_combinations(
    summary_df: DataFrame, **column_values: Sequence
) -> DataFrame:
    """Return one row per combination of column values, with nulls where ``summary_df`` has none."""
    schema = StructType([summary_df.schema[name] for name in column_values])
    grid_df = create_local_df(
        summary_df.sparkSession, product(*column_values.values()), schema
    )
    return grid_df.join(summary_df, list(column_values), "left")
