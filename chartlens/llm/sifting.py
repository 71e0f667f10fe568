"""Split a DataFrame with a Bloom filter of any size, without shuffling its rows.

A filter that exceeds its size limit is sharded by hash prefix. Shards are built sequentially and
broadcast separately. Rows are written partitioned by shard, so they are scanned once across all
shards, and each task fetches only the filter shard that its rows need.
"""

import math
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.bloom import (
    BITS_PER_ROW,
    MAX_FILTER_BYTES,
    build_membership_filter,
    build_duplicate_filter,
)
from chartlens.runtime.scratch import materialize, release_inputs

# Each shard costs a few Spark jobs, so smaller shards are not worth the overhead.
MIN_SHARD_ROWS = 1000
# Limit the number of output files: each write task produces one file per shard.
MAX_WRITERS = 2048


class FilterSplit(NamedTuple):
    """The rows flagged by a filter and the remaining rows, both with the input schema."""

    flagged: DataFrame
    rest: DataFrame


def count_shards(num_rows: int, max_bytes: int) -> int:
    """Return how many filters of at most ``max_bytes`` keep the false positive rate under 1%."""
    capacity = 2 ** math.floor(math.log2(max_bytes * 8)) // BITS_PER_ROW
    return math.ceil(num_rows / max(capacity, MIN_SHARD_ROWS)) or 1


def _shard_id(hash_col: Column, num_shards: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(hash_col, 33) * num_shards, 31)


def _partition_by_shard(
    df: DataFrame, hash_col: Column, num_shards: int
) -> list[DataFrame]:
    if num_shards == 1:
        return [df]
    with_shard = df.select(
        F.struct("*").alias("row"), _shard_id(hash_col, num_shards).alias("shard")
    )
    partitioned = materialize(with_shard.coalesce(MAX_WRITERS), "shards", ["shard"])
    return [
        partitioned.filter(F.col("shard") == shard).select("row.*")
        for shard in range(num_shards)
    ]


def _split_by_filters(filters: Iterable[tuple[DataFrame, Column]]) -> FilterSplit:
    splits = [
        (df.filter(predicate), df.filter(~predicate)) for df, predicate in filters
    ]
    return FilterSplit(*(reduce(DataFrame.union, dfs) for dfs in zip(*splits)))


def split_possible_duplicates(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> FilterSplit:
    """Flag all rows with a duplicate 64-bit hash, with a false positive rate under 1%.

    ``df`` should be materialized.
    """
    shards = _partition_by_shard(df, hash_col, count_shards(df.count(), max_bytes))
    return _split_by_filters(
        (s, build_duplicate_filter(s.select(hash_col), max_bytes)(hash_col))
        for s in shards
    )


def _with_file_names(df: DataFrame) -> tuple[DataFrame, Column]:
    try:
        return df, df.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return _with_file_names(materialize(df, "unsifted"))


def split_possible_members(
    df: DataFrame,
    hash_col: Column,
    members: DataFrame,
    max_bytes: int = MAX_FILTER_BYTES,
) -> FilterSplit:
    """Flag all rows whose hash is in ``members``, with a false positive rate under 2%.

    ``members`` should be a single materialized column of hashes.

    The rows may be far too wide to rewrite by shard, so only their hashes are partitioned, to find
    which files contain members. Each group of files then gets a filter of its own members and is
    read in place. Input that is not file-backed is materialized first.
    """

    def build_filter(
        probe_df: DataFrame, probe_hash: Column, build_df: DataFrame
    ) -> tuple[DataFrame, Column]:
        return probe_df, build_membership_filter(build_df.select("hash"), max_bytes)(
            probe_hash
        )

    members = members.toDF("hash")
    stored_hash = F.col("hash")
    num_shards = count_shards(members.count(), max_bytes)
    if num_shards == 1:
        return _split_by_filters([build_filter(df, hash_col, members)])

    df, file_name = _with_file_names(df)
    file_hash = F.xxhash64(file_name)
    probe_shards = _partition_by_shard(
        df.select(hash_col.alias("hash"), file_hash.alias("file")),
        stored_hash,
        num_shards,
    )
    member_shards = _partition_by_shard(members, stored_hash, num_shards)
    matches = _split_by_filters(
        build_filter(probe, stored_hash, build)
        for probe, build in zip(probe_shards, member_shards)
    ).flagged
    file_groups = _partition_by_shard(matches, F.col("file"), num_shards)

    def iter_group_filters() -> Iterable[tuple[DataFrame, Column]]:
        for group_id, group_members in enumerate(file_groups):
            # A group with too many members for one filter is scanned once per filter.
            num_passes = count_shards(group_members.count(), max_bytes)
            group_df = df.filter(_shard_id(file_hash, num_shards) == group_id)
            for pass_id in range(num_passes):
                pass_df = group_df.filter(_shard_id(hash_col, num_passes) == pass_id)
                yield build_filter(
                    pass_df,
                    hash_col,
                    group_members.filter(_shard_id(stored_hash, num_passes) == pass_id),
                )

    result = _split_by_filters(iter_group_filters())
    release_inputs(*probe_shards, *member_shards, *file_groups)
    return result
