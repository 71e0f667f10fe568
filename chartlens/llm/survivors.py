"""Remove known duplicates from a corpus while shuffling as little text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.bloom import MAX_FILTER_BYTES
from chartlens.llm.sifting import split_possible_members
from chartlens.runtime.scratch import materialize


def filter_kept_rows(
    docs: DataFrame,
    keep_flags: DataFrame,
    doc_id: str,
    signature: Column,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that remain after deduplication, with all their columns.

    ``keep_flags`` has id, signature and kept columns, in that order, and must cover at least the
    rows that have a duplicate. At most one row is kept for each id and signature.

    A sharded Bloom filter of the ids with rows to drop selects the documents that need a join. All
    other documents bypass the join.
    """
    duplicate_keys = materialize(
        keep_flags.toDF("id", "signature", "kept")
        .groupBy(F.struct("id", "signature").alias("key"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1"),
        "losses",
    )
    id_hashes = duplicate_keys.select(F.xxhash64("key.id"))
    candidates, unaffected = split_possible_members(
        docs, F.xxhash64(doc_id), id_hashes, max_filter_bytes
    )
    join_key = F.struct(F.col(doc_id).alias("id"), signature.alias("signature"))
    deduplicated = (
        candidates.select(join_key.alias("key"), F.struct("*").alias("document"))
        .join(duplicate_keys.filter("NOT kept"), "key", "left_anti")
        .dropDuplicates(["key"])
    )
    return unaffected.union(deduplicated.select("document.*"))
