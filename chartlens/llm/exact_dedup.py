"""Exact deduplication in two passes over text hashes.

The first pass builds a Bloom filter of hashes that may occur more than once. The second shuffles and
groups only the rows that match the filter; all other rows are known to be unique and skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName
from chartlens.llm.bloom import MAX_FILTER_BYTES
from chartlens.llm.sifting import split_possible_duplicates
from chartlens.llm.survivors import filter_kept_rows
from chartlens.primitives.joins import HotKeys
from chartlens.runtime.scratch import materialize, release_inputs

# Matches any run of ASCII whitespace except a single space, which is already normalized.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 of text with whitespace runs collapsed. Null is treated as empty."""
    normalized = F.regexp_replace(
        F.coalesce(text, F.lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    return F.unhex(F.sha2(normalized, 256))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Rows are grouped by ``text_digest``, so null and empty texts form one group. The smallest id in
    each group is kept; a null id is kept only if there is no other. Identical rows each count
    towards the group size and get the same ``kept`` value. Other columns are ignored.

    Texts are hashed in full, regardless of length. Empty input returns no rows. The Bloom filter
    is split into as many shards of at most ``max_filter_bytes`` as the corpus requires.
    """
    digests = materialize(
        docs.select(docs[id_col].alias("id"), text_digest(text_col).alias("digest")),
        "digests",
    )
    candidates_df, unique_df = split_possible_duplicates(
        digests, F.xxhash64("digest"), max_filter_bytes
    )
    groups = materialize(
        candidates_df.groupBy("digest").agg(
            F.min("id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "copies",
    )
    grouped_df = HotKeys(groups, ["digest"], "group_size").join(
        candidates_df, groups, ["digest"]
    )
    unique_df = unique_df.withColumns({"keep_id": F.col("id"), "group_size": F.lit(1)})
    return grouped_df.unionByName(unique_df).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.equal_null("id", "keep_id").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``find_exact_duplicates``."""
    groups = find_exact_duplicates(docs, id_col, text_col, max_filter_bytes)
    keep_flags_df = groups.filter("group_size > 1").select(
        id_col, F.unhex("text_sha256"), "kept"
    )
    deduplicated_df = filter_kept_rows(
        docs, keep_flags_df, id_col, text_digest(text_col), max_filter_bytes
    )
    release_inputs(groups)
    return deduplicated_df
