"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to the upper boundary of its bucket. The boundaries are found by dynamic
programming over the length histogram, which has at most one row per possible length. Each bucket is
then split, in pseudo-random order, into batches that fill a token budget.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import (
    ColumnOrName,
    as_column,
    nested_literal,
    index_range,
)
from chartlens.llm.tasks import decode_utf8, to_utf8_bytes
from chartlens.llm.vocabulary import Vocabulary
from chartlens.llm.words import make_word_splitter
from chartlens.runtime.scratch import materialize

# Hash slices per bucket for row numbering, so that no single task sorts an entire bucket.
NUM_SLICES = 4096


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text: ColumnOrName
) -> Column:
    """Count the BPE tokens in each text, for when token ids are not needed. Null counts as 0."""
    broadcast_pieces = spark.sparkContext.broadcast(vocabulary.pieces)
    pattern = vocabulary.pattern
    split = make_word_splitter(spark, pattern)

    def build_encoder(word_pattern: str) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(broadcast_pieces.value)}
        return tiktoken.Encoding(
            "bpe", pat_str=word_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def count_tokens(text: str, encoder: tiktoken.Encoding) -> int:
        try:
            return len(encoder.encode_to_numpy(text))
        except ValueError:
            # tiktoken's own splitter fails on a run of about a million whitespace characters.
            word_encoder = build_encoder("(?s).+")
            words = decode_utf8(split([text]).values)
            return sum(len(word_encoder.encode_to_numpy(word)) for word in words)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = build_encoder(pattern)
        for texts in batches:
            yield pa.array(
                [count_tokens(text, encoder) for text in decode_utf8(texts)], pa.int64()
            )

    return count(to_utf8_bytes(text))


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` upper boundaries that minimise padding, in ascending order.

    ``histogram`` maps each length to its sequence count. Ties are broken in favour of lower
    boundaries.
    """
    lengths = [0, *sorted(histogram)]
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:])])
    # min_cost[end]: the minimum token count, including padding, for sequences up to lengths[end].
    min_cost = cumulative_counts * lengths
    backpointers = []
    for _ in range(1, min(n_buckets, len(histogram))):
        next_cost = np.zeros_like(min_cost)
        previous = np.zeros_like(min_cost)
        # Divide and conquer: the best previous boundary is monotonic in end, narrowing each search.
        ranges = [(1, len(lengths), 0, len(lengths))]
        while ranges:
            start, stop, low, high = ranges.pop()
            if start < stop:
                end = (start + stop) // 2
                candidates = slice(low, min(high, end))
                costs = (
                    min_cost[candidates]
                    + (cumulative_counts[end] - cumulative_counts[candidates])
                    * lengths[end]
                )
                next_cost[end], previous[end] = costs.min(), low + costs.argmin()
                ranges.append((start, end, low, previous[end] + 1))
                ranges.append((end + 1, stop, previous[end], high))
        min_cost = next_cost
        backpointers.append(previous)

    ends = [len(lengths) - 1]
    for previous in reversed(backpointers):
        ends.append(previous[ends[-1]])
    return [lengths[end] for end in reversed(ends) if end]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    n_segments = F.greatest(F.ceil(F.col("length") / max_length), F.lit(1))
    start = F.col("segment") * max_length
    return lengths_df.select(
        "*", F.explode(index_range(n_segments)).alias("segment")
    ).select(
        "id",
        "segment",
        start.alias("token_start"),
        F.least(F.col("length") - start, F.lit(max_length))
        .cast("int")
        .alias("n_tokens"),
    )


def _with_bucket_positions(sequences_df: DataFrame, seed: int) -> DataFrame:
    """Number the sequences in each ``bucket`` from 0, in a deterministic order set by ``seed``."""
    sort_key = F.xxhash64(F.lit(seed), "id", "segment", "n_tokens")
    sliced_df = sequences_df.withColumns(
        {"lot": sort_key, "slice": F.pmod(sort_key, F.lit(NUM_SLICES))}
    )
    running_total = F.sum("count").over(Window.partitionBy("bucket").orderBy("slice"))
    offsets_df = (
        sliced_df.groupBy("bucket", "slice").count().withColumn("end", running_total)
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy("lot", "id", "segment")
    return (
        sliced_df.withColumn("serial", F.row_number().over(slice_window))
        .join(offsets_df, ["bucket", "slice"])
        .withColumn("place", F.col("end") - F.col("count") + F.col("serial") - 1)
    )


def pack_batches(
    docs_df: DataFrame,
    length: ColumnOrName,
    doc_id: str = "doc_id",
    max_length: int = 4096,
    token_budget: int = 65_536,
    n_buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of every document to a batch. ``length`` is the document's token count.

    Each document is split into sequences of ``max_length`` plus a remainder. The result has one row
    per sequence: the id, ``segment``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot`` within the batch. A batch has at most ``token_budget`` tokens including
    padding, and only the last batch in each bucket can be partially filled.

    A document with a null or non-positive length yields one row with zero tokens and a null bucket
    and batch. Null and duplicate ids are packed like any others. Other columns are ignored.
    """
    if not (0 < max_length <= token_budget and n_buckets > 0):
        raise ValueError("Packing needs a bucket, and 0 < max_length <= token_budget")
    lengths_df = docs_df.select(
        doc_id, F.greatest(as_column(length).cast("long"), F.lit(0))
    )
    sequences_df = _split_into_sequences(
        materialize(lengths_df.toDF("id", "length"), "lengths"), max_length
    )
    non_empty_df = sequences_df.filter("n_tokens > 0")

    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, n_buckets)
    bucket_by_length = np.searchsorted(
        boundaries, range(max(boundaries, default=0) + 1)
    ).tolist()
    bucket_sizes = [0] * len(boundaries)
    for n_tokens, count in histogram.items():
        bucket_sizes[bucket_by_length[n_tokens]] += count
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_counts = (
        math.ceil(size / capacity) for size, capacity in zip(bucket_sizes, capacities)
    )

    def lookup_by_bucket(values) -> Column:
        return F.get(nested_literal(list(values), "array<long>"), "bucket")

    bucket = F.get(nested_literal(bucket_by_length, "array<int>"), "n_tokens")
    capacity = lookup_by_bucket(capacities)
    first_batch_id = lookup_by_bucket(accumulate(batch_counts, initial=0))
    packed_df = _with_bucket_positions(
        non_empty_df.withColumn("bucket", bucket), seed
    ).select(
        *sequences_df.columns,
        "bucket",
        lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (first_batch_id + F.call_function("div", F.col("place"), capacity)).alias(
            "batch_id"
        ),
        (F.col("place") % capacity).cast("int").alias("slot"),
    )
    empty_docs_df = sequences_df.filter("n_tokens = 0")
    return packed_df.unionByName(
        empty_docs_df, allowMissingColumns=True
    ).withColumnRenamed("id", doc_id)
