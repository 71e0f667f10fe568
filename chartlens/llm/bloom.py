"""Bloom filters over 64-bit hashes, built on the executors and probed without a shuffle."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.tasks import reduce_partitions

# Odd constants for multiply-shift hashing, one per probe.
HASH_MULTIPLIERS = (
    0x9E3779B97F4A7C15,
    0xBF58476D1CE4E5B9,
    0x94D049BB133111EB,
    0xD6E8FEB86659FD93,
)
BITS_PER_ROW = 12
MAX_FILTER_BYTES = 128 << 20
PART_BYTES = 256 << 10


def probe_slots(
    hashes: np.ndarray, address_bits: int, num_probes: int | None = None
) -> Iterator[np.ndarray]:
    """Yield each probe's slot indices for ``hashes`` in a filter of 2 ** ``address_bits`` slots."""
    unsigned = hashes.view(np.uint64)
    for multiplier in HASH_MULTIPLIERS[:num_probes]:
        yield ((unsigned * np.uint64(multiplier)) >> np.uint64(64 - address_bits)).view(
            np.int64
        )


def _test_bits(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7)) & 1 == 1


def _set_bits(bits: np.ndarray, slots: np.ndarray) -> None:
    np.bitwise_or.at(bits, slots >> 3, (1 << (slots & 7)).astype(np.uint8))


def _merge_filters(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    merged = first | second
    merged[1] |= first[0] & second[0]
    return merged


def _build_filter(
    hashes_df: DataFrame, min_count: int, max_bytes: int
) -> Callable[[Column], Column]:
    """Build a predicate for hashes whose slots were all hit at least ``min_count`` (1 or 2) times."""
    target_address_bits = math.ceil(math.log2(max(hashes_df.count() * BITS_PER_ROW, 8)))
    address_bits = min(target_address_bits, math.floor(math.log2(max_bytes * 8)))
    num_bytes = 1 << (address_bits - 3)

    def build_partition_filter(batches):
        seen_once, seen_twice = bitmaps = np.zeros((2, num_bytes), np.uint8)
        for batch in batches:
            probed_slots = np.concatenate(
                list(probe_slots(batch[0].to_numpy(), address_bits))
            )
            slots, counts = np.unique(probed_slots, return_counts=True)
            _set_bits(seen_twice, slots[(counts > 1) | _test_bits(seen_once, slots)])
            _set_bits(seen_once, slots)
        return np.split(bitmaps, math.ceil(num_bytes / PART_BYTES), axis=1)

    bitmap = reduce_partitions(
        hashes_df.toDF("hash"), build_partition_filter, _merge_filters
    )[:, min_count - 1].ravel()
    bitmap_bc = hashes_df.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def in_filter(values: pa.Array) -> pa.Array:
        matches = [
            _test_bits(bitmap_bc.value, slots)
            for slots in probe_slots(values.to_numpy(), address_bits)
        ]
        return pa.array(np.all(matches, axis=0))

    return in_filter


def build_membership_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a Bloom filter predicate from a single-column DataFrame of non-null hashes.

    There are no false negatives, and the false positive rate is below 1%. The filter never exceeds
    ``max_bytes``; a limit that is too small for the input only raises the false positive rate.
    """
    return _build_filter(hashes_df, 1, max_bytes)


def build_duplicate_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Callable[[Column], Column]:
    """Build a predicate like ``build_membership_filter`` for values that occur more than once."""
    return _build_filter(hashes_df, 2, max_bytes)
