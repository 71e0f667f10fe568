"""Near-duplicate text detection with SimHash, pruning candidates by the pigeonring principle.

Split a fingerprint into m segments that form a ring. If two fingerprints differ in at most t bits,
there is a starting segment from which every chain of l consecutive segments differs in at most
l * t / m bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search",
2018). Short chains provide the bucket keys that generate candidate pairs, and longer chains prune
those pairs, with no false negatives.

A very large group of near duplicates creates hot keys. Each hot key is extended using a second ring
over the bits it leaves unconstrained. At a distance of 2, at most 12 bits then remain free, so no
more than 4,096 fingerprints share a key and the work grows only linearly with the group size.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, nested_literal
from chartlens.llm.bloom import MAX_FILTER_BYTES
from chartlens.llm.linking import (
    UnionFind,
    assign_blocks,
    expand_to_tiles,
    label_components,
)
from chartlens.llm.survivors import filter_kept_rows
from chartlens.llm.tasks import map_text_bytes
from chartlens.primitives.joins import HotKeys
from chartlens.runtime.scratch import materialize, release_inputs

FINGERPRINT_BITS = 64
SEED = 42
WORDS_PER_CHUNK = 60_000
BLOCK_ROWS = 1024


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    remaining, words = text.lower().lstrip(), []
    while remaining:
        chunk = remaining.split(None, WORDS_PER_CHUNK)
        remaining = chunk.pop() if len(chunk) > WORDS_PER_CHUNK else b""
        words = words[len(words) - shingle_words + 1 :] + chunk
        shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: a strict bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A-Z are lowercased, and repeated shingles all count. A text
    shorter than a shingle is treated as one shingle. Nulls and texts without words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_text_bytes(
        text, lambda value: _fingerprint(value, shingle_words), "long"
    )


class SegmentRing:
    """A ring of fingerprint segments, with the Hamming distance budget for each chain of segments.

    Bits in ``fixed_mask`` are known to be equal and are excluded from all segments.
    """

    def __init__(self, max_distance: int, fixed_mask: int = 0):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"The bit distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )
        self.max_distance = max_distance
        num_segments = 2 * max_distance + 1
        free_bits = [
            1 << bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1
        ]
        bounds = [
            len(free_bits) * index // num_segments for index in range(num_segments + 1)
        ]
        masks = [sum(free_bits[low:high]) for low, high in zip(bounds, bounds[1:])]
        segments = np.array(masks, np.uint64).view(np.int64)
        # Both arrays are indexed by [start segment, offset from that segment].
        self._steps = np.array(
            [np.roll(segments, -start) for start in range(num_segments)]
        )
        self._chains = np.bitwise_or.accumulate(self._steps, axis=1)
        self._budgets = np.arange(1, num_segments + 1) * max_distance // num_segments

    def keys(self) -> list[dict[str, int]]:
        """Return bucket masks and their chain starts. Every linked pair agrees under some mask.

        A chain with a one-bit budget differs in at most one segment, which must come after the
        prefix whose budget is zero.
        """
        last_step = np.count_nonzero(self._budgets <= 1) - 1
        return [
            {"start": start, "mask": int(self._chains[start, last_step] & ~excluded)}
            for start, segments in enumerate(self._steps)
            for excluded in list(segments[self._budgets == 1]) or [0]
        ]

    def longer_masks(self, mask: int) -> list[int]:
        """Return extensions of ``mask``. Every linked pair that agrees on it agrees on one of them."""
        return sorted(
            {mask | key["mask"] for key in SegmentRing(self.max_distance, mask).keys()}
        )

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indexes of pairs whose chains are all within budget, excluding the full ring."""
        pairs = np.arange(len(diff_bits))
        # Among chains with the same budget, checking the longest covers the others.
        for step in np.flatnonzero(np.diff(self._budgets)):
            chain_diff = diff_bits[pairs] & self._chains[starts[pairs], step]
            pairs = pairs[
                np.bitwise_count(chain_diff.view(np.uint64)) <= self._budgets[step]
            ]
        return pairs

    def linked(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indexes of viable pairs that pass the full Hamming distance check."""
        pairs = self.viable(diff_bits, starts)
        return pairs[
            np.bitwise_count(diff_bits[pairs].view(np.uint64)) <= self.max_distance
        ]


def _link_tiles(tiles: pa.RecordBatch, ring: SegmentRing) -> pa.RecordBatch:
    """Return edges connecting the linked fingerprints in each tile, at most one per fingerprint."""
    sizes = tiles["members"].value_lengths().to_numpy()
    nodes, sides = (field.to_numpy() for field in tiles["members"].flatten().flatten())
    starts = np.repeat(tiles["start"].to_numpy(), sizes)
    ends = np.repeat(np.cumsum(sizes), sizes)
    union_find = UnionFind(len(nodes))
    active = np.arange(len(nodes))
    for offset in range(1, sizes.max(initial=0)):
        active = active[active + offset < ends[active]]
        candidates = active[sides[active] + sides[active + offset] == 0]
        matches = candidates[
            ring.linked(
                nodes[candidates] ^ nodes[candidates + offset], starts[candidates]
            )
        ]
        union_find.link(matches, matches + offset)
    roots = nodes[union_find.roots()]
    return pa.record_batch({"a": roots, "b": nodes}).filter(roots != nodes)


def _build_candidate_blocks(
    nodes: DataFrame, ring: SegmentRing, block_rows: int
) -> DataFrame:
    """Assign nodes to blocks by bucket key, replacing hot keys with longer ones."""

    def block_by_key(keyed: DataFrame) -> DataFrame:
        bucket = F.struct(
            "start", "mask", F.col("node").bitwiseAND(F.col("mask")).alias("bits")
        )
        return assign_blocks(keyed.select("node", bucket.alias("bucket")), block_rows)

    keys = nested_literal(ring.keys(), "array<struct<start: int, mask: long>>")
    blocked = block_by_key(nodes.select("node", F.inline(keys)))
    longer_masks = {key["mask"]: ring.longer_masks(key["mask"]) for key in ring.keys()}
    masks = nested_literal(longer_masks, "map<string, array<long>>")[
        F.col("bucket.mask").cast("string")
    ]
    skewed = blocked.filter("blocks > 1").withColumn("mask", F.explode(masks))
    return blocked.filter("blocks = 1").union(
        block_by_key(skewed.select("node", "bucket.start", "mask"))
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to materialized (``id``, ``fingerprint``) rows."""
    ring = SegmentRing(max_distance)
    fingerprints = fingerprints.withColumnRenamed("fingerprint", "node")
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies")
        ),
        "fingerprint-classes",
    )
    edges = (
        expand_to_tiles(_build_candidate_blocks(nodes, ring, block_rows))
        .groupBy("tile")
        .agg(F.sort_array(F.collect_list(F.struct("node", "side"))).alias("members"))
        .filter(F.size("members") > 1)
        .select("tile.bucket.start", "members")
        .mapInArrow(
            lambda batches: (_link_tiles(b, ring) for b in batches), "a long, b long"
        )
    )
    components = label_components(nodes, edges).drop("first_id", "copies")
    grouped = HotKeys(nodes, ["node"], "copies").join(
        fingerprints, components, ["node"]
    )
    return grouped.withColumnRenamed("node", "fingerprint")


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``component_id``, ``component_size`` and ``kept``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, so null and
    empty texts are all linked to each other. Each connected component is identified by its smallest
    id, which is the one kept; a null id is kept only if there is no other. Duplicate rows each
    count towards the size and get the same ``kept`` value. Other columns are ignored. Every shingle
    counts, regardless of text length. Empty input returns no rows.
    """
    fingerprints = docs.select(
        docs[doc_id].alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints, "fingerprints"), max_distance
    ).select(
        F.col("id").alias(doc_id),
        "fingerprint",
        "component_id",
        "component_size",
        F.equal_null("id", "component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each component found by ``find_near_duplicates``."""
    groups = find_near_duplicates(docs, doc_id, text, shingle_words, max_distance)
    keep_flags = groups.filter("component_size > 1").select(
        doc_id, "fingerprint", "kept"
    )
    signature = fingerprint(text, shingle_words)
    deduplicated = filter_kept_rows(
        docs, keep_flags, doc_id, signature, max_filter_bytes
    )
    release_inputs(groups)
    return deduplicated
