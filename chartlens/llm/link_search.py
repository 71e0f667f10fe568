"""Executor-side steps for finding links (similar pairs) among the vectors of one region.

All steps work on residuals: a vector's offset from the centre of its region. The binary code
encodes the residual's direction, and its norm is kept as an extra correction factor. The tighter a
cluster is, the tighter the confidence bounds on its similarity estimates.

The larger a vector's residual, the smaller the angle to any vector it links with, and the fewer
random-hyperplane LSH tables it needs. Vectors too close to the centre to benefit from LSH are
compared by brute force, with each other and with the outer vectors within linking distance.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from chartlens.llm.binary_codes import Codec, Codes, normalize_rows
from chartlens.llm.crowds import DISTANCE_TOLERANCE
from chartlens.llm.linking import UnionFind
from chartlens.llm.tasks import to_list_array, to_matrix

CODE_SCHEMA = """signs array<long>, factors array<float>, offset float, flags int, central boolean,
    cells array<int>"""
# The central pass skips pairs that share a flag. GUEST vectors are compared in their primary region,
# OUTER vectors in their LSH cells, and CORE vectors (within half the linking distance) always link.
GUEST, OUTER, CORE = 1, 2, 4
MAX_PLANES, MAX_TABLES = 31, 1024
PAIRS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class LinkSearchConfig:
    """Similarity threshold, error bounds and work unit sizes for the link search.

    A pair at the threshold shares no LSH cell with probability ``miss_rate``, and is pruned only if
    its estimate is over ``confidence`` standard deviations too low. Closer pairs are less likely to
    be missed. A block holds about ``block_rows`` vectors of up to 128 dimensions, and fewer at
    higher dimensions.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    confidence: float = 6.0
    cell_rows: int = 512
    block_rows: int = 8192
    seed: int = 0
    _codecs: dict[int, Codec] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("The threshold and the miss rate must lie between 0 and 1")

    @property
    def reach(self) -> float:
        """The maximum Euclidean distance at which two unit vectors link."""
        return math.sqrt(2 - 2 * self.threshold)

    def _codec(self, dimensions: int) -> Codec:
        if dimensions not in self._codecs:
            self._codecs[dimensions] = Codec(dimensions, self.seed)
        return self._codecs[dimensions]

    def tables(self, planes: int, residual_norms: np.ndarray) -> np.ndarray:
        """Return the number of LSH tables needed to meet the miss rate at each residual norm."""
        collision_prob = (1 - np.arcsin(self.reach / residual_norms) / np.pi) ** planes
        return np.ceil(math.log(self.miss_rate) / np.log1p(-collision_prob)).astype(
            np.int32
        )

    def outer_limit(self, planes: int) -> float:
        """Return the residual norm from which LSH cuts candidates to at most half the region."""
        collision_prob = 1 - self.miss_rate ** (1 / min(2**planes / 2, MAX_TABLES))
        angle = math.pi * (1 - collision_prob ** (1 / planes)) if planes else 0
        return (
            self.reach / math.sin(min(angle, math.pi / 2)) + DISTANCE_TOLERANCE
            if angle
            else math.inf
        )

    def _cells(
        self, residuals: np.ndarray, table_counts: np.ndarray, planes: int
    ) -> pa.ListArray:
        rng = np.random.default_rng([self.seed, 1])
        bit_weights = 1 << np.arange(planes)
        cells = np.zeros((len(residuals), table_counts.max()), np.int32)
        for table in cells.T:
            table[:] = (
                residuals @ rng.standard_normal((residuals.shape[1], planes)) > 0
            ) @ bit_weights
        used_cells = cells[np.arange(cells.shape[1]) < table_counts[:, None]]
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(table_counts)], used_cells)

    def encode(
        self,
        unit_vectors: np.ndarray,
        centre: np.ndarray | int,
        is_guest: np.ndarray,
        planes: int,
    ) -> dict[str, pa.Array]:
        """Encode unit vectors from one region into the columns of ``CODE_SCHEMA``."""
        residuals = unit_vectors - centre
        limit = self.outer_limit(planes)
        norms = np.linalg.norm(residuals, axis=1)
        directions = normalize_rows(
            np.where(norms[:, None] > 0, residuals, unit_vectors)
        )
        codes = self._codec(unit_vectors.shape[1]).encode(directions)
        is_outer = norms >= limit
        is_core = ~is_guest & (norms <= self.reach / 2 - DISTANCE_TOLERANCE)
        table_counts = np.zeros(len(unit_vectors), np.int32)
        table_counts[is_outer] = self.tables(planes, norms[is_outer])
        return {
            "signs": to_list_array(codes.signs),
            "factors": to_list_array(codes.factors),
            "offset": pa.array(norms, pa.float32()),
            "flags": pa.array(
                GUEST * is_guest + OUTER * is_outer + CORE * is_core, pa.int32()
            ),
            "central": pa.array(norms <= limit + self.reach + DISTANCE_TOLERANCE),
            "cells": self._cells(residuals, table_counts, planes),
        }

    def undecided(self, tile: pa.Table):
        """Yield a tile's candidate pairs in chunks of (left rows, right rows, mask).

        The mask selects the pairs whose upper confidence bound reaches the threshold.
        """
        codes = Codes(to_matrix(tile["signs"]), to_matrix(tile["factors"]))
        codec = self._codec(tile["dimensions"][0].as_py())
        sides, flags, norms = (
            np.array(tile[name]) for name in ("side", "flags", "offset")
        )
        (x, x_noise), (y, y_noise) = codec.restore(codes, 0), codec.restore(codes, 1)
        min_cosine = max(
            1 - self.reach**2 / (2 * float(norms.min()) ** 2 + DISTANCE_TOLERANCE**2), 0
        )
        margin = self.confidence * codec.deviation(x_noise, y_noise.max(), min_cosine)
        # Augment the vectors so that a dot product is the upper bound of (reach^2 - |a - b|^2) / 2.
        half_sq_norms = norms**2 / 2
        half_sq_reach = self.reach**2 / 2 + DISTANCE_TOLERANCE
        x = np.c_[
            x * norms[:, None],
            margin * norms,
            half_sq_reach - half_sq_norms,
            np.ones_like(half_sq_norms),
        ]
        y = np.c_[
            y * norms[:, None], norms, np.ones_like(half_sq_norms), -half_sq_norms
        ]

        all_left = np.flatnonzero(sides <= 0)
        all_right = np.flatnonzero(sides >= 0)
        n_chunks = math.ceil(len(all_left) * len(all_right) / PAIRS_PER_CHUNK)
        for left in np.array_split(all_left, n_chunks) if n_chunks else ():
            right = all_right if sides.any() else all_right[left[0] :]
            mask = x[left] @ y[right].T >= 0
            if flags.any():
                mask &= (flags[left, None] & flags[right]) == 0
            yield left, right, mask if sides.any() else np.triu(mask, 1)

    def _recomputed(self, tile: pa.Table, chunks) -> pa.Table:
        """Verify candidate pairs by exact cosine similarity.

        Return each linked node with its neighbour count (including duplicates) and component root.
        """
        unit_vectors = normalize_rows(to_matrix(tile["vector"]))
        copies = np.array(tile["copies"], np.float64)
        union_find = UnionFind(len(tile))
        link_counts = np.zeros(len(tile))
        for left, right, mask in chunks:
            rows = np.flatnonzero(mask.any(axis=1))
            columns = np.flatnonzero(mask.any(axis=0))
            left = left[rows]
            right = right[columns]
            mask = mask[rows].take(columns, axis=1)
            is_linked = mask & (
                unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            )
            adjacency = is_linked.astype(np.float64)
            link_counts[left] += adjacency @ copies[right]
            link_counts[right] += copies[left] @ adjacency
            union_find.link_marked(left, right, is_linked)
        result = {"node": tile["node"], "links": link_counts.astype(np.int64)}
        return pa.table(
            result | {"root": tile["node"].take(union_find.roots())}
        ).filter(link_counts > 0)

    def compare(self, tile: pa.Table) -> pa.Table:
        """Combine ``screen`` and ``confirm`` for a tile that already includes its full vectors."""
        tile = tile.sort_by("node")
        return self._recomputed(tile, self.undecided(tile))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the nodes in candidate pairs, each with a ``partners`` bitmap over those nodes.

        A pair is only emitted for the first LSH table in which it collides, so it is counted once.
        """
        tile = tile.sort_by("node")
        pairs = [np.empty((2, 0), np.int32)]
        earlier_cells = to_matrix(tile["earlier_cells"]).T
        for left, right, mask in self.undecided(tile):
            rows, columns = np.divmod(np.flatnonzero(mask), len(right))
            candidates = np.array([left[rows], right[columns]], np.int32)
            for cells in earlier_cells if candidates.size else ():
                candidates = candidates[:, np.not_equal(*cells[candidates])]
            pairs.append(candidates)

        candidate_rows, inverse = np.unique(np.hstack(pairs), return_inverse=True)
        a, b = inverse.reshape(2, -1)
        bitmaps = np.zeros(
            (len(candidate_rows), math.ceil(len(candidate_rows) / 8)), np.uint8
        )
        np.bitwise_or.at(bitmaps, (a, b >> 3), (128 >> (b & 7)).astype(np.uint8))
        partners = to_list_array(bitmaps.view(np.int8))
        return (
            tile.select(["tile", "node"])
            .take(candidate_rows)
            .append_column("partners", partners)
        )

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return the exact links of a screened tile whose full vectors have been fetched."""
        tile, all_rows = tile.sort_by("node"), np.arange(len(tile))
        bitmaps = to_matrix(tile["partners"]).view(np.uint8)
        chunks = (
            (
                left,
                all_rows,
                np.unpackbits(bitmaps[left], axis=1, count=len(tile)).view(bool),
            )
            for left in np.array_split(
                all_rows, math.ceil(len(tile) ** 2 / PAIRS_PER_CHUNK)
            )
        )
        return self._recomputed(tile, chunks)
