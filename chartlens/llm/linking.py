"""Turn buckets of candidate matches into connected components, using tasks of bounded size."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.primitives.components import connected_components
from chartlens.primitives.joins import HotKeys, salted_join
from chartlens.runtime.scratch import materialize, release_inputs

EDGES_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over ``range(size)``. The root of a set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, members: np.ndarray | slice = slice(None)) -> np.ndarray:
        current = self._parent[members].copy()
        while ((parents := self._parent[current]) != current).any():
            self._parent[members] = current = parents
        return current

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.roots(a), self.roots(b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(self._parent, b, a)

    def link_marked(
        self, left: np.ndarray, right: np.ndarray, mask: np.ndarray
    ) -> None:
        """Union the pairs selected by ``mask`` without building an edge list.

        Each pass merges every set that still has an outgoing edge with another set.
        """
        while (mask := mask & (self.roots(left)[:, None] != self.roots(right))).any():
            rows, columns = mask.any(axis=1), mask.any(axis=0)
            self.link(left[rows], right[mask[rows].argmax(axis=1)])
            if len(np.unique(self.roots(right[columns]))) > 1:
                self.link(left[mask[:, columns].argmax(axis=0)], right[columns])


def _with_block_ids(
    members: DataFrame, rows_to_count: DataFrame, block_rows: int, name: str
) -> DataFrame:
    hot_buckets = HotKeys(
        rows_to_count.groupBy("bucket").count(), ["bucket"], rows_per_slice=block_rows
    )
    return hot_buckets.with_slices(members, ["bucket"], name)


def assign_blocks(
    members: DataFrame, block_rows: int, settled: Column | None = None
) -> DataFrame:
    """Hash the ``node``s of each ``bucket`` into blocks of about ``block_rows`` rows.

    Each member is assigned a ``block`` and must be compared with the blocks from ``first_block`` up
    to, but excluding, ``blocks``. Two ``settled`` members need no comparison. If a bucket has many
    of them, they get separate blocks with negative ids, which are only paired with regular blocks.
    """
    settled = F.lit(False) if settled is None else settled
    node_hash = F.xxhash64("node")
    with_counts = _with_block_ids(
        members, members.filter(~settled), block_rows, "blocks"
    )
    with_counts = _with_block_ids(
        with_counts, members.filter(settled), block_rows, "extra"
    )
    has_extra = F.col("extra") > 1
    block = F.when(has_extra & settled, -1 - F.pmod(node_hash, "extra")).otherwise(
        F.pmod(node_hash, "blocks")
    )
    first_block = F.when(has_extra & ~settled, -F.col("extra")).otherwise(0)
    return with_counts.withColumns({"block": block, "first_block": first_block}).drop(
        "extra"
    )


def expand_to_tiles(blocked: DataFrame) -> DataFrame:
    """Explode the output of ``assign_blocks`` into tiles, so each pair is compared exactly once.

    A ``tile`` holds one or two blocks. With one, ``side`` is 0 and all pairs are compared. With
    two, only pairs across sides -1 and 1 are compared.
    """
    block = F.col("block")
    other_block = F.col("other")
    low = F.least(block, other_block)
    high = F.greatest(block, other_block)
    tile = F.struct("bucket", low.alias("low"), high.alias("high"))
    return (
        blocked.withColumn(
            "other", F.explode(F.sequence("first_block", F.col("blocks") - 1))
        )
        .withColumns({"tile": tile, "side": F.signum(block - other_block).cast("byte")})
        .drop("bucket", "block", "first_block", "blocks", "other")
    )


def _to_star_edges(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    union_find.link(*endpoints.reshape(2, -1))
    roots = nodes[union_find.roots()]
    return pa.table({"a": roots, "b": nodes}).filter(roots != nodes)


def label_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``component_size`` to groups of identical items.

    Each group is a ``node`` representing ``copies`` items, whose smallest id is ``first_id``.
    ``edges`` link nodes ``a`` and ``b``. Each batch of edges is first reduced to star graphs, which
    saves most iterations of the connected components algorithm.
    """
    edges = materialize(edges.select("a", "b").distinct(), "links")
    batch_id = F.pmod(
        F.xxhash64("a", "b"), F.lit(math.ceil(edges.count() / EDGES_PER_TASK) or 1)
    )
    star_edges = materialize(
        edges.groupBy(batch_id).applyInArrow(_to_star_edges, "a long, b long"), "stars"
    )
    components = connected_components(star_edges)
    linked = groups.select("node", "first_id", "copies").join(components, "node")
    linked = materialize(linked, "linked")
    release_inputs(edges, star_edges, components)

    component_stats = linked.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    labels = salted_join(
        linked.select("node", "component"), component_stats, ["component"]
    )
    return groups.join(labels.drop("component"), "node", "left").withColumns(
        {
            "component_id": F.coalesce("component_id", "first_id"),
            "component_size": F.coalesce("component_size", "copies"),
        }
    )
