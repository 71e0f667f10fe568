"""The geometry that tasks need to search a space cell by cell."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Room for rounding error when squared distances are compared with a bound.
DISTANCE_TOLERANCE = 1e-12
QUERY_BATCH_SIZE = 256


def to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ``point`` of one or more rows."""
    return np.asarray(pc.list_flatten(rows["point"])).reshape(len(rows), -1)


class Cells(NamedTuple):
    """Boxes that tile the space, as a binary tree. A node's children are ``child`` below ``cut`` on
    ``axis`` and ``child + 1`` from there on; a node without any is a cell."""

    axis: np.ndarray = np.zeros(1, np.int8)
    cut: np.ndarray = np.zeros(1)
    child: np.ndarray = np.zeros(1, np.int32)

    def halved(self, cells: np.ndarray, axes: np.ndarray, cuts: np.ndarray) -> "Cells":
        """The tree with some of its cells cut in two."""
        grown = Cells(*(np.pad(column, (0, 2 * len(cells))) for column in self))
        grown.axis[cells], grown.cut[cells] = axes, cuts
        grown.child[cells] = np.arange(len(self.child), len(grown.child), 2)
        return grown

    def containing(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        while (first := self.child[nodes]).any():
            in_second = points[rows, self.axis[nodes]] >= self.cut[nodes]
            nodes = np.where(first > 0, first + in_second, nodes)
        return nodes

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each point's index with every cell that reaches into its radius."""
        rows, nodes = np.arange(len(points)), np.zeros(len(points), dtype=int)
        gaps, found = np.zeros_like(points), [(rows[:0], nodes[:0])]
        while len(rows):
            near = (gaps**2).sum(axis=1) <= radii[rows] ** 2 + DISTANCE_TOLERANCE
            is_cell = self.child[nodes] == 0
            found.append((rows[near & is_cell], nodes[near & is_cell]))
            rows, nodes, gaps = (
                column[near & ~is_cell] for column in (rows, nodes, gaps)
            )
            beyond = points[rows, self.axis[nodes]] - self.cut[nodes]
            across = gaps.copy()
            across[np.arange(len(rows)), self.axis[nodes]] = beyond
            nodes = np.r_[
                self.child[nodes] + (beyond >= 0), self.child[nodes] + (beyond < 0)
            ]
            rows, gaps = np.r_[rows, rows], np.r_[gaps, across]
        return tuple(np.concatenate(part) for part in zip(*found))


def find_k_nearest(probes: np.ndarray, points: np.ndarray, k: int, radii: np.ndarray):
    """Yield probe indexes, point indexes and distances of the ``k`` nearest points, and those tied
    with them, within each probe's radius."""
    lengths = (points**2).sum(axis=1)
    last = min(k, len(points)) - 1
    for start in range(0, len(probes), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        squared = (-2 * probes[batch]) @ points.T
        squared += lengths
        squared += (probes[batch] ** 2).sum(axis=1)[:, None]
        bounds = np.minimum(
            np.partition(squared, last, axis=1)[:, last], radii[batch] ** 2
        )
        rows, columns = np.nonzero(squared <= bounds[:, None] + DISTANCE_TOLERANCE)
        yield rows + start, columns, np.linalg.norm(
            probes[batch][rows] - points[columns], axis=1
        )
