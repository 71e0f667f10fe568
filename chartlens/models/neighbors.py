"""Exact k-nearest-neighbour search in audio feature space, without an all-pairs comparison.

A k-d tree partitions the space into cells of a few thousand tracks each. The first shuffle searches
each query point's own cell, which gives an upper bound on the distance to its neighbours. The
second shuffle sends the query point only to the cells that intersect that search radius.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.models import cells as geometry
from chartlens.models.cells import Cells, find_k_nearest, to_point_matrix
from chartlens.primitives.joins import salted_join
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import create_local_df, materialize, release

# Pickle the geometry module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(geometry)

MAX_POINTS_PER_CELL = 2048
# The tree is broadcast to all executors. At this size it takes 200 MB and holds ten billion points.
MAX_NODES = 2**24
SPLIT_CANDIDATE_TYPE = "struct<varies: boolean, spread: double, axis: int, cut: double>"
SCHEMA = "track_id string, place int, neighbor_id string, distance double"


def _group_by_point(tracks: DataFrame, max_ids: int) -> DataFrame:
    """Return one row per point with up to ``max_ids`` track ``ids``, preferring query tracks."""
    priority_order = [F.desc("wanted"), "track_id"]
    return (
        top_k_per_group(tracks, ["point"], priority_order, max_ids)
        .groupBy("point")
        .agg(F.collect_list("track_id").alias("ids"), F.max("wanted").alias("wanted"))
    )


def _assign_cells(points: DataFrame, tree: Broadcast) -> DataFrame:
    def append_cell_ids(batches):
        for batch in batches:
            cell_ids = Cells(*tree.value).containing(to_point_matrix(batch))
            yield batch.append_column("cell", pa.array(cell_ids))

    return points.mapInArrow(
        append_cell_ids, StructType([*points.schema]).add("cell", "long")
    )


def _compute_splits(
    cell_points: DataFrame, dimensions: int, max_cell_size: int
) -> pa.Table:
    """Compute a split for each oversized cell, at the mean of its highest-variance axis."""

    def build_split_candidate(axis: int) -> Column:
        value = F.col("point")[axis]
        low = F.min(value)
        mean = F.avg(value)
        high = F.max(value)
        threshold = F.when((low < mean) & (mean < high), mean).otherwise(high)
        return F.struct(low < high, F.var_pop(value), F.lit(axis), threshold).cast(
            SPLIT_CANDIDATE_TYPE
        )

    best_split = F.array_max(F.array(*map(build_split_candidate, range(dimensions))))
    cell_stats = cell_points.groupBy("cell").agg(
        F.count("*").alias("points"), best_split.alias("widest")
    )
    oversized_cells = cell_stats.filter(F.col("points") > max_cell_size)
    return oversized_cells.select("cell", "widest.axis", "widest.cut").toArrow()


def _build_kd_tree(points: DataFrame, dimensions: int, max_cell_size: int) -> Broadcast:
    """Build and broadcast a k-d tree, splitting every cell over ``max_cell_size`` on each pass."""
    cells = Cells()
    while len(cells.child) <= MAX_NODES:
        tree = points.sparkSession.sparkContext.broadcast(tuple(cells))
        splits = _compute_splits(
            _assign_cells(points.select("point"), tree), dimensions, max_cell_size
        )
        if not len(splits):
            return tree
        cells = cells.halved(*map(np.array, splits.columns))
        tree.unpersist()
    raise ValueError(
        f"The tree needs over {MAX_NODES} nodes; allow more points per cell"
    )


def _search_neighbors(cell_points: DataFrame, tree: Broadcast, k: int) -> DataFrame:
    """Return ``ids`` and ``distance`` for a superset of each query ``point``'s k nearest points."""

    def find_candidate_cells(cell: pa.Table) -> pa.Table:
        queries = cell.filter(cell["wanted"])
        query_points = to_point_matrix(cell)[np.array(cell["wanted"])]
        radii = np.full(len(queries), np.inf)
        if len(cell) >= k:
            kth_distances = np.zeros(len(queries))
            for query_idx, _, distances in find_k_nearest(
                query_points, to_point_matrix(cell), k, radii
            ):
                np.maximum.at(kth_distances, query_idx, distances)
            radii = kth_distances
        query_idx, cell_ids = Cells(*tree.value).within(query_points, radii)
        return pa.table(
            {
                "point": queries["point"].take(query_idx),
                "radius": radii[query_idx],
                "cell": cell_ids,
            }
        )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        matches = [(np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0))]
        if len(queries) and len(candidates):
            matches += find_k_nearest(
                to_point_matrix(queries),
                to_point_matrix(candidates),
                k,
                queries["radius"].to_numpy(),
            )
        query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
        point = queries["point"].take(query_idx)
        ids = candidates["ids"].take(candidate_idx)
        return pa.table({"point": point, "ids": ids, "distance": distances})

    points_by_cell = cell_points.groupBy("cell")
    return (
        points_by_cell.applyInArrow(
            find_candidate_cells, "point array<double>, radius double, cell long"
        )
        .groupBy("cell")
        .cogroup(cell_points.toDF(*cell_points.columns).groupBy("cell"))
        .applyInArrow(
            search_cell, "point array<double>, ids array<string>, distance double"
        )
    )


def find_nearest_tracks(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 5,
    max_cell_size: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest other candidates for each one whose ``track_id`` is in ``queries``."""
    query_flags = queries.select("track_id", F.lit(True).alias("wanted")).distinct()
    tracks = materialize(
        candidates.join(query_flags, "track_id", "left").fillna(False), "sounds"
    )
    # A track is its own nearest neighbour, so search for k + 1 and drop the self-match later.
    points = materialize(_group_by_point(tracks, k + 1), "points")
    if not (first_row := points.first()):
        return create_local_df(candidates.sparkSession, [], SCHEMA)

    tree = _build_kd_tree(points, len(first_row.point), max_cell_size)
    matches = _search_neighbors(
        materialize(_assign_cells(points, tree), "located"), tree, k + 1
    )
    release(points)

    distance_order = ["distance", "neighbor_id"]
    neighbor_lists = (
        top_k_per_group(
            matches.withColumn("neighbor_id", F.explode("ids")),
            ["point"],
            distance_order,
            k + 1,
        )
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.struct(*distance_order))).alias("nearest"))
    )
    other_neighbors = F.filter(
        "nearest", lambda neighbor: neighbor["neighbor_id"] != F.col("track_id")
    )
    return (
        salted_join(tracks.filter("wanted"), neighbor_lists, ["point"])
        .select(
            "track_id",
            F.posexplode(F.slice(other_neighbors, 1, k)).alias("position", "near"),
        )
        .select(
            "track_id",
            (F.col("position") + 1).alias("place"),
            "near.neighbor_id",
            "near.distance",
        )
    )
