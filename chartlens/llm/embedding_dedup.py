"""Near-duplicate embedding detection with binary-code filtering and exact verification.

1. Identical vectors are deduplicated into one node, which is materialized with its binary code.
2. Random-hyperplane LSH partitions a large region into cells, using enough tables that two vectors
   at the threshold share a cell with high probability. Only the codes are shuffled to the cells.
3. A dense cluster within a cell becomes its own region, with codes and cells computed relative to
   its centre. This repeats for nested clusters.
4. A pair is pruned if the upper confidence bound of its estimated similarity is below the
   threshold. Only the remaining candidates are verified against the full vectors.

Pairs are never emitted as rows: each task reports a link count and one reachable node per node.
Links within a cluster's core are counted in bulk. If nearly all pairs in a cluster are close to the
threshold, no bound can resolve them in bulk, and each pair is estimated exactly once.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.functions.columns import index_range
from chartlens.llm.binary_codes import normalize_rows
from chartlens.llm.crowds import (
    NO_BALL,
    Ball,
    fit_ball,
    deduplicate_balls,
    assign_to_balls,
)
from chartlens.llm.link_search import (
    CODE_SCHEMA,
    CORE,
    GUEST,
    MAX_PLANES,
    LinkSearchConfig,
)
from chartlens.llm.linking import assign_blocks, expand_to_tiles, label_components
from chartlens.llm.tasks import to_matrix
from chartlens.primitives.joins import HotKeys, salted_join
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import (
    materialize,
    cache_summary,
    release,
    release_inputs,
)

REGION_KEY = ["label", "dimensions", "ball"]
CODE_FIELDS = ["node", "dimensions", "signs", "factors", "offset"]
LINKS_SCHEMA = "node long, links long, root long"
# A cell is dense if it exceeds its target row count by this factor. A single LSH table may split a
# cluster by chance, so several are probed.
CROWDING, PROBED_TABLES = 4, 3
# Limits on nesting depth, dense cells per level and sampled vectors per cell. These bound the data
# that is collected and broadcast; a missed cluster only costs extra work.
MAX_LEVELS = 4
CELLS_PER_LEVEL = 128
SCOUTS_PER_CELL = 96


def _is_valid_embedding(vector: Column, label: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return label.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)


def _extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])


def _group_batch_by(
    batch: pa.RecordBatch, *columns: str
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    keys = np.column_stack([batch[name] for name in columns])
    for key in np.unique(keys, axis=0):
        yield key.tolist(), batch.filter((keys == key).all(axis=1))


def _assign_regions(
    nodes: DataFrame, balls: Sequence[Ball], link_distance: float
) -> DataFrame:
    """Return one row per node and assigned ``ball``, with ``guest`` marking non-primary regions."""
    default_region_df = nodes.withColumns(
        {"ball": F.lit(NO_BALL), "guest": F.lit(False)}
    )

    def assign_batches(batches):
        for _, group in (
            item for batch in batches for item in _group_batch_by(batch, "dimensions")
        ):
            unit_vectors = normalize_rows(to_matrix(group["vector"]))
            spaces = np.array(group["space"])
            for ball_index, row_indices, is_guest in assign_to_balls(
                unit_vectors, spaces, balls, link_distance
            ):
                assigned = group.take(row_indices).append_column(
                    "ball", np.full(len(row_indices), ball_index, "i4")
                )
                yield assigned.append_column("guest", is_guest)

    if not balls:
        return default_region_df
    return materialize(
        nodes.mapInArrow(assign_batches, default_region_df.schema), "placed-vectors"
    )


def _encode_nodes(
    nodes: DataFrame, balls: Sequence[Ball], search: LinkSearchConfig
) -> DataFrame:
    """Materialize ``CODE_SCHEMA`` columns per node and region. Only central nodes keep their vector."""

    def encode_batches(batches):
        groups = (
            item
            for batch in batches
            for item in _group_batch_by(batch, "ball", "planes", "dimensions")
        )
        for (ball_index, num_planes, _), group in groups:
            centre = 0 if ball_index == NO_BALL else balls[ball_index].centre
            unit_vectors = normalize_rows(to_matrix(group["vector"]))
            is_guest = np.array(group["guest"])
            passthrough_cols = dict(zip(group.column_names, group.columns))
            yield pa.record_batch(
                passthrough_cols
                | search.encode(unit_vectors, centre, is_guest, num_planes)
            )

    assigned_df = _assign_regions(nodes, balls, search.reach)
    large_regions = HotKeys(
        assigned_df.groupBy(REGION_KEY).count(),
        REGION_KEY,
        rows_per_slice=search.cell_rows,
    )
    with_planes_df = large_regions.with_slices(
        assigned_df, REGION_KEY, "planes"
    ).withColumn("planes", F.least(F.ceil(F.log2("planes")), F.lit(MAX_PLANES)))
    codes_df = with_planes_df.mapInArrow(
        encode_batches, _extend_schema(with_planes_df, CODE_SCHEMA)
    )
    codes_df = materialize(
        codes_df.withColumn("vector", F.when(codes_df.central, codes_df.vector)),
        "codes",
    )
    release(assigned_df)
    return codes_df


def _find_dense_balls(
    codes_df: DataFrame, nodes: DataFrame, search: LinkSearchConfig
) -> list[Ball]:
    """Fit balls to dense cells in the first LSH tables. A ball's central nodes also count as a cell."""
    is_candidate = (F.size("cells") > 0) | (F.col("ball") != NO_BALL)
    members = (
        codes_df.filter(is_candidate & (F.col("flags").bitwiseAND(GUEST | CORE) == 0))
        .select(
            "*",
            F.posexplode_outer(F.slice("cells", 1, PROBED_TABLES)).alias(
                "table", "cell"
            ),
        )
        .select(
            F.xxhash64("space", "ball", "table", "cell").alias("cell"), "node", "offset"
        )
    )
    dense_cells = (
        members.groupBy("cell")
        .count()
        .filter(F.col("count") > CROWDING * search.cell_rows)
    )
    densest_cells = cache_summary(
        dense_cells.orderBy(F.desc("count"), "cell").limit(CELLS_PER_LEVEL)
    )
    if densest_cells.isEmpty():
        return []
    dense_members = members.join(F.broadcast(densest_cells), "cell")
    sampled_members = top_k_per_group(
        dense_members, ["cell"], [F.xxhash64("node")], SCOUTS_PER_CELL
    )
    samples = nodes.join(F.broadcast(sampled_members), "node").drop("label").toArrow()
    fitted_balls = [
        fit_ball(
            space,
            normalize_rows(to_matrix(group["vector"])),
            np.median(group["offset"]),
            search.reach,
        )
        for (_, _, space), group in _group_batch_by(samples, "count", "cell", "space")
    ]
    return deduplicate_balls([ball for ball in reversed(fitted_balls) if ball])


def encode_by_region(nodes: DataFrame, search: LinkSearchConfig) -> DataFrame:
    """Encode materialized nodes, iteratively splitting dense clusters into their own regions."""
    nodes = nodes.select(
        "node", "label", "copies", "vector", F.size("vector").alias("dimensions")
    )
    nodes = nodes.withColumn("space", F.xxhash64("label", "dimensions"))
    balls = []
    codes_df = _encode_nodes(nodes, balls, search)
    for _ in range(MAX_LEVELS):
        if not (new_balls := _find_dense_balls(codes_df, nodes, search)):
            break
        release(codes_df)
        balls = new_balls + balls
        codes_df = _encode_nodes(nodes, balls, search)
    return codes_df


def _core_links(codes_df: DataFrame) -> DataFrame:
    """Count links within each core, where every node links to all other vectors of that core."""
    members = codes_df.filter(F.col("flags") == CORE).select(
        "node", "copies", *REGION_KEY
    )
    cores = members.groupBy(REGION_KEY).agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return salted_join(members, cores, REGION_KEY).selectExpr(
        "node", "total - copies AS links", "root"
    )


def build_central_tiles(codes_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign central nodes to two-block tiles so each pair with no common flag is compared once."""
    members = codes_df.filter("central").select(
        "label", "ball", *CODE_FIELDS, "flags", "copies", "vector"
    )
    rows_per_block = F.greatest(
        block_rows * F.least(128 / F.col("dimensions"), F.lit(1)), F.lit(1)
    )
    block_count_entry = F.struct(
        "flags", F.ceil(F.col("count") / rows_per_block).alias("blocks")
    )
    blocks_by_flags = F.map_from_entries(F.collect_list(block_count_entry))
    regions = materialize(
        members.groupBy(*REGION_KEY, "flags")
        .count()
        .groupBy(REGION_KEY)
        .agg(blocks_by_flags.alias("blocks"), F.sum("count").alias("count")),
        "central-blocks",
    )
    flags = F.col("flags")
    block_index = F.pmod(F.xxhash64("node"), F.col("blocks")[F.col("flags")])
    own_block = F.array(flags, block_index)
    other_block = F.array("other_flags", "other_index")
    side = (
        F.when(own_block < other_block, -1)
        .when(own_block > other_block, 1)
        .otherwise(0)
    )
    return (
        HotKeys(regions, REGION_KEY)
        .join(members, regions, REGION_KEY)
        .select("*", F.explode("blocks").alias("other_flags", "other_blocks"))
        .filter(flags.bitwiseAND(F.col("other_flags")) == 0)
        .withColumn("other_index", F.explode(index_range(F.col("other_blocks"))))
        .select(
            F.struct(
                *REGION_KEY,
                F.least(own_block, other_block),
                F.greatest(own_block, other_block),
            ).alias("tile"),
            side.cast("byte").alias("side"),
            *[*CODE_FIELDS, "flags", "copies", "vector"],
        )
    )


def build_outer_tiles(codes_df: DataFrame, block_rows: int) -> DataFrame:
    """Assign the codes of outer nodes to one tile per cell, or per block pair in an oversized cell."""
    members = codes_df.select("*", F.posexplode("cells").alias("table", "cell")).select(
        F.struct(*REGION_KEY, "table", "cell").alias("bucket"),
        F.slice("cells", 1, F.col("table")).alias("earlier_cells"),
        F.col("flags").bitwiseAND(GUEST).alias("flags"),
        *CODE_FIELDS,
    )
    return expand_to_tiles(
        assign_blocks(members, block_rows, settled=F.col("flags") == GUEST)
    )


def _find_links(nodes: DataFrame, search: LinkSearchConfig) -> DataFrame:
    """Materialize a ``node``, ``links``, ``root`` row for each tile or core where a node has links."""
    codes_df = encode_by_region(nodes, search)
    central_tiles = build_central_tiles(codes_df, search.block_rows)
    links = central_tiles.groupBy("tile").applyInArrow(
        lambda tile: search.compare(tile), LINKS_SCHEMA
    )
    if not codes_df.filter(F.size("cells") > 0).isEmpty():
        outer_tiles = build_outer_tiles(
            codes_df, min(search.block_rows, CROWDING * search.cell_rows)
        )
        candidate_schema = _extend_schema(
            outer_tiles.select("tile", "node"), "partners array<byte>"
        )
        links = links.union(
            outer_tiles.groupBy("tile")
            .applyInArrow(lambda tile: search.screen(tile), candidate_schema)
            .join(nodes.select("node", "vector", "copies"), "node")
            .groupBy("tile")
            .applyInArrow(lambda tile: search.confirm(tile), LINKS_SCHEMA)
        )
    links = materialize(links.union(_core_links(codes_df)), "vector-links")
    release_inputs(codes_df, central_tiles)
    return links


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: str | None = None,
    search: LinkSearchConfig = LinkSearchConfig(),
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Two rows are linked if their vectors have the same dimension and a double-precision cosine
    similarity of at least the threshold. If ``label`` is given, their labels must also be equal and
    non-null. Vectors that are null, empty or zero, or contain a null or non-finite value, never link.

    Each connected component is identified by its smallest id, which is the one kept; a null id is
    kept only if there is no other. Duplicate rows link to each other. Other columns are ignored,
    and empty input returns no rows.
    """
    vector_expr = embeddings[vector_col]
    label_expr = embeddings[label] if label else F.lit(0)
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), label_expr, vector_expr).alias(salt) for salt in "ab")
    )
    input_df = embeddings.select(
        embeddings[id_col].alias("id"),
        label_expr.alias("label"),
        vector_expr.alias("vector"),
        F.when(_is_valid_embedding(vector_expr, label_expr), digest).alias("digest"),
    )
    valid_df = input_df.filter(F.isnotnull("digest"))
    nodes = materialize(
        valid_df.groupBy("digest", "label", "vector")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    links = _find_links(nodes, search)
    edges = links.filter("root != node").select("root", "node").toDF("a", "b")
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    node_results = (
        label_components(nodes, edges)
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select("digest", n_links.alias("n_links"), "component_id")
    )
    valid_results = HotKeys(nodes, ["digest"], "copies").join(
        valid_df.select("id", "digest"), node_results, ["digest"]
    )
    invalid_results = input_df.filter(F.isnull("digest")).selectExpr(
        "id", "0 AS n_links", "id AS component_id"
    )
    return (
        valid_results.drop("digest")
        .unionByName(invalid_results)
        .withColumn("kept", F.equal_null("id", "component_id"))
        .withColumnRenamed("id", id_col)
    )
