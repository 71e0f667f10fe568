import math

import numpy as np
import pyarrow as pa
import pytest

from chartlens.llm import queries
from chartlens.llm.binary_codes import Codec, normalize_rows
from chartlens.llm.embedding_dedup import (
    build_central_tiles,
    encode_by_region,
    find_near_duplicate_vectors,
    build_outer_tiles,
)
from chartlens.llm.link_search import CORE, GUEST, OUTER, LinkSearchConfig
from chartlens.llm.linking import assign_blocks, expand_to_tiles
from chartlens.runtime.scratch import create_local_df, materialize
from tests.llm.support import reference_components, with_clashing_columns
from tests.support import read_raw_rows, rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def reference_dedup(ids, vectors, labels, threshold=0.98):
    unit_vectors = normalize_rows(np.array(vectors, np.float32))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels == labels[:, None]
    )
    components = reference_components(ids, adjacency)
    nodes = zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components)
    return sorted(
        (i, degree, component, i == component) for i, degree, component in nodes
    )


def sample_at_cosine(rng, unit_vectors, cosines):
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def sample_cluster(rng, centre, size: int, cosines):
    return sample_at_cosine(rng, np.repeat(centre, size, axis=0), cosines)


def make_nodes_df(spark, vectors, labels=0):
    columns = {"node": np.arange(len(vectors)), "vector": vectors.tolist()}
    columns |= {"label": np.resize(labels, len(vectors)), "copies": [1] * len(vectors)}
    return materialize(spark.createDataFrame(pa.table(columns)), "nodes")


def test_query_matches_brute_force(spark, sample_dir):
    records = [row.values() for row in read_raw_rows(sample_dir, "embeddings")]
    assert rows(queries.embedding_groups(spark, sample_dir)) == reference_dedup(
        *zip(*records)
    )


def test_full_recall_with_many_cells_and_near_duplicate_cluster(spark, salting):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.standard_normal((400, 64)))
    borderline = sample_at_cosine(
        rng, base_vectors[:300], rng.uniform(0.975, 0.985, 300)
    )
    cluster = sample_at_cosine(
        rng, np.repeat(base_vectors[:1], 350, axis=0), rng.uniform(0.98, 1, 350)
    )
    vectors = np.vstack(
        [base_vectors, borderline * 7, cluster, base_vectors[:5], base_vectors[:5]]
    )
    labels = [*range(400), *range(300), *[0] * 350, *range(5), *range(5)]
    labels, ids = [label % 2 for label in labels], rng.permutation(
        len(vectors)
    ).tolist()

    df = create_local_df(spark, zip(ids, vectors.tolist(), labels), SCHEMA)
    config = LinkSearchConfig(cell_rows=20, block_rows=100)
    expected = reference_dedup(ids, vectors, labels)
    assert sum(degree for _, degree, *_ in expected) > 10_000
    assert (
        rows(find_near_duplicate_vectors(df, label="label", search=config)) == expected
    )


def test_adjacent_dense_clusters_with_border_points_and_mixed_labels(spark, salting):
    rng = np.random.default_rng(3)
    first_centre = normalize_rows(rng.standard_normal((1, 8)))
    centres = np.vstack(
        [
            first_centre,
            sample_at_cosine(rng, np.repeat(first_centre, 3, axis=0), [0.97, 0.9, 0]),
        ]
    )
    core_points = sample_at_cosine(
        rng, np.repeat(centres, 200, axis=0), rng.uniform(0.994, 1, 800)
    )
    border_points = sample_at_cosine(
        rng, np.repeat(centres, 40, axis=0), rng.uniform(0.96, 0.994, 160)
    )
    vectors = np.vstack([core_points, border_points, core_points[::50]])
    labels = rng.choice(2, len(vectors)).tolist()
    ids = rng.permutation(len(vectors)).tolist()

    df = create_local_df(spark, zip(ids, vectors.tolist(), labels), SCHEMA)
    config = LinkSearchConfig(cell_rows=16, block_rows=40)
    core_df = encode_by_region(make_nodes_df(spark, vectors, labels), config).filter(
        f"flags = {CORE}"
    )
    assert len(set(rows(core_df, "ball"))) > 2
    result = find_near_duplicate_vectors(df, label="label", search=config)
    assert rows(result) == reference_dedup(ids, vectors, labels)


@pytest.mark.parametrize(
    ("dimensions", "threshold"), [(3, 0.9995), (6, 0.99), (48, 0.98)]
)
def test_full_recall_at_nested_cluster_boundaries(spark, dimensions, threshold):
    rng = np.random.default_rng(dimensions)
    centre = normalize_rows(rng.standard_normal((1, dimensions)))
    outer = sample_cluster(rng, centre, 900, rng.uniform(0.7, 1, 900))
    inner = sample_cluster(rng, outer[:1], 500, rng.uniform(0.97, 1, 500))
    innermost = sample_cluster(rng, inner[:1], 200, rng.uniform(0.9995, 1, 200))
    borderline = sample_at_cosine(
        rng, outer[::3], threshold + rng.uniform(-1e-4, 1e-4, 300)
    )
    vectors = np.vstack([outer, inner, innermost, borderline])
    config = LinkSearchConfig(threshold, cell_rows=16, block_rows=150)

    assignments = rows(
        encode_by_region(make_nodes_df(spark, vectors), config), "ball", "flags"
    )
    assert len({region for region, _ in assignments}) > 2 and {0, GUEST, OUTER} <= {
        f for _, f in assignments
    }
    ids = list(range(len(vectors)))
    labels = [0] * len(vectors)
    df = create_local_df(spark, zip(ids, vectors.tolist(), labels), SCHEMA)
    actual = rows(find_near_duplicate_vectors(df, search=config))
    assert actual == reference_dedup(ids, vectors, labels, threshold)


def test_shuffle_size_scales_near_linearly_for_anisotropic_vectors(spark):
    rng = np.random.default_rng(4)
    config = LinkSearchConfig(cell_rows=64)
    vectors = sample_cluster(
        rng, normalize_rows(rng.standard_normal((1, 64))), 16_000, 0.85
    )

    def count_tile_rows(size: int) -> int:
        encoded_df = encode_by_region(make_nodes_df(spark, vectors[:size]), config)
        return (
            build_central_tiles(encoded_df, 256).count()
            + build_outer_tiles(encoded_df, 256).count()
        )

    assert count_tile_rows(16_000) < 2.5 * count_tile_rows(8000)


def test_each_pair_in_near_threshold_cluster_is_estimated_once(spark):
    rng = np.random.default_rng(5)
    vectors = sample_cluster(
        rng, normalize_rows(rng.standard_normal((1, 64))), 3000, 0.992
    )
    encoded_df = encode_by_region(
        make_nodes_df(spark, vectors), LinkSearchConfig(cell_rows=64)
    )
    tile_sizes = (
        build_central_tiles(encoded_df, 1000)
        .groupBy("tile")
        .pivot("side", [-1, 0, 1])
        .count()
        .fillna(0)
    )
    n_pairs = sum(
        left * right + math.comb(diagonal, 2)
        for _, left, diagonal, right in tile_sizes.collect()
    )
    assert (
        n_pairs == math.comb(3000, 2) and build_outer_tiles(encoded_df, 1000).isEmpty()
    )


def test_encoding_relative_to_centroid_prunes_candidate_pairs():
    rng = np.random.default_rng(6)
    config = LinkSearchConfig()
    cluster = sample_cluster(
        rng, normalize_rows(rng.standard_normal((1, 64))), 400, 0.85
    )

    def count_candidates(centre) -> int:
        codes = config.encode(cluster, centre, np.zeros(400, bool), planes=0)
        tile = pa.table(codes | {"side": [0] * 400, "dimensions": [64] * 400})
        return sum(mask.sum() for *_, mask in config.undecided(tile))

    assert count_candidates(cluster.mean(axis=0)) < 200 and count_candidates(0) > 40_000


def test_tile_rows_scale_linearly_with_core_size(spark):
    members = spark.range(10_003).selectExpr("id AS node", "0 AS bucket")
    tiles = expand_to_tiles(assign_blocks(members, 100, settled=members["node"] >= 3))
    assert tiles.count() == 10_000 + 3 * (1 + 100)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    records = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    records += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 1)]
    records += [
        (30, [1.0, 0.0], 0),
        (30, [1.0, 0.0], 0),
        (31, [3e38, 1e36], 0),
        (32, [1e-44, 0], 0),
    ]
    records += [(40, [1.0, 0.0, 0.0], 0), (41, [-1.0, 0.0], 0), (None, [1.0, 0.1], 0)]
    df = with_clashing_columns(create_local_df(spark, records, SCHEMA))
    assert rows(find_near_duplicate_vectors(df, label="label")) == [
        *((i, 0, i, True) for i in [*range(12), 20, 21, 22]),
        *[(30, 4, 30, True), (30, 4, 30, True), (31, 4, 30, False), (32, 4, 30, False)],
        *[(40, 0, 40, True), (41, 0, 41, True), (None, 4, 30, False)],
    ]


def test_empty_input_produces_no_rows(spark):
    assert find_near_duplicate_vectors(create_local_df(spark, [], SCHEMA)).count() == 0


def test_estimates_are_unbiased_and_within_reported_deviation():
    rng = np.random.default_rng(1)
    x = normalize_rows(rng.standard_normal((1, 64)))
    pair = np.vstack([x, sample_at_cosine(rng, x, 0.9)])
    estimates = []
    deviations = []
    for seed in range(300):
        codec = Codec(64, seed)
        codes = codec.encode(pair)
        estimate, deviation = codec.estimate(codes.take([0]), codes.take([1]), 0.9)
        estimates.append(estimate.item())
        deviations.append(deviation.item())
    assert abs(np.mean(estimates) - 0.9) < 0.01
    assert np.std(estimates) < np.mean(deviations) < 0.08


def test_confidence_bound_prunes_nearly_all_unrelated_pairs():
    codec, config = Codec(64, 0), LinkSearchConfig()
    codes = codec.encode(
        normalize_rows(np.random.default_rng(2).standard_normal((500, 64)))
    )
    estimates, deviations = codec.estimate(codes, codes, config.threshold)
    candidate_mask = estimates + config.confidence * deviations >= config.threshold
    assert candidate_mask.diagonal().all() and np.triu(candidate_mask, 1).sum() < 20
