"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.primitives.joins import HotKeys
from chartlens.runtime.scratch import materialize, release


def _node_priority(node: Column, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node) if seed else F.lit(0), node.alias("id")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the edge columns ``a`` and ``b``.

    Each iteration contracts every node into the minimum of itself and its neighbours. The first
    orders nodes by id, which immediately resolves any component whose nodes are all adjacent to its
    lowest id. Later iterations order by a reseeded hash, which shrinks any graph by a constant
    factor on average. Even a long chain therefore converges in a logarithmic number of iterations,
    and no component is ever collected into a single task.
    """
    a, b = F.col("a"), F.col("b")
    contractions, to_release = [], []
    for seed in count():
        min_endpoint = F.least(_node_priority(a, seed), _node_priority(b, seed))
        nodes_df = materialize(
            edges_df.select(
                F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("lower")
            )
            .groupBy("node")
            .agg(F.min("lower")["id"].alias("component"), F.count("*").alias("degree")),
            "merges",
        )
        hot_keys = HotKeys(nodes_df, ["node"], "degree")
        mapping_df = nodes_df.drop("degree")
        contractions.append((hot_keys, mapping_df))
        for endpoint in "ab":
            edges_df = hot_keys.join(
                edges_df, mapping_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        edges_df = materialize(
            edges_df.select(F.least("new_a", "new_b"), F.greatest("new_a", "new_b"))
            .toDF("a", "b")
            .filter(a != b)
            .distinct(),
            "edges",
        )
        release(*to_release)
        to_release = [edges_df]
        if edges_df.isEmpty():
            break
    release(*to_release)

    # Propagate labels in reverse so each join is only as large as the graph at that iteration.
    _, labels_df = contractions.pop()
    for hot_keys, mapping_df in reversed(contractions):
        joined_df = hot_keys.join(
            mapping_df, labels_df.toDF("component", "final"), ["component"], "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels_df
