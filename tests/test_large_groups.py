"""Tests for operators that avoid sorting or collecting entire groups, and their query plans."""

import statistics
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlens.operators.cleaning import first_entries
from chartlens.primitives import joins
from chartlens.primitives.joins import salted_join
from chartlens.primitives.medians import compute_exact_medians
from chartlens.primitives.ranking import (
    dedup_first,
    with_row_number,
    sample_rows,
    top_k_per_group,
)
from chartlens.queries.panels import (
    feature_correlation,
    genre_audio_profile,
    score_summary,
)
from chartlens.queries.quality import chart_rejects
from chartlens.queries.tables import Tables
from chartlens.runtime import files
from chartlens.runtime.concurrency import ensure_min_partitions
from chartlens.runtime.scratch import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
    materialize,
    cache_summary,
    release,
    release_inputs,
)
from tests.support import assert_same_rows, run_reference_sql, get_executed_plan, rows

# Makes a few thousand rows behave like a table that is too large to broadcast.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def assert_medians(spark, groups: dict[int, list], buckets: int) -> None:
    data = [(group, value) for group, values in groups.items() for value in values]
    df = create_local_df(spark, data, "g int, x double")
    non_null = {
        group: [v for v in values if v is not None] for group, values in groups.items()
    }
    expected = {
        group: statistics.median(values) for group, values in non_null.items() if values
    }
    assert dict(rows(compute_exact_medians(df, "x", ["g"], buckets))) == expected


@pytest.mark.parametrize("buckets", [4, 2**16])
def test_medians_are_exact_for_edge_case_distributions(spark, buckets):
    rng = Random(0)
    groups = [
        [1000 + rng.random() * 1e-9 for _ in range(500)],
        [rng.lognormvariate(0, 30) * rng.choice([-1, 1]) for _ in range(501)],
        [5.0] * 300 + [rng.uniform(4.9, 5.1) for _ in range(600)],
        [0.0, 0.0, 1e300, 1e300],
        [7.0, None],
        [None],
    ]
    assert_medians(spark, dict(enumerate(groups)), buckets)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.integers(0, 30), st.lists(st.none() | st.integers(-99, 99).map(float))
    )
)
def test_medians_match_python_reference(spark, groups):
    assert_medians(spark, groups, buckets=3)


def test_medians_are_exact_for_overlapping_pools_of_groups(spark):
    rng = Random(1)
    groups = {
        group: [50 + rng.random() / (group + 1) for _ in range(301)]
        for group in range(3)
    }
    pools = {"one": [0], "two": [0, 2], "all": [0, 1, 2, 9]}
    df = create_local_df(
        spark, [(g, x) for g in groups for x in groups[g]], "g int, x double"
    )
    membership_df = create_local_df(
        spark, [(p, g) for p in pools for g in pools[p]], "p string, g int"
    )
    assert dict(rows(compute_exact_medians(df, "x", ["g"], 4, membership_df))) == {
        pool: statistics.median(v for g in group_ids for v in groups.get(g, []))
        for pool, group_ids in pools.items()
    }


@pytest.mark.parametrize(
    "query", [score_summary, feature_correlation, genre_audio_profile]
)
def test_entries_are_aggregated_before_explode_or_expand(spark, sample_dir, query):
    def find_expanded_scans(node, is_expanded: bool) -> list[str]:
        name, children = node.nodeName(), node.children()
        if children.isEmpty():
            is_expanded_scan = is_expanded and name == "LogicalRelation"
            return [*node.relation().inputFiles()] if is_expanded_scan else []
        is_expanded = name in ("Generate", "Expand") or (
            is_expanded and name != "Aggregate"
        )
        child_scans = (
            find_expanded_scans(children.apply(n), is_expanded)
            for n in range(children.size())
        )
        return [path for paths in child_scans for path in paths]

    scans = find_expanded_scans(
        query(spark, sample_dir)._jdf.queryExecution().optimizedPlan(), False
    )
    assert not [path for path in scans if "/tracks-" not in path]


def test_salting_handles_hot_keys_exceeding_broadcast_limit(
    spark, salting, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_ROWS", 5)
    df = spark.range(3000).selectExpr("id", "id % 150 AS k")
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS k", "-id AS value")
    hot_keys = joins.HotKeys(df.groupBy("k").count(), ["k"])
    assert rows(
        hot_keys.with_slices(df, ["k"], "slices").select("slices").distinct()
    ) == [(7,)]
    assert rows(hot_keys.join(df, lookup_df, ["k"], "left")) == rows(
        df.join(lookup_df, "k", "left")
    )


def test_only_released_scratch_tables_are_removed(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    first_df, second_df, third_df = (
        materialize(spark.range(1), "any") for _ in range(3)
    )
    paths = [df.inputFiles()[0] for df in (external_df, first_df, second_df, third_df)]
    release(external_df, first_df, third_df.select("id"))
    release_inputs(second_df.union(external_df))
    assert [files.exists(spark, path) for path in paths] == [True, False, False, True]


def test_rows_are_numbered_across_partitions(spark, configure):
    configure(SKEW_JOIN_CONF)
    df = spark.range(3000).selectExpr(
        "id", "nullif(id % 3 div 2, 1) AS g", "id % 2 AS tied"
    )
    numbered_df = with_row_number(df, ["g"], [F.desc("tied"), "id"])
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY tied DESC, id)"
    )
    assert rows(numbered_df) == rows(expected_df)
    assert len(numbered_df.inputFiles()) > 4
    assert "Window" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("data_type", ["int", "string"])
def test_dedup_keeps_first_row_intact_and_is_idempotent(spark, data_type):
    data = [(2, "a", 5), (1, "a", None), (4, None, 7), (3, None, 6)]
    df = create_local_df(spark, data, "row_id long, k string, x int")
    deduped_df = dedup_first(df.withColumn("x", F.col("x").cast(data_type)), ["k"])
    assert rows(deduped_df.withColumn("x", F.col("x").cast("int"))) == [
        (1, "a", None),
        (3, None, 6),
    ]
    assert rows(dedup_first(deduped_df, ["k"])) == rows(deduped_df)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(500).toDF("row_id")
    sample = rows(sample_rows(df, 50))
    assert len(set(sample)) == 50
    assert (
        sample
        == rows(sample_rows(df.repartition(7), 50))
        != rows(sample_rows(df, 50, 1))
    )


def test_only_small_results_are_collected_or_broadcast(spark, configure):
    configure(SKEW_JOIN_CONF)
    df = spark.range(10).selectExpr("id + 1 AS k")
    assert cache_summary(df, max_rows=10).isLocal()
    assert rows(cache_summary(df, max_rows=9)) == rows(df)
    assert "Broadcast" in get_executed_plan(
        df.join(broadcast_if_small(df, max_rows=10), "k")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(df, max_rows=9), "k")
    )
    with pytest.raises(ValueError, match="at most 9 keys"):
        collect_bounded(df, "keys", max_rows=9)


def test_cleaning_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(first_entries(Tables(spark, sample_dir).lines, text=()))
    assert "StringContains(region,Germany)" in plan
    assert "GreaterThanOrEqual(chart_date,2017-01-01)" in plan
    assert "title" not in plan
    assert "partial_min_by" in plan
    assert plan.count("Exchange") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark):
    plan = get_executed_plan(
        top_k_per_group(
            spark.range(99).selectExpr("id", "id % 2 AS g"), ["g"], ["id"], 3
        )
    )
    assert "Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_key", ["0", "1", "NULL"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, configure, salting, how, hot_key
):
    configure(SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(3000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS k", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["k"], how)
    assert rows(joined_df) == rows(skewed_df.join(lookup_df, "k", how))
    assert max(rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        250,
    )


def test_chart_rejects_match_reference_sql_when_duplicates_are_salted(
    spark, messy_dir, salting
):
    assert_same_rows(
        chart_rejects(spark, messy_dir), run_reference_sql(messy_dir, "chart_rejects")
    )


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(1000, numPartitions=n) for n in (1, parallelism + 1)
    )
    assert (
        ensure_min_partitions(single_partition_df).rdd.getNumPartitions() == parallelism
    )
    assert ensure_min_partitions(multi_partition_df) is multi_partition_df
