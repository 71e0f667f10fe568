import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chartlens.llm import queries
from chartlens.llm.bloom import build_membership_filter, build_duplicate_filter
from chartlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from chartlens.llm.sifting import count_shards, split_possible_members
from tests.llm.support import (
    make_documents_df,
    run_sql,
    shuffle_row_counts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_raw_rows, rows

LONG_TEXT = "word " * 400_000
EDGE_CASE_ROWS = [
    (5, "a b"),
    (3, "a \t\r\n\x0b\x0c b"),
    (4, "a\u00a0b"),
    (6, " a b"),
    (7, "A b"),
    (8, None),
    (9, ""),
    (10, "twice"),
    (10, "twice"),
    (None, "a\nb"),
    (None, "alone"),
    (11, LONG_TEXT + "x"),
    (12, LONG_TEXT + "y"),
]


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(queries.EXACT_COPIES_SQL, "documents", sample_dir)
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)


def reference_dedup(records) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in records:
        ids_by_text[re.sub(r"\s+", " ", text or "", flags=re.ASCII)].append(doc_id)
    return sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_query_matches_python_reference(spark, sample_dir):
    records = [
        (doc["doc_id"], doc["text"]) for doc in read_raw_rows(sample_dir, "documents")
    ]
    assert rows(queries.exact_copies(spark, sample_dir)) == reference_dedup(records)


def test_sharded_dedup_shuffles_few_unique_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = [(n, f"text {n % 27_000}") for n in range(27_200)]
    assert count_shards(len(records), 4096) == 10
    result = find_exact_duplicates(
        make_documents_df(spark, records), max_filter_bytes=4096
    )
    assert 400 <= max(shuffle_row_counts(result)) < 400 + 0.01 * 26_800
    assert rows(result) == reference_dedup(records)


def test_wide_rows_are_prefiltered_without_shuffle(spark, tmp_path):
    corpus_dir = f"{tmp_path}/a corpus"
    with_clashing_columns(spark.range(24_000, numPartitions=12)).write.parquet(
        corpus_dir
    )
    docs = spark.read.parquet(corpus_dir)
    id_hash = F.xxhash64("id")
    candidates_df, unmatched_df = split_possible_members(
        docs, id_hash, docs.filter("id % 5 = 0").select(id_hash), 2048
    )
    assert (
        count_shards(4800, 2048) == 4
        and candidates_df.dtypes == unmatched_df.dtypes == docs.dtypes
    )
    assert set(unmatched_df.inputFiles()) == set(
        docs.inputFiles()
    ) and not shuffle_row_counts(unmatched_df)
    candidate_ids = rows(candidates_df, "id")
    unmatched_ids = rows(unmatched_df, "id")
    assert sorted(candidate_ids + unmatched_ids) == [(n,) for n in range(24_000)]
    assert (
        all(n % 5 for (n,) in unmatched_ids)
        and len(candidate_ids) < 4800 + 0.02 * 19_200
    )


def test_drops_duplicates_exceeding_shard_capacity(spark):
    docs = make_documents_df(spark, [(n, f"text {n % 1500}") for n in range(2600)])
    deduped_df = drop_exact_duplicates(
        docs.groupBy("doc_id", "text").count(), max_filter_bytes=1024
    )
    assert rows(deduped_df) == [(n, f"text {n}", 1) for n in range(1500)]


@pytest.mark.parametrize("filter_bytes", [1, 1 << 20])
def test_edge_case_rows_with_saturated_and_sparse_bloom_filters(spark, filter_bytes):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    result = find_exact_duplicates(docs, max_filter_bytes=filter_bytes)
    assert rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 3, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 8, 2, False),
        (10, 10, 2, True),
        (10, 10, 2, True),
        (11, 11, 1, True),
        (12, 12, 1, True),
        (None, 3, 3, False),
        (None, None, 1, True),
    ]
    assert (
        result.filter("doc_id = 3").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (5, "same id, other text")])
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in rows(deduped_df, "doc_id")] == [
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
        12,
        None,
    ]
    assert set(deduped_df.collect()) <= set(docs.collect())


def test_handles_skewed_duplicate_group(spark, salting):
    records = [(i, "hot" if i % 3 == 1 else f"text {i}") for i in range(300)]
    result = find_exact_duplicates(make_documents_df(spark, records))
    assert rows(result.groupBy("group_size", "kept").count()) == [
        (1, True, 200),
        (100, False, 99),
        (100, True, 1),
    ]


def test_empty_input_produces_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    id_hash = F.xxhash64("id")
    hashes_df = (
        spark.range(200_000, numPartitions=3).union(spark.range(500)).select(id_hash)
    )
    probe_df = spark.range(400_000)
    duplicates_df = probe_df.filter(build_duplicate_filter(hashes_df)(id_hash))
    assert (
        duplicates_df.filter("id < 500").count() == 500 and duplicates_df.count() < 2500
    )
    members_df = probe_df.filter(build_membership_filter(hashes_df)(id_hash))
    assert (
        members_df.filter("id < 200000").count() == 200_000
        and members_df.count() < 202_000
    )
