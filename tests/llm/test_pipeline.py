import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartlens.llm.queries import read_table
from chartlens.runtime.scratch import create_local_df, materialize
from tests.llm.support import with_clashing_columns
from tests.support import read_raw_rows, list_scratch_files

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def collect_doc_ids(df) -> list:
    return [row.doc_id for row in df.select("doc_id").collect()]


def test_stages_filter_expected_documents_and_pack_remainder(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_raw_rows(sample_dir, "documents")
    }
    high_quality_ids = {
        row["doc_id"] for row in read_raw_rows(sample_dir, "labels") if row["quality"]
    }
    original_id = max(high_quality_ids, key=lambda doc_id: len(texts[doc_id]))
    text = texts[original_id]
    # Synthetic bad records and duplicates, keyed by the stage that should remove them.
    injected_by_stage = {
        "language_id": {
            10_001: None,
            10_002: "",
            10_003: "1 2 3",
            10_004: "漢字 " * 99,
        },
        "quality_classifier": {10_005: text.upper().replace(" ", "!! ")},
        "exact_dedup": {10_006: text.replace(" ", "  ", 5), None: text},
        "simhash_near_dedup": {10_007: text[0].lower() + text[1:] + " the"},
    }
    extra_rows = [
        (original_id, text),
        *(
            row
            for stage_docs in injected_by_stage.values()
            for row in stage_docs.items()
        ),
    ]
    docs = read_table(spark, sample_dir, "documents").unionByName(
        create_local_df(spark, extra_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    docs = with_clashing_columns(docs)

    for name, stage in FILTER_STAGES:
        filtered_df = materialize(stage(spark, docs, sample_dir), name)
        removed_ids = set(collect_doc_ids(docs)) - set(collect_doc_ids(filtered_df))
        assert filtered_df.dtypes == docs.dtypes
        assert removed_ids - texts.keys() == injected_by_stage[name].keys()
        assert (
            "dedup" in name
            or len(removed_ids & high_quality_ids) <= len(high_quality_ids) // 100
        )
        docs = filtered_df

    files_before = list_scratch_files(spark)
    batches = corpus_pipeline.run(spark, sample_dir)
    remaining_outputs = {
        file.parent.name.rpartition("-")[0]
        for file in list_scratch_files(spark) - files_before
    }
    assert remaining_outputs == {"packing"}
    assert sorted(collect_doc_ids(batches.filter("segment = 0"))) == sorted(
        collect_doc_ids(docs)
    )
    assert batches.filter(F.isnull("batch_id")).isEmpty()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 3, 4, None]),
        ("quality_classifier", [3, 3, None]),
        ("exact_dedup", [1, 3, 4, None]),
        ("simhash_near_dedup", [1, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, sample_dir, name, expected):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_raw_rows(sample_dir, "documents")
    }
    high_quality_texts = [
        texts[row["doc_id"]]
        for row in read_raw_rows(sample_dir, "labels")
        if row["quality"]
    ]
    records = [
        (1, None),
        (2, ""),
        (None, None),
        (3, high_quality_texts[0]),
        (3, high_quality_texts[0]),
        (None, high_quality_texts[1]),
    ]
    records.append((4, f"{high_quality_texts[2][:80]}\n" * 40_000))
    docs = with_clashing_columns(
        create_local_df(spark, records, "doc_id long, text string")
    )
    result = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir), name
    )
    if name == "packing":
        assert result.filter("doc_id = 4").agg(F.sum("n_tokens")).first()[0] > 500_000
        result = result.filter("segment = 0")
    assert sorted(collect_doc_ids(result), key=str) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_empty_input(spark, sample_dir, stage):
    docs = read_table(spark, sample_dir, "documents").limit(0)
    assert stage(spark, docs, sample_dir).count() == 0
