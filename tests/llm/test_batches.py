"""Tests that read padded batches back as a training loop would. The token ids are synthetic."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from chartlens.llm.batches import build_padded_batches
from chartlens.llm.vocabulary import read_vocabulary
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import make_tiktoken_encoder, with_clashing_columns
from tests.support import read_raw_rows

SCHEMA = "doc_id long, token_ids array<int>"
PAD = -1
BATCH_OPTIONS = {"max_length": 10, "token_budget": 32, "n_buckets": 3}


def unpack_batches(batches: list[dict], pad_id: int, token_budget: int) -> list[tuple]:
    assert sorted(batch["batch_id"] for batch in batches) == list(range(len(batches)))
    sequences = []
    for batch in batches:
        matrix, lengths = np.array(batch["input_ids"]), np.array(batch["lengths"])
        assert matrix.shape[1] == batch["padded_length"] and matrix.size <= token_budget
        assert (
            (matrix == pad_id) == (np.arange(matrix.shape[1]) >= lengths[:, None])
        ).all()
        ids = [tuple(row[:length].tolist()) for row, length in zip(matrix, lengths)]
        sequences += zip(batch["doc_ids"], batch["token_starts"], ids, strict=True)
    return sequences


def test_batches_contain_each_token_once_for_edge_case_rows(spark, salting):
    rng = Random(0)
    records = [(n, rng.choices(range(99), k=rng.randint(1, 35))) for n in range(200)]
    records += [(7, [1, 2, 3])] * 100 + [
        (7, [3, 2, 1]),
        (None, [4]),
        (None, [5]),
        (None, [5]),
    ]
    records += [
        (300, None),
        (301, []),
        (302, [None]),
        (303, [1, None, 2]),
        (304, [*range(20_001)]),
    ]
    expected = Counter()
    for doc_id, ids in records:
        ids = tuple(token for token in ids or [] if token is not None)
        expected.update(
            (doc_id, start, ids[start : start + 10]) for start in range(0, len(ids), 10)
        )

    encoded_df = with_clashing_columns(create_local_df(spark, records, SCHEMA))
    batches, repartitioned_batches = (
        build_padded_batches(df, PAD, **BATCH_OPTIONS)
        .toArrow()
        .sort_by("batch_id")
        .to_pylist()
        for df in (encoded_df, encoded_df.repartition(5))
    )
    assert (
        Counter(unpack_batches(batches, PAD, 32)) == expected
        and repartitioned_batches == batches
    )


def test_empty_input_produces_no_batches(spark):
    assert build_padded_batches(create_local_df(spark, [], SCHEMA), PAD).collect() == []


def test_parquet_output_contains_tokens_of_filtered_docs(
    spark, sample_dir, tmp_path, monkeypatch
):
    english_stage = ("english", lambda spark, docs, sf_dir: docs.filter("lang = 'en'"))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [english_stage, corpus_pipeline.STAGES[-1]]
    )
    corpus_pipeline.filled_batches(spark, sample_dir).write.parquet(
        f"{tmp_path}/batches"
    )

    vocabulary = read_vocabulary()
    tokens_by_doc = defaultdict(list)
    batches = pq.read_table(f"{tmp_path}/batches").to_pylist()
    for doc_id, _, ids in sorted(
        unpack_batches(batches, len(vocabulary.pieces), 65_536)
    ):
        tokens_by_doc[doc_id] += ids
    english_docs = [
        doc for doc in read_raw_rows(sample_dir, "documents") if doc["lang"] == "en"
    ]
    encode = make_tiktoken_encoder(vocabulary)
    assert english_docs and tokens_by_doc == {
        doc["doc_id"]: encode(doc["text"]) for doc in english_docs
    }
