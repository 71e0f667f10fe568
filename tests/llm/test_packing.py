import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from chartlens.llm import queries
from chartlens.llm.packing import optimal_boundaries, pack_batches, token_count
from chartlens.llm.vocabulary import read_vocabulary
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import make_tiktoken_encoder, with_clashing_columns
from tests.support import evaluate, read_raw_rows, rows

SCHEMA = "doc_id long, tokens long"


def total_padding(histogram, boundaries) -> int:
    return sum(
        n * min(b - size for b in boundaries if b >= size)
        for size, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(n_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets and boundaries == sorted(set(boundaries))
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*c, longest]) for c in candidates
    )


def assert_valid_packing(packed, lengths, max_length, token_budget, n_buckets):
    tokens_per_doc = Counter()
    for row in sorted(packed, key=lambda row: row.segment):
        assert (
            row.token_start == tokens_per_doc[row.doc_id]
            and 0 < row.n_tokens <= max_length
        )
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == lengths

    boundaries = optimal_boundaries(Counter(row.n_tokens for row in packed), n_buckets)
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in packed:
        assert row.padded_length == boundaries[row.bucket]
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert padded_length * len(batch) <= token_budget
        partial_batch_counts[padded_length] += (
            padded_length * (len(batch) + 1) <= token_budget
        )
    assert max(partial_batch_counts.values()) <= 1


def test_query_packs_every_token(spark, sample_dir):
    encode = make_tiktoken_encoder(read_vocabulary())
    lengths = {
        d["doc_id"]: len(encode(d["text"]))
        for d in read_raw_rows(sample_dir, "documents")
    }
    packed = queries.training_batches(spark, sample_dir).collect()
    assert_valid_packing(
        packed, lengths, max_length=4096, token_budget=65_536, n_buckets=16
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = {i: 7 if i % 3 else rng.randint(1, 300) for i in range(20_000)}
    docs = create_local_df(spark, lengths.items(), SCHEMA)
    options = {"max_length": 100, "token_budget": 256, "n_buckets": 4}
    packed = pack_batches(docs, "tokens", **options).collect()
    assert_valid_packing(packed, lengths, **options)
    assert sorted(
        pack_batches(docs.repartition(5), "tokens", **options).collect()
    ) == sorted(packed)


def test_handles_edge_case_lengths(spark):
    records = [(1, None), (2, 0), (3, -4), (4, 20), (5, 3), (5, 3), (None, 13)]
    docs = with_clashing_columns(create_local_df(spark, records, SCHEMA))
    packed = pack_batches(docs, "tokens", max_length=10, token_budget=30)
    assert rows(
        packed, "doc_id", "token_start", "n_tokens", "padded_length", "batch_id"
    ) == [
        *((doc_id, 0, 0, None, None) for doc_id in (1, 2, 3)),
        *[(4, 0, 10, 10, 1), (4, 10, 10, 10, 1), (5, 0, 3, 3, 0), (5, 0, 3, 3, 0)],
        *[(None, 0, 10, 10, 1), (None, 10, 3, 3, 0)],
    ]
    assert rows(packed.filter("batch_id = 0"), "slot") == [(0,), (1,), (2,)]
    assert pack_batches(docs.limit(0), "tokens").count() == 0


def test_counts_tokens_in_edge_case_texts(spark):
    texts = [
        None,
        "",
        "Hello world",
        "<|endoftext|>",
        "a" * 400_000,
        " " * 2_000_000 + "x",
    ]
    counts = evaluate(spark, token_count(spark, read_vocabulary(), "x"), texts)
    assert counts == [0, 0, 2, 7, 100_000, 2_000_000]
