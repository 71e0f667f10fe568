"""Test BM25 search against a brute-force reference implementation, using synthetic texts."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import pytest

from chartlens.llm import lexical_search, queries
from chartlens.llm.lexical_search import Bm25, group_identical_bags, search_documents
from chartlens.runtime.scratch import create_local_df, materialize
from tests.llm.support import (
    make_documents_df,
    run_sql,
    shuffle_row_counts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, evaluate, rows

WORDS = ["a", "B", "b", "c1", "É", "é", "d_e", "f-g", "漢字", "h\xa0i", *"jklmnop"]


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_search(docs, items, k: int) -> set[tuple]:
    bags = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(bags)
    total_tokens = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def score_term(bag: Counter, term: bytes) -> int:
        idf = math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
        length_factor = 50 + 50 * bag.total() * num_docs // total_tokens
        return idf * (10**9 * bag[term] // (1000 * bag[term] + 20 * length_factor))

    matches = set()
    for item_id, terms in query_terms.items():
        ranked = sorted(
            (-sum(score_term(bag, t) for t in terms), i is None, i) for i, bag in bags
        )
        matches |= {
            (item_id, rank, i, -s)
            for rank, (s, _, i) in enumerate(ranked[:k], start=1)
            if s
        }
    return matches


def make_items_df(spark, records):
    return with_clashing_columns(
        create_local_df(spark, records, "item_id long, text string")
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.LEXICAL_MATCHES_SQL, "documents benchmark", sample_dir)
    assert_same_rows(queries.lexical_matches(spark, sample_dir), expected)


@pytest.mark.parametrize(("k", "items_per_block"), [(1, 100), (7, 6), (500, 100)])
def test_handles_ties_duplicates_and_edge_cases(spark, monkeypatch, k, items_per_block):
    monkeypatch.setattr(lexical_search, "CELLS_AT_A_TIME", 200)
    rng = Random(k)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 4))) for _ in range(400)]
    texts += [*["a, j!", "j a"] * 100, None, "", "?!", "rare " * 200_000 + "last"]
    docs = list(zip(rng.sample(range(-50, 2000), len(texts)), texts))
    docs += [docs[0], (None, "a j"), (None, "only"), (docs[1][0], "k l")]
    items = [(n, " ".join(rng.choices(WORDS, k=n % 4))) for n in range(10)]
    items += [
        (10, None),
        (11, "unknown"),
        (12, "LAST"),
        (12, "only"),
        (None, "a j a"),
        items[3],
    ]

    input_dfs = with_clashing_columns(make_documents_df(spark, docs)), make_items_df(
        spark, items
    )
    actual = rows(search_documents(*input_dfs, k, items_per_block=items_per_block))
    assert Counter(actual) == Counter(reference_search(docs, items, k))


def test_term_in_nearly_all_documents_matches_nothing(spark):
    docs = make_documents_df(
        spark, [(n, "the") for n in range(600)] + [(600, "the end")]
    )
    matches_df = search_documents(
        docs, make_items_df(spark, [(1, "the"), (2, "the end")])
    )
    assert rows(matches_df, "item_id", "rank", "doc_id") == [(2, 1, 600)]


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_handles_empty_input(spark, docs, items):
    matches_df = search_documents(
        make_documents_df(spark, docs), make_items_df(spark, items)
    )
    assert matches_df.collect() == [] and matches_df.columns == [
        "item_id",
        "rank",
        "doc_id",
        "score",
    ]


def test_grouping_handles_hash_collisions_and_prunes_before_shuffle(spark):
    bags_df = spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "0L AS hash", "id % 2 AS factor", "array(7) AS terms"
    )
    bags_df = materialize(
        bags_df.selectExpr("*", "array(if(doc_id = 2, 5, 1)) AS tfs"), "bags"
    )
    groups_df = group_identical_bags(bags_df, 3)
    assert max(shuffle_row_counts(groups_df)) <= 3 * 2 * 3 + 1
    assert rows(groups_df, "members") == [([0, 4, 6],), ([1, 3, 5],), ([2],)]


def test_length_factor_does_not_overflow_on_large_corpus(spark):
    length_factor = Bm25().length_factor("x", 10**11, 10**14)
    assert evaluate(spark, length_factor, [1000, 10**9], "int") == [100, 50 + 5 * 10**7]
