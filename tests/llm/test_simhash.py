import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from chartlens.llm import linking, queries, simhash
from chartlens.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import (
    make_documents_df,
    prose,
    reference_components,
    with_clashing_columns,
)
from tests.support import evaluate, read_raw_rows, rows


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_components(ids, fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return reference_components(
        ids, np.bitwise_count(fingerprints ^ fingerprints[:, None]) <= max_distance
    )


def test_near_copies_query_matches_brute_force(spark, sample_dir):
    docs = read_raw_rows(sample_dir, "documents")
    ids = [d["doc_id"] for d in docs]
    fingerprints = [reference_fingerprint(d["text"]) for d in docs]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_simhash_components(ids, fingerprints, 2),
    )
    result = queries.near_copies(spark, sample_dir)
    assert rows(result, "doc_id", "fingerprint", "component_id") == sorted(expected)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_matches_reference_on_edge_cases(spark, size):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÄÖ Üx",
        "a b c d",
        "a\u00a0b\x1cc\x0bd e",
        "x x x x y ",
    ]
    texts += [
        prose(1, simhash.WORDS_PER_CHUNK + extra) + " " for extra in (0, 1, 70_000)
    ]
    actual = evaluate(spark, simhash.fingerprint("x", size), texts)
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(t, size) for t in texts
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_bucket_keys_and_chain_filter_have_no_false_negatives(max_distance):
    bit_positions = (
        bits for n in range(max_distance + 1) for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << b for b in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    ring = SegmentRing(max_distance)
    matched = np.zeros(len(differences), bool)
    for key in ring.keys():
        candidates = np.flatnonzero(differences & key["mask"] == 0)
        matched[
            candidates[
                ring.linked(
                    differences[candidates], np.full(len(candidates), key["start"])
                )
            ]
        ] = True
    assert matched.all()


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_longer_masks_have_no_false_negatives(max_distance):
    bit_positions = combinations(range(64), max_distance)
    differences = np.array(
        [sum(1 << b for b in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)
    ring = SegmentRing(max_distance)
    for key in ring.keys():
        candidates = differences[differences & key["mask"] == 0]
        assert (
            (candidates[:, None] & ring.longer_masks(key["mask"]) == 0)
            .any(axis=1)
            .all()
        )


def test_longer_masks_exclude_at_most_12_bits():
    ring = SegmentRing(2)
    masks = np.array([ring.longer_masks(key["mask"]) for key in ring.keys()])
    assert np.bitwise_count(~masks.view(np.uint64)).max() <= 12


def test_grouping_dense_fingerprints_matches_brute_force(spark):
    rng = random.Random(4)
    fingerprints = [rng.getrandbits(17) << 5 for _ in range(900)]
    ids = rng.sample(range(10_000), len(fingerprints))
    df = create_local_df(spark, zip(ids, fingerprints), "id long, fingerprint long")
    result = group_fingerprints(df, 2, block_rows=16)
    assert rows(result, "id", "component_id") == sorted(
        zip(ids, reference_simhash_components(ids, fingerprints, 2))
    )


def test_chain_filter_prunes_most_random_collisions():
    ring = SegmentRing(2)
    key = ring.keys()[0]
    differences = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000) & ~key["mask"]
    )
    assert len(ring.viable(differences, np.full(10_000, key["start"]))) < 100


def test_groups_transitive_matches_across_skewed_buckets(spark, salting, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 50)
    rng, fingerprints = random.Random(3), [0] * 100
    for _ in range(6):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(40):
            flipped_bits = rng.sample(range(64), rng.choice([1, 2, 2, 2, 2, 3]))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    ids = rng.sample(range(10_000), len(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_df(
        spark, zip(ids, signed_fingerprints), "id long, fingerprint long"
    )
    result = group_fingerprints(df, 2, block_rows=2)
    assert rows(result, "id", "component_id") == sorted(
        zip(ids, reference_simhash_components(ids, fingerprints, 2))
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = prose(7, 20_000)
    edge_cases = [
        (2, long_text + " more"),
        (1, long_text),
        (3, None),
        (4, ""),
        *[(5, "x y")] * 2,
        (None, "X y"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [*edge_cases, (6, prose(8))]))
    assert rows(
        find_near_duplicates(docs), "doc_id", "component_id", "component_size"
    ) == [
        *[(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)],
        *[(5, 5, 3), (5, 5, 3), (6, 6, 1), (None, 5, 3)],
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (1, 3, 5, 6)
    ]


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
