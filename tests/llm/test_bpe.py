import hashlib
import os
import random
import string

import numpy as np
import pytest

from chartlens.llm import bpe, queries
from chartlens.llm.vocabulary import Vocabulary, read_vocabulary
from tests.llm.support import (
    make_documents_df,
    make_tiktoken_encoder,
    prose,
    with_clashing_columns,
)
from tests.support import evaluate, get_executed_plan, read_raw_rows, rows


def make_edge_case_texts() -> list[str | None]:
    """Generate synthetic edge-case texts, most of them deliberately garbled."""
    rng = random.Random(0)
    alphabet = string.printable + "\x00\x1c\x85\u00a0\u2028\ufeffé\u0301ßж漢字ก😀½"
    random_texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(300)]
    two_char_texts = [
        "".join(rng.choices(pair, k=50))
        for pair in ("ab", "-=", "01", " \n", ". ") * 10
    ]
    long_texts = [
        "a" * 100_001,
        " " * 20_000,
        "ab" * 20_000,
        "".join(rng.choices("etaoin", k=2000)),
    ]
    fixed_texts = [None, "", "<|endoftext|>", "I'LL we'll  x\n\n y ", prose(1, 50_000)]
    return [*fixed_texts, *random_texts, *two_char_texts, *long_texts]


def test_query_matches_tiktoken_without_shuffle(spark, sample_dir):
    encode = make_tiktoken_encoder(read_vocabulary())
    expected = []
    for doc in read_raw_rows(sample_dir, "documents"):
        ids = np.array(encode(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.token_digests(spark, sample_dir)
    assert rows(result) == sorted(expected)
    assert "ShuffleQueryStage" not in get_executed_plan(result)


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, file):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
    records = [*enumerate(make_edge_case_texts()), (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(make_documents_df(spark, records))
    keep_columns = ["doc_id", "words", "token_ids"]
    encoded_df = bpe.encode(docs, vocabulary, keep=keep_columns, memory_bytes=50_000)
    actual = rows(encoded_df.withColumn("decoded", bpe.decode("token_ids", vocabulary)))
    encode = make_tiktoken_encoder(vocabulary)
    assert actual == [
        (i, "extra", encode(text or ""), (text or "").encode()) for i, text in records
    ]


def test_very_long_words_match_tiktoken(spark):
    rng = random.Random(1)
    vocabulary = read_vocabulary()
    alphabets = (
        string.ascii_letters,
        "的一是不了人我在有他",
        "ACGT",
        "0123456789",
        "-=*#._",
    )
    texts = ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    texts.append(prose(2, 5000).replace(" ", "").replace(".", ""))
    encode = make_tiktoken_encoder(vocabulary)
    actual = rows(bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary))
    assert actual == list(enumerate(map(encode, texts)))


def test_recently_assigned_code_points_match_tiktoken(spark):
    vocabulary = read_vocabulary()
    texts = [f"a{chr(code)}'s 1{chr(code)}." for code in range(0x10000, 0x40000, 97)]
    actual = rows(bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary))
    assert actual == list(enumerate(map(make_tiktoken_encoder(vocabulary), texts)))


def test_custom_split_pattern_matches_tiktoken(spark):
    vocabulary = read_vocabulary(pattern=r"(\p{L})+|\p{N}{1,3}|\s+|.")
    texts = ["", "It's 1234567  tokens.\n", prose(3)]
    actual = rows(bpe.encode(make_documents_df(spark, enumerate(texts)), vocabulary))
    assert actual == list(enumerate(map(make_tiktoken_encoder(vocabulary), texts)))


def test_merge_ranks_never_decrease():
    """This invariant makes merging all occurrences of a pair at once match sequential merging."""
    ranks = {piece: rank for rank, piece in enumerate(read_vocabulary().pieces)}
    for piece in ranks:
        parts = [bytes([value]) for value in piece]
        last_rank = 0
        while len(parts) > 1:
            pairs = enumerate(map(bytes.__add__, parts, parts[1:]))
            rank, index, pair = min(
                (ranks[pair], n, pair) for n, pair in pairs if pair in ranks
            )
            assert rank >= last_rank
            parts[index : index + 2], last_rank = [pair], rank


def test_encode_handles_empty_input_and_null_text(spark):
    vocabulary = read_vocabulary()
    assert bpe.encode(make_documents_df(spark, []), vocabulary).count() == 0
    assert rows(bpe.encode(make_documents_df(spark, [(1, None)], 1), vocabulary)) == [
        (1, [])
    ]


def test_decode_handles_edge_case_token_ids(spark):
    ids = [None, [], [15496, 995], [-1, None, 50_256], [127]]
    assert evaluate(spark, bpe.decode("x", read_vocabulary()), ids, "array<int>") == [
        *[None, b"", b"Hello world"],
        *["\ufffd".encode() * 3, b"\xc3"],
    ]


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary((b"a", b"b"))
