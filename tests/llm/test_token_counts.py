"""Compare token counts with the tokenizers library. The edge-case texts are synthetic."""

import json
import os
import sys
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartlens.llm import piece_words, pre_tokens, queries, token_counts
from chartlens.llm.length_table import MAX_WORD_BYTES, LengthTable
from chartlens.llm.piece_words import PieceEncoder, read_piece_model
from chartlens.llm.pre_tokens import (
    DEFAULT_FILE,
    WordEncoder,
    character_kinds,
    read_tokenizer,
)
from chartlens.llm.tasks import to_utf8_bytes
from chartlens.llm.token_counts import count_tokens
from chartlens.llm.words import SURROGATES
from tests.llm.support import make_documents_df, prose, with_clashing_columns
from tests.support import get_executed_plan, read_raw_rows, rows

END = "<|endoftext|>"
PIECE_MODEL = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0\xad'.a1é漢😀٣",
    "  ",
    "'s",
    "'ll",
    "word",
    END,
    "<|end",
    "\u2028",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    END,
    END * 3,
    f"a {END} b{END}",
    "x" * 50_000,
    prose(1, 400_000),
]
EDGE_CASE_TEXTS += [
    "".join(Random(seed).choices(TEXT_FRAGMENTS, k=seed % 20)) for seed in range(400)
]
EDGE_CASE_TEXTS += [
    "<s>a</s> <unk> <0x41>",
    "▁",
    "a▁ ▁b▁",
    "a" + " " * 70 + "b" + " " * 33,
]


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(texts, name: str = DEFAULT_FILE) -> list[int]:
    if name == PIECE_MODEL:
        model = SentencePieceProcessor(model_file=tokenizer_path(name))
        return [len(model.encode(text or "")) for text in texts]
    encode = Tokenizer.from_file(tokenizer_path(name)).encode_batch_fast
    return list(
        map(len, encode([text or "" for text in texts], add_special_tokens=False))
    )


def test_document_lengths_query_matches_reference_without_shuffle(spark, sample_dir):
    docs = read_raw_rows(sample_dir, "documents")
    counts = reference_token_counts(doc["text"] for doc in docs)
    expected = [
        (d["doc_id"], len(d["text"].encode()), n, n > 1024)
        for d, n in zip(docs, counts)
    ]
    result = queries.document_lengths(spark, sample_dir)
    assert rows(result) == sorted(expected)
    assert "Exchange" not in get_executed_plan(result)


@pytest.mark.parametrize(
    ("name", "sizes"),
    [
        (DEFAULT_FILE, {}),
        (DEFAULT_FILE, {"table_words": 0, "cache_words": 4}),
        ("word_bpe_49k.json", {"table_words": 50}),
        (PIECE_MODEL, {"table_words": 50, "cache_words": 100}),
    ],
)
def test_edge_cases_match_reference_across_table_and_cache_sizes(spark, name, sizes):
    records = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_clashing_columns(make_documents_df(spark, records))
    result = count_tokens(docs, tokenizer_path(name), **sizes)
    counts = reference_token_counts((text for _, text in records), name)
    expected = [
        (i, len((text or "").encode()), n) for (i, text), n in zip(records, counts)
    ]
    assert rows(result, "doc_id", "n_bytes", "n_tokens") == expected
    assert set(result.columns) == {*docs.columns, "n_bytes"}


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []


def test_pre_tokenization_matches_reference_across_unicode(monkeypatch):
    monkeypatch.setattr(pre_tokens, "BLOCK_CHARS", 1000)
    boundaries = np.flatnonzero(np.diff(character_kinds()))
    code_points = {
        *range(256),
        *boundaries,
        *(boundaries + 1),
        *range(0, sys.maxunicode, 97),
    } - {*SURROGATES}
    text = "".join(f"a{c}1{c}!{c}\t{c} {c}. {c}" for c in map(chr, sorted(code_points)))
    encoder = WordEncoder(read_tokenizer(), character_kinds(), 10)
    reference_path = tokenizer_path()
    blocks = list(encoder.blocks([text]))
    expected = Tokenizer.from_file(reference_path).pre_tokenizer.pre_tokenize_str(text)
    actual = [
        word.decode() for *_, words in blocks for word in words.values.to_pylist()
    ]
    assert len(blocks) > 10 and actual == [
        text[start:stop] for _, (start, stop) in expected
    ]


def test_length_table_matches_only_stored_words_within_byte_limit():
    rng = Random(0)
    words = list(
        {bytes(rng.choices(b"\x00ab", k=rng.randint(1, 18))) for _ in range(9000)}
    )
    stored_lengths = {word: rng.randint(1, 15) for word in words[::2]}
    table = LengthTable.of(
        pa.array(stored_lengths), np.array(list(stored_lengths.values()))
    )
    expected = [
        stored_lengths.get(word, 0) * (len(word) <= MAX_WORD_BYTES) for word in words
    ]
    assert table.lookup(pa.array([b"", *words])[1:]).tolist() == expected


def test_length_table_covers_most_corpus_words(spark, sample_dir):
    encoder_args = read_tokenizer(), character_kinds(), 10
    texts = queries.read_table(spark, sample_dir, "documents").select(
        to_utf8_bytes("text")
    )
    encoder_broadcast = spark.sparkContext.broadcast(
        {"kind": WordEncoder, "arguments": encoder_args}
    )
    table = token_counts._build_length_table(texts, encoder_broadcast, 20_000)
    corpus = (doc["text"] for doc in read_raw_rows(sample_dir, "documents"))
    *_, words = next(WordEncoder(*encoder_args).blocks(corpus))
    assert np.count_nonzero(table.lengths) <= 20_000
    assert np.mean(table.lookup(words.values) > 0) > 0.6


def test_cache_is_bounded_and_retains_recently_used_words(monkeypatch):
    encoder = WordEncoder(read_tokenizer(), character_kinds(), 10)
    cache_misses = []
    monkeypatch.setattr(
        encoder, "encoded_length", lambda word: cache_misses.append(word) or 1
    )
    words = [word for n in range(100) for word in (b"often", b"%d" % n)]
    encoder.lengths(pa.array([*words, b"99", b"0"]))
    assert [cache_misses.count(word) for word in (b"often", b"99", b"0")] == [1, 1, 2]


def test_rejects_tokenizer_with_bpe_dropout(tmp_path):
    config = json.loads(read_tokenizer())
    config["model"]["dropout"] = 0.1
    Path(tmp_path, "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        read_tokenizer(f"{tmp_path}/random.json")


# Appended protobuf fields: none, add_dummy_prefix=false, and remove_extra_whitespaces=true.
@pytest.mark.parametrize("option", ["", "1a02 1800", "1a02 2001"])
def test_small_block_counts_match_sentencepiece_across_normaliser_options(
    monkeypatch, sample_dir, option
):
    monkeypatch.setattr(piece_words, "BLOCK_CHARS", 5)
    model_proto = read_piece_model(tokenizer_path(PIECE_MODEL)) + bytes.fromhex(option)
    texts = [text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 1000]
    texts += [doc["text"] for doc in read_raw_rows(sample_dir, "documents")]
    encoder = PieceEncoder(model_proto, 100_000)
    counts = np.zeros(len(texts))
    for text_indices, _, words in encoder.blocks(texts):
        text_index_per_word = np.repeat(text_indices, words.value_lengths())
        counts += np.bincount(
            text_index_per_word, encoder.lengths(words.values), len(texts)
        )
    reference_model = SentencePieceProcessor(model_proto=model_proto)
    assert counts.tolist() == [len(reference_model.encode(text)) for text in texts]


# Appended protobuf fields: a synthetic piece that spans two words, and model_type=UNIGRAM.
@pytest.mark.parametrize("change", ["0a07 0a05" + "a▁b".encode().hex(), "1202 1801"])
def test_rejects_sentencepiece_model_that_cannot_encode_words_independently(
    tmp_path, change
):
    model_proto = read_piece_model(tokenizer_path(PIECE_MODEL))
    Path(tmp_path, "changed.model").write_bytes(model_proto + bytes.fromhex(change))
    with pytest.raises(ValueError, match="word by word"):
        read_piece_model(f"{tmp_path}/changed.model")
