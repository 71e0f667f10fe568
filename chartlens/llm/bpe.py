"""Byte-level BPE tokenization, with merges applied by Spark's higher-order functions.

Each task dictionary-encodes the words of its documents in a streaming pass. BPE runs only on a
word's first occurrence, and the documents are then reassembled from the results. Neither words nor
tokens are shuffled, regardless of word frequency.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of a code point
that represents the token id. A pair is then a fixed-width slice, and a merge is a string replace.
"""

import base64
import math
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from chartlens.functions.columns import ColumnOrName, as_column, nested_literal
from chartlens.llm.tasks import decode_utf8, estimated_bytes, to_utf8_bytes
from chartlens.llm.vocabulary import Vocabulary
from chartlens.llm.words import Splitter, make_word_splitter

# Approximate text size of each block of documents processed by a task.
BLOCK_BYTES = 1 << 20
# A task resets its word dictionary once it exceeds this much memory.
MEMORY_BYTES = 96 << 20
# Input splits smaller than this are coalesced.
TASK_BYTES = 48 << 20
BYTES_PER_ENTRY = 120
# Merging is quadratic in word length, so long words are split into chunks of about this size.
WORD_CHUNK_BYTES = 24
SYMBOL_OFFSET = 0x10000
SYMBOL_BYTES = 4
ENTRIES_PER_BUCKET = 3
SPARK_HASH_SEED = 42


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(SYMBOL_OFFSET + token_id) for token_id in ids)


def _byte_array_literal(values: Iterable[bytes]) -> Column:
    """Build an array literal of raw bytes, typed as strings so that ``array_join`` accepts it."""
    encoded = [base64.b64encode(value).decode() for value in values]
    return nested_literal(encoded, "array<binary>").cast("array<string>")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. An empty aggregate avoids copying it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)


class _RankMap:
    """A literal hash table from short keys to ranks.

    Spark map lookups are linear scans, so entries are hashed into an array of small maps.
    """

    def __init__(self, ranks: dict[str, int]):
        self._size = len(ranks) // ENTRIES_PER_BUCKET + 1
        buckets = [{} for _ in range(self._size)]
        for key, rank in ranks.items():
            digest = xxhash.xxh64_digest(key.encode(), SPARK_HASH_SEED)
            buckets[int.from_bytes(digest, "big", signed=True) % self._size][key] = rank
        self._buckets = nested_literal(buckets, "array<map<string, int>>").cast(
            "array<map<binary, int>>"
        )

    def __call__(self, key: Column) -> Column:
        """Look up the rank of a binary key, returning null if it is missing."""
        bucket = F.pmod(F.xxhash64(key), F.lit(self._size).cast("long"))
        return self._buckets[bucket][key]


def _build_merge_ranks(ranks: dict[bytes, int]) -> dict[str, int]:
    """Map each token pair whose concatenation is also a token to the rank of that token."""
    return {
        _ids_to_symbols(ranks[piece[:i]], ranks[piece[i:]]): rank
        for piece, rank in ranks.items()
        for i in range(1, len(piece))
        if piece[:i] in ranks and piece[i:] in ranks
    }


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode a non-empty word, given as bytes, into token ids.

    A word in the vocabulary maps directly to its id. Any other starts as one token per byte. Each
    step merges all occurrences of the lowest-ranked adjacent pair from left to right, until no pair
    has a rank. In a trained vocabulary no merge enables a lower-ranked one, so this is equivalent
    to merging one pair at a time. Each distinct merge costs one scan of the word.
    """
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    word_rank_map = _RankMap(
        {piece.hex().upper(): rank for piece, rank in ranks.items()}
    )
    pair_rank_map = _RankMap(_build_merge_ranks(ranks))
    all_symbols = F.lit(_ids_to_symbols(*range(len(ranks)))).cast("binary")
    all_bytes = bytes(range(256)).decode("ISO-8859-1")
    byte_symbols = _ids_to_symbols(*(ranks[bytes([value])] for value in range(256)))

    def get_offsets(tokens: Column, width: int) -> Column:
        return F.sequence(F.lit(1), F.length(tokens) - (width - 1), F.lit(SYMBOL_BYTES))

    def slice_bytes(tokens: Column, offset: Column, width: int) -> Column:
        return F.substring(tokens, offset, width)

    def make_state(tokens: Column, is_merging: Column) -> Column:
        return F.struct(
            tokens.cast("binary").alias("tokens"), is_merging.alias("merging")
        )

    def merge_best_pair(tokens: Column, pair_ranks: Column) -> Column:
        def apply_merge(min_rank: Column) -> Column:
            pair_index = F.array_position(pair_ranks, min_rank).cast("int") - 1
            pair = slice_bytes(tokens, pair_index * SYMBOL_BYTES + 1, 2 * SYMBOL_BYTES)
            merged = slice_bytes(all_symbols, min_rank * SYMBOL_BYTES + 1, SYMBOL_BYTES)
            replaced = F.replace(
                *(arg.cast("string") for arg in (tokens, pair, merged))
            )
            final_state = make_state(tokens, F.lit(False))
            return F.when(min_rank.isNull(), final_state).otherwise(
                make_state(replaced, F.lit(True))
            )

        return _bind_once(F.array_min(pair_ranks), apply_merge)

    def merge_step(state: Column, _: Column) -> Column:
        tokens, width = state["tokens"], 2 * SYMBOL_BYTES
        pair_ranks = F.transform(
            get_offsets(tokens, width),
            lambda offset: pair_rank_map(slice_bytes(tokens, offset, width)),
        )
        next_state = _bind_once(
            pair_ranks, lambda bound_ranks: merge_best_pair(tokens, bound_ranks)
        )
        return F.when(
            state["merging"] & (F.length(tokens) >= width), next_state
        ).otherwise(state)

    def extract_ids(final_state: Column) -> Column:
        tokens = final_state["tokens"]
        return F.transform(
            get_offsets(tokens, SYMBOL_BYTES),
            lambda offset: F.ascii(
                slice_bytes(tokens, offset, SYMBOL_BYTES).cast("string")
            )
            - SYMBOL_OFFSET,
        )

    def lookup_or_merge(rank: Column) -> Column:
        initial_tokens = F.translate(
            F.decode(word, "ISO-8859-1"), all_bytes, byte_symbols
        )
        steps = F.array_repeat(F.lit(0), F.length(word) - 1)
        merged_ids = F.aggregate(
            steps, make_state(initial_tokens, F.lit(True)), merge_step, extract_ids
        )
        return F.when(rank.isNull(), merged_ids).otherwise(F.array(rank))

    return _bind_once(word_rank_map(F.hex(word).cast("binary")), lookup_or_merge)


def _split_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            *np.unique(end_offsets // block_bytes, return_index=True)[1],
            len(batch),
        ]
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )


class _WordSplitter:
    """Splits long words at positions that no token spans, so no merge can cross two chunks."""

    def __init__(self, pieces: Sequence[bytes]):
        self._pieces = pieces

    @cached_property
    def _is_token(self) -> dict[bytes, bool]:
        """Map every token prefix to whether it is itself a token."""
        prefixes = (
            piece[:end] for piece in self._pieces for end in range(1, len(piece))
        )
        return dict.fromkeys(prefixes, False) | dict.fromkeys(self._pieces, True)

    def _longest_token_end(self, word: bytes, start: int) -> int:
        for end in range(start + 1, len(word) + 1):
            if (is_token := self._is_token.get(word[start:end])) is None:
                break
            if is_token:
                longest_end = end
        return longest_end

    def __call__(self, word: bytes) -> list[bytes]:
        if len(word) <= 2 * WORD_CHUNK_BYTES:
            return [word]
        boundaries, max_token_end = [0], 0
        for position in range(len(word)):
            if position >= max(max_token_end, boundaries[-1] + WORD_CHUNK_BYTES):
                boundaries.append(position)
            max_token_end = max(max_token_end, self._longest_token_end(word, position))
        return [
            word[start:stop] for start, stop in zip(boundaries, [*boundaries[1:], None])
        ]


def _dictionary_encode_words(
    blocks: Iterator[pa.RecordBatch],
    split_texts: Splitter,
    chunk_word: _WordSplitter,
    memory_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with its ``documents`` as word ids and its previously unseen ``words``.

    Ids of new words start at ``known_words``, which is 0 after the dictionary is reset. Each new
    word is a list of chunks that can be merged independently.
    """
    used_bytes = math.inf
    for block in blocks:
        if used_bytes > memory_bytes:
            word_to_id = defaultdict(count().__next__)
            used_bytes = 0
        num_known = len(word_to_id)
        doc_words = split_texts(list(decode_utf8(block["text"])))
        dict_array = doc_words.values.dictionary_encode()
        distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
        word_ids = np.fromiter(map(word_to_id.__getitem__, distinct_words), np.int32)[
            dict_array.indices
        ]
        new_words = islice(reversed(word_to_id), len(word_to_id) - num_known)
        words = pa.array(
            [chunk_word(word) for word in new_words][::-1], pa.list_(pa.binary())
        )
        used_bytes += words.nbytes + BYTES_PER_ENTRY * len(words)
        fields = [block["kept"], pa.ListArray.from_arrays(doc_words.offsets, word_ids)]
        documents = pa.StructArray.from_arrays(fields, ["kept", "spelling"])
        yield pa.record_batch(
            {
                "known_words": [num_known],
                "words": pa.ListArray.from_arrays([0, len(words)], words),
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
            }
        )


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reverse ``_dictionary_encode_words`` in the same task, after ``words`` has been tokenized."""
    tokens_by_word_id = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        for num_known, words, documents in zip(*batch.columns):
            new_word_tokens = words.values.cast(tokens_by_word_id.type)
            tokens_by_word_id = pa.concat_arrays(
                [tokens_by_word_id[: num_known.as_py()], new_word_tokens]
            )
            passthrough, word_ids = documents.values.flatten()
            word_tokens = tokens_by_word_id.take(word_ids.flatten())
            doc_offsets = word_tokens.offsets.take(
                pc.subtract(word_ids.offsets, word_ids.offsets[0])
            )
            token_ids = pa.ListArray.from_arrays(doc_offsets, word_tokens.values)
            yield pa.record_batch({"kept": passthrough, "token_ids": token_ids})


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    task_bytes: int = TASK_BYTES,
    memory_bytes: int = MEMORY_BYTES,
) -> DataFrame:
    """Tokenize documents, returning the ``keep`` columns and ``token_ids`` for each input row.

    Special tokens are treated as ordinary text. Null or empty text yields no tokens, and long text
    is not truncated. A ``keep`` column named ``token_ids`` is overwritten. Duplicate rows are
    preserved, and empty input returns no rows.

    Larger tasks get more hits in the word dictionary, so small splits are coalesced into tasks of
    about ``task_bytes``, while keeping the same number of tasks per core.
    """
    input_df = docs.select(
        F.struct(*keep).alias("kept"), to_utf8_bytes(text_col).alias("text")
    )
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = estimated_bytes(docs) // (num_cores * task_bytes) + 1
    input_df = input_df.coalesce(min(tasks_per_core * num_cores, 2**31 - 1))

    document_schema = StructType([input_df.schema["kept"]]).add(
        "spelling", ArrayType(IntegerType())
    )
    block_schema = StructType.fromDDL("known_words long, words array<array<binary>>")
    output_schema = StructType([input_df.schema["kept"]]).add(
        "token_ids", ArrayType(IntegerType())
    )
    block_bytes = min(BLOCK_BYTES, memory_bytes // 64 + 1)
    split_texts = make_word_splitter(docs.sparkSession, vocabulary.pattern)
    chunk_word = _WordSplitter(vocabulary.pieces)
    passthrough_cols = [
        F.col("kept")[name].alias(name) for name in keep if name != "token_ids"
    ]

    def encode_chunks(chunks: Column) -> Column:
        return F.flatten(
            F.transform(chunks, lambda chunk: encode_word(chunk, vocabulary))
        )

    return (
        input_df.mapInArrow(
            lambda batches: _dictionary_encode_words(
                _split_batches(batches, block_bytes),
                split_texts,
                chunk_word,
                memory_bytes,
            ),
            block_schema.add("documents", ArrayType(document_schema)),
        )
        .withColumn("words", F.transform("words", encode_chunks))
        .mapInArrow(_assemble_documents, output_schema)
        .select(*passthrough_cols, "token_ids")
    )


def _concat_pieces(
    ids: ColumnOrName, pieces: Iterable[bytes], null_replacement: str | None
) -> Column:
    lookup_table = _byte_array_literal(pieces)
    token_bytes = F.transform(
        as_column(ids), lambda token_id: F.get(lookup_table, token_id)
    )
    return F.array_join(token_bytes, "", null_replacement).cast("binary")


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null array stays null; a null or unknown id becomes U+FFFD."""
    return _concat_pieces(ids, vocabulary.pieces, "\N{REPLACEMENT CHARACTER}")


def as_uint32(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Pack token ids from ``encode`` as little-endian 32-bit integers, the token file format."""
    packed = (struct.pack("<I", token_id) for token_id in range(len(vocabulary.pieces)))
    return _concat_pieces(ids, packed, None)
