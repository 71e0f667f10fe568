"""Word splitting and per-word token counts that exactly match a SentencePiece BPE model.

SentencePiece has no pre-tokenization step: it normalises a text and then merges pieces anywhere in
it. However, if no piece contains a space after a non-space character, no merge can cross such a
position. The spans between these positions act as words and can be encoded independently.
"""

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from chartlens.llm.pre_tokens import BLOCK_CHARS, CachingEncoder

MODEL_SUFFIX = ".model"
# Represents a space in pieces and normalised text.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
WORD_START_PATTERN = re.compile(r"(?<=[^ ]) |\Z")
# Protobuf fields that override a serialised model's settings when appended to it. They disable the
# normaliser's character map, dummy space prefix and removal of extra whitespace.
NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Check whether this is a unigram model, the only type that supports n-best encoding."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def read_piece_model(path: str) -> bytes:
    """Read a serialised model, raising ``ValueError`` if a word's tokens can depend on other words.

    This happens if a piece spans two words or the space marker is not in the vocabulary. It also
    applies to unigram models, where rounding of the cumulative score can change the segmentation.
    """
    model_proto = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    pieces = [model.id_to_piece(piece_id) for piece_id in range(len(model))]
    if (
        SPACE_MARKER not in pieces
        or any(SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in pieces)
        or _is_unigram(model)
    ):
        raise ValueError(f"The tokens of {path} cannot be counted word by word")
    return model_proto


class PieceEncoder(CachingEncoder):
    """A SentencePiece encoder that splits normalised text into words before each run of spaces."""

    def __init__(self, model_proto: bytes, cache_words: int):
        super().__init__(cache_words)
        self._of_texts = SentencePieceProcessor(model_proto=model_proto)
        self._of_words = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALISATION
        )

    def _pieces(self, text: str) -> Iterator[tuple[int, str]]:
        normalized = self._of_texts.normalize(text).replace(SPACE_MARKER, " ")
        start = 0
        while start < len(normalized):
            stop = WORD_START_PATTERN.search(normalized, start + BLOCK_CHARS).start()
            yield 0, normalized[start:stop]
            start = stop

    def _split(self, chunks: list[str]) -> pa.ListArray:
        encoded = [chunk.encode() for chunk in chunks]
        data = b"".join(encoded)
        chunk_offsets = np.cumsum([0, *map(len, encoded)])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.r_[True, is_space[1:] & ~is_space[:-1], True]
        is_boundary[chunk_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, chunk_offsets), words
        )

    def encoded_length(self, word: bytes) -> int:
        return len(self._of_words.encode(word.decode()))
