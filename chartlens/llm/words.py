"""Vectorized BPE pre-tokenization: split batches of texts into the words that merges apply to.

With ``SPLIT_PATTERN``, a word boundary depends only on a few neighbouring characters. All boundaries
in a batch can therefore be found with array operations, and words are slices of the batch's bytes.
Any other pattern falls back to regex matching, which is several times slower.
"""

import sys
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import SparkSession

from chartlens.llm.vocabulary import SPLIT_PATTERN

OTHER, LETTER, NUMBER, SPACE = range(4)
CHARACTER_CLASSES = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# The first code points that take one, two, three and four bytes in UTF-8.
UTF8_WIDTH_STEPS = (0, 0x80, 0x800, 0x10000)
SURROGATES = range(0xD800, 0xE000)

Splitter = Callable[[Sequence[str]], pa.ListArray]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point, according to tiktoken's Unicode version.

    Libraries support different Unicode versions and would split differently around recently added
    letters. An encoder whose pattern is a single class drops all other characters, so its output
    lists the members of that class.
    """
    all_code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), SURROGATES)
    text = all_code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([value]): value for value in range(256)}
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in CHARACTER_CLASSES.items():
        encoder = tiktoken.Encoding(
            "kind", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        char_classes[_code_points(bytes(encoder.encode_ordinary(text)).decode())] = (
            char_class
        )
    return char_classes


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    classes = char_classes[data]
    is_multibyte = data >= UTF8_WIDTH_STEPS[1]
    codes = _code_points(data[is_multibyte].tobytes().decode())
    classes[is_multibyte] = np.repeat(
        char_classes[codes], np.searchsorted(UTF8_WIDTH_STEPS, codes, "right")
    )
    return classes


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of all word boundaries, including every entry of ``text_offsets``."""
    byte_classes = _classify_bytes(data, char_classes)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a space.
    last_whitespace = np.flatnonzero(
        (byte_classes == SPACE) & is_boundary[1:] & ~is_text_boundary[1:]
    )
    while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
        last_whitespace -= is_continuation
    is_boundary[last_whitespace] = True
    is_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


def split_words(texts: Sequence[str], char_classes: np.ndarray) -> pa.ListArray:
    """Split each text into its ``SPLIT_PATTERN`` matches as bytes. Empty texts give empty lists."""
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    word_offsets = _find_word_boundaries(
        np.frombuffer(data, np.uint8), text_offsets, char_classes
    )
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def make_word_splitter(spark: SparkSession, pattern: str) -> Splitter:
    """Build an executor-side function that returns each text's ``pattern`` matches as bytes."""
    if pattern == SPLIT_PATTERN:
        char_classes_bc = spark.sparkContext.broadcast(character_kinds())
        return lambda texts: split_words(texts, char_classes_bc.value)

    def find_matches(text: str) -> list[bytes]:
        return [
            match[0].encode() for match in regex.finditer(pattern, text) if match[0]
        ]

    return lambda texts: pa.array(map(find_matches, texts), pa.list_(pa.binary()))
