"""Language- and topic-independent features that describe the composition of a text."""

import math
import string
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column

from chartlens.functions.columns import ColumnOrName
from chartlens.llm.tasks import map_text_bytes

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n\r",
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,!?"),
}
CLASS_OF_BYTE = np.array(
    [np.isin(range(256), list(chars)) for chars in BYTE_CLASSES.values()], float
)
RATIO_FEATURES = (
    *BYTE_CLASSES,
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_lines",
)
FEATURE_NAMES = (
    *RATIO_FEATURES,
    "words",
    "word_length",
    "byte_entropy",
    "compressed_size",
)
SHORT_WORD_BYTES = 3
WORDS_AT_A_TIME = 100_000
BYTES_AT_A_TIME = 1 << 20


def _count_words(text: bytes) -> Counter:
    counts, remaining = Counter(), text.lower()
    while remaining:
        words = remaining.split(None, WORDS_AT_A_TIME)
        remaining = words.pop() if len(words) > WORDS_AT_A_TIME else b""
        counts.update(words)
    return counts


def _count_bytes(text: bytes) -> np.ndarray:
    values = np.frombuffer(text, np.uint8)
    offsets = range(0, len(text), BYTES_AT_A_TIME)
    return sum(
        np.bincount(values[start : start + BYTES_AT_A_TIME], minlength=256)
        for start in offsets
    )


def _compute_statistics(text: bytes) -> list[float]:
    word_counts = _count_words(text)
    if not word_counts:
        return [0.0] * len(FEATURE_NAMES)
    counts = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    total_words = counts.sum()
    byte_freqs = _count_bytes(text) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lines = text.splitlines()
    ratios = [
        *(CLASS_OF_BYTE @ byte_freqs),
        counts[lengths <= SHORT_WORD_BYTES].sum() / total_words,
        len(word_counts) / total_words,
        (counts.max() - 1) / total_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / len(text),
    ]
    return [
        *map(math.sqrt, ratios),
        math.log(total_words),
        math.log(counts @ lengths / total_words),
        -(nonzero_freqs @ np.log2(nonzero_freqs)),
        min(len(zlib.compress(text, 1, -zlib.MAX_WBITS)) / len(text), 1),
    ]


def text_statistics(text: ColumnOrName) -> Column:
    """Compute the ``FEATURE_NAMES`` array over the full text; all zeros if null or without words.

    Ratios are square-root transformed and counts are log transformed to stabilize their variance.
    """
    return map_text_bytes(text, _compute_statistics, "array<double>")
