"""Word splitting and per-word token counts that exactly match a ``tokenizers`` file.

These tokenizers first extract special tokens, then split the rest into pre-tokens, called words
here. Each word is encoded independently, so a text's token count can be summed word by word.
"""

import json
import os
import re
import sys
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from chartlens.llm.words import LETTER, NUMBER, OTHER, SPACE, SURROGATES, split_words

DEFAULT_FILE = "byte_bpe_50k.json"
BLOCK_CHARS = 1 << 21
MAX_CACHED_BYTES = 64
# Byte-level BPE always starts a word at a space that follows a visible character.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=[!-~]) |\Z")
# It maps printable Latin-1 bytes to themselves, and all other bytes to code points above 255.
UNPRINTABLE_BYTES = [
    value for value in range(256) if value == ord(" ") or not chr(value).isprintable()
]
BYTE_TO_CODE_POINT = {
    value: 256 + index for index, value in enumerate(UNPRINTABLE_BYTES)
}


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON, defaulting to the 50k tokenizer in ``TOKENIZER_DIR``.

    Raises ``ValueError`` if it uses dropout (which makes counts non-deterministic), has no
    pre-tokenizer, or has added tokens that are not matched as literal strings.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    is_literal = not any(
        token[option] for token in config["added_tokens"] for option in options
    )
    if config["model"].get("dropout") or not (config["pre_tokenizer"] and is_literal):
        raise ValueError(f"The tokens of {file} cannot be counted word by word")
    return tokenizer_json


@cache
def character_kinds() -> np.ndarray:
    """Return the character class of every code point, per the Unicode version ``tokenizers`` uses.

    The pre-tokenizer splits the sequence of all characters into runs of a single class. Each run
    is assigned the class of the sample character that it stays joined to when pre-tokenized.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", SPACE: "\t", OTHER: "!"}

    def classify(code_point: int) -> int:
        return next(
            kind
            for kind, sample in samples.items()
            if len(split(sample + chr(code_point))) == 1
        )

    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for offset in set(range(0, len(kinds), len(SURROGATES))) - {SURROGATES.start}:
        for _, (start, stop) in split(
            "".join(map(chr, range(offset, offset + len(SURROGATES))))
        ):
            kinds[offset + start : offset + stop] = classify(offset + stop - 1)
    kinds[ord(" ")] = SPACE
    return kinds


class CachingEncoder(ABC):
    """A tokenizer that caches the token counts of up to ``cache_words`` recently used words."""

    def __init__(self, cache_words: int):
        self._generation = max(cache_words // 2, 1)
        self._recent: dict[bytes, int] = {}
        self._older: dict[bytes, int] = {}

    @abstractmethod
    def _pieces(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield independently splittable chunks, with their preceding special token count (0 or 1)."""

    @abstractmethod
    def _split(self, chunks: list[str]) -> pa.ListArray:
        """Split each chunk into a list of words, as bytes."""

    @abstractmethod
    def encoded_length(self, word: bytes) -> int:
        """Return the token count of one word, bypassing the cache."""

    def blocks(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[list[int], list[int], pa.ListArray]]:
        """Yield batches of chunks, with each chunk's text index, special token count and words."""
        text_indices = []
        special_counts = []
        chunks = []
        n_chars = 0
        for text_index, text in enumerate(texts):
            for n_special, chunk in self._pieces(text):
                if n_chars >= BLOCK_CHARS:
                    yield text_indices, special_counts, self._split(chunks)
                    text_indices = []
                    special_counts = []
                    chunks = []
                    n_chars = 0
                text_indices.append(text_index)
                special_counts.append(n_special)
                chunks.append(chunk)
                n_chars += len(chunk) + 1
        if chunks:
            yield text_indices, special_counts, self._split(chunks)

    def _recall(self, word: bytes) -> int:
        length = self._older.get(word) or self.encoded_length(word)
        if len(word) <= MAX_CACHED_BYTES:
            if len(self._recent) >= self._generation:
                self._recent, self._older = {}, self._recent
            self._recent[word] = length
        return length

    def lengths(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each word, using the cache where possible."""
        counts = (
            self._recent.get(word) or self._recall(word)
            for word in words.to_numpy(False)
        )
        return np.fromiter(counts, np.int64, len(words))


class WordEncoder(CachingEncoder):
    """An encoder for the tokenizer JSON returned by ``read_tokenizer``."""

    def __init__(self, tokenizer_json: str, kinds: np.ndarray, cache_words: int):
        super().__init__(cache_words)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._kinds = kinds
        self._model, pre_tokenizer = (
            self._tokenizer.model,
            self._tokenizer.pre_tokenizer,
        )
        self._is_plain = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")

    def _pieces(self, text: str) -> Iterator[tuple[int, str]]:
        for index, segment in enumerate(self._special.split(text)):
            start, n_special = 0, min(index, 1)
            while start < len(segment) or n_special:
                min_stop = start + BLOCK_CHARS if self._is_plain else len(segment)
                stop = SAFE_SPLIT_PATTERN.search(segment, min_stop).start()
                yield n_special, segment[start:stop]
                start, n_special = stop, 0

    def _split(self, chunks: list[str]) -> pa.ListArray:
        if self._is_plain:
            return split_words(chunks, self._kinds)
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(normalizer.normalize_str, chunks) if normalizer else chunks
        words = (
            [word.encode() for word, _ in pre_tokenizer.pre_tokenize_str(chunk)]
            for chunk in normalized
        )
        return pa.array(words, pa.list_(pa.binary()))

    def encoded_length(self, word: bytes) -> int:
        text = (
            word.decode("latin-1").translate(BYTE_TO_CODE_POINT)
            if self._is_plain
            else word.decode()
        )
        return len(self._model.tokenize(text))
