"""Byte-level BPE vocabularies loaded from rank files."""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

# Pre-tokenization pattern for the 50k vocabularies; merges never cross a word boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_FILE = "byte_bpe_50k.tiktoken"
# Cap the vocabulary size because it is sent to every task.
MAX_TOKENS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of token bytes. A token's index is both its ID and its merge rank."""

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        distinct = set(self.pieces)
        if not len(distinct) == len(self.pieces) <= MAX_TOKENS:
            raise ValueError(
                f"A vocabulary has at most {MAX_TOKENS} tokens, no two alike"
            )
        if not distinct >= {bytes([value]) for value in range(256)}:
            raise ValueError("A byte-level vocabulary has a token for every byte")


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a driver-local rank file with one base64-encoded token and its rank per line.

    Defaults to the 50k vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a rank file, or set TOKENIZER_DIR")
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    fields = file.read_bytes().split()
    by_rank = dict(
        zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
    )
    if sorted(by_rank) != list(range(len(fields) // 2)):
        raise ValueError(f"The ranks in {file} do not count up from 0")
    return Vocabulary(tuple(piece for _, piece in sorted(by_rank.items())), pattern)
