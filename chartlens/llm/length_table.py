"""A compact, exact hash table that maps short words to their token counts.

Words of up to 15 bytes are stored inline as keys, padded to two 64-bit integers, so lookups have no
false positives. Collisions are resolved by linear probing, vectorized over a batch of words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

KEY_BYTES = 16
MAX_WORD_BYTES = KEY_BYTES - 1
# Odd constants for multiply-shift hashing, one per half of a key.
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def _pack_keys(words: pa.BinaryArray) -> np.ndarray:
    """Pack each word into a zero-padded 16-byte key.

    The last byte holds the word's size, so an oversized word never matches a stored key.
    """
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset)
    padded = np.frombuffer(bytes(data or b"") + bytes(KEY_BYTES), np.uint8)
    keys = sliding_window_view(padded, KEY_BYTES)[bounds[:-1]]
    sizes = np.diff(bounds)
    keys[np.arange(KEY_BYTES) >= sizes[:, None]] = 0
    keys[:, -1] = np.minimum(sizes, KEY_BYTES)
    return keys.view(np.uint64)


class LengthTable(NamedTuple):
    """Open-addressing hash table with 17 bytes per slot and a load factor of at most 0.5.

    A length of 0 marks an empty slot.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.BinaryArray, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct words, skipping any whose size or length is out of range."""
        capacity = 2 << len(words).bit_length()
        keys = _pack_keys(words)
        table = cls(np.zeros((capacity, 2), np.uint64), np.zeros(capacity, np.uint8))
        fits = (
            (keys.view(np.uint8)[:, -1] <= MAX_WORD_BYTES)
            & (lengths > 0)
            & (lengths < 256)
        )
        pending = np.flatnonzero(fits)
        slots = table._homes(keys)
        while len(pending):
            insertable = pending[table.lengths[slots[pending]] == 0]
            claimed, first = np.unique(slots[insertable], return_index=True)
            table.keys[claimed], table.lengths[claimed] = (
                keys[insertable[first]],
                lengths[insertable[first]],
            )
            pending = np.setdiff1d(pending, insertable[first], assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity
        return table

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        address_bits = len(self.lengths).bit_length() - 1
        return ((keys @ HASH_MULTIPLIERS) >> np.uint64(64 - address_bits)).astype(
            np.int64
        )

    def lookup(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each word, or 0 if the word is not in the table."""
        keys = _pack_keys(words)
        result = np.zeros(len(words), np.int64)
        pending = np.arange(len(words))
        slots = self._homes(keys)
        while len(pending):
            lengths = self.lengths[slots]
            hit = (self.keys[slots] == keys[pending]).all(axis=1)
            result[pending[hit]] = lengths[hit]
            collided = ~hit & (lengths > 0)
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self.lengths)
        return result
