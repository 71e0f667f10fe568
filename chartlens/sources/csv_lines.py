"""Executor-side assembly of a file split's lines into CSV records."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FRAGMENT_SCHEMA = "split long, origin long, serial long, whole boolean, text string"


class SplitContext(NamedTuple):
    """Split metadata that a task cannot infer from its lines. Splits are numbered in file order."""

    number: int
    # If this split starts mid-record, the number of the split where that record began.
    continues: int | None
    has_header: bool


def _iter_split_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch["split_key"].to_numpy()
        boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        yield from (
            (keys[start], batch[start:stop])
            for start, stop in zip(boundaries, boundaries[1:])
        )


def _find_record_ends(lines: pa.RecordBatch, in_quotes: bool) -> np.ndarray:
    """Return the indices of lines that end outside quotes.

    Each line preserves the quote state, toggles it, or resets it to a fixed value.
    """
    opens, stays_open = (np.array(lines[name]) for name in ("opens", "stays_open"))
    toggle_parity = np.logical_xor.accumulate(np.r_[False, opens & ~stays_open])
    is_reset = np.r_[True, opens == stays_open]
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    ends_quoted = (
        np.r_[in_quotes, opens][last_reset] ^ toggle_parity[last_reset] ^ toggle_parity
    )
    return np.flatnonzero(~ends_quoted[1:])


def _iter_record_texts(
    batches: Iterator[pa.RecordBatch], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Join lines into record texts and yield them in batches, flagging whether they terminate."""
    pending_lines = pa.array([], pa.string())
    for batch in batches:
        offsets = np.r_[
            0, _find_record_ends(batch, in_quotes) + 1 + len(pending_lines)
        ].astype(np.int32)
        lines = pa.concat_arrays([pending_lines, batch["line"].cast(pa.string())])
        pending_lines = lines[offsets[-1] :]
        in_quotes = len(pending_lines) > 0
        if offsets[-1]:
            texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            without_last_char = pc.utf8_slice_codeunits(texts, 0, -1)
            yield pc.if_else(pc.ends_with(texts, "\r"), without_last_char, texts), True
    if len(pending_lines):
        yield pa.array(["\n".join(pending_lines.to_pylist())]), False


def _pieces(
    split: SplitContext, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_fragment_batch(
        texts: pa.Array, origin: int, first_serial: int, is_complete: bool
    ) -> pa.RecordBatch:
        num_rows = len(texts)
        columns = {
            "split": np.full(num_rows, split.number),
            "origin": np.full(num_rows, origin),
        }
        columns |= {
            "serial": np.arange(num_rows) + first_serial,
            "whole": np.full(num_rows, is_complete),
        }
        return pa.record_batch(columns | {"text": texts})

    is_continuation = split.continues is not None
    serial = -split.has_header
    for texts, is_terminated in _iter_record_texts(batches, is_continuation):
        if is_continuation:
            yield build_fragment_batch(texts[:1], split.continues, 0, False)
            texts, is_continuation = texts[1:], False
        texts = texts.filter(pc.not_equal(texts, ""))
        yield build_fragment_batch(
            texts[serial < 0 :], split.number, max(serial, 0), is_terminated
        )
        serial += len(texts)


def assemble_records(
    batches: Iterator[pa.RecordBatch], splits: Mapping[int, tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-header records as ``FRAGMENT_SCHEMA`` batches, numbered within ``origin``.

    A record that crosses a split boundary yields one fragment per split, each with ``whole`` false.
    """
    for split_key, keyed_batches in groupby(
        _iter_split_batches(batches), key=lambda pair: pair[0]
    ):
        yield from _pieces(
            SplitContext(*splits[split_key]), (lines for _, lines in keyed_batches)
        )
