"""Exact token counts using a two-tier lookup, without a shuffle.

1. A broadcast hash table stores the token counts of frequent words and covers most of a text.
2. Any other word is encoded once and cached in the Python worker across tasks.

The contents of either tier affect only performance, never the result. Frequent words are therefore
taken from a small sample of the corpus rather than from a full scan.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.length_table import MAX_WORD_BYTES, LengthTable
from chartlens.llm.piece_words import MODEL_SUFFIX, PieceEncoder, read_piece_model
from chartlens.llm.pre_tokens import (
    CachingEncoder,
    WordEncoder,
    character_kinds,
    read_tokenizer,
)
from chartlens.llm.tasks import decode_utf8, to_utf8_bytes

# Sampling tasks across the corpus, approximate words read per task, and top words emitted per task.
SCOUTS = 16
WORDS_PER_SCOUT = 400_000
NOMINATIONS = 16_000
# The lookup table takes 4.5 MB at the default size and 71 MB at the maximum.
TABLE_WORDS, MAX_TABLE_WORDS = 130_000, 2_000_000
# A full cache takes about 50 MB in each worker.
CACHE_WORDS = 500_000


def _build_encoder_config(tokenizer_path: str | None, cache_words: int) -> dict:
    """Return the class and arguments that a worker needs to build the tokenizer's encoder."""
    if str(tokenizer_path).endswith(MODEL_SUFFIX):
        return {
            "kind": PieceEncoder,
            "arguments": (read_piece_model(tokenizer_path), cache_words),
        }
    arguments = read_tokenizer(tokenizer_path), character_kinds(), cache_words
    return {"kind": WordEncoder, "arguments": arguments}


def _get_cached_encoder(config_bc: Broadcast) -> CachingEncoder:
    """Return the worker's encoder, stored on the broadcast value so its cache persists across tasks."""
    if "encoder" not in config_bc.value:
        config_bc.value["encoder"] = config_bc.value["kind"](
            *config_bc.value["arguments"]
        )
    return config_bc.value["encoder"]


def _most_frequent(counts: pa.Table, keys: list[str], limit: int) -> pa.Table:
    totals = counts.group_by(keys, use_threads=False).aggregate([("count", "sum")])
    totals = totals.rename_columns({"count_sum": "count"})
    return totals.sort_by([("count", "descending")])[:limit].combine_chunks()


def _build_length_table(
    texts: DataFrame, config_bc: Broadcast, table_words: int
) -> LengthTable:
    def sample_words(batches):
        encoder = _get_cached_encoder(config_bc)
        counts = []
        words_read = 0
        for _, _, words in encoder.blocks(
            text for batch in batches for text in decode_utf8(batch[0])
        ):
            counts.append(
                pa.table(pc.value_counts(words.values).flatten(), ["word", "count"])
            )
            if (words_read := words_read + len(words.values)) >= WORDS_PER_SCOUT:
                break
        if counts:
            top_words = _most_frequent(pa.concat_tables(counts), ["word"], NOMINATIONS)
            is_short = pc.binary_length(pc.field("word")) <= MAX_WORD_BYTES
            for batch in top_words.filter(
                is_short & (pc.field("count") > 1)
            ).to_batches():
                yield batch.append_column(
                    "length", pa.array(encoder.lengths(batch["word"]))
                )

    candidates = texts.coalesce(SCOUTS).mapInArrow(
        sample_words, "word binary, count long, length long"
    )
    top_words = _most_frequent(candidates.toArrow(), ["word", "length"], table_words)
    words = top_words["word"].cast(pa.binary()).combine_chunks()
    return LengthTable.of(words, top_words["length"].to_numpy())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    table_words: int = TABLE_WORDS,
    cache_words: int = CACHE_WORDS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to every row, overwriting existing columns with those names.

    Counts match ``sentencepiece`` for a ``.model`` file and ``tokenizers`` for any other file, with
    no added tokens, truncation or padding. As in those libraries, a special token string inside a
    text is ordinary text for ``sentencepiece`` and a single token for ``tokenizers``.

    Null and empty texts have a count of 0, and long texts are counted in full, block by block.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    if not 0 <= table_words <= MAX_TABLE_WORDS:
        raise ValueError(
            f"The table is broadcast, and holds at most {MAX_TABLE_WORDS} words"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast
    config_bc = broadcast(_build_encoder_config(tokenizer_path, cache_words))
    table_bc = broadcast(
        tuple(
            _build_length_table(
                docs.select(to_utf8_bytes(text)), config_bc, table_words
            )
        )
    )

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encoder = _get_cached_encoder(config_bc)
        totals = np.zeros(len(texts), np.int64)
        for row_indices, special_counts, words in encoder.blocks(decode_utf8(texts)):
            distinct = words.values.dictionary_encode()
            lengths = LengthTable(*table_bc.value).lookup(distinct.dictionary)
            misses = np.flatnonzero(lengths == 0)
            lengths[misses] = encoder.lengths(distinct.dictionary.take(misses))
            prefix_sums = np.r_[0, np.cumsum(lengths[distinct.indices.to_numpy()])]
            np.add.at(
                totals,
                row_indices,
                np.diff(prefix_sums[words.offsets.to_numpy()]) + special_counts,
            )
        return pa.array(totals)

    n_bytes = F.octet_length(to_utf8_bytes(text)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens(to_utf8_bytes(text))}
    )
