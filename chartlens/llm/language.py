"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved by slot, so one lookup returns a bitmask of all languages that contain
an n-gram. A text is assigned the language with the most hits, after correcting for each filter's
false positive rate.
"""

import math
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName, nested_literal
from chartlens.llm.bloom import probe_slots
from chartlens.llm.tasks import decode_utf8, reduce_partitions, to_utf8_bytes
from chartlens.runtime.scratch import collect_bounded, materialize, release

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 3, 5)
ADDRESS_BITS = 21
NUM_PROBES = 3
# The filters take 2 MB for every eight languages, so a model is at most 64 MB.
MAX_LANGUAGES = 256
# An n-gram is characteristic of a language if its relative frequency meets the minimum rate (which
# bounds the n-gram count) and no other language's rate exceeds it by more than the maximum ratio.
MIN_NGRAM_RATE = 4e-6
MAX_CROSS_LANGUAGE_RATIO = 4
CHARS_AT_A_TIME = 1 << 18
NGRAM_HASH_MULTIPLIER = np.uint64(0xFF51AFD7ED558CCD)
BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@cache
def _build_letter_table() -> np.ndarray:
    """Map each letter or combining mark to its lowercase code point, and all others to zero."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(codes, np.uint32)


def _hash_ngrams(
    texts: Iterable[str], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of ``texts`` in chunks of (ascending text indices, n-gram hashes).

    An n-gram never spans words, but may include the leading or trailing word boundary.
    """
    texts = list(texts)
    ends = np.cumsum([len(text) + 1 for text in texts])
    joined = " ".join(["", *texts, ""])
    for start in range(0, len(joined) - 1, CHARS_AT_A_TIME):
        size = min(CHARS_AT_A_TIME, len(joined) - 1 - start)
        window = joined[start : start + size + NGRAM_ORDERS[-1]].ljust(
            size + NGRAM_ORDERS[-1]
        )
        codes = letter_table[np.frombuffer(window.encode("utf-32-le"), "<u4")].astype(
            np.uint64
        )
        chars_per_text = np.diff(np.clip(ends - start, 0, size), prepend=0)
        text_indices = np.repeat(np.arange(len(texts)), chars_per_text)
        in_word = codes[1 : size + 1] > 0
        hashes = codes[1 : size + 1]
        for order in range(1, NGRAM_ORDERS[-1] + 1):
            if order > 1:
                # Extend the hash with the preceding character first, then the following ones.
                offset = 0 if order == 2 else order - 1
                hashes = hashes * NGRAM_HASH_MULTIPLIER + codes[offset : offset + size]
            if order > 3:
                in_word = in_word & (codes[order - 2 : order - 2 + size] > 0)
            if order in NGRAM_ORDERS and len(positions := np.flatnonzero(in_word)):
                yield text_indices[positions], hashes[positions]


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters, one per language.

    Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to the filter of ``languages[i]``.
    """

    languages: tuple[str, ...]
    masks: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        set_bits = [
            np.bincount(plane, minlength=256) @ BITS_OF_BYTE for plane in self.masks
        ]
        return (
            np.concatenate(set_bits)[: len(self.languages)] / self.masks.shape[1]
        ) ** NUM_PROBES


def _count_filter_hits(
    texts: pa.Array, masks: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hit count per filter and the total n-gram count for each text.

    Texts without letters are treated as empty, so that combining marks alone (such as the emoji
    variation selector) do not count as words.
    """
    texts = [text if any(map(str.isalpha, text)) else "" for text in decode_utf8(texts)]
    hits = np.zeros((len(texts), len(masks), 8))
    totals = np.zeros(len(texts))
    for text_indices, hashes in _hash_ngrams(texts, letter_table):
        slots = list(probe_slots(hashes, ADDRESS_BITS, NUM_PROBES))
        rows = slice(text_indices[0], text_indices[-1] + 1)
        span = text_indices[-1] + 1 - text_indices[0]
        offsets = (text_indices - text_indices[0]) * 256
        for index, plane in enumerate(masks):
            hit_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            mask_counts = np.bincount(
                offsets + hit_masks, minlength=256 * span
            ).reshape(span, 256)
            hits[rows, index] += mask_counts @ BITS_OF_BYTE
        totals[rows] += mask_counts.sum(axis=1)
    return hits.reshape(len(texts), 8 * len(masks)), totals


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Aggregate ``language`` and ``text`` rows into a ``count`` per ``language`` and ``gram``."""
    letter_table_bc = examples.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )

    def count_partition(batches):
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for _, hashes in _hash_ngrams(
                    decode_utf8(texts), letter_table_bc.value
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), language),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    return (
        examples.mapInArrow(count_partition, "language long, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _build_bloom_filters(counts: DataFrame, n_languages: int) -> np.ndarray:
    totals = dict(counts.groupBy("language").sum("count").collect())
    totals_col = nested_literal(
        [totals.get(index, 0) for index in range(n_languages)], "array<long>"
    )
    rate = F.col("rate")
    top_rate = F.max("rate").over(Window.partitionBy("gram"))
    characteristic_ngrams = (
        counts.withColumn(
            "rate", F.col("count") / F.get(totals_col, F.col("language").cast("int"))
        )
        .filter(rate >= MIN_NGRAM_RATE)
        .withColumn("top_rate", top_rate)
        .filter(rate * MAX_CROSS_LANGUAGE_RATIO >= F.col("top_rate"))
    )
    n_planes = max(1, math.ceil(n_languages / 8))

    def build_partition_masks(batches):
        masks = np.zeros((n_planes, 1 << ADDRESS_BITS), np.uint8)
        for batch in batches:
            plane, bit = np.divmod(batch["language"].to_numpy(), 8)
            for slots in probe_slots(
                batch["gram"].to_numpy(), ADDRESS_BITS, NUM_PROBES
            ):
                np.bitwise_or.at(masks, (plane, slots), (1 << bit).astype(np.uint8))
        return masks.reshape(n_planes * 8, -1)

    entries = characteristic_ngrams.select("language", "gram")
    return reduce_partitions(entries, build_partition_masks, np.bitwise_or).reshape(
        n_planes, -1
    )


def fit_language_model(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs_per_language: int = 10_000,
) -> LanguageModel:
    """Fit a Bloom filter for each non-null value of ``lang``, using the full texts.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by a hash
    of id and text. Null texts are treated as empty and duplicate texts count once, so the model
    does not depend on the table's layout. Input without labelled rows gives a model with no
    languages.
    """
    labelled = docs.select(
        docs[lang].cast("string").alias("lang"),
        to_utf8_bytes(text).alias("text"),
        F.xxhash64(doc_id, text).alias("lot"),
    ).filter(F.isnotnull("lang"))
    doc_counts = collect_bounded(
        labelled.groupBy("lang").count(), "languages", MAX_LANGUAGES
    )
    doc_counts.sort(key=lambda row: (-row["count"], row["lang"]))
    lang_info = {
        name: {"index": index, "rows": size}
        for index, (name, size) in enumerate(doc_counts)
    }
    language = nested_literal(
        lang_info, "map<string, struct<index: long, rows: long>>"
    )[F.col("lang")]
    sampled = labelled.filter(F.pmod("lot", language["rows"]) < docs_per_language)

    # Deduplicate so that repeated texts do not bias a language's n-gram frequencies.
    counts = _count_ngrams(
        sampled.select(language["index"].alias("language"), "text").distinct()
    )
    counts = materialize(counts, "gram-counts")
    model = LanguageModel(
        tuple(lang_info), _build_bloom_filters(counts, len(lang_info))
    )
    release(counts)
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: ColumnOrName
) -> Column:
    """Return a struct column with the most likely ``language`` of the full text and its ``score``.

    The score, from 0 to 1, is the estimated fraction of the text's n-grams that are characteristic
    of that language. Ties go to the language with more training rows. Null texts and texts without
    letters get ``und`` with score 0, as does every text if the model has no languages.
    """
    tables_bc = spark.sparkContext.broadcast((model.masks, _build_letter_table()))
    labels = pa.array([*model.languages, UNDETERMINED])
    fp_rates = model.false_positive_rates()

    @F.arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        hits, totals = _count_filter_hits(texts, *tables_bc.value)
        hit_rates = hits[:, : len(fp_rates)] / np.maximum(totals, 1)[:, None]
        corrected = np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)
        scores = np.column_stack([corrected, np.zeros(len(texts))])
        best = np.where(totals > 0, scores.argmax(axis=1), len(fp_rates))
        return pa.StructArray.from_arrays(
            [labels.take(best), scores.max(axis=1)], ["language", "score"]
        )

    return predict(to_utf8_bytes(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns using ``predict_language``.

    Duplicate rows are preserved, and empty input gives an empty result.
    """
    prediction = predict_language(docs.sparkSession, model, text)
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    languages: Iterable[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. Texts without letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(docs[text].rlike(r"\p{L}"))
    prediction = predict_language(docs.sparkSession, model, text)
    is_allowed = prediction["language"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.filter(is_allowed & (prediction["score"] >= min_score))
