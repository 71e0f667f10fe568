"""BM25 search for a set of items over all documents, scoring each distinct bag of words once.

1. Each document is reduced to a bag of words: its term frequencies over the items' vocabulary.
2. Documents with the same bag and length factor get the same score for every item, so they are
   grouped. A hash identifies possible duplicates; only those are shuffled and compared in full.
3. Each group is scored once against an inverted index of the items. A task keeps only the top
   groups per item, and expands them into their member documents by ascending id.

An (item, document) pair only becomes a row if it is in a task's top k. Items are processed in
blocks of bounded size, each of which costs one pass over the texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from chartlens.llm.sifting import split_possible_duplicates
from chartlens.llm.tasks import map_text_bytes, to_utf8_bytes
from chartlens.primitives.ranking import top_k_per_group
from chartlens.runtime.scratch import materialize, release, release_inputs

# Terms consist of ASCII letters, digits and non-ASCII characters. Any other byte maps to a space.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Items are hashed into blocks of about this size. A block over the term limit raises an error.
ITEMS_PER_BLOCK = 10_000
TERMS_PER_BLOCK = 500_000
MAX_BLOCK_TERMS = 4_000_000
# Number of scores and postings that a task processes per chunk.
CELLS_AT_A_TIME = 1 << 20
# A scoring task emits a top k for every item regardless of its input size, so keep tasks large.
DOCUMENTS_PER_TASK = 250_000
CLASS_KEY = ("hash", "factor", "terms", "tfs")


@dataclass(frozen=True)
class Bm25:
    """Integer BM25, so that ties are exact. ``k1`` is given in tenths and ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 cannot be negative, and b lies between 0 and 100 percent"
            )

    def weight(self, doc_freq: int, documents: int) -> int:
        return math.floor(1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1)))

    def length_factor(
        self, length_col: str, documents: int, total_terms: int
    ) -> Column:
        """Return the length normalization factor, which is 100 for an average-length document.

        Uses decimal arithmetic because the intermediate product can overflow 64 bits.
        """
        scaled = f"CAST({length_col} AS DECIMAL(38, 0)) * {self.b_percent * documents}"
        return F.expr(f"{100 - self.b_percent} + ({scaled}) DIV {max(total_terms, 1)}")

    def saturation(self, tfs: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tfs // (1000 * tfs + self.k1_tenths * factors)


class _ItemIndex(NamedTuple):
    """Inverted index: ``postings[t]`` holds the indices of items containing ``vocabulary[t]``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    postings: pa.ListArray


def _build_item_index(item_terms: DataFrame) -> _ItemIndex:
    pairs = item_terms.limit(MAX_BLOCK_TERMS + 1).toArrow()
    if len(pairs) > MAX_BLOCK_TERMS:
        raise ValueError(f"A block of items has over {MAX_BLOCK_TERMS} distinct terms")
    items = pairs["item_id"].combine_chunks().dictionary_encode("encode")
    terms = pairs["term"].cast(pa.binary()).combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    offsets = np.r_[0, np.cumsum(np.bincount(term_ids))].astype(np.int32)
    postings = pa.ListArray.from_arrays(
        offsets, items.indices.take(np.argsort(term_ids))
    )
    return _ItemIndex(items.dictionary, terms.dictionary, postings)


def _split_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize a batch of texts encoded by ``to_utf8_bytes`` into lists of terms."""
    joined = b" ".join([b"", *texts.to_pylist(), b""]).translate(TERM_BYTES)
    data = np.frombuffer(joined, np.uint8)
    in_term = data != ord(" ")
    starts, stops = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
    term_offsets = np.r_[0, np.cumsum(stops - starts)].astype(np.int32)
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(data[in_term])]
    text_offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy() + 1)]
    terms = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), terms)


def _build_bags_of_words(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    terms = _split_terms(texts)
    vocab_size = max(len(vocabulary), 1)
    term_ids = pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
    text_indices = pc.list_parent_indices(terms).to_numpy()
    keys, tfs = np.unique(
        (text_indices * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * vocab_size)
    lists = [
        pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for values in (keys % vocab_size, tfs)
    ]
    return pa.StructArray.from_arrays(
        [terms.value_lengths(), *lists], ["length", "terms", "tfs"]
    )


def group_identical_bags(bags: DataFrame, k: int) -> DataFrame:
    """Group materialized bags by ``factor``, ``terms`` and ``tfs``, keeping the first ``k`` ids.

    Later ``members`` can never reach the top ``k``, so a group of any size is cut to ``k`` rows per
    task before the shuffle. Different bags with a ``hash`` collision are not merged.
    """
    candidates, unique_bags = split_possible_duplicates(bags, F.col("hash"))
    sorted_ids = F.sort_array(F.collect_list(F.struct("place", "doc_id")))["doc_id"]
    grouped = top_k_per_group(
        candidates, CLASS_KEY, [F.asc_nulls_last("doc_id")], k
    ).groupBy(*CLASS_KEY)
    singletons = unique_bags.select(*CLASS_KEY, F.array("doc_id"))
    return grouped.agg(sorted_ids.alias("members")).union(singletons).drop("hash")


def _top_k_per_item(matches: pa.Table, k: int) -> pa.Table:
    matches = matches.sort_by(
        [("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    items = matches["item"].to_numpy()
    return matches.filter(np.arange(len(items)) - np.searchsorted(items, items) < k)


class _Scorer(NamedTuple):
    index: _ItemIndex
    weights: np.ndarray
    formula: Bm25
    k: int

    def _portions(self, groups: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = self.index.postings.value_lengths().take(groups["terms"].flatten())
        posting_counts = np.bincount(
            pc.list_parent_indices(groups["terms"]), sizes, len(groups)
        )
        chunk_ids = (
            np.cumsum(posting_counts + len(self.index.item_ids)) // CELLS_AT_A_TIME
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        return map(groups.slice, starts, lengths)

    def _scores(self, groups: pa.RecordBatch) -> np.ndarray:
        """Return the score matrix, with one row per group and one column per item."""
        terms, tfs = (
            np.array(groups[name].flatten(), np.int64) for name in ("terms", "tfs")
        )
        group_indices = pc.list_parent_indices(groups["terms"]).to_numpy()
        factors = groups["factor"].to_numpy()[group_indices]
        term_scores = self.weights[terms] * self.formula.saturation(tfs, factors)
        postings = self.index.postings.take(terms)
        n_items = len(self.index.item_ids)
        sizes = postings.value_lengths().to_numpy()
        scores = np.zeros(len(groups) * n_items, np.int64)
        flat_indices = (
            np.repeat(group_indices * n_items, sizes) + postings.flatten().to_numpy()
        )
        np.add.at(scores, flat_indices, np.repeat(term_scores, sizes))
        return scores.reshape(-1, n_items)

    def _contenders(self, groups: pa.RecordBatch, min_scores: np.ndarray) -> pa.Table:
        """Return the documents of each item's top ``k`` groups that reach its minimum score.

        A document can only be in the top ``k`` if the first member of its group is.
        """
        scores = self._scores(groups)
        rows, items = np.nonzero(scores >= min_scores)
        first_ids = pc.list_element(groups["members"], 0).take(rows)
        candidates = {
            "item": items,
            "score": scores[rows, items],
            "doc_id": first_ids,
            "row": rows,
        }
        top_groups = _top_k_per_item(pa.table(candidates), self.k)
        members = groups["members"].take(top_groups["row"].to_numpy())
        exploded = top_groups.select(["item", "score"]).take(
            pc.list_parent_indices(members)
        )
        return exploded.append_column("doc_id", members.flatten())

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` documents per item within one partition."""
        top_k, min_scores = [], np.ones(len(self.index.item_ids), np.int64)
        for groups in (chunk for batch in batches for chunk in self._portions(batch)):
            top_k = [
                _top_k_per_item(
                    pa.concat_tables([*top_k, self._contenders(groups, min_scores)]),
                    self.k,
                )
            ]
            items, scores = (top_k[0][name].to_numpy() for name in ("item", "score"))
            is_kth = np.arange(len(items)) - np.searchsorted(items, items) == self.k - 1
            min_scores[items[is_kth]] = scores[is_kth]
        for matches in top_k:
            item_ids = self.index.item_ids.take(matches["item"].to_numpy())
            yield from matches.set_column(0, "item_id", item_ids).to_batches()


def _search_block(
    texts: DataFrame, item_terms: DataFrame, k: int, formula: Bm25
) -> DataFrame:
    index = _build_item_index(item_terms)
    broadcast = texts.sparkSession.sparkContext.broadcast
    index_bc = broadcast(tuple(index))

    @F.arrow_udf("length int, terms array<int>, tfs array<int>")
    def to_bag_of_words(batch: pa.Array) -> pa.Array:
        return _build_bags_of_words(batch, _ItemIndex(*index_bc.value).vocabulary)

    bags = texts.select("doc_id", to_bag_of_words("text").alias("bag")).select(
        "doc_id", "bag.*"
    )
    bag_hash = F.when(F.size("terms") > 0, F.xxhash64("terms", "tfs"))
    bags = materialize(bags.withColumn("hash", bag_hash), "bags")

    n_docs, total_terms = bags.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    weights = np.zeros(len(index.vocabulary), np.int64)
    for term, doc_freq in (
        bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    ):
        weights[term] = formula.weight(doc_freq, n_docs)
    weights_bc = broadcast(weights)

    def score_partition(batches):
        return _Scorer(
            _ItemIndex(*index_bc.value), weights_bc.value, formula, k
        ).finalists(batches)

    groups = group_identical_bags(
        bags.filter(F.isnotnull("hash"))
        .withColumn("factor", formula.length_factor("length", n_docs, total_terms or 0))
        .withColumn("hash", F.xxhash64("hash", "factor")),
        k,
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    groups = groups.coalesce(max(2 * parallelism, n_docs // DOCUMENTS_PER_TASK))
    schema = StructType().add("item_id", item_terms.schema["item_id"].dataType)
    schema = schema.add("score", LongType()).add(
        "doc_id", texts.schema["doc_id"].dataType
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = top_k_per_group(
        groups.mapInArrow(score_partition, schema), ["item_id"], order, k, "rank"
    )
    matches = materialize(
        ranked.select("item_id", "rank", "doc_id", "score"), "matches"
    )
    release_inputs(bags, groups)
    return matches


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    formula: Bm25 = Bm25(),
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` documents with a positive ``score`` for each item, with their ``rank``.

    Only A-Z is lowercased, and an item's terms are deduplicated. Ties are broken by ascending id,
    nulls last. Texts are not truncated; a null or empty text has no terms, so it neither matches
    nor counts towards the average length. Duplicate documents are counted and ranked separately.
    Rows with the same item id, including null, form one item. If either input is empty, so is the
    result. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("A search has to ask for at least one document")
    texts = docs.select(docs[doc_id].alias("doc_id"), to_utf8_bytes(text).alias("text"))
    terms = map_text_bytes(
        item_text, lambda raw: raw.translate(TERM_BYTES).split(), "array<binary>"
    )
    item_terms = items.select(
        items[item_id].alias("item_id"), F.explode(terms).alias("term")
    )
    item_terms = materialize(item_terms.distinct(), "item-terms")

    n_items, n_terms = item_terms.agg(F.count_distinct("item_id"), F.count("*")).first()
    n_blocks = max(
        math.ceil(n_items / items_per_block), math.ceil(n_terms / TERMS_PER_BLOCK), 1
    )
    block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
    results = [
        _search_block(texts, item_terms.filter(block_id == n), k, formula)
        for n in range(n_blocks)
    ]
    release(item_terms)
    return reduce(DataFrame.union, results).toDF(item_id, "rank", doc_id, "score")
