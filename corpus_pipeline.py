"""Pipeline that turns raw documents into training batches.

Each stage processes the full output of the previous stage and never truncates a text. The first
four stages only filter rows and preserve any extra columns. Every stage returns an empty table for
empty input. The two classifiers are trained on the tables in ``sf_dir``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartlens import build_session
from chartlens.llm import bpe
from chartlens.llm.batches import build_padded_batches
from chartlens.llm.exact_dedup import drop_exact_duplicates
from chartlens.llm.language import filter_by_language
from chartlens.llm.packing import pack_batches, token_count
from chartlens.llm.quality import filter_by_quality
from chartlens.llm.queries import train_language_model, train_quality_model, read_table
from chartlens.llm.simhash import drop_near_duplicates
from chartlens.llm.vocabulary import read_vocabulary
from chartlens.runtime.scratch import materialize, release_inputs


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's languages.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_language(docs, train_language_model(spark, sf_dir))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no words or have a high-quality probability below 0.5.

    Null and empty texts are dropped; a probability of exactly 0.5 is kept. Duplicate rows are
    either all kept or all dropped.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id.

    Null and empty texts are treated as equal. Identical rows collapse to one; null ids sort last.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per connected component.

    Null and empty texts match each other. Identical rows collapse to one; null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence to a batch. A text without tokens gets a row but no batch.

    Long texts are split into multiple sequences. Null ids and duplicate rows are packed as usual.
    """
    return pack_batches(docs, token_count(spark, read_vocabulary(), "text"))


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def _apply(spark: SparkSession, sf_dir: str, stages: list[tuple]) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        result = stage(spark, docs, sf_dir)
        previous, docs = docs, materialize(result, name)
        release_inputs(previous, result)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    return _apply(spark, sf_dir, STAGES)


def filled_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return padded batches of token ids. The pad id is the first unused id."""
    filtered_docs = _apply(spark, sf_dir, STAGES[:-1])
    vocabulary = read_vocabulary()
    batches = build_padded_batches(
        bpe.encode(filtered_docs, vocabulary), pad_id=len(vocabulary.pieces)
    )
    release_inputs(filtered_docs)
    return batches


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the batches")
    parser.add_argument(
        "--token-ids",
        action="store_true",
        help="write each batch as a padded matrix of token ids",
    )
    args = parser.parse_args()
    job = filled_batches if args.token_ids else run
    job(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
