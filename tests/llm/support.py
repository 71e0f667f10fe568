"""Test helpers and small corpora. All texts are synthetic."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.vocabulary import Vocabulary
from chartlens.runtime.scratch import create_local_df

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    """id key kept document digest signature rows count fingerprint node bucket score
    lang_pred label statistics length segment words spelling token_ids lot host rule blocks part
    change vector copies component_id _salt hash terms factor place n_tokens shard row
    file""".split()
)


def make_documents_df(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CLASHING_COLUMNS, "odd.name"] if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def prose(
    seed: int, words: int = 200, syllables: str = "ta ne ri so lu ka mi do"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()

    def make_sentence(length: int) -> str:
        random_words = (
            "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        return " ".join(random_words).capitalize() + "."

    return " ".join(
        make_sentence(min(10, words - offset)) for offset in range(0, words, 10)
    )


def reference_components(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Compute the connected components of a symmetric adjacency matrix by brute force."""
    labels = np.array(ids)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels.tolist()


def make_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def run_sql(statement: str, tables: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the number of records written by each shuffle."""

    def collect_counts(plan) -> list[int]:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_counts(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_counts(plan.plan())
        children = [
            plan.children().apply(index) for index in range(plan.children().size())
        ]
        counts = [count for child in children for count in collect_counts(child)]
        if node_type == "ShuffleExchangeExec":
            counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
        return counts

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())
