"""Build padded training batches of token IDs from the assignments computed by ``packing``.

Packing uses only lengths. Token IDs are split into sequences map-side, joined to their batch and
slot in one shuffle, grouped by batch in a second, and padded last. As a result, no shuffled row is
longer than one sequence and no group exceeds the token budget.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.llm.packing import pack_batches
from chartlens.primitives.joins import salted_join
from chartlens.runtime.scratch import materialize, release_inputs

SEQUENCE_KEY = ["document", "segment"]


def _materialize_documents(
    encoded_df: DataFrame, doc_id: str, token_ids: str
) -> DataFrame:
    """Materialize the non-empty documents with a composite ``document`` key.

    Document IDs may be null or duplicated, so the key includes a 96-bit hash of the tokens.
    """
    ids = F.col("ids")
    document_key = F.struct(
        "doc_id", F.xxhash64(ids).alias("high"), F.hash(ids).alias("low")
    )
    df = encoded_df.select(encoded_df[doc_id], F.array_compact(encoded_df[token_ids]))
    df = df.toDF("doc_id", "ids").filter(F.size(ids) > 0)
    return materialize(
        df.select(document_key.alias("document"), F.size(ids).alias("n"), ids), "ids"
    )


def _split_into_sequences(documents_df: DataFrame, max_length: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.col("n"), F.lit(max_length))
    sequences = F.transform(starts, lambda start: F.slice("ids", start, max_length))
    return documents_df.select(
        "document", F.posexplode(sequences).alias("segment", "ids")
    )


def build_padded_batches(
    encoded_df: DataFrame,
    pad_id: int,
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
    max_length: int = 4096,
    token_budget: int = 65_536,
    n_buckets: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Return one row per ``batch_id``, with an ``input_ids`` matrix of ``padded_length`` columns.

    For each matrix row, ``doc_ids`` and ``token_starts`` give the source document and offset, and
    ``lengths`` gives the number of non-padding tokens. The size parameters are passed to
    ``pack_batches``. The result depends on the seed but not on input partitioning or row order.

    Every token appears in exactly one batch, regardless of document length. Null tokens and empty
    documents are dropped. Null IDs and duplicate rows are packed like any other row. Empty input
    produces no rows. Other columns are ignored.
    """
    documents_df = _materialize_documents(encoded_df, doc_id, token_ids)
    packed_df = pack_batches(
        documents_df, "n", "document", max_length, token_budget, n_buckets, seed
    )
    assignments_df = materialize(
        packed_df.withColumn("segment", F.col("segment").cast("int")), "places"
    )
    release_inputs(packed_df)

    def pad_sequence(sequence: Column) -> Column:
        padding = F.array_repeat(
            F.lit(pad_id), F.col("padded_length") - sequence["n_tokens"]
        )
        return F.concat(sequence["ids"], padding)

    sequences_df = _split_into_sequences(documents_df, max_length).dropDuplicates(
        SEQUENCE_KEY
    )
    slot = F.struct("slot", "document.doc_id", "token_start", "n_tokens", "ids")
    return (
        salted_join(assignments_df, sequences_df, SEQUENCE_KEY)
        .groupBy("batch_id", "padded_length")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .select(
            "batch_id",
            "padded_length",
            F.col("slots.doc_id").alias("doc_ids"),
            F.col("slots.token_start").alias("token_starts"),
            F.col("slots.n_tokens").alias("lengths"),
            F.transform("slots", pad_sequence).alias("input_ids"),
        )
    )
