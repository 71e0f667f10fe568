"""Helpers for running Python code inside Spark tasks, shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chartlens.functions.columns import ColumnOrName, as_column

# Each task emits a full-size summary, so cap the number of tasks.
MAX_SUMMARIES = 128
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Cast a text column to UTF-8 bytes for use in Python UDFs, treating null as empty.

    The JVM and each Python worker retain several times the memory of their largest batch, so this
    also caps the Arrow batch size unless the session already sets a limit.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_OPTION, None) is None:
        conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def decode_utf8(texts: pa.Array) -> Iterator[str]:
    """Lazily decode a ``to_utf8_bytes`` column, replacing invalid sequences with U+FFFD."""
    return (text.as_py().decode(errors="replace") for text in texts)


def map_text_bytes(
    text: ColumnOrName, func: Callable[[bytes], object], return_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return map_batch(to_utf8_bytes(text))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It tends to overestimate."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // len(lists))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def reduce_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], Sequence[np.ndarray]],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Compute a fixed-size summary per partition and merge the results on the executors.

    ``summarize`` returns the summary in chunks of equal shape, small enough for one task to hold
    ``MAX_SUMMARIES`` partial results for a chunk. ``merge`` must be associative and commutative.
    """
    summary = np.array(summarize(iter(())))
    dtype, shape = summary.dtype, summary.shape[1:]

    def deserialize(data: bytes) -> np.ndarray:
        return np.frombuffer(data, dtype).reshape(shape)

    def summarize_partition(batches):
        for index, chunk in enumerate(summarize(batches)):
            yield pa.record_batch({"part": [index], "data": [chunk.tobytes()]})

    def merge_partials(partials: pa.Table) -> pa.Table:
        merged = reduce(merge, (deserialize(data.as_py()) for data in partials["data"]))
        return pa.table({"part": partials["part"][:1], "data": [merged.tobytes()]})

    schema = "part long, data binary"
    partials_df = df.coalesce(MAX_SUMMARIES).mapInArrow(summarize_partition, schema)
    for index, data in (
        partials_df.groupBy("part").applyInArrow(merge_partials, schema).collect()
    ):
        summary[index] = deserialize(data)
    return summary
