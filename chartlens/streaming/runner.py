"""Helpers for reading landed files as a stream and running streaming queries.

No job uses a watermark, so late-arriving chart rows and responses are still processed. Every job
keeps its checkpoint in its own folder, next to its tables, and can restart from it at any time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chartlens.runtime import files

# Default trigger interval. With None, a job processes all available data and then stops.
LIVE_REFRESH = "60 seconds"
UNLIMITED_RETENTION_DAYS = 36_500


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    remembered_days: int = UNLIMITED_RETENTION_DAYS,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream.

    ``remembered_days`` sets ``maxFileAge``: the query tracks file names in memory for that long and
    ignores files with an older modification time. Lower it if files land with current timestamps.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", f"{remembered_days}d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so turn the file name into a glob.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(path)


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, trigger_interval: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. A restart may replay the last batch to ``process_batch``."""
    writer = build_stream_writer(stream_df, f"{folder}/checkpoint", trigger_interval)
    return writer.outputMode(output_mode).foreachBatch(process_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
