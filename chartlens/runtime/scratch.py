"""Materialization of intermediate results that are read more than once.

Scratch tables are written to the cluster's shared checkpoint directory, so they survive executor
loss and give Spark size statistics for planning downstream joins.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from chartlens.runtime import files

# Maximum number of narrow rows (short keys and metrics) to hold in one process or broadcast.
SMALL_ROWS = 100_000

_process_scratch_dirs: dict[str, tuple[SparkSession, str]] = {}
_materialized_paths: set[str] = set()
_path_by_dataframe: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, valid until ``release_scratch`` or process exit."""
    root = _get_scratch_root(spark)
    with _lock:
        if root not in _process_scratch_dirs:
            _process_scratch_dirs[root] = spark, files.allocate_unique_path(
                root, "chartlens"
            )
        return files.allocate_unique_path(_process_scratch_dirs[root][1], prefix)


@atexit.register
def release_scratch() -> None:
    """Delete all scratch tables of this process. DataFrames that read them become unusable."""
    with _lock:
        _materialized_paths.clear()
        while _process_scratch_dirs:
            _, (spark, scratch_dir) = _process_scratch_dirs.popitem()
            # The JVM may already have shut down after an interrupt.
            with suppress(Py4JError, ConnectionError):
                files.discard(spark, scratch_dir)


def _write_and_reload(
    frame: DataFrame, path: str, spark: SparkSession, partition_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a scratch table.

    The ``partition_by`` columns move to the end of the schema and allow partition pruning.
    """
    path = scratch_path(frame.sparkSession, prefix)
    table = _write_and_reload(frame, path, frame.sparkSession, partition_by)
    _path_by_dataframe[table] = path
    _materialized_paths.add(path)
    return table


def _remove_table(spark: SparkSession, path: str) -> None:
    _materialized_paths.discard(path)
    files.discard(spark, path)


def release(*tables: DataFrame) -> None:
    """Delete tables from ``materialize`` after their last use. Other DataFrames are ignored."""
    for table in tables:
        if path := _path_by_dataframe.pop(table, None):
            _remove_table(table.sparkSession, path)


def release_inputs(*frames: DataFrame) -> None:
    """Delete the materialized inputs of DataFrames that the caller built and no longer needs."""
    for frame in frames:
        input_dir_names = {
            dir_name for file in frame.inputFiles() for dir_name in file.split("/")[:-1]
        }
        for path in [
            path
            for path in list(_materialized_paths)
            if path.rpartition("/")[2] in input_dir_names
        ]:
            _remove_table(frame.sparkSession, path)


@contextmanager
def temporary_table(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete it when the block exits, for long-running processes."""
    path = scratch_path(spark, "temporary")
    try:
        yield _write_and_reload(frame, path, spark)
    finally:
        files.discard(spark, path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation via Arrow, avoiding the Python worker a plain list needs."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    # Spark returns naive datetimes in the local time zone, which Arrow would interpret as UTC.
    for name in (field.name for field in schema if field.dataType == TimestampType()):
        columns[name] = [
            timestamp and timestamp.astimezone() for timestamp in columns[name]
        ]
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema)


def collect_bounded(
    frame: DataFrame, description: str, max_rows: int = SMALL_ROWS
) -> list[Row]:
    """Collect a table whose size is bounded by settings; raise if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows


def cache_summary(frame: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Cache a summary as a local relation if it is small, or as a scratch table otherwise."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        return materialize(frame, "summary")
    return create_local_df(frame.sparkSession, rows, frame.schema)


def pin_in_one_task(frame: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Cache a summary, in one partition if it is small, so grouping and sorting need no shuffle."""
    cached_df = cache_summary(frame, max_rows)
    return cached_df.coalesce(1) if cached_df.isLocal() else cached_df


def broadcast_if_small(frame: DataFrame, max_rows: int = SMALL_ROWS) -> DataFrame:
    """Cache a join input and add a broadcast hint if it has at most ``max_rows`` rows."""
    cached_df = cache_summary(frame, max_rows)
    return F.broadcast(cached_df) if cached_df.isLocal() else cached_df
