"""File utilities for any Hadoop-compatible file system.

The library only deletes paths owned by the current process. ``allocate_unique_path`` and
``write_json`` register these paths; ``discard`` ignores all others.
"""

import json
import uuid

from pyspark.sql import SparkSession

_owned_paths: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def read_json(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Create a JSON file atomically. The file must not already exist."""
    parent_dir, _, _ = path.rpartition("/")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)
    _owned_paths.add(path)


def allocate_unique_path(parent_dir: str, prefix: str) -> str:
    """Return a unique path under ``parent_dir`` and register it as owned by this process."""
    path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"
    _owned_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a path if this process owns it or its parent. Return whether it was deleted."""
    parent_dir, _, name = path.rpartition("/")
    if path not in _owned_paths and (
        parent_dir not in _owned_paths or name in ("", ".", "..")
    ):
        return False
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _owned_paths.discard(path)
    return file_system.delete(hadoop_path, True)
