"""Checkpoint job stages so that a restarted job resumes where it stopped."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.runtime import files
from chartlens.sources.publishing import (
    OutputFolder,
    read_table_metadata,
    read_table,
    write_table,
)

log = logging.getLogger(__name__)


def fingerprint(
    spark: SparkSession, paths: Sequence[str | None], *settings: object
) -> str:
    """Return a digest of the settings and each input file's path, size and modification time."""
    existing_paths = [path for path in paths if path and files.exists(spark, path)]
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    metadata_hash = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((paths, metadata_hash, settings)).encode()).hexdigest()


class StageCache:
    """Caches stage outputs in a work folder for reuse while the job fingerprint is unchanged."""

    def __init__(self, spark: SparkSession, folder: str, job_fingerprint: str):
        self.spark = spark
        self.folder = folder
        self.fingerprint = job_fingerprint

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if read_table_metadata(self.spark, path).get("fingerprint") == self.fingerprint:
            log.info("Stage %s is already stored", name)
            return read_table(self.spark, path)
        return write_table(build(), path, notes={"fingerprint": self.fingerprint})

    def figures(self, name: str, build: Callable[[], dict]) -> dict:
        """Like ``table``, but for a small dict of JSON-serializable values."""
        folder = OutputFolder(self.spark, f"{self.folder}/{name}")
        if folder.latest().notes.get("fingerprint") != self.fingerprint:
            metadata = {"fingerprint": self.fingerprint, "figures": build()}
            folder.replace(lambda version_path: None, metadata)
        return folder.latest().notes["figures"]

    def finished_at(self, name: str) -> str | None:
        """Return when a stage was written, whether by this run or an earlier one."""
        return OutputFolder(self.spark, f"{self.folder}/{name}").latest().time
