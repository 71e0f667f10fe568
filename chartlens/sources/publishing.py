"""Publish outputs with atomic commits.

A job writes new data alongside the old, then adds a small commit file that records the current
location of every part. Uncommitted writes are invisible to readers, so after a failure the last
good output stays readable and a restart needs no recovery. Assumes a single writer per folder.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlens.runtime import files
from chartlens.runtime.scratch import collect_bounded, create_local_df

# Rows are shuffled before a write only if each task might otherwise write more files than this.
MAX_FILES_PER_TASK = 8


class Commit(NamedTuple):
    """A snapshot of a folder: the relative path of each part, plus the writer's metadata."""

    number: int
    parts: dict[str, str]
    notes: dict
    time: str | None = None


def utc_now() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


class OutputFolder:
    """A versioned folder of named parts, such as an export's marts or a table's partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010d}.json"

    def _latest_number(self) -> int:
        names = files.list_names(self.spark, f"{self.path}/_commits")
        numbers = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        return max(numbers, default=0)

    def latest(self) -> Commit:
        if number := self._latest_number():
            return Commit(**files.read_json(self.spark, self._commit_path(number)))
        return Commit(0, {}, {})

    def locations(self) -> dict[str, str]:
        """Return the full path of every part in the latest commit."""
        return {
            name: f"{self.path}/{part}" for name, part in self.latest().parts.items()
        }

    def new_version(self, base: Commit) -> str:
        """Allocate a folder for the next commit's parts, each of which goes in a subfolder."""
        return files.allocate_unique_path(self.path, f"v{base.number + 1}")

    def commit(
        self,
        base: Commit,
        version_path: str,
        keep: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Commit the parts in ``version_path``, retaining the ``base`` parts listed in ``keep``."""
        version_name = version_path.rpartition("/")[2]
        new_parts = [
            name
            for name in files.list_names(self.spark, version_path)
            if name[0] not in "._"
        ]
        parts = {name: base.parts[name] for name in keep}
        parts |= {name: f"{version_name}/{name}" for name in new_parts}
        commit = Commit(base.number + 1, parts, dict(notes or {}), utc_now())
        if self._latest_number() != base.number:
            raise FileExistsError(
                f"Another writer has changed {self.path} in the meantime"
            )
        files.write_json(self.spark, self._commit_path(commit.number), commit._asdict())

        for unused_path in self._unused([*base.parts.values(), version_name], commit):
            files.discard(self.spark, unused_path)
        files.discard(self.spark, self._commit_path(base.number))

    def replace(
        self, write: Callable[[str], object], notes: Mapping | None = None
    ) -> None:
        """Replace all parts with the subfolders that ``write`` creates in a new version folder."""
        base = self.latest()
        version_path = self.new_version(base)
        write(version_path)
        self.commit(base, version_path, notes=notes)

    def leftovers(self) -> list[str]:
        """List stale or orphaned paths from earlier runs, safe to delete while no job runs."""
        versions = [
            name
            for name in files.list_names(self.spark, self.path)
            if _is_version_name(name)
        ]
        parts = [
            f"{version}/{name}"
            for version in versions
            for name in files.list_names(self.spark, f"{self.path}/{version}")
            if name[0] not in "._"
        ]
        return self._unused(versions + parts, self.latest())

    def _unused(self, candidates: Collection[str], commit: Commit) -> list[str]:
        """Return paths not referenced by ``commit``: whole versions where possible, else parts."""
        active_versions = {part.partition("/")[0] for part in commit.parts.values()}
        unused_paths = set()
        for candidate in set(candidates) - set(commit.parts.values()) - active_versions:
            version = candidate.partition("/")[0]
            unused_paths.add(
                f"{self.path}/{candidate if version in active_versions else version}"
            )
        return sorted(unused_paths)


def _is_version_name(name: str) -> bool:
    prefix, _, suffix = name.partition("-")
    return prefix[:1] == "v" and prefix[1:].isdigit() and suffix.isalnum()


def write_table(df: DataFrame, path: str, notes: Mapping | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path``, with ``notes`` as metadata, and read it back."""
    OutputFolder(df.sparkSession, path).replace(
        lambda version_path: df.write.parquet(f"{version_path}/rows"),
        notes={**(notes or {}), "schema": df.schema.jsonValue()},
    )
    return read_table(df.sparkSession, path)


def read_table_metadata(spark: SparkSession, path: str) -> dict:
    """Return the metadata stored with a table, or an empty dict if the table does not exist."""
    return OutputFolder(spark, path).latest().notes


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest commit of a table written by ``write_table`` or ``PartitionedTable``."""
    folder = OutputFolder(spark, path)
    commit = folder.latest()
    if not commit.number:
        raise FileNotFoundError(f"No table has been written to {path}")
    return _read_parts(
        folder, commit, commit.parts, StructType.fromJson(commit.notes["schema"])
    )


def _read_parts(
    folder: OutputFolder,
    commit: Commit,
    part_names: Collection[str],
    schema: StructType,
) -> DataFrame:
    paths = [
        f"{folder.path}/{part}"
        for name, part in commit.parts.items()
        if name in part_names
    ]
    if not paths:
        return create_local_df(folder.spark, [], schema)
    return folder.spark.read.schema(schema).parquet(*paths)


class PartitionedTable:
    """A Parquet table that is updated by rewriting only the affected partitions.

    ``partition_by`` names a non-null calendar column (day, month or year), which keeps the
    partition count low regardless of the row count.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.folder = OutputFolder(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A table that was never written is empty."""
        commit = self.folder.latest()
        part_names = (
            commit.parts if partitions is None else _partition_part_names(partitions)
        )
        return _read_parts(self.folder, commit, part_names, self.schema)

    def partitions(self) -> list[str]:
        return sorted(name.removeprefix("part=") for name in self.folder.latest().parts)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        partitions_df = df.select(self.partition_by).distinct()
        return sorted(
            str(row[0]) for row in collect_bounded(partitions_df, "partitions")
        )

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` with the rows of ``df``."""
        base = self.folder.latest()
        version_path = self.folder.new_version(base)
        output_df = df.select(
            *self.schema.names, F.col(self.partition_by).alias("part")
        )
        if len(partitions) > MAX_FILES_PER_TASK:
            # Rebalancing sends each small partition to a single task and still splits large ones.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(version_path)
        retained_parts = base.parts.keys() - _partition_part_names(partitions)
        self.folder.commit(
            base,
            version_path,
            retained_parts,
            notes={"schema": self.schema.jsonValue()},
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        changed_keys_df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Replace all stored rows whose keys appear in ``changed_keys_df`` with ``updates_df``.

        ``changed_keys_df`` must include the partition column unless ``partitions`` is given. A
        changed key with no rows in ``updates_df`` is deleted. The upsert is idempotent.
        """
        partitions = (
            self.partitions_of(changed_keys_df) if partitions is None else partitions
        )
        if partitions or not self.folder.latest().number:
            unchanged_df = self.read(partitions).join(
                changed_keys_df.select(*keys), list(keys), "left_anti"
            )
            self.replace_partitions(partitions, unchanged_df.unionByName(updates_df))


def _partition_part_names(partitions: Collection[str]) -> set[str]:
    return {f"part={value}" for value in partitions}
