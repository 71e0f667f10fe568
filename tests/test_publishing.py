import shutil
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlens.runtime import files
from chartlens.runtime.scratch import (
    create_local_df,
    materialize,
    cache_summary,
    release_scratch,
    scratch_path,
    temporary_table,
)
from chartlens.sources.publishing import (
    OutputFolder,
    PartitionedTable,
    read_table,
    write_table,
)
from chartlens.sources.schemas import INT, TEXT, struct_of
from tests.support import rows

SCHEMA = struct_of(year=INT, key=TEXT, value=INT)


def make_table_df(spark, *records):
    return create_local_df(spark, records, SCHEMA)


def test_overwrite_keeps_only_latest_version(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    assert write_table(spark.range(2), str(tmp_path)).count() == 2
    assert (
        len(list(tmp_path.glob("v*")))
        == len(list(tmp_path.glob("_commits/*.json")))
        == 1
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(2).select(F.raise_error("lost").cast("long")), str(tmp_path)
        )
    assert rows(read_table(spark, str(tmp_path))) == [(0,)]


def test_stale_writer_commit_is_rejected(spark, tmp_path):
    def simulate_concurrent_writes(_: str) -> None:
        write_table(spark.range(1), str(tmp_path))
        write_table(spark.range(2), str(tmp_path))

    with pytest.raises(FileExistsError):
        OutputFolder(spark, str(tmp_path)).replace(simulate_concurrent_writes)
    assert read_table(spark, str(tmp_path)).count() == 2


def test_externally_written_files_are_listed_but_not_deleted(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/ours")
    external_dir = Path(shutil.copytree(tmp_path / "ours", tmp_path / "inherited"))
    (old_version,) = external_dir.glob("v*")
    (external_dir / "vault").mkdir()

    assert write_table(spark.range(2), str(external_dir)).count() == 2
    assert not files.discard(spark, str(external_dir))
    assert old_version.exists() and (external_dir / "vault").exists()
    assert OutputFolder(spark, str(external_dir)).leftovers() == [str(old_version)]


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "year")
    initial_df = make_table_df(
        spark, (1, "a", 1), (2, "a", 1), (2, "a", 2), (2, "b", 1), (3, "a", 1)
    )
    table.upsert(initial_df, ["year", "key"], initial_df)
    untouched_files = table.read(["1"]).inputFiles()

    changed_keys = make_table_df(spark, (2, "a", None), (3, "a", None), (4, "a", None))
    for _ in range(2):
        table.upsert(
            make_table_df(spark, (2, "a", 9), (4, "a", 9)),
            ["year", "key"],
            changed_keys,
        )
        assert rows(table.read()) == [
            (1, "a", 1),
            (2, "a", 9),
            (2, "b", 1),
            (4, "a", 9),
        ]
    assert table.read(["1"]).inputFiles() == untouched_files
    assert table.folder.leftovers() == []


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path(spark, "any").startswith(checkpoint_dir)
    with temporary_table(spark, spark.range(3)) as temp_df:
        file = temp_df.inputFiles()[0]
        assert temp_df.count() == 3
    assert not files.exists(spark, file)


def test_scratch_is_reusable_after_release(spark):
    file = materialize(spark.range(3), "any").inputFiles()[0]
    release_scratch()
    assert not files.exists(spark, file)
    assert materialize(spark.range(3), "any").count() == 3


def test_cached_timestamps_are_independent_of_process_timezone(spark, monkeypatch):
    timestamps_df = spark.range(2).selectExpr(
        "timestamp_seconds(nullif(id, 0) * 1e9) AS moment"
    )
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "AAA+5")
        time.tzset()
        cached_df = cache_summary(timestamps_df)
    time.tzset()
    assert rows(cached_df.selectExpr("unix_seconds(moment)")) == [(10**9,), (None,)]
