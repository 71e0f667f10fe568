"""Large entry tables are stored compactly and distributed across tasks. All tracks are synthetic."""

import csv
import gzip
from collections import Counter
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartlens.operators.cleaning import first_entries
from chartlens.plans.etl import run_etl
from chartlens.plans.reader import PanelFilter, ReaderSession
from chartlens.primitives import joins, layout
from chartlens.queries import jobs
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import create_local_df
from chartlens.sources import marts
from chartlens.sources.publishing import OutputFolder, read_table
from chartlens.sources.schemas import CHARTS_ENRICHED
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_chart_entry,
    link,
    with_row_counter,
    rows,
    write_tables,
)

TRACKS = [f"t{number}" for number in range(400)]
DAYS = ("2017-01-01", "2020-01-01", "2021-01-01")
ENTRY_COUNT = len(TRACKS) * len(DAYS)
ROWS_PER_TASK = 50


@pytest.fixture
def long_dir(tmp_path, monkeypatch) -> str:
    """Inputs above the lowered size thresholds. Each entry has a duplicate with different streams."""
    monkeypatch.setattr(layout, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(marts, "MAX_PLAIN_ENTRIES", ROWS_PER_TASK)
    track_days = [(track, day) for day in DAYS for track in TRACKS] * 2
    upload = f"Uri,Genre,Artist_followers\n{link(TRACKS[0])},pop,9999"
    return write_tables(
        tmp_path / "in",
        chart_entries=[
            make_chart_entry(
                n,
                track,
                day,
                "Brazil",
                str(1000 + n),
                title=f'{track}, "live"\né',
                artist="X",
            )
            for n, (track, day) in enumerate(track_days)
        ],
        track_database=[
            {
                "row_id": n,
                "uri": link(track),
                "genre": "pop",
                "artist_followers": str(n),
            }
            for n, track in enumerate(TRACKS[1:])
        ],
        genre_rules=[{"priority": 1, "pattern": "pop", "label": "Pop"}],
        genre_rule_drafts=[{"priority": 1, "pattern": "pop", "label": "Rock"}],
        csv_uploads=[
            {"file_id": 1, "file_name": "1.csv", "kind": "tracks", "content": upload}
        ],
    )


def read_gzipped_entries(spark, folder: str) -> list[list[dict]]:
    """Read the records in each part file of an exported enriched table, without using Spark."""
    parts = []
    for part in Path(OutputFolder(spark, folder).locations()["charts_enriched"]).glob(
        "part-*"
    ):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as file:
            parts.append(list(csv.DictReader(file)))
    return parts


@pytest.mark.parametrize("rows_per_slice", [3, joins.ROWS_PER_SLICE])
def test_deduplicated_entries_are_clustered_by_track(
    spark, long_dir, configure, monkeypatch, rows_per_slice
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", rows_per_slice)
    entries = first_entries(Tables(spark, long_dir).lines).collect()
    assert sorted(entry.row_id for entry in entries) == list(range(ENTRY_COUNT))
    assert sorted(track for track, _ in groupby(e.track_id for e in entries)) == sorted(
        TRACKS
    )


def test_salting_hot_keys_does_not_change_deduplication(spark, messy_dir, salting):
    lines = Tables(spark, messy_dir).lines
    expected = first_entries(lines, text=())
    assert_same_rows(first_entries(lines).select(*expected.columns), expected)


def test_dedup_clustered_scans_input_twice(spark):
    lines = create_local_df(
        spark, [(n, f"t{n % 3}") for n in range(9)], "row_id long, track string"
    )
    rows_read = spark.sparkContext.accumulator(0)
    deduped_df = layout.dedup_clustered(
        with_row_counter(lines, rows_read), ["track"], ["track"]
    )
    assert rows(deduped_df, "row_id") == [(0,), (1,), (2,)]
    assert rows_read.value == 2 * 9


@pytest.mark.parametrize(
    "slices_by_key",
    [{}, {None: 1, "a": 1}, {None: 2, "a": 1, "": 1}, {None: 1, "a": 3, "b": 2}],
)
def test_hot_key_detection_handles_null_and_duplicate_keys(
    spark, salting, slices_by_key
):
    keys = [(key,) for key, slices in slices_by_key.items() for _ in range(3 * slices)]
    df = create_local_df(spark, keys, "key string")
    hot_keys, row_count = joins.find_hot_keys_and_row_count(df, ["key"])
    assert row_count == len(keys)
    assert dict(rows(hot_keys.with_slices(df, ["key"], "slices"))) == slices_by_key


def test_audit_reads_large_tables_from_compressed_exports(spark, long_dir, tmp_path):
    findings = jobs.marts_audit(spark, long_dir, str(tmp_path))
    assert rows(findings.groupBy("mart", "finding", "differing_columns").count()) == [
        ("genre_kpis", "agrees", None, len(DAYS)),
        ("genre_kpis", "derived_only", None, len(DAYS)),
        ("genre_kpis", "stored_only", None, len(DAYS)),
        ("high_potential_tracks", "agrees", None, 1),
        ("high_potential_tracks", "differs", "genre_harmonized", len(TRACKS) - 1),
        ("market_trends", "agrees", None, len(DAYS)),
    ]
    titles = sorted(run_reference_sql(long_dir, "charts_enriched")["title"].to_pylist())
    for export in ("marts", "draft_entries"):
        parts = read_gzipped_entries(spark, f"{tmp_path}/{export}")
        assert sorted(record["title"] for part in parts for record in part) == titles


@pytest.mark.parametrize(
    "file_format, entries, ending",
    [("csv", 2, ".csv"), ("csv", 3, ".gz"), ("plain-csv", 3, ".csv")],
)
def test_compression_depends_on_format_and_row_count(
    spark, tmp_path, monkeypatch, file_format, entries, ending
):
    monkeypatch.setattr(marts, "MAX_PLAIN_ENTRIES", 2)
    df = make_df(spark, [{"row_id": n} for n in range(entries)], CHARTS_ENRICHED)
    marts.write_marts({"charts_enriched": df}, str(tmp_path), file_format)
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {ending}


@pytest.fixture
def largest_tasks(monkeypatch) -> list[int]:
    """Record the maximum rows written by a single task for each enriched table version."""
    max_task_rows = []
    original_commit = OutputFolder.commit

    def count_and_commit(folder, base, version, *args, **kwargs):
        if folder.path.endswith(("/charts_enriched", "/enriched")):
            rows_by_task = Counter()
            for part in Path(version).rglob("part-*"):
                rows_by_task[part.name.split("-")[1]] += pq.read_metadata(part).num_rows
            max_task_rows.append(max(rows_by_task.values()))
        original_commit(folder, base, version, *args, **kwargs)

    monkeypatch.setattr(OutputFolder, "commit", count_and_commit)
    return max_task_rows


@pytest.fixture(params=["10m", "-1"])
def either_join(request, configure):
    """Run the test with both broadcast and shuffle joins on the track dimension."""
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})


@pytest.mark.usefixtures("either_join")
def test_genre_restatement_limits_rows_per_task(
    spark, long_dir, tmp_path, largest_tasks
):
    genre_changes = jobs.genre_rule_restatement(spark, long_dir, str(tmp_path))
    assert (
        rows(genre_changes, "old_genre", "new_genre", "tracks")
        == [("Pop", "Rock", len(TRACKS) - 1)] * 3
    )
    genre_counts = (
        read_table(spark, f"{tmp_path}/charts_enriched")
        .groupBy("genre_harmonized")
        .count()
    )
    assert rows(genre_counts) == [
        ("Other", len(DAYS)),
        ("Rock", ENTRY_COUNT - len(DAYS)),
    ]
    assert len(largest_tasks) == 2 and max(largest_tasks) <= 2 * ROWS_PER_TASK


@pytest.mark.usefixtures("either_join")
def test_upload_restatement_limits_rows_per_task(
    spark, long_dir, tmp_path, largest_tasks
):
    kpi_changes = jobs.track_upload_restatement(spark, long_dir, str(tmp_path))
    assert (
        rows(kpi_changes, "genre", "added_tracks")
        == [("Other", 0)] * 3 + [("Pop", 1)] * 3
    )
    genre_counts = (
        read_table(spark, f"{tmp_path}/charts_enriched")
        .groupBy("genre_harmonized")
        .count()
    )
    assert rows(genre_counts) == [("Pop", ENTRY_COUNT)]
    assert len(largest_tasks) == 2 and max(largest_tasks) <= 2 * ROWS_PER_TASK


def test_session_loads_large_export_from_compressed_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(marts, "MAX_PLAIN_ENTRIES", 50)
    monkeypatch.setattr(marts, "ENTRIES_PER_FILE", 40)
    entry = {"market": "DE", "year": 2017, "title": 'a, "b"\nc'}
    entries = [entry | {"row_id": n, "success_score": float(n)} for n in range(101)]
    tables = {
        name: make_df(spark, [], schema) for name, schema in marts.MART_SCHEMAS.items()
    }
    tables["charts_enriched"] = make_df(spark, entries, CHARTS_ENRICHED).coalesce(1)
    marts.write_marts(tables, str(tmp_path))

    assert sorted(map(len, read_gzipped_entries(spark, str(tmp_path)))) == [21, 40, 40]
    with ReaderSession(spark, str(tmp_path)) as session:
        assert rows(session.plan(PanelFilter(["DE"]))["score_summary"]()) == [
            (101, 0, 50, 50, 100)
        ]


def test_etl_limits_rows_per_task_and_compresses_export(
    spark, long_dir, tmp_path, largest_tasks
):
    tables = Tables(spark, long_dir, str(tmp_path))
    paths = replace(tables.etl_paths, work=f"{tmp_path}/work")
    result = run_etl(spark, paths, tables.rules)
    assert_same_rows(
        result.marts["charts_enriched"], run_reference_sql(long_dir, "charts_enriched")
    )
    assert dict(rows(result.diagnostics()))["outputs_written"] == 4
    assert sum(map(len, read_gzipped_entries(spark, paths.output))) == ENTRY_COUNT
    assert len(largest_tasks) == 1 and max(largest_tasks) <= 2 * ROWS_PER_TASK
