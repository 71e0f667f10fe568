"""Incrementally maintained tables match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from chartlens.operators.cleaning import (
    ENTRY_KEY,
    CHART_TEXT_COLUMNS,
    first_entries,
    parse_lines,
)
from chartlens.operators.enrichment import enrich_charts
from chartlens.operators.kpis import genre_kpis
from chartlens.operators.tracks import build_track_dimension
from chartlens.plans import maintenance
from chartlens.plans.entry_store import ChangeId, EntryStore
from chartlens.queries import jobs
from chartlens.queries.tables import Tables
from chartlens.sources.inputs import read_rules
from chartlens.sources.publishing import OutputFolder, read_table
from chartlens.sources.schemas import CHART_ENTRIES, CSV_UPLOADS, TRACK_DATABASE
from chartlens.sources.uploads import parse_chart_records, parse_track_records
from tests.support import (
    INPUT_SCHEMAS,
    assert_same_rows,
    run_reference_sql,
    make_df,
    make_chart_entry,
    read_raw_rows,
    rows,
    write_tables,
)


def test_delivery_merge_is_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    lines = Tables(spark, messy_dir).lines
    store = EntryStore(spark, str(tmp_path))
    for delivery in (2, 0, 2, 1):
        store.merge(lines.filter(F.pmod("row_id", F.lit(3)) == delivery), delivery)
    expected = first_entries(lines, text=())
    assert_same_rows(store.entries().select(*expected.columns), expected)
    assert store.entries().agg(F.sum("lines")).first()[0] == len(
        run_reference_sql(messy_dir, "parsed_lines")
    )
    assert store.applied().keys() == {"delivery 0", "delivery 1", "delivery 2"}


def test_applied_changes_are_tracked_per_source(spark, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    lines = make_df(spark, [make_chart_entry(1)], CHART_ENTRIES)
    line_counts = []
    for change in [
        ("stream", 3),
        ("stream", 2),
        ("other",),
        ("stream", 3),
        ("stream", 4),
    ]:
        store.merge(lines, 0, ChangeId(*change))
        line_counts += rows(store.entries(), "lines")
    assert line_counts == [(1,), (1,), (2,), (2,), (3,)]


def test_small_deliveries_are_compacted(spark, tmp_path):
    store = EntryStore(spark, str(tmp_path))
    for delivery in range(9):
        store.merge(
            make_df(spark, [make_chart_entry(delivery, f"t{delivery}")], CHART_ENTRIES),
            delivery,
        )
        assert len(store.folder.locations()) <= 3
    assert store.entries().count() == 9


def test_upload_merge_is_order_independent_and_preserves_delivered_rows(
    spark, tmp_path
):
    def make_upload(file_id: int, *records: str) -> dict:
        lines = [f"2017-01-01,Germany,{record}" for record in records]
        content = "\n".join(["date,region,url,streams", *lines])
        return {"file_id": file_id, "kind": "charts", "content": content}

    first = make_upload(
        -1, "track/a,5", "track/b,1,000", "track/b,-6", "track/b,7", "album/1,8"
    )
    second = make_upload(2, "track/b,9", "track/c,")
    store = EntryStore(spark, str(tmp_path))
    store.merge(
        make_df(
            spark,
            [make_chart_entry(7, "a", streams=None), make_chart_entry(8, "d")],
            CHART_ENTRIES,
        ),
        0,
    )
    for files in ([second], [first, second], [first]):
        store.merge_uploads(make_df(spark, files, CSV_UPLOADS))

    lineage_columns = ("row_id", "file_id", "record_no")
    assert rows(
        store.identified(), "track_id", *lineage_columns, "streams", "upload_records"
    ) == [
        ("a", 7, None, None, None, 1),
        ("b", None, -1, 3, 0, 3),
        ("c", None, 2, 2, None, 1),
        ("d", 8, None, None, 100, 0),
    ]
    assert rows(store.merged_files()) == [(-1,), (2,)]
    assert rows(store.malformed_records(), "file_id", "record_no") == [(-1, 2)]


def test_upload_merge_accounts_for_every_accepted_record(spark, any_dir):
    merged = jobs.upload_merge(spark, any_dir)
    columns = ["track_id", "chart_date", "market", "row_id", "chart_rank", "streams"]
    original_entries = run_reference_sql(any_dir, "charts_incremental_merge").select(
        columns
    )
    assert_same_rows(merged.filter("file_id IS NULL").select(columns), original_entries)

    records = parse_lines(parse_chart_records(Tables(spark, any_dir).uploads)).dropna(
        subset="track_id"
    )
    expected = records.groupBy(*ENTRY_KEY).count()
    assert rows(
        merged.filter("upload_records > 0"), *ENTRY_KEY, "upload_records"
    ) == rows(expected)


def test_track_upload_restatement_matches_full_rebuild(spark, any_dir, tmp_path):
    result = jobs.track_upload_restatement(spark, any_dir, f"{tmp_path}/out")
    tables = Tables(spark, any_dir)
    records = sorted(
        parse_track_records(tables.uploads).collect(), key=lambda record: record[:2]
    )
    uploaded_tracks = [
        record.asDict() | {"row_id": 2**62 + n} for n, record in enumerate(records)
    ]
    inputs = {name: read_raw_rows(any_dir, name) for name in INPUT_SCHEMAS}
    inputs["track_database"] += uploaded_tracks
    rebuild_dir = write_tables(tmp_path / "in", **inputs)

    for name in ("charts_enriched", "genre_kpis", "high_potential_tracks"):
        assert_same_rows(
            read_table(spark, f"{tmp_path}/out/{name}"),
            run_reference_sql(rebuild_dir, name),
        )
    for prefix, data_dir in {"old": any_dir, "new": rebuild_dir}.items():
        cells = result.select(
            "market", "year", "genre", f"{prefix}_streams", f"{prefix}_potential"
        )
        columns = [*cells.columns[:3], "streams_total", "market_potential_score"]
        assert_same_rows(
            cells.dropna().toDF(*columns),
            run_reference_sql(data_dir, "genre_kpis").select(columns),
        )
    old_ids, new_ids = (
        {*run_reference_sql(d, "first_listings")["track_id"].to_pylist()}
        for d in (any_dir, rebuild_dir)
    )
    added_ids = new_ids - old_ids
    cells = run_reference_sql(rebuild_dir, "scored_entries").select(
        ["market", "year", "genre", "track_id"]
    )
    added_track_keys = {
        tuple(row.values()) for row in cells.to_pylist() if row["track_id"] in added_ids
    }
    assert sum(count for (count,) in rows(result, "added_tracks")) == len(
        added_track_keys
    )

    tracks = rows(read_table(spark, f"{tmp_path}/out/tracks"))
    rerun_df = maintenance.add_uploaded_tracks(
        f"{tmp_path}/out/tracks", tables.uploads, tables.rules
    )
    assert rows(rerun_df) == tracks


def test_merge_resumes_after_mid_delivery_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_commit = OutputFolder.commit

    def fail_before_third_commit(folder, base, *args, **kwargs):
        if base.number == 2:
            raise ConnectionError("cluster lost")
        original_commit(folder, base, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(OutputFolder, "commit", fail_before_third_commit)
        jobs.charts_incremental_merge(spark, messy_dir, str(tmp_path))
    merged = jobs.charts_incremental_merge(spark, messy_dir, str(tmp_path))
    assert_same_rows(merged, run_reference_sql(messy_dir, "charts_incremental_merge"))


def test_late_arriving_rows_insert_update_and_delete_kpis(spark, tmp_path):
    store = EntryStore(spark, f"{tmp_path}/entries")
    kpi_table = maintenance.get_kpi_table(spark, f"{tmp_path}/kpis")
    tracks = build_track_dimension(make_df(spark, [], TRACK_DATABASE), ())

    def merge_and_refresh(delivery: int, *lines: dict) -> list[tuple]:
        store.merge(make_df(spark, lines, CHART_ENTRIES), delivery)
        changes = maintenance.refresh_kpis(store, tracks, kpi_table)
        return rows(changes, "market", "year", "change_kind")

    merge_and_refresh(
        0,
        make_chart_entry(5),
        make_chart_entry(6, day="2018-01-01", streams="300"),
        make_chart_entry(7, region="Brazil"),
    )
    assert merge_and_refresh(
        1, make_chart_entry(1, streams="0"), make_chart_entry(8, day="2019-01-01")
    ) == [
        ("BR", 2017, "unchanged"),
        ("DE", 2017, "deleted"),
        ("DE", 2018, "updated"),
        ("DE", 2019, "inserted"),
    ]
    expected = [("BR", 2017, 100), ("DE", 2018, 100), ("DE", 2019, 100)]
    assert rows(kpi_table.read(), "market", "year", "index_growth") == expected


def test_kpi_refresh_is_idempotent(spark, messy_dir, tmp_path):
    jobs.kpi_incremental_refresh(spark, messy_dir, str(tmp_path))
    folder = OutputFolder(spark, f"{tmp_path}/genre_kpis")
    assert_same_rows(
        read_table(spark, folder.path), run_reference_sql(messy_dir, "genre_kpis")
    )

    commit_before = folder.latest()
    rerun_df = jobs.kpi_incremental_refresh(spark, messy_dir, str(tmp_path))
    assert set(rows(rerun_df, "change_kind")) == {("unchanged",)}
    assert folder.latest() == commit_before


def test_genre_restatement_matches_full_rebuild_with_new_rules(
    spark, messy_dir, tmp_path
):
    jobs.genre_rule_restatement(spark, messy_dir, str(tmp_path))
    enriched_table = maintenance.get_enriched_table(
        spark, f"{tmp_path}/charts_enriched"
    )
    kpi_table = maintenance.get_kpi_table(spark, f"{tmp_path}/genre_kpis")

    tables = Tables(spark, messy_dir)
    tracks = build_track_dimension(
        tables.database, read_rules(spark, tables.path("genre_rule_drafts"))
    )
    rebuilt = enrich_charts(tables.clean(*CHART_TEXT_COLUMNS), tracks)
    assert_same_rows(enriched_table.read(), rebuilt)
    assert_same_rows(kpi_table.read(), genre_kpis(rebuilt))

    commits_before = enriched_table.folder.latest(), kpi_table.folder.latest()
    assert maintenance.restate_genres(enriched_table, kpi_table, tracks).isEmpty()
    assert (enriched_table.folder.latest(), kpi_table.folder.latest()) == commits_before
