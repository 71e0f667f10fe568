import csv
import subprocess
import sys
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from chartlens import Settings, cli
from chartlens.operators import cleaning
from chartlens.plans import etl
from chartlens.plans.panels import refresh_panels
from chartlens.queries import jobs
from chartlens.queries.marts import track_genre_dimension
from chartlens.queries.tables import Tables
from chartlens.sources import marts
from chartlens.sources.publishing import OutputFolder, read_table
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    count_spark_jobs,
    make_chart_entry,
    link,
    read_raw_rows,
    rows,
    write_tables,
)


def read_exported_records(spark, folder, name: str) -> list[dict]:
    records = []
    for part in sorted(
        Path(OutputFolder(spark, str(folder)).locations()[name]).glob("*.csv")
    ):
        with part.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def read_folder_contents(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def must_not_run(*_):
    raise AssertionError("a finished stage was built again")


@pytest.fixture
def paths(spark, tmp_path) -> etl.EtlPaths:
    entries = [
        make_chart_entry(1, streams="1000"),
        make_chart_entry(2, day="2018-01-01", streams="3000"),
    ]
    tables = Tables(
        spark, write_tables(tmp_path / "in", chart_entries=entries), str(tmp_path)
    )
    return replace(tables.etl_paths, work=f"{tmp_path}/work")


def test_journal_records_row_counts_for_each_step(spark, messy_dir, tmp_path):
    def count_rows(name: str) -> int:
        return len(run_reference_sql(messy_dir, name))

    raw_rows = read_raw_rows(messy_dir, "chart_entries")
    n_in_markets = sum(
        (row["region"] or "").strip() in Settings().markets for row in raw_rows
    )
    n_parsed, n_deduped, n_clean = map(
        count_rows, ("parsed_lines", "first_entries", "charts_clean")
    )
    n_tracks = count_rows("first_listings")
    n_listings = len(read_raw_rows(messy_dir, "track_database"))
    recent_entries = run_reference_sql(messy_dir, "recent_entries")
    n_groups = len(recent_entries.group_by(["track_id", "market"]).aggregate([]))
    expected_steps = [
        ("load", None, len(raw_rows)),
        ("filter", len(raw_rows), n_in_markets),
        ("filter", n_in_markets, n_parsed),
        ("feature_engineering", n_parsed, n_parsed),
        ("drop_duplicates", n_parsed, n_deduped),
        ("imputation", n_deduped, n_deduped),
        ("clean_nulls", n_deduped, n_clean),
        ("load", None, n_listings),
        ("load", None, len(read_raw_rows(messy_dir, "track_features"))),
        ("clean_nulls", n_listings, n_tracks),
        *[(action, n_tracks, n_tracks) for action in ("clean_numeric", "harmonize")],
        *[
            (action, n_clean, n_clean)
            for action in ("merge", "merge", "feature_engineering")
        ],
        ("aggregate", None, count_rows("genre_kpis")),
        ("aggregate", None, count_rows("market_trends")),
        ("filter", n_clean, len(recent_entries)),
        ("filter", n_groups, count_rows("high_potential_tracks")),
        *[("export", None, count_rows(name)) for name in marts.MART_SCHEMAS],
    ]
    journal = jobs.etl_journal(spark, messy_dir, str(tmp_path))
    assert rows(
        journal, "step", "action", "rows_before", "rows_after", "rows_removed"
    ) == [
        (step, action, before, after, before and before - after)
        for step, (action, before, after) in enumerate(expected_steps, start=1)
    ]

    exported_journal = read_exported_records(spark, tmp_path / "marts", "journal")
    assert [int(record["step"]) for record in exported_journal] == list(range(1, 24))
    assert all(
        record["timestamp"].endswith("Z") and record["extra_info"]
        for record in exported_journal
    )
    exported_tracks = read_exported_records(
        spark, tmp_path / "marts", "high_potential_tracks"
    )
    scores = [float(record["success_score"]) for record in exported_tracks]
    assert scores and scores == sorted(scores, reverse=True)


def test_exported_marts_match_reference_sql_within_50_spark_jobs(
    spark, any_dir, tmp_path
):
    tables = Tables(spark, any_dir, str(tmp_path))
    jobs_before = count_spark_jobs(spark)
    result = etl.try_run_etl(spark, tables.etl_paths, tables.rules)
    result.summary().collect()
    assert not result.written or count_spark_jobs(spark) - jobs_before <= 50
    for name, mart in result.marts.items():
        assert_same_rows(mart, run_reference_sql(any_dir, name))


def test_profile_counts_entries_with_null_streams_only_when_imputed(spark, tmp_path):
    entries = [
        make_chart_entry(1, "a", streams="10"),
        make_chart_entry(2, None, streams="90"),
        make_chart_entry(3, "b", streams=None),
    ]
    entries += [
        make_chart_entry(4, "c", "2018-01-01", streams=None),
        make_chart_entry(5, "d", "2018-01-01", streams="0"),
    ]
    listings = [
        {"row_id": n, "uri": link(track), "artist_followers": str(n)}
        for n, track in enumerate("abcd", start=1)
    ]
    data_dir = write_tables(
        tmp_path / "in", chart_entries=entries, track_database=listings
    )
    profile = etl.EtlRun(spark, Tables(spark, data_dir).etl_paths).profile
    assert (profile.most_streams, profile.most_followers, profile.recent_years) == (
        50,
        2,
        [2017],
    )
    count_names = ("first_entries", "charts_clean", "matched_entries", "tracks")
    assert [profile.counts[name] for name in count_names] == [5, 2, 2, 4]


@pytest.fixture
def two_markets(tmp_path) -> str:
    entries = [
        make_chart_entry(1, "a", "2017-01-01", streams="50"),
        make_chart_entry(2, "a", "2018-01-01", streams="100"),
    ]
    entries += [
        make_chart_entry(3, "b", "2018-01-01", streams="300"),
        make_chart_entry(4, "a", "2019-01-01", streams="150"),
    ]
    entries += [make_chart_entry(5, "b", "2019-01-01", "Japan", streams="7")]
    raw_genres = [
        ("a", " POP rock"),
        ("a", "rock"),
        ("b", "rock pop"),
        ("c", None),
        (None, "pop"),
    ]
    return write_tables(
        tmp_path,
        chart_entries=entries,
        track_database=[
            {"row_id": n, "uri": link(track), "genre": genre}
            for n, (track, genre) in enumerate(raw_genres)
        ],
        genre_rules=[
            {"priority": 1, "pattern": "pop", "label": "Pop"},
            {"priority": 2, "pattern": "rock pop", "label": "Rock"},
        ],
        market_codes=[
            {"market": "DE", "region": "Germany"},
            {"market": "JP", "region": "Japan"},
        ],
    )


def test_genre_dimension_uses_first_listing_and_prefers_exact_match(spark, two_markets):
    assert rows(track_genre_dimension(spark, two_markets)) == [
        ("a", " POP rock", "Pop"),
        ("b", "rock pop", "Rock"),
        ("c", None, "Other"),
    ]


def test_etl_supports_custom_settings_and_missing_metadata(spark, two_markets):
    columns = ("market", "year", "genre", "market_share_percent", "index_growth")
    assert rows(jobs.etl_all_markets(spark, two_markets), *columns) == [
        ("DE", 2018, "Pop", 25, 100),
        ("DE", 2018, "Rock", 75, 100),
        ("DE", 2019, "Pop", 100, 150),
        ("JP", 2019, "Rock", 100, 100),
    ]
    assert rows(jobs.etl_without_track_database(spark, two_markets), *columns) == [
        ("DE", 2017, "Other", 100, 100),
        ("DE", 2018, "Other", 100, 800),
        ("DE", 2019, "Other", 100, 300),
    ]


def test_malformed_csv_inputs_are_reported_and_quarantined(spark, tmp_path, caplog):
    # Synthetic records, some intentionally corrupted.
    lines = ["2017-01-01,Germany,track/a,1,1000", "2018-01-01,Germany,track/a,top,3000"]
    lines += ["2021-01-01,Germany,track/b,1,5", "2021-01-02,Germany,track/b,1,12,345"]
    lines += ["2017-01-01,Peru,track/a,top,n/a", "2016-01-01,Germany,track/a,top,n/a"]
    (tmp_path / "charts.csv").write_text(
        "\n".join(["date,region,url,rank,streams", *lines])
    )
    listings = (
        "Genre,tempo,Top10_dummy\ntrack/a,pop,fast,yes\ntrack/a,,x,x\ntrack/c,odd,,x\n"
    )
    paths = etl.EtlPaths(
        *(f"{tmp_path}/{name}" for name in ("charts.csv", "marts", "db.csv"))
    )

    (tmp_path / "db.csv").write_text(f"Uri,{listings}")
    result = etl.run_etl(spark, paths)
    assert {
        name: value for name, value in rows(result.diagnostics()) if value
    } == pytest.approx(
        {"corrupt_chart_rank": 1, "corrupt_tempo": 1, "corrupt_top10_dummy": 2}
        | {
            "matched_percent": 200 / 3,
            "known_genre_percent": 200 / 3,
            "outputs_written": 4,
        }
        | {"database_other_percent": 50, "other_percent_2021": 100}
    )
    assert (
        "2 values of top10_dummy are corrupt" in caplog.text
        and "id column" not in caplog.text
    )
    assert read_exported_records(spark, paths.output, "malformed_records") == [
        {"input": "raw_lines", "record_no": "4", "raw_record": lines[3]}
    ]
    journal = rows(result.journal, "step", "rows_after", "extra_info")
    assert journal[0] == (1, 5, "malformed_raw_lines: 1")
    assert journal[12] == (13, 3, "matched_percent: 66.7")

    (tmp_path / "db.csv").write_text(f"Link,{listings}")
    metrics = etl.run_etl(spark, paths).figures
    assert (metrics["id_column_missing"], metrics["matched_percent"]) == (1, 0)
    assert "no id column" in caplog.text


def test_raw_input_counts_are_computed_lazily(spark, tmp_path, monkeypatch):
    # Synthetic records: one duplicate, one without a track and one with an extra field.
    lines = ["2017-01-01,Germany,track/a,5"] * 2 + ["2017-01-02,Germany,,", "1,2,3,4,5"]
    (tmp_path / "charts.csv").write_text("\n".join(["date,region,url,streams", *lines]))
    run = etl.EtlRun(spark, etl.EtlPaths(f"{tmp_path}/charts.csv", f"{tmp_path}/marts"))
    with monkeypatch.context() as patch:
        patch.setattr(etl.diagnostics, "input_counts", must_not_run)
        assert rows(run.marts["market_trends"]) == [(2017, "DE", 5, 100)]

    count_names = ("raw_lines", "malformed_raw_lines", "first_entries", "charts_clean")
    assert [run.counts[name] for name in count_names] == [3, 1, 2, 1]
    assert rows(run.input_report.quarantine["malformed_records"]) == [
        ("raw_lines", 4, lines[3])
    ]


def test_journal_records_row_duplication_and_export_end_times(
    spark, paths, monkeypatch
):
    enrich = etl.enrich_charts
    monkeypatch.setattr(
        etl, "enrich_charts", lambda df, *args: enrich(df.union(df), *args)
    )
    journal = etl.run_etl(spark, paths).journal
    assert rows(journal.filter("step = 13"), "rows_before", "rows_after") == [(2, 4)]
    for mart, timestamp in rows(
        journal.filter("action = 'export'"), "source", "timestamp"
    ):
        (success_marker,) = Path(paths.output).glob(f"*/{mart}/_SUCCESS")
        assert (
            datetime.fromisoformat(timestamp).timestamp()
            >= success_marker.stat().st_mtime
        )


def test_rerun_replaces_and_reports_export_from_another_process(
    spark, paths, tmp_path, caplog
):
    command = [
        "--master",
        "local[2]",
        "etl",
        "--charts",
        paths.charts,
        "--output",
        paths.output,
    ]
    root = Path(cli.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-m", "chartlens", *command], cwd=root, check=True, timeout=600
    )
    (old_dir,) = Path(paths.output).glob("v1-*")

    write_tables(
        tmp_path / "in",
        chart_entries=[
            make_chart_entry(1),
            make_chart_entry(2, day="2019-01-01", streams="7"),
        ],
    )
    result = etl.run_etl(spark, paths)
    trends = marts.read_marts(spark, paths.output)["market_trends"]
    assert rows(trends, "year") == [(2017,), (2019,)]
    assert result.leftovers == {
        str(old_dir): sum(f.stat().st_size for f in old_dir.rglob("*.csv"))
    }
    assert str(old_dir) in caplog.text


def test_mart_round_trip_preserves_counts_and_string_lengths(
    spark, any_dir, compiled_code_only
):
    expected = []
    for mart in marts.MART_SCHEMAS:
        table = run_reference_sql(any_dir, mart)
        for name in table.column_names:
            non_empty = [
                value for value in table[name].to_pylist() if value not in (None, "")
            ]
            length = (
                sum(map(len, non_empty))
                if pa.types.is_string(table[name].type)
                else None
            )
            expected.append((mart, name, len(table), len(non_empty), length))
    assert rows(jobs.marts_reload(spark, any_dir)) == sorted(expected)


@pytest.mark.usefixtures("compiled_code_only")
def test_panels_from_exported_marts_match_direct_queries(spark, any_dir, tmp_path):
    refresh_df = jobs.panel_refresh(spark, any_dir, str(tmp_path))
    summary = {name: metrics for name, *metrics in rows(refresh_df)}
    panel_paths = OutputFolder(spark, f"{tmp_path}/panels").locations()
    assert summary.keys() == panel_paths.keys() == jobs.CONTROL_TOTAL_COLUMNS.keys()

    sample_size = min(1000, len(run_reference_sql(any_dir, "charts_clean")))
    assert summary.pop("scatter_panel") == [sample_size, 6 if sample_size else 0]
    for name, metrics in summary.items():
        expected = run_reference_sql(any_dir, name)
        assert_same_rows(spark.read.parquet(panel_paths[name]), expected)
        control_total = sum(
            expected[jobs.CONTROL_TOTAL_COLUMNS[name]].drop_null().to_pylist()
        )
        assert metrics == [len(expected), pytest.approx(control_total)]


def test_panels_log_fallback_when_trend_mart_is_missing(spark, paths, tmp_path, caplog):
    mart_dfs = dict(etl.EtlRun(spark, paths).marts)
    del mart_dfs["market_trends"]
    marts.write_marts(mart_dfs, paths.output, "parquet")
    panels = refresh_panels(spark, paths.output, f"{tmp_path}/panels")
    assert "market_trend_series" not in panels and "substitute" in caplog.text
    assert rows(panels["market_trend_fallback"]) == [
        (2017, "DE", 1, 100),
        (2018, "DE", 1, 100),
    ]


def test_failed_validation_leaves_previous_export_unchanged(spark, paths):
    etl.run_etl(spark, paths)
    contents_before = read_folder_contents(paths.output)
    with pytest.raises(etl.ExportValidationError, match="growth_varies") as exc_info:
        etl.run_etl(spark, paths, settings=Settings(first_year=2018))
    assert read_folder_contents(paths.output) == contents_before
    assert rows(exc_info.value.findings, "check_name") == [("growth_varies",)]
    assert len(read_exported_records(spark, f"{paths.work}/refused", "journal")) == 19


def test_failed_export_resumes_without_recomputing_stages(spark, paths, monkeypatch):
    def fail_on_trends(df, path: str) -> None:
        if path.endswith("market_trends"):
            raise ConnectionError("cluster lost")
        marts.write_csv(df, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(marts.WRITERS, "csv", fail_on_trends)
        etl.run_etl(spark, paths)
    with pytest.raises(FileNotFoundError):
        marts.read_marts(spark, paths.output)

    monkeypatch.setattr(etl, "load_charts", must_not_run)
    monkeypatch.setattr(cleaning, "first_entries", must_not_run)
    monkeypatch.setattr(etl, "profile_entries", must_not_run)
    monkeypatch.setattr(etl, "enrich_charts", must_not_run)
    for _ in range(2):
        etl.run_etl(spark, paths)
        trends = marts.read_marts(spark, paths.output)["market_trends"]
        assert rows(trends) == [(2017, "DE", 1000, 100), (2018, "DE", 3000, 100)]
    assert len(list(Path(paths.output).glob("*/market_trends"))) == 1


def test_runs_with_different_metadata_reuse_chart_stage_cache(
    spark, messy_dir, monkeypatch
):
    tables = Tables(spark, messy_dir)
    full_paths = tables.etl_paths
    no_db_paths = replace(tables.etl_paths, track_database=None)
    baseline = etl.try_run_etl(spark, full_paths, tables.rules)
    cache = etl.ChartStageCache(spark, full_paths.charts)
    assert (
        etl.try_run_etl(spark, no_db_paths, (), chart_stages=cache).figures[
            "matched_percent"
        ]
        == 0
    )

    monkeypatch.setattr(cleaning, "first_entries", must_not_run)
    monkeypatch.setattr(etl, "stream_medians", must_not_run)
    monkeypatch.setattr(etl.diagnostics, "_line_flags", must_not_run)
    result = etl.try_run_etl(spark, full_paths, tables.rules, chart_stages=cache)
    assert result.figures == baseline.figures and result.figures["matched_percent"] > 0
    assert rows(result.journal.drop("timestamp")) == rows(
        baseline.journal.drop("timestamp")
    )
    assert all(record.timestamp for record in result.journal.collect())
    for name, mart in result.marts.items():
        assert_same_rows(mart, run_reference_sql(messy_dir, name))


def test_rejects_chart_stage_cache_with_mismatched_charts_or_settings(spark, paths):
    for cache_args in (
        (f"{paths.charts}.old",),
        (paths.charts, Settings(first_year=2018)),
    ):
        with pytest.raises(ValueError, match="other charts or settings"):
            etl.run_etl(
                spark, paths, chart_stages=etl.ChartStageCache(spark, *cache_args)
            )


def test_missing_charts_raise_file_not_found(spark, paths, tmp_path):
    invalid_paths = etl.EtlPaths(f"{tmp_path}/absent", paths.output, work=paths.work)
    with pytest.raises(FileNotFoundError, match="absent"):
        etl.run_etl(spark, invalid_paths)


def test_changed_input_invalidates_stage_checkpoints(spark, paths, tmp_path):
    assert etl.EtlRun(spark, paths).enriched.count() == 2
    write_tables(tmp_path / "in", chart_entries=[make_chart_entry(1)])
    assert etl.EtlRun(spark, paths).enriched.count() == 1


def test_cli_runs_end_to_end_from_csv_to_panels(spark, tmp_path, capsys):
    records = [
        f'"A, B",1,{2019 + n}-05-05,{link("a")},Japan,{2000 + n}' for n in range(2)
    ]
    header = "title,rank,date,url,region,streams"
    (tmp_path / "charts.csv").write_text("\n".join([header, *records]))
    (tmp_path / "tracks.csv").write_text(f"Uri,Genre\n{link('a')},Deep House\n")
    (tmp_path / "japan.json").write_text(
        '{"markets": {"Japan": "JP"}, "first_year": 2019}'
    )

    def run_cli(command: str) -> int:
        return cli.main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark
        )

    etl_command = (
        "etl --charts @charts.csv --track-database @tracks.csv --output @marts"
    )
    assert run_cli("etl --charts @absent.csv --output @marts") == cli.BAD_INPUT
    assert run_cli(etl_command) == cli.CHECKS_FAILED
    assert run_cli(f"{etl_command} --settings @japan.json") == cli.OK
    assert run_cli("validate --marts @marts --settings @japan.json") == cli.OK
    assert (
        run_cli("panels --marts @marts --output @panels --settings @japan.json")
        == cli.OK
    )

    outputs = dict(
        row.split("\t") for row in capsys.readouterr().out.splitlines() if "\t" in row
    )
    cards = spark.read.parquet(outputs["kpi_cards"])
    assert rows(cards, "selection", "top_genre") == 2 * [("JP", "Electronic")]


def test_cli_lists_and_runs_queries(spark, messy_dir, tmp_path, capsys):
    assert cli.main(["list"]) == cli.OK
    assert "market_trends " in capsys.readouterr().out

    path_args = ["--data", messy_dir, "--output", str(tmp_path)]
    assert cli.main(["query", "feed_health", *path_args], spark) == cli.BAD_INPUT
    command = ["query", "market_trends", *path_args, "--save", f"{tmp_path}/result"]
    assert cli.main(command, spark) == cli.OK
    expected = run_reference_sql(messy_dir, "market_trends")
    assert_same_rows(read_table(spark, f"{tmp_path}/market_trends"), expected)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected)
