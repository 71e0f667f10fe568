"""ReaderSession serves multiple panel filters from a single load of the marts."""

import io
import re
from contextlib import closing
from pathlib import Path
from random import Random
from statistics import mean, median

import pytest

from chartlens import cli
from chartlens.operators import audio, score_analysis
from chartlens.plans import panels, reader
from chartlens.plans.reader import PanelFilter, ReaderSession
from chartlens.sources import marts
from chartlens.sources.marts import MART_SCHEMAS, write_marts
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    count_spark_jobs,
    with_row_counter,
    rows,
    list_scratch_files,
)

SCORES = {"DE": 10.0, "UK": 20.0, "BR": 90.0}


def export_test_marts(
    spark, folder, bonus: float = 0, file_format: str = "csv", without: str = ""
) -> str:
    """Export marts with one synthetic entry per market and return the output path."""
    base_row = {
        "year": 2017,
        "genre": "Pop",
        "genre_harmonized": "Pop",
        "market_share_percent": 100.0,
    }
    records = [
        {"market": m, "success_score": score + bonus, **base_row}
        for m, score in SCORES.items()
    ]
    tables = {
        name: make_df(spark, records, schema).drop(without)
        for name, schema in MART_SCHEMAS.items()
    }
    write_marts(tables, str(folder), file_format)
    return str(folder)


def get_top_score(session: ReaderSession, *markets: str) -> float:
    return max(
        rows(session.plan(PanelFilter(markets))["top_tracks_board"](), "success_score")
    )[0]


@pytest.mark.parametrize("file_format", marts.WRITERS)
def test_filter_prunes_market_partitions_without_rescanning_export(
    spark, tmp_path, monkeypatch, file_format
):
    with ReaderSession(
        spark, export_test_marts(spark, tmp_path, file_format=file_format)
    ) as session:
        monkeypatch.setattr(marts, "CsvFiles", None)
        plans = {
            name: get_executed_plan(build())
            for name, build in session.plan(PanelFilter(["UK"])).items()
        }
        scans = [
            scan for plan in plans.values() for scan in re.findall("FileScan.*", plan)
        ]
        assert len(scans) >= 3 and not [scan for scan in scans if tmp_path.name in scan]
        assert all(
            re.search(r"PartitionFilters: \[[^]]*market#\d+ = UK", scan)
            for scan in scans
        )

        cards = session.plan(PanelFilter(["UK"], scope="GLOBAL"))["kpi_cards"]()
        assert rows(cards, "success_rate") == [(pytest.approx(100 / 3),)]
        assert "FileScan" not in get_executed_plan(cards)


def test_panels_built_from_extracts_match_full_dataset(spark, tmp_path):
    rng, records = Random(0), []
    for row_id in range(6000):
        score = rng.choice([None, 50.0, rng.uniform(0, 100), rng.uniform(49, 50)])
        records.append(
            {
                "row_id": row_id,
                "track_id": f"t{row_id}",
                "year": 2017,
                "success_score": score,
            }
            | {"market": rng.choice(["DE", "DE", "UK", "BR"])}
            | {"danceability": rng.random(), "energy": rng.random()}
        )
    tables = {
        name: make_df(spark, records if name in marts.PARTITION_COLUMNS else [], schema)
        for name, schema in MART_SCHEMAS.items()
    }
    write_marts(tables, str(tmp_path), "parquet")
    filtered_records = [row for row in records if row["market"] != "UK"]
    ranked = sorted(
        (-r["success_score"], r["track_id"])
        for r in filtered_records
        if r["success_score"]
    )
    scores = [-score for score, _ in ranked]

    with ReaderSession(spark, str(tmp_path)) as session:
        builders = session.plan(PanelFilter(["DE", "BR"]))
        leaderboard, sample, summary = panel_dfs = [
            builders[name]()
            for name in ("top_tracks_board", "scatter_panel", "score_summary")
        ]
        assert rows(leaderboard, "place", "track_id") == [
            (n + 1, ranked[n][1]) for n in range(20)
        ]
        entries = tables["charts_enriched"].filter("market != 'UK'")
        assert_same_rows(sample, audio.scatter_panel(entries))
        assert rows(summary) == [
            (
                len(filtered_records),
                min(scores),
                pytest.approx(mean(scores)),
                median(scores),
                max(scores),
            )
        ]
        for panel in panel_dfs:
            assert spark.read.parquet(*panel.inputFiles()).count() <= 3 * 1000


def test_load_scans_entries_four_times(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def copy_with_row_counter(*args) -> dict:
        copies = marts.copy_marts(*args)
        return copies | {
            "charts_enriched": with_row_counter(copies["charts_enriched"], rows_read)
        }

    monkeypatch.setattr(panels, "copy_marts", copy_with_row_counter)
    ReaderSession(
        spark, export_test_marts(spark, tmp_path, file_format="parquet")
    ).close()
    assert rows_read.value == 4 * len(SCORES)


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_loaded_score_panels_handle_bin_boundaries_and_edge_cases(
    spark, tmp_path, copies
):
    scores = [None, -3.0, 0.0, 2.499, 2.5, 49.99, 50.0, 50.01, 97.5, 100.0, 140.0]
    records = [
        {"row_id": 1, "market": m, "success_score": s}
        for m in ("DE", None)
        for s in scores
    ]
    records += [{"row_id": 1, "market": "UK"}]
    tables = {name: make_df(spark, [], schema) for name, schema in MART_SCHEMAS.items()}
    entries = make_df(spark, records * copies, MART_SCHEMAS["charts_enriched"])
    write_marts(tables | {"charts_enriched": entries}, str(tmp_path), "parquet")

    selections = {"DE+UK": ["DE", "UK"], "UK": ["UK"]}
    with closing(panels.load_marts(spark, str(tmp_path))) as loaded:
        assert_same_rows(
            loaded.summaries["histogram"],
            score_analysis.compute_score_histogram(entries),
        )
        summary = loaded.builders({}, selections, [])["score_summary"]()
        assert_same_rows(summary, score_analysis.score_summary(entries, selections))


def test_filter_change_recomputes_only_affected_panels(spark, tmp_path, monkeypatch):
    def get_recomputed_panels(panel_filter: PanelFilter) -> set[str]:
        return {
            name
            for name, panel in session.answer(panel_filter).items()
            if panel is not initial_panels[name]
        }

    with ReaderSession(
        spark, export_test_marts(spark, tmp_path, file_format="parquet")
    ) as session:
        initial_panels = session.answer(PanelFilter(["DE", "UK"]))
        jobs_before = count_spark_jobs(spark)
        assert (
            not get_recomputed_panels(PanelFilter(["UK", "DE"]))
            and count_spark_jobs(spark) == jobs_before
        )
        assert get_recomputed_panels(PanelFilter(["DE", "UK"], scope="GLOBAL")) == {
            "kpi_cards"
        }

        monkeypatch.setattr(reader, "KEPT_PANELS", len(initial_panels))
        yearly_panels = {"top_genre_shares", "other_share_alert", "market_trend_series"}
        assert (
            get_recomputed_panels(PanelFilter(["DE", "UK"], 2017))
            == yearly_panels
            == get_recomputed_panels(PanelFilter(["DE", "UK"]))
        )

        export_test_marts(spark, tmp_path, bonus=2, file_format="parquet")
        session.reload()
        summary = session.answer(PanelFilter(["DE", "UK"]))["score_summary"]
        assert rows(summary, "median_score") == [(17,)]


def test_partial_load_failure_cleans_up_scratch_files(spark, tmp_path, monkeypatch):
    existing_files = list_scratch_files(spark)
    folder = export_test_marts(spark, tmp_path, file_format="parquet")
    monkeypatch.setattr(panels, "pin_in_one_task", None)
    with pytest.raises(TypeError):
        ReaderSession(spark, folder)
    assert list_scratch_files(spark) == existing_files


def test_reload_is_atomic_and_releases_previous_load(spark, tmp_path):
    existing_files = list_scratch_files(spark)
    with ReaderSession(spark, export_test_marts(spark, tmp_path)) as session:
        first_load_files = list_scratch_files(spark) - existing_files
        initial_panels = session.answer(PanelFilter(["DE", "UK"]))
        assert first_load_files and not session.has_newer_export()

        export_test_marts(spark, tmp_path, bonus=1, without="mean_rank")
        with pytest.raises(
            ValueError, match="high_potential_tracks lacks the columns mean_rank"
        ):
            session.reload()
        assert list_scratch_files(spark) - existing_files == first_load_files

        export_test_marts(spark, tmp_path, bonus=2)
        assert session.has_newer_export() and get_top_score(session, "DE") == 10
        session.reload()
        assert (
            get_top_score(session, "DE") == 12
            and not list_scratch_files(spark) & first_load_files
        )
    assert list_scratch_files(spark) == existing_files
    assert rows(initial_panels["score_summary"], "entries", "median_score") == [(2, 15)]
    with pytest.raises(ValueError, match="closed"):
        session.answer(PanelFilter(["DE"]))


def test_market_scoped_session_stores_and_serves_only_its_markets(spark, tmp_path):
    existing_files = list_scratch_files(spark)
    with ReaderSession(
        spark, export_test_marts(spark, tmp_path), markets=["DE", "UK"]
    ) as session:
        assert not [
            path
            for path in list_scratch_files(spark) - existing_files
            if "market=BR" in path.parts
        ]
        assert get_top_score(session, "DE", "UK") == 20
        for panel_filter in (PanelFilter(["BR"]), PanelFilter(["DE"], scope="GLOBAL")):
            with pytest.raises(ValueError, match="only DE, UK"):
                session.answer(panel_filter)


def test_load_error_lists_missing_marts(spark, tmp_path):
    Path(tmp_path, "genre_kpis.csv").touch()
    with pytest.raises(
        FileNotFoundError, match="charts_enriched, high_potential_tracks"
    ):
        ReaderSession(spark, str(tmp_path))


def test_cli_continues_after_invalid_request(
    spark, tmp_path, monkeypatch, capsys, caplog
):
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("DE soon\n\nDE 2017 NEAR\nUK+BR ALL GLOBAL\n")
    )
    assert (
        cli.main(["session", "--marts", export_test_marts(spark, tmp_path)], spark)
        == cli.BAD_INPUT
    )
    assert "DE soon" in caplog.text and "DE 2017 NEAR" in caplog.text
    assert "55.0" in capsys.readouterr().out.partition("score_summary\n")[2]
