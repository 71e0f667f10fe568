"""Tests for reports served from stored marts, without access to the raw tables."""

import json

import pyarrow as pa
import pytest

from chartlens import cli
from chartlens.plans.panels import PANEL_KEYS
from chartlens.plans.reader import query_panels
from chartlens.queries import jobs, live
from chartlens.sources.marts import MART_SCHEMAS, read_kpis, write_marts
from chartlens.sources.publishing import OutputFolder
from tests.support import (
    INPUT_SCHEMAS,
    assert_same_rows,
    run_reference_sql,
    make_df,
    read_raw_rows,
    rows,
    write_tables,
)


def expected_panel_rows(data_dir: str, panel: str, **filters: str) -> list[dict]:
    table = run_reference_sql(data_dir, panel)
    markets = filters["selection"].split("+")
    return [
        {name: value for name, value in row.items() if name not in filters}
        for row in table.to_pylist()
        if all(row.get(name, value) == value for name, value in filters.items())
        and row.get("market", markets[0]) in markets
    ]


@pytest.fixture(scope="module")
def marts(spark, messy_dir, tmp_path_factory) -> str:
    """Export all marts except the optional market_trends and return the directory."""
    folder = str(tmp_path_factory.mktemp("marts"))
    names = MART_SCHEMAS.keys() - {"market_trends"}
    write_marts(
        {
            name: spark.createDataFrame(run_reference_sql(messy_dir, name))
            for name in names
        },
        folder,
    )
    return folder


def expected_kpi_cells(
    data_dir: str, selection: str, year_filter: str, scope: str
) -> list[tuple]:
    filters = {"selection": selection, "year_filter": year_filter, "scope": scope}
    expected = []
    for panel in PANEL_KEYS.keys() - {"market_trend_fallback"}:
        for row in expected_panel_rows(data_dir, panel, **filters):
            item_key = "|".join(str(row.pop(name)) for name in PANEL_KEYS[panel])
            for field, value in row.items():
                is_text = value is None or isinstance(value, str)
                cell = (
                    (value, None)
                    if is_text
                    else (None, pytest.approx(float(value), abs=1e-9))
                )
                expected.append((panel, item_key, field, *cell))
    return sorted(expected)


def test_report_contains_all_cells_for_selected_filters(
    spark, any_dir, compiled_code_only
):
    expected = expected_kpi_cells(any_dir, "DE+BR", "2020", "FILTERED")
    assert rows(jobs.filter_choice_report(spark, any_dir)) == expected


def test_session_sees_new_year_only_after_reload(spark, messy_dir, tmp_path):
    tables = {name: read_raw_rows(messy_dir, name) for name in INPUT_SCHEMAS}
    initial_rows = [
        row for row in tables["chart_entries"] if "2021" not in str(row["chart_date"])
    ]
    initial_dir = write_tables(tmp_path, **tables | {"chart_entries": initial_rows})
    requests = [
        (initial_dir, "DE+UK+BR", "ALL", "FILTERED"),
        (initial_dir, "DE", "2019", "GLOBAL"),
        (initial_dir, "UK+BR", "2021", "FILTERED"),
        (messy_dir, "UK+BR", "2021", "FILTERED"),
    ]
    assert rows(jobs.reader_session(spark, messy_dir)) == [
        (request_no, *cell)
        for request_no, request in enumerate(requests, start=1)
        for cell in expected_kpi_cells(*request)
    ]


def test_global_scope_uses_fallback_without_trend_mart(spark, messy_dir, marts, caplog):
    panels = query_panels(spark, marts, ["UK"], scope="GLOBAL")
    assert "substitute" in caplog.text and "market_trend_series" not in panels
    assert set(rows(panels["scatter_panel"], "market")) == {("UK",)}
    for name in (
        "kpi_cards",
        "top_genre_shares",
        "market_trend_fallback",
        "score_summary",
    ):
        expected = expected_panel_rows(
            messy_dir, name, selection="UK", year_filter="ALL", scope="GLOBAL"
        )
        assert_same_rows(panels[name], pa.Table.from_pylist(expected))


def test_live_panels_require_only_kpis_and_feeds(spark, messy_dir, marts, tmp_path):
    for table in ("feed_responses", "genre_keywords"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{messy_dir}/{table}.parquet")
    deviations_df = live.genre_deviation(spark, str(tmp_path), kpi_path=marts)
    assert_same_rows(deviations_df, run_reference_sql(messy_dir, "genre_deviation"))

    live.live_panel_refresh(spark, str(tmp_path), f"{tmp_path}/out", kpi_path=marts)
    panel_paths = OutputFolder(spark, f"{tmp_path}/out/live_panels").locations()
    for name in ("genre_deviation", "deviation_summary", "live_leaderboard"):
        assert_same_rows(
            spark.read.parquet(panel_paths[name]), run_reference_sql(messy_dir, name)
        )
    with pytest.raises(FileNotFoundError, match="genre_kpis"):
        read_kpis(spark, f"{tmp_path}/absent")


def test_cli_supports_explicit_selections_with_twenty_markets(spark, tmp_path, capsys):
    codes = [f"M{n}" for n in range(20)]
    base_row = {
        "year": 2017,
        "genre": "Pop",
        "market_share_percent": 100.0,
        "energy": 0.5,
    }
    records = [
        {"market": code, "success_score": float(n), **base_row}
        for n, code in enumerate(codes)
    ]
    tables = {
        name: make_df(spark, records, schema) for name, schema in MART_SCHEMAS.items()
    }
    write_marts(tables, f"{tmp_path}/m")
    (tmp_path / "all.json").write_text(
        json.dumps({"markets": {code: code for code in codes}})
    )

    def run_cli(command: str) -> int:
        input_args = ["--marts", f"{tmp_path}/m", "--settings", f"{tmp_path}/all.json"]
        return cli.main(
            [*command.replace("@", f"{tmp_path}/").split(), *input_args], spark
        )

    assert run_cli("panels --output @panels") == cli.BAD_INPUT
    assert run_cli("panels --output @panels --selection M1+M99") == cli.BAD_INPUT
    assert (
        run_cli(
            f"panels --output @panels --selection M1+M4 --selection {'+'.join(codes)}"
        )
        == cli.OK
    )
    summary_path = OutputFolder(spark, f"{tmp_path}/panels").locations()[
        "score_summary"
    ]
    assert rows(spark.read.parquet(summary_path), "entries", "median_score") == [
        (2, 2.5),
        (20, 9.5),
    ]
    assert run_cli("report --markets M7+M8 --year 2017") == cli.OK
    assert "7.5" in capsys.readouterr().out.partition("score_summary\n")[2]
