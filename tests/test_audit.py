"""Tests for reconciling stored summary marts against the stored enriched table."""

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlens import cli
from chartlens.operators.comparison import compare_rows
from chartlens.plans.audit import audit_marts
from chartlens.plans.etl import EtlRun
from chartlens.queries.tables import Tables
from chartlens.runtime.scratch import create_local_df
from chartlens.sources.marts import resolve_mart_paths, write_marts
from tests.support import rows


@pytest.fixture(scope="module")
def built(spark, messy_dir) -> dict:
    tables = Tables(spark, messy_dir)
    return EtlRun(spark, tables.etl_paths, tables.rules).marts


@pytest.fixture(scope="module")
def export(built, tmp_path_factory) -> str:
    export_dir = str(tmp_path_factory.mktemp("export"))
    write_marts(built, export_dir)
    return export_dir


def test_audit_passes_for_single_run_without_modifying_files(spark, built, export):
    mtimes_before = {path: path.stat().st_mtime_ns for path in Path(export).rglob("*")}
    audit = audit_marts(spark, export)
    summary_names = built.keys() - {"charts_enriched"}
    assert audit.belong_together
    assert audit.counts == {
        (name, "agrees"): built[name].count() for name in summary_names
    }
    assert {
        path: path.stat().st_mtime_ns for path in Path(export).rglob("*")
    } == mtimes_before


def test_audit_flags_only_the_modified_track(spark, built, export, tmp_path, capsys):
    track = built["high_potential_tracks"].filter("energy IS NOT NULL").first()
    is_target = (F.col("track_id") == track.track_id) & (
        F.col("market") == track.market
    )
    energy = F.when(is_target, None).otherwise(F.col("energy"))
    built["charts_enriched"].withColumn("energy", energy).write.parquet(
        f"{tmp_path}/entries"
    )

    paths = resolve_mart_paths(spark, export) | {
        "charts_enriched": f"{tmp_path}/entries"
    }
    audit = audit_marts(spark, **paths | {"market_trends": f"{tmp_path}/absent"})
    row_key = f"{track.track_id}|{track.market}"
    assert not audit.belong_together and "market_trends" not in dict(
        audit.counts.keys()
    )
    assert rows(audit.findings.filter("finding != 'agrees'")) == [
        ("high_potential_tracks", row_key, "differs", "energy")
    ]
    command = ["audit", "--marts", export, "--enriched", paths["charts_enriched"]]
    assert (
        cli.main(command, spark) == cli.CHECKS_FAILED
        and row_key in capsys.readouterr().out
    )


def test_errors_name_missing_tables_and_columns(spark, export, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks the marts charts_enriched$"):
        audit_marts(spark, export, charts_enriched=f"{tmp_path}/absent")
    (tmp_path / "trends.csv").write_text("year,market,total_streams\n")
    with pytest.raises(ValueError, match="lacks the columns market_share_percent$"):
        audit_marts(spark, export, market_trends=f"{tmp_path}/trends.csv")


def test_compare_rows_equality_semantics(spark):
    cases = {
        "within tolerance": ([(1e9, "a")], [(1e9 + 0.9, "a")], "agrees", None),
        "beyond it": ([(1e9, "a")], [(1e9 + 1.1, "A")], "differs", ["number", "text"]),
        "nulls": ([(None, None)], [(None, None)], "agrees", None),
        "null and zero": ([(None, "")], [(0.0, None)], "differs", ["number", "text"]),
        "not a number": ([(math.nan, "a")], [(1.0, "a")], "differs", ["number"]),
        "infinite": ([(math.inf, "a")], [(1.0, "a")], "differs", ["number"]),
        "old": ([(1.0, "a")], [], "stored_only", None),
        "new": ([], [(None, None)], "derived_only", None),
        "twice": ([(1.0, "a")] * 2, [(1.0, "a")], "repeated", None),
        None: ([(0.0, "a")], [(-0.0, "a")], "agrees", None),
    }
    schema = "key string, number double, text string"
    stored_df, derived_df = (
        create_local_df(
            spark, [(key, *row) for key in cases for row in cases[key][side]], schema
        )
        for side in (0, 1)
    )
    actual = {
        key: tuple(finding)
        for key, *finding in rows(compare_rows(stored_df, derived_df, ["key"]))
    }
    assert actual == {key: case[2:] for key, case in cases.items()}
