"""Test that streaming output matches batch SQL regardless of arrival order and restarts."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from chartlens import cli
from chartlens.operators.live import build_slot_snapshots
from chartlens.queries.tables import Tables
from chartlens.sources.feeds import explode_tracks
from chartlens.sources.marts import MART_SCHEMAS, write_marts
from chartlens.sources.publishing import OutputFolder, read_table
from chartlens.sources.schemas import CHART_ENTRIES, FEED_RESPONSES, GENRE_KPIS
from chartlens.streaming import charts, feeds
from chartlens.streaming.runner import await_all, read_file_stream
from chartlens.vocabulary import DEFAULT_KEYWORDS
from tests.support import (
    INPUT_SCHEMAS,
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    catalog_payload,
    make_df,
    make_chart_entry,
    listener_payload,
    read_raw_rows,
    make_response,
    rows,
)

POP_HISTORY = [
    {"market": "DE", "year": 2017, "genre": "Pop", "market_share_percent": 40.0}
]
MINUTES_PER_YEAR = 365 * 24 * 60


class LandingZone:
    """A landing directory for input files and an output directory for the job that reads them."""

    def __init__(self, spark, base_dir: Path, schema):
        self.spark, self.schema = spark, schema
        self.folder = base_dir / "landing"
        self.job = f"{base_dir}/job"
        self.folder.mkdir()
        self.stream = read_file_stream(
            spark, str(self.folder), schema, files_per_batch=1
        )

    def land(self, *records: dict) -> None:
        file_no = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(records, self.schema), self.folder / f"{file_no}.parquet"
        )

    def table(self, name: str):
        return read_table(self.spark, f"{self.job}/{name}")

    def files(self, name: str) -> set[Path]:
        return set(Path(self.job, name).rglob("*.parquet"))

    def assert_holds(self, name: str, expected) -> None:
        assert_same_rows(self.table(name).select(*expected.column_names), expected)


@pytest.fixture
def replay(spark, messy_dir, tmp_path, monkeypatch):
    """Replay a table through a job in three micro-batches, with rows in random order. The job
    fails in the second batch, just after an output commit, and is restarted."""
    original_commit = OutputFolder.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("cluster lost")

    def run_replay(table: str, job, *static_inputs) -> LandingZone:
        landing = LandingZone(spark, tmp_path, INPUT_SCHEMAS[table])
        records = read_raw_rows(messy_dir, table)
        Random(0).shuffle(records)

        def run_batch(batch_index: int) -> None:
            landing.land(*records[batch_index::3])
            await_all(job(landing.stream, *static_inputs, landing.job, refresh=None))

        run_batch(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(OutputFolder, "commit", commit_then_fail)
            run_batch(1)
        run_batch(2)
        return landing

    return run_replay


def test_deviation_monitor(spark, messy_dir, replay):
    kpis_df = spark.createDataFrame(run_reference_sql(messy_dir, "genre_kpis"))
    keywords = Tables(spark, messy_dir).keywords
    landing = replay("feed_responses", feeds.deviation_monitor, kpis_df, keywords)
    landing.assert_holds(
        "deviations", run_reference_sql(messy_dir, "stream_deviation_monitor")
    )
    summaries = run_reference_sql(messy_dir, "deviation_summary")
    all_markets_mask = [
        name == "DE+UK+BR" for name in summaries["selection"].to_pylist()
    ]
    landing.assert_holds("summaries", summaries.filter(all_markets_mask))


def test_selection_monitor(spark, messy_dir, replay, tmp_path):
    kpis = run_reference_sql(messy_dir, "genre_kpis").cast(to_arrow_schema(GENRE_KPIS))
    pq.write_table(kpis, tmp_path / "k")
    keywords = Tables(spark, messy_dir).keywords
    landing = replay(
        "feed_responses", feeds.selection_monitor, f"{tmp_path}/k", keywords
    )
    expected = run_reference_sql(messy_dir, "stream_selection_monitors")
    assert_same_rows(feeds.read_monitored_panels(spark, landing.job), expected)
    landing.assert_holds(
        "deviation_summary", run_reference_sql(messy_dir, "deviation_summary")
    )


@pytest.mark.parametrize(
    ("source", "job", "table", "expected"),
    [
        (
            "feed_responses",
            feeds.leaderboard_monitor,
            "board",
            "stream_live_leaderboard",
        ),
        (
            "feed_responses",
            feeds.listener_history,
            "snapshots",
            "stream_listener_slots",
        ),
        ("feed_responses", feeds.outage_monitor, "spells", "stream_feed_outages"),
        (
            "chart_entries",
            charts.daily_totals_monitor,
            "daily_totals",
            "stream_chart_ingest",
        ),
    ],
)
def test_job_without_static_inputs(messy_dir, replay, source, job, table, expected):
    replay(source, job).assert_holds(table, run_reference_sql(messy_dir, expected))


def test_batch_snapshots_match_streaming_reference(spark, messy_dir):
    snapshots_df = explode_tracks(
        build_slot_snapshots(Tables(spark, messy_dir).responses)
    )
    expected = run_reference_sql(messy_dir, "stream_listener_slots")
    assert_same_rows(snapshots_df.select(*expected.column_names), expected)


def test_genre_share_monitor(spark, messy_dir, replay):
    landing = replay(
        "chart_entries", charts.genre_share_monitor, Tables(spark, messy_dir).tracks
    )
    landing.assert_holds(
        "genre_shares", run_reference_sql(messy_dir, "stream_genre_share")
    )


def test_removes_genres_of_superseded_response(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    inputs = landing.stream, make_df(spark, POP_HISTORY, GENRE_KPIS), DEFAULT_KEYWORDS
    for n, (track_name, expected) in enumerate(
        [("Love", [("Pop", 60)]), ("Quiet", [])]
    ):
        landing.land(make_response(n, "catalog", catalog_payload(track_name), minute=n))
        await_all(feeds.deviation_monitor(*inputs, landing.job, refresh=None))
        assert rows(landing.table("deviations"), "genre", "deviation") == expected
        assert (
            rows(landing.table("summaries"), "top_booming", "deviation_index")
            == expected
        )


@pytest.mark.parametrize("name", ["deviation", "selection", "listeners", "outages"])
def test_processes_very_late_responses_without_streaming_state(spark, tmp_path, name):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    kpis_df = make_df(spark, POP_HISTORY, GENRE_KPIS)
    kpis_df.write.parquet(f"{tmp_path}/k")
    pop_deviation = ("deviation", 100 - 40, pytest.approx(100 / (1 + 1.2) - 40))
    job, inputs, table, column, old_value, new_value = {
        "deviation": (feeds.deviation_monitor, [kpis_df], "deviations", *pop_deviation),
        "selection": (
            feeds.selection_monitor,
            [f"{tmp_path}/k"],
            "genre_deviation",
            *pop_deviation,
        ),
        "listeners": (
            feeds.listener_history,
            [],
            "snapshots",
            "track_name",
            "Love",
            "Quiet",
        ),
        "outages": (feeds.outage_monitor, [], "spells", "failures", 1, 2),
    }[name]

    def ingest_responses(track_name: str, *minutes: int) -> set[Path]:
        response_specs = [
            ("listener", listener_payload(track_name), 200),
            ("catalog", catalog_payload("Love") if track_name == "Love" else None, 200),
            ("catalog", None, 500),
        ]
        landing.land(
            *[
                make_response(3 * minute + n, feed, payload, minute, status=status)
                for minute in minutes
                for n, (feed, payload, status) in enumerate(response_specs)
            ]
        )
        static_inputs = [*inputs, DEFAULT_KEYWORDS] if inputs else []
        query = job(landing.stream, *static_inputs, landing.job, refresh=None)
        await_all(query)
        assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators
        return landing.files("slots") | landing.files(table)

    files_before = ingest_responses(
        "Love", *range(5, 5 * MINUTES_PER_YEAR, MINUTES_PER_YEAR)
    )
    assert set(rows(landing.table(table), column)) == {(old_value,)}
    files_after = ingest_responses("Quiet", 1)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "part=2025-03-03"
    }
    values = [value for (value,) in rows(landing.table(table), column)]
    assert 4 * values.count(new_value) == values.count(old_value) > 0
    assert ingest_responses("Quiet", 1) == files_after


def test_failure_before_slot_commit_loses_no_data(spark, tmp_path, monkeypatch):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    original_commit = OutputFolder.commit

    def fail_on_slot_commit(folder, *args, **kwargs):
        if folder.path.endswith("/slots"):
            raise RuntimeError("cluster lost")
        original_commit(folder, *args, **kwargs)

    landing.land(make_response(1, "listener", listener_payload("First"), minute=1))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(OutputFolder, "commit", fail_on_slot_commit)
        await_all(feeds.listener_history(landing.stream, landing.job, refresh=None))
    landing.land(make_response(2, "listener", listener_payload("Second"), minute=2))
    await_all(feeds.listener_history(landing.stream, landing.job, refresh=None))
    assert rows(landing.table("snapshots"), "track_name") == [("First",)]


def test_late_failure_merges_two_outages_in_running_query(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    landing.land(
        *[
            make_response(minute, "catalog", None, minute, status=429)
            for minute in (0, 30)
        ]
    )
    query = feeds.outage_monitor(landing.stream, landing.job, refresh="1 second")
    try:
        query.processAllAvailable()
        assert rows(landing.table("spells"), "failures") == [(1,), (1,)]
        landing.land(*2 * [make_response(15, "catalog", None, 15, status=None)])
        query.processAllAvailable()
        assert rows(
            landing.table("spells"), "failures", "rate_limited", "no_answer"
        ) == [(3, 2, 1)]
    finally:
        query.stop()


def test_new_failure_does_not_rewrite_other_outage_files(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    day = 24 * 60

    def ingest_failures(*minutes: int) -> set[Path]:
        landing.land(
            *[
                make_response(minute, "catalog", None, minute, status=500)
                for minute in minutes
            ]
        )
        await_all(feeds.outage_monitor(landing.stream, landing.job, refresh=None))
        return landing.files("spells")

    files_before = ingest_failures(0, 2 * day + 5, 2 * day + 20, 2 * day + 35, 4 * day)
    assert len(files_before & ingest_failures(2 * day - 5)) == 2
    outages = rows(landing.table("spells"), "first_failure", "failures")
    assert [failures for _, failures in outages] == [1, 4, 1]


def test_single_row_upsert_into_stored_year_writes_one_row(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, CHART_ENTRIES)

    def ingest_entries(*entries: dict) -> set[Path]:
        landing.land(*entries)
        await_all(
            charts.daily_totals_monitor(landing.stream, landing.job, refresh=None)
        )
        return landing.files("entries")

    days = [str(date(2017, 1, 1) + timedelta(n // 3)) for n in range(3 * 365)]
    files_before = ingest_entries(
        *[make_chart_entry(n + 1, f"t{n % 3}", day) for n, day in enumerate(days)]
    )
    files_after = ingest_entries(make_chart_entry(0, "t1", "2017-06-01", streams="7"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(f).num_rows for f in files_after - files_before) == 1
    )
    changed_df = landing.table("daily_totals").where("total_streams != 300")
    assert rows(changed_df, "chart_date", "entries", "total_streams") == [
        (date(2017, 6, 1), 3, 207)
    ]


def test_cli_watch_charts(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, CHART_ENTRIES)
    command = [
        "watch-charts",
        "--landing",
        str(landing.folder),
        "--output",
        landing.job,
        "--once",
    ]
    landing.land(
        make_chart_entry(5), make_chart_entry(6, day="soon"), make_chart_entry(7, None)
    )
    assert cli.main(command, spark) == cli.OK
    assert rows(landing.table("genre_shares"), "genre", "streams_total") == [
        ("Other", 100)
    ]

    landing.land(make_chart_entry(1, streams="0"))
    assert cli.main(command, spark) == cli.OK
    assert landing.table("genre_shares").isEmpty()
    assert rows(landing.table("daily_totals"), "accepted_lines", "entries") == [(2, 1)]
    quarantine_df = spark.read.parquet(f"{landing.job}/quarantine")
    assert rows(quarantine_df, "row_id", "reason") == [
        (6, "bad_date"),
        (7, "no_track_id"),
    ]


def test_cli_watch_feeds(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, FEED_RESPONSES)
    marts_dir = f"{tmp_path}/marts"
    write_marts(
        {
            name: make_df(spark, POP_HISTORY, schema)
            for name, schema in MART_SCHEMAS.items()
        },
        marts_dir,
    )
    landing.land(
        make_response(1, "listener", listener_payload("Love", "Quiet")),
        make_response(2, "catalog", catalog_payload("Hit"), requested=7),
        make_response(3, "catalog", None, status=500),
    )
    path_args = [
        "--landing",
        str(landing.folder),
        "--marts",
        marts_dir,
        "--output",
        landing.job,
    ]
    assert cli.main(["watch-feeds", *path_args, "--once"], spark) == cli.OK
    assert rows(landing.table("deviation/deviations"), "genre", "deviation") == [
        ("Pop", 10)
    ]
    assert rows(landing.table("leaderboard/board"), "track_name") == [("Hit",)]
    assert rows(landing.table("listeners/snapshots"), "track_name") == [
        ("Love",),
        ("Quiet",),
    ]
    assert rows(landing.table("outages/spells"), "failures") == [(1,)]
    assert (
        cli.main(["watch-panels", *path_args, "--selection", "DE+BR", "--once"], spark)
        == cli.OK
    )
    assert rows(landing.table("live_leaderboard"), "selection", "track_name") == [
        ("DE+BR", "Hit")
    ]
    assert (
        cli.main(["live-panels", *path_args[:-1], f"{tmp_path}/panels"], spark)
        == cli.OK
    )
