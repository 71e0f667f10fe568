"""Test scouting and data quality reports on small synthetic datasets against hand-computed values."""

import math
from datetime import date

import pytest
from pytest import approx

from chartlens.queries import panels, quality, scouting
from tests.support import make_chart_entry, link, rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the scouting test tables and return their directory.

    Every chart entry has 1,000 streams, so "pop" scores 75 and "rock" 15, plus (200 - rank) / 8.
    """
    chart_positions = [
        ("pop", "2017-12-30", "Germany", "100"),
        ("pop", "2017-12-31", "Germany", "40"),
        ("pop", "2018-01-01", "Germany", "40"),
        ("pop", "2018-01-15", "Germany", "200"),
        ("rock", "2018-01-01", "Germany", "200"),
        ("rock", "2018-01-02", "Germany", "100"),
        ("pop", "2017-12-27", "Brazil", "200"),
        ("rock", "2018-01-11", "Brazil", "200"),
        ("rock", "2018-01-01", "Japan", "1"),
        ("new", "2018-01-01", "Japan", "2"),
    ]
    artists_by_track = {"pop": "X, Y", "rock": "Y", "new": "Z"}
    hit_features = {
        "danceability": "1",
        "energy": "1",
        "artist_followers": "99",
        "top10_dummy": "1",
    }
    return write_tables(
        tmp_path_factory.mktemp("scouting"),
        chart_entries=[
            make_chart_entry(
                row_id,
                track,
                day,
                region,
                "1000",
                chart_rank=rank,
                artist=artists_by_track[track],
            )
            for row_id, (track, day, region, rank) in enumerate(chart_positions)
        ],
        track_database=[
            {"row_id": 1, "uri": link("pop"), "genre": "pop rock", **hit_features},
            {"row_id": 2, "uri": link("rock"), "genre": "Rock"},
            {"row_id": 3, "uri": link("new"), "genre": " Polka "},
        ],
        track_features=[
            {"row_id": 1, "track_id": "pop", "energy": 0.75, "tempo": 300.0}
        ],
        genre_rules=[
            {"priority": 1, "pattern": "pop", "label": "Pop"},
            {"priority": 2, "pattern": "rock", "label": "Rock"},
        ],
    )


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory) -> str:
    """Write chart entries with data quality issues and return their directory.

    After deduplication, the in-scope rows have null, 100, 500, 0 and 300 streams (median 200).
    """
    return write_tables(
        tmp_path_factory.mktemp("flawed"),
        chart_entries=[
            make_chart_entry(1, "a", streams="n/a", chart_rank="7"),
            make_chart_entry(2, "a", streams="900", chart_rank="3"),
            make_chart_entry(3, "b", streams="100"),
            make_chart_entry(4, "c", streams="500"),
            make_chart_entry(5, "d", streams="0"),
            make_chart_entry(6, None, streams="300"),
            make_chart_entry(7, region="Japan", streams="-1"),
            make_chart_entry(8, day="2017-02-30", streams=""),
            make_chart_entry(9, day="2016-12-31"),
        ],
    )


def test_chart_run_spans_year_boundary_and_uses_earliest_peak_date(spark, data_dir):
    result_df = scouting.track_chart_runs(spark, data_dir).filter(
        "track_id = 'pop' AND market = 'DE'"
    )
    assert rows(
        result_df, "run_no", "run_start", "run_days", "best_rank", "peak_date"
    ) == [
        (1, date(2017, 12, 30), 3, 40, date(2017, 12, 31)),
        (2, date(2018, 1, 15), 1, 200, date(2018, 1, 15)),
    ]


def test_weekly_momentum_compares_only_consecutive_weeks(spark, data_dir):
    result_df = scouting.track_weekly_momentum(spark, data_dir).filter("market = 'DE'")
    assert rows(
        result_df, "track_id", "week_start", "previous_streams", "growth_index", "place"
    ) == [
        ("pop", date(2017, 12, 25), None, 100, 1),
        ("pop", date(2018, 1, 1), 2000, 50, 2),
        ("pop", date(2018, 1, 15), None, 100, 1),
        ("rock", date(2018, 1, 1), None, 100, 1),
    ]


def test_entry_lag_is_negative_when_target_market_charts_first(spark, data_dir):
    result_df = scouting.market_entry_lag(spark, data_dir).filter("from_market = 'BR'")
    expected = [("DE", "Pop", 1, 3), ("DE", "Rock", 0, -10)]
    assert rows(result_df, "to_market", "genre", "led_tracks", "median_lag") == expected


def test_chart_overlap_includes_non_market_regions(spark, data_dir):
    assert rows(scouting.region_chart_overlap(spark, data_dir)) == [
        (2017, "Brazil", "Germany", 1, 1, 1, 1),
        (2018, "Brazil", "Germany", 1, 2, 1, 0.5),
        (2018, "Brazil", "Japan", 1, 2, 1, 0.5),
        (2018, "Germany", "Japan", 2, 2, 1, approx(1 / 3)),
    ]


def test_artist_potential_fully_attributes_track_to_each_credited_artist(
    spark, data_dir
):
    assert rows(scouting.artist_potential(spark, data_dir).filter("market = 'DE'")) == [
        ("DE", "X", 1, 1, 4000, approx(88.125), approx(88.125), 2),
        ("DE", "Y", 2, 1, 6000, approx((88.125 + 21.25) / 2), approx(88.125), 1),
    ]


def test_concentration_counts_lead_artists_only(spark, data_dir):
    result_df = scouting.artist_concentration(spark, data_dir).filter("market = 'DE'")
    expected = [(2017, 1, 1, 0), (2018, 2, 1, approx(math.log(2)))]
    assert rows(result_df, "year", "artists", "new_artists", "diversity") == expected


def test_opportunities_target_markets_where_hit_never_charted(spark, data_dir):
    expected = ("pop", "UK", "DE", approx(88.125), "Pop", None, None)
    assert rows(scouting.cross_market_opportunities(spark, data_dir)) == [expected]


def test_monthly_genre_deviation_uses_mean_yearly_share_as_baseline(spark, data_dir):
    result_df = scouting.monthly_genre_deviation(spark, data_dir).filter(
        "market = 'DE'"
    )
    assert rows(result_df, "month_start", "genre", "deviation", "status") == [
        (date(2017, 12, 1), "Pop", 100 - 75, "BOOMING"),
        (date(2018, 1, 1), "Pop", 50 - 75, "DECLINING"),
        (date(2018, 1, 1), "Rock", 50 - 50, "STABLE"),
    ]


def test_market_profiles(spark, data_dir):
    assert rows(scouting.market_profile(spark, data_dir).filter("year = 2018")) == [
        ("BR", 2018, 0, 100, 0, "concentrated", "middle", "gatekeeper", "Rock"),
        ("DE", 2018, 0.693, 100, 50, "concentrated", "middle", "hit", "Pop"),
    ]


def test_score_summary_computes_median_over_pooled_scores(spark, data_dir):
    result_df = panels.score_summary(spark, data_dir).filter(
        "selection IN ('DE', 'DE+BR', 'UK')"
    )
    assert rows(result_df, "selection", "entries", "mean_score", "median_score") == [
        ("DE", 6, approx(395 / 6), approx((75 + 87.5) / 2)),
        ("DE+BR", 8, approx(485 / 8), approx(75)),
        ("UK", 0, None, None),
    ]


def test_earlier_genre_rule_takes_precedence(spark, data_dir):
    assert rows(quality.genre_rule_usage(spark, data_dir)) == [
        (1, "pop", "Pop", 0, 1, 0, 0),
        (2, "rock", "Rock", 1, 0, 1, 1),
    ]


def test_unmapped_genres_include_those_not_charting_in_any_market(spark, data_dir):
    assert rows(quality.unmapped_genres(spark, data_dir)) == [("polka", 1, 0, 0, 1)]


def test_audio_sources_are_compared_per_feature(spark, data_dir):
    result_df = quality.audio_source_agreement(spark, data_dir)
    assert rows(result_df.filter("feature IN ('danceability', 'energy', 'tempo')")) == [
        ("danceability", 0, 1, 0, 0, None, None),
        ("energy", 1, 0, 0, 1, 0.25, 0.25),
        ("tempo", 0, 0, 1, 0, None, None),
    ]


def test_each_rejected_row_has_reject_reason(spark, flawed_dir):
    assert rows(quality.chart_rejects(spark, flawed_dir)) == [
        *[(2, "duplicate", 1), (5, "no_streams", None), (6, "no_track_id", None)],
        *[(7, "other_region", None), (8, "bad_date", None), (9, "outside_years", None)],
    ]


def test_keep_first_deduplication_can_drop_valid_stream_count(spark, flawed_dir):
    expected = ("a", date(2017, 1, 1), "DE", 2, 1, None, 900, 900, 3, True)
    assert rows(quality.chart_duplicate_conflicts(spark, flawed_dir)) == [expected]


def test_imputation_median_includes_rows_rejected_downstream(spark, flawed_dir):
    assert rows(quality.imputation_report(spark, flawed_dir)) == [
        ("DE", 2017, 5, 1, 200, 1, 25)
    ]


def test_calendar_gaps_extend_to_end_of_period(spark, flawed_dir):
    actual = rows(
        quality.chart_calendar_gaps(spark, flawed_dir), "market", "missing_days"
    )
    assert actual == [("BR", 1826), ("DE", 1825), ("UK", 1826)]


def test_each_raw_value_is_counted_once(spark, flawed_dir):
    result_df = quality.corrupt_value_counts(spark, flawed_dir).filter(
        "column_name = 'streams'"
    )
    assert rows(result_df, "missing", "corrupt", "too_low", "in_range") == [
        (1, 1, 1, 6)
    ]
