"""Test queries on a small synthetic dataset against hand-calculated values."""

import json
from datetime import UTC, date, datetime

import pytest
from pytest import approx

from chartlens.queries import live, panels, quality
from tests.support import (
    make_chart_entry,
    link,
    listener_payload,
    make_response,
    rows,
    write_tables,
)

SHARED_BOARD = 7


def make_catalog_payload(**popularity: int) -> str:
    artist_fields = {"artists": [{"name": "X"}]}
    items = [
        {"name": name, "popularity": value, **artist_fields}
        for name, value in popularity.items()
    ]
    return json.dumps({"tracks": {"items": items}})


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Germany: Pop 75% and Rock 25% in 2017, then Pop 18.18% and Other 81.82%. Brazil: all Rock."""
    late_delivery = datetime(2018, 1, 11, tzinfo=UTC)
    hit_features = {
        "danceability": "1",
        "energy": "1",
        "artist_followers": "99",
        "top10_dummy": "1",
    }
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        chart_entries=[
            make_chart_entry(1, "pop", streams="3000", artist="X"),
            make_chart_entry(2, "rock", streams="1000", artist="Y"),
            make_chart_entry(
                3,
                "pop",
                "2018-01-01",
                streams="2000",
                title="Love/Me" + "!" * 30,
                artist="X",
            ),
            make_chart_entry(
                4,
                "new",
                "2018-01-01",
                streams="9000",
                title="",
                delivered_at=late_delivery,
            ),
            make_chart_entry(5, "rock", region="Brazil", streams="500", artist="Y"),
        ],
        track_database=[
            {"row_id": 1, "uri": link("pop"), "genre": "dance pop", **hit_features},
            {
                "row_id": 2,
                "uri": link("rock"),
                "genre": "Rock",
                "energy": "0.5",
                "tempo": "fast",
            },
            {"row_id": 3, "uri": link("rock"), "title": "Quiet", "artist": "X"},
        ],
        track_features=[{"row_id": 1, "track_id": "new", "track_genre": "rock"}],
        genre_rules=[
            {"priority": 1, "pattern": "pop", "label": "Pop"},
            {"priority": 2, "pattern": "rock", "label": "Rock"},
        ],
        genre_keywords=[
            {"priority": 1, "label": "Pop", "keywords": ["love"]},
            {"priority": 2, "label": "Rock", "keywords": ["stone"]},
        ],
        market_codes=[{"market": "DE", "region": "Germany", "display_name": "Germany"}],
        feed_responses=[
            make_response(1, "catalog", make_catalog_payload(Outdated=1), minute=1),
            make_response(
                2,
                "catalog",
                make_catalog_payload(Love=1, Lovely=1, Stone=1, Quiet=1),
                minute=2,
            ),
            make_response(
                3,
                "listener",
                listener_payload(*["love"] * 3, "Stones", "Calm"),
                minute=3,
            ),
            make_response(4, "listener", listener_payload("Cached"), minute=4),
            make_response(
                5, "catalog", make_catalog_payload(A=10, B=50), requested=SHARED_BOARD
            ),
            make_response(
                6,
                "catalog",
                make_catalog_payload(C=50, A=90),
                market="UK",
                requested=SHARED_BOARD,
            ),
            make_response(7, "catalog", None, minute=15, status=429),
            make_response(
                8, "listener", listener_payload("Love"), minute=30, market="BR"
            ),
        ],
    )


def test_leaderboard_keeps_first_occurrence_and_breaks_ties_by_market(spark, data_dir):
    leaderboard_df = live.live_leaderboard(spark, data_dir).filter(
        "selection IN ('DE', 'DE+UK', 'UK+BR')"
    )
    assert rows(leaderboard_df, "selection", "place", "track_name", "popularity") == [
        *[("DE+UK", 1, "B", 50), ("DE+UK", 2, "C", 50), ("DE+UK", 3, "A", 10)],
        *[("UK+BR", 1, "A", 90), ("UK+BR", 2, "C", 50)],
    ]


def test_deviation_compares_weighted_live_share_with_historical_mean(spark, data_dir):
    # 4 catalog tracks + 5 listener tracks at weight 1.2 total 10: Pop 5.6, Rock and Other 2.2 each.
    deviations_df = live.genre_deviation(spark, data_dir).filter("selection = 'DE'")
    assert rows(
        deviations_df, "place", "genre", "historical_share", "deviation", "status"
    ) == [
        (1, "Other", 81.82, approx(22 - 81.82), "DECLINING"),
        (2, "Pop", approx(46.59), approx(56 - 46.59), "BOOMING"),
        (3, "Rock", 25, approx(-3), "DECLINING"),
    ]


def test_deviation_uses_database_genre_for_matched_tracks(spark, data_dir):
    deviations_df = live.matched_genre_deviation(spark, data_dir).filter(
        "selection = 'DE'"
    )
    shares = dict(rows(deviations_df, "genre", "current_share"))
    assert shares == approx({"Other": 12, "Pop": 56, "Rock": 32})


def test_slot_outcomes(spark, data_dir):
    outcomes_df = live.live_panel_refresh(spark, data_dir).filter(
        "selection IN ('DE', 'BR')"
    )
    assert [(row[0], *row[2:]) for row in rows(outcomes_df)] == [
        ("BR", 0, 1, 0, 0, None, "no_common_genre"),
        ("DE", 4, 5, 3, 0, approx((59.82 + 9.41 + 3) / 3), "compared"),
        ("DE", 0, 0, 0, 0, None, "no_live_data"),
    ]


def test_feed_agreement(spark, data_dir):
    # Pop/Rock/Other shares are 50/25/25% in the catalog feed and 60/20/20% in the listener feed.
    expected = (date(2025, 3, 3), "DE", 1, 4, 3, 1, approx(10))
    assert rows(live.feed_agreement(spark, data_dir)) == [expected]


def test_kpi_cards_average_in_two_steps(spark, data_dir):
    # Pop's growth index is 66.67 in 2018; only its two entries score 65 or more.
    cards_df = panels.kpi_cards(spark, data_dir).filter("selection IN ('DE', 'UK')")
    expected_global = (approx(0.693 * 2 / 3), approx((200 + 83.335) / 3), 40, "Other")
    metric_cols = ("diversity", "growth", "success_rate", "top_genre")
    assert rows(cards_df, "selection", "scope", *metric_cols) == [
        ("DE", "FILTERED", 0.693, approx((100 + 83.335) / 2), 50, "Other"),
        ("DE", "GLOBAL", *expected_global),
        ("UK", "FILTERED", None, None, 0, None),
        ("UK", "GLOBAL", *expected_global),
    ]


def test_top_genres_are_ranked_by_mean_share_across_markets(spark, data_dir):
    shares_df = panels.top_genre_shares(spark, data_dir).filter("selection = 'DE+BR'")
    assert rows(
        shares_df.filter("year_filter = 'ALL'"),
        "place",
        "genre",
        "market",
        "mean_share",
    ) == [
        (1, "Other", "DE", 81.82),
        (2, "Rock", "BR", 100),
        (2, "Rock", "DE", 25),
        (3, "Pop", "DE", approx(46.59)),
    ]


def test_alert_fires_only_for_high_other_share(spark, data_dir):
    alerts_df = panels.other_share_alert(spark, data_dir).filter(
        "selection IN ('DE', 'BR') AND alert"
    )
    expected = [("DE", "2018", 81.82), ("DE", "ALL", 81.82)]
    assert rows(alerts_df, "selection", "year_filter", "other_share") == expected


def test_leaderboard_truncates_labels_but_not_urls(spark, data_dir):
    leaderboard_df = panels.top_tracks_board(spark, data_dir).filter(
        "selection = 'DE+BR'"
    )
    assert rows(
        leaderboard_df,
        "place",
        "track_id",
        "market_name",
        "track_label",
        "artist_label",
    ) == [
        (1, "pop", "Germany", "Love/Me" + "!" * 28 + "...", "X"),
        (2, "rock", "Germany", "Unknown", "Y"),
        (3, "new", "Germany", "Unknown", "Unknown"),
    ]
    first, _, last = rows(leaderboard_df, "place", "search_url", "success_score")
    assert first[1].endswith("/Love/Me" + "%21" * 30 + "%20X")
    assert last[2] == approx(25 * 199 / 200 + 15)


def test_feature_correlation_counts_entries_not_distinct_tracks(spark, data_dir):
    matrix_df = panels.feature_correlation(spark, data_dir).filter(
        "selection = 'DE+BR'"
    )
    energy_df = matrix_df.filter("feature_a = 'energy' AND pairs > 0")
    assert rows(energy_df, "feature_b", "pairs", "correlation") == [
        ("danceability", 2, None),
        ("energy", 4, 1),
    ]


def test_coverage(spark, data_dir):
    report_df = quality.coverage_report(spark, data_dir)
    overall_df = report_df.filter("market = 'ALL' AND year_label = 'ALL'")
    assert rows(overall_df, "entries", "matched_percent", "all_other_percent") == [
        (5, 80, 20)
    ]


def test_backfill_reassigns_share_from_other_genre(spark, data_dir):
    shares_df = quality.backfilled_genre_shares(spark, data_dir).filter("year = 2018")
    assert rows(shares_df, "genre", "share_before", "share_after") == [
        ("Other", approx(900 / 11), 0),
        ("Pop", approx(200 / 11), approx(200 / 11)),
        ("Rock", 0, approx(900 / 11)),
    ]


def test_delivery_delays(spark, data_dir):
    delays_df = quality.chart_delivery_delays(spark, data_dir).filter("market = 'DE'")
    assert rows(delays_df, "year", "lines", "late_percent", "longest_delay") == [
        (2017, 2, 0, 1),
        (2018, 2, 50, 10),
    ]
