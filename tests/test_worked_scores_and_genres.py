"""Test score, audio feature and genre analyses on synthetic rows against hand-calculated values."""

import math

import pytest
from pytest import approx

from chartlens.queries import live, panels, quality, scouting
from tests.support import (
    catalog_payload,
    make_chart_entry,
    link,
    listener_payload,
    make_response,
    rows,
    write_tables,
)


def make_last_place_entry(
    row_id: int, track_id: str, region: str, streams: int, artist=None
) -> dict:
    chart_fields = {"chart_rank": "200", "streams": str(streams)}
    return make_chart_entry(
        row_id, track_id, region=region, artist=artist, **chart_fields
    )


def make_track_record(
    row_id: int,
    track_id: str,
    genre: str,
    danceability: str,
    energy: str,
    **extra_fields
) -> dict:
    audio_features = {"danceability": danceability, "energy": energy}
    return {
        "row_id": row_id,
        "uri": link(track_id),
        "genre": genre,
        **audio_features,
        **extra_fields,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Germany: one Pop entry scores 75, two Rock entries 25.5 and 15. Brazil: Rock 75%, Other 25%."""
    popularity_fields = {"artist_followers": "99", "top10_dummy": "1"}
    return write_tables(
        tmp_path_factory.mktemp("scores"),
        chart_entries=[
            make_last_place_entry(1, "hit", "Germany", 1000, "X, Z"),
            make_last_place_entry(2, "mid", "Germany", 1000, "Stone"),
            make_last_place_entry(3, "low", "Germany", 1000),
            make_last_place_entry(4, "mid", "Brazil", 1000),
            make_last_place_entry(5, "low", "Brazil", 500),
            make_last_place_entry(6, "fresh", "Brazil", 250, "W"),
            make_last_place_entry(7, "sibling", "Brazil", 125, " X , Stone"),
            make_last_place_entry(8, "alone", "Brazil", 125, "x"),
        ],
        track_database=[
            make_track_record(
                1,
                "hit",
                "dance pop",
                "1",
                "1",
                title="Love",
                artist="X, Z",
                **popularity_fields
            ),
            make_track_record(
                2, "mid", "rock", "0.5", "0.2", title="Popcorn", artist="Stone"
            ),
            make_track_record(3, "low", "rock", "0", "0"),
        ],
        track_features=[{"row_id": 1, "track_id": "fresh", "track_genre": "rock"}],
        genre_rules=[
            {"priority": 1, "pattern": "pop", "label": "Pop"},
            {"priority": 2, "pattern": "rock", "label": "Rock"},
        ],
        genre_keywords=[
            {"priority": 1, "label": "Pop", "keywords": ["love"]},
            {"priority": 2, "label": "Rock", "keywords": ["stone"]},
        ],
        feed_responses=[
            make_response(1, "catalog", catalog_payload("Love"), minute=1),
            make_response(2, "listener", None, minute=1, status=500),
            make_response(3, "listener", listener_payload(" LOVE "), minute=3),
            make_response(4, "listener", listener_payload("Milestone"), minute=2),
        ],
    )


def test_score_of_exactly_65_after_removing_term_counts_as_success(spark, data_dir):
    terms_df = panels.score_term_contributions(spark, data_dir).filter("market = 'DE'")
    assert rows(
        terms_df, "term", "mean_points", "missing_inputs", "successes", "successes_lost"
    ) == [
        ("danceability", approx(7.5), 0, 1, 1),
        ("energy", approx(6), 0, 1, 1),
        ("followers", approx(20 / 3), 2, 1, 1),
        ("rank", 0, 0, 1, 0),
        ("streams", approx(15), 0, 1, 1),
        ("top10", approx(10 / 3), 2, 1, 0),
    ]


def test_correlation_is_null_for_constant_stream_counts(spark, data_dir):
    # Deviations from the mean: -0.5, 0 and 0.5 for danceability; -23.5, -13 and 36.5 for the score.
    corr_df = panels.audio_success_correlation(spark, data_dir)
    corr_df = corr_df.filter(
        "market = 'DE' AND feature IN ('danceability', 'tempo')"
    ).drop("market")
    assert rows(corr_df) == [
        ("danceability", 3, approx(30 / math.sqrt(0.5 * 2053.5)), None, 1, 0.25),
        ("tempo", 0, None, None, None, None),
    ]


def test_trend_line_requires_three_points_and_is_not_clipped(spark, data_dir):
    points_df = panels.feature_trend_line(spark, data_dir).filter(
        "point_no IN (0, 7, 49)"
    )
    assert rows(points_df) == [
        ("DE", 0, 0, approx(-0.1)),
        ("DE", 7, approx(1 / 7), approx(1 / 7 - 0.1)),
        ("DE", 49, approx(1), approx(0.9)),
    ]


def test_unlisted_tracks_count_towards_genre_total(spark, data_dir):
    top_tracks_df = scouting.genre_top_tracks(spark, data_dir)
    assert rows(
        top_tracks_df,
        "market",
        "genre",
        "place",
        "track_id",
        "mean_score",
        "genre_share",
    ) == [
        ("BR", "Rock", 1, "mid", approx(25.5), approx(200 / 3)),
        ("DE", "Pop", 1, "hit", approx(75), 100),
        ("DE", "Rock", 1, "mid", approx(25.5), 50),
        ("DE", "Rock", 2, "low", approx(15), 50),
    ]


def test_historical_share_ignores_markets_without_the_genre(spark, data_dir):
    shares_df = panels.historical_genre_share(spark, data_dir).filter(
        "selection = 'DE+BR'"
    )
    assert rows(shares_df, "place", "genre", "kpi_rows", "historical_share") == [
        (1, "Rock", 2, approx((66.67 + 75) / 2)),
        (2, "Pop", 1, approx(33.33)),
        (3, "Other", 1, approx(25)),
    ]


def test_backfill_uses_features_then_falls_back_to_lead_artist(spark, data_dir):
    assert rows(quality.genre_backfill(spark, data_dir)) == [
        ("alone", "x", "Other", "none"),
        ("fresh", "W", "Rock", "features"),
        ("hit", "X", "Pop", "database"),
        ("low", None, "Rock", "database"),
        ("mid", "Stone", "Rock", "database"),
        ("sibling", "X", "Pop", "artist"),
    ]


def test_rule_matching_title_substring_overrides_keywords(spark, data_dir):
    assert rows(quality.keyword_genre_confusion(spark, data_dir)) == [
        ("keywords", "Pop", "Pop", 1, 100),
        ("keywords", "Rock", "Other", 1, 50),
        ("keywords", "Rock", "Rock", 1, 50),
        ("rules_first", "Pop", "Pop", 1, 100),
        ("rules_first", "Rock", "Other", 1, 50),
        ("rules_first", "Rock", "Pop", 1, 50),
    ]


def test_slot_snapshot_uses_earliest_usable_listener_response(spark, data_dir):
    snapshots_df = live.listener_slot_snapshots(spark, data_dir)
    assert rows(snapshots_df, "response_id", "tracks", "usable_responses") == [
        (4, 1, 2)
    ]
    assert rows(
        live.live_track_genres(spark, data_dir), "track_name", "weight", "genre"
    ) == [
        ("Love", 1, "Pop"),
        ("Milestone", 1.2, "Rock"),
    ]


def test_live_shares_exclude_selections_without_responses(spark, data_dir):
    shares_df = live.live_genre_share(spark, data_dir).filter(
        "selection IN ('DE+UK', 'UK+BR')"
    )
    assert rows(shares_df, "selection", "genre", "tracks", "current_share") == [
        ("DE+UK", "Pop", 1, approx(100 / 2.2)),
        ("DE+UK", "Rock", 1, approx(120 / 2.2)),
    ]


def test_weight_sweep_prefers_lowest_deviation_from_historical_shares(spark, data_dir):
    # Historical shares: Pop 33.33%, Rock 70.835%. Live Pop share at these weights: 50%, 40%, 33.3%.
    sweep_df = live.listener_weight_sweep(spark, data_dir).filter(
        "weight_tenths IN (10, 15, 20)"
    )
    assert rows(sweep_df, "weight_tenths", "slots", "mean_index", "excess_index") == [
        (10, 1, approx((16.67 + 20.835) / 2), approx(50 / 3)),
        (15, 1, approx((6.67 + 10.835) / 2), approx(20 / 3)),
        (20, 1, approx((100 / 3 - 33.33 + 70.835 - 200 / 3) / 2), 0),
    ]


def test_live_track_matching_ignores_case_padding_and_featured_artists(spark, data_dir):
    assert rows(live.live_track_matching(spark, data_dir)) == [
        ("love", "x", 2, 1, "hit", "Pop", 1),
        ("milestone", "x", 1, 0, None, None, 0),
    ]
