"""Tests for cleaning, scoring and KPIs, using inputs small enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from chartlens import ScoreWeights, Settings
from chartlens.functions.scores import ScoreCeilings
from chartlens.operators import audio, kpis, score_analysis
from chartlens.operators.cleaning import clean_charts
from chartlens.operators.enrichment import (
    compute_charted_ceilings,
    enrich_charts,
    success_score,
)
from chartlens.operators.selections import (
    GLOBAL,
    enumerate_market_selections,
    filter_by_scope,
)
from chartlens.operators.tracks import build_track_dimension
from chartlens.operators.validation import find_kpi_violations, validate_kpis
from chartlens.runtime.scratch import create_local_df
from chartlens.sources.schemas import (
    CHART_ENTRIES,
    CHARTS_ENRICHED,
    GENRE_KPIS,
    TRACK_DATABASE,
)
from chartlens.vocabulary import DEFAULT_RULES
from tests.support import make_df, make_chart_entry, link, rows

SCORED_SCHEMA = "market string, year int, genre_harmonized string, streams double, success_score double"


@pytest.mark.parametrize(
    ("streams", "expected"),
    [
        (["0", "10", "15", "20", None], [10, 12.5, 15, 20]),
        (["0", "0", None], []),
        ([None], []),
    ],
)
def test_null_streams_are_imputed_when_median_is_positive(spark, streams, expected):
    lines = [
        make_chart_entry(n, f"t{n}", streams=value) for n, value in enumerate(streams)
    ]
    cleaned_df = clean_charts(make_df(spark, lines, CHART_ENTRIES))
    assert rows(cleaned_df, "streams") == [(value,) for value in expected]


def test_deduplication_keeps_first_row_and_counts_null_ids_once_in_median(spark):
    lines = [
        make_chart_entry(2, "a", streams="999"),
        make_chart_entry(1, "a", streams=None),
        make_chart_entry(3, None, streams="30"),
        make_chart_entry(4, None, streams="5000"),
        make_chart_entry(5, "b", streams="10"),
    ]
    cleaned_df = clean_charts(make_df(spark, lines, CHART_ENTRIES))
    assert rows(cleaned_df, "row_id", "streams") == [(1, 20), (5, 10)]


def test_max_scores_with_and_without_metadata(spark):
    max_score_metadata = {
        "danceability": "1",
        "energy": "7",
        "top10_dummy": "3",
        "genre": "K-Pop",
    }
    database = [
        {"row_id": 1, "uri": link("a"), "artist_followers": "50", **max_score_metadata},
        {"row_id": 2, "uri": link("uncharted"), "artist_followers": "1e9"},
    ]
    enriched = enrich_charts(
        clean_charts(
            make_df(
                spark,
                [make_chart_entry(1, "a"), make_chart_entry(2, "b")],
                CHART_ENTRIES,
            )
        ),
        build_track_dimension(make_df(spark, database, TRACK_DATABASE), DEFAULT_RULES),
    )
    assert enriched.schema.simpleString() == CHARTS_ENRICHED.simpleString()
    scores = rows(enriched, "genre_harmonized", "success_score")
    assert scores == [("Other", 39.875), ("Pop", 99.875)]


@pytest.mark.parametrize("shortlist", [1, 2, 100])
def test_follower_ceiling_is_exact_for_any_shortlist_size(spark, shortlist):
    entry_rows = [("a", 5.0), ("b", 1.0), ("x", 7.0)]
    entries = create_local_df(spark, entry_rows, "track_id string, streams double")
    track_rows = [("a", 10.0), ("b", 20.0), ("star", 99.0), ("x", None)]
    tracks = create_local_df(
        spark, track_rows, "track_id string, artist_followers double"
    )
    assert compute_charted_ceilings(entries, tracks, shortlist) == ScoreCeilings(7, 20)


def test_missing_columns_do_not_contribute_to_score(spark):
    ranks = create_local_df(spark, [(100.0,)], "chart_rank double")
    assert rows(success_score(ranks, ScoreWeights(rank=50))) == [(100, 25)]


def test_diversity_uses_entry_counts_and_growth_defaults_without_baseline(spark):
    entries = [
        ("DE", 2017, "Pop", 672_700.0, 65.0),
        ("DE", 2018, "Pop", 3_002_835.0, 64.9),
        ("DE", 2018, "Jazz", 1_000_945.0, 70.0),
    ]
    kpi_df = kpis.genre_kpis(create_local_df(spark, entries, SCORED_SCHEMA))
    metric_columns = (
        "market_share_percent",
        "growth_momentum_index",
        "shannon_diversity",
    )
    assert rows(kpi_df, "year", "genre", *metric_columns, "success_rate_percent") == [
        (2017, "Pop", 100, 100, 0, 100),
        (2018, "Jazz", 25, 100, 0.693, 100),
        (2018, "Pop", 75, 446.39, 0.693, 0),
    ]


def test_high_potential_tracks_use_latest_available_years(spark):
    entries = [
        (1, "old", 2017, 9000.0, "O"),
        (2, "a", 2018, 500.0, None),
        (3, "a", 2020, 400.0, "B"),
        (4, "a", 2020, 100.0, "C"),
        (5, "small", 2020, 999.0, "S"),
    ]
    schema = "row_id long, track_id string, year int, streams double, title string"
    df = create_local_df(spark, entries, schema).withColumn("market", F.lit("DE"))
    result = kpis.high_potential_tracks(df)
    assert rows(result, "total_streams", "track_name", "year") == [(1000, "B", 2020)]
    assert rows(result, "track_id") == [("a",)]


def make_kpi_row(year, genre="Pop", share=100.0, growth=100.0, potential=50.0) -> dict:
    metrics = {"market_share_percent": share, "market_potential_score": potential}
    return {
        "market": "DE",
        "year": year,
        "genre": genre,
        "index_growth": growth,
        **metrics,
    }


@pytest.mark.parametrize(
    ("cells", "finding"),
    [
        (
            2 * [make_kpi_row(2018, share=50, growth=5)],
            ("unique_cells", "DE", 2018, "Pop", 2),
        ),
        (
            [make_kpi_row(2018, share=99.79, growth=5)],
            ("share_total", "DE", 2018, None, 99.79),
        ),
        ([make_kpi_row(2018)], ("growth_varies", None, None, None, 1)),
        (
            [make_kpi_row(2017, "Jazz", share=0.2, growth=99)],
            ("base_growth", "DE", 2017, "Jazz", 99),
        ),
        (
            [make_kpi_row(2018, growth=5, potential=151)],
            ("potential_range", "DE", 2018, "Pop", 151),
        ),
    ],
)
def test_each_check_reports_its_own_violation(spark, cells, finding):
    kpi_df = make_df(spark, [make_kpi_row(2017), *cells], GENRE_KPIS)
    failed_checks = validate_kpis(kpi_df, 2017).filter("not passed")
    assert rows(failed_checks, "check_name", "violations") == [(finding[0], 1)]
    assert rows(find_kpi_violations(kpi_df, 2017)) == [finding]


def test_regression_requires_three_points_and_nonconstant_x(spark):
    points = {
        "two": [(0.1, 0.2), (0.2, 0.4), (0.3, None)],
        "level": [(0.1, 0.1), (0.2, 0.1), (0.7, 0.1)],
        "upright": [(0.1, 0.1), (0.1, 0.2), (0.1, 0.7)],
        "unknown": [(None, None)],
    }
    records = [(market, *point) for market, pairs in points.items() for point in pairs]
    df = create_local_df(
        spark, records, "market string, danceability double, energy double"
    )
    assert rows(
        audio.fit_feature_regression(df), "market", "pairs", "slope", "r_squared"
    ) == [
        ("level", 3, 0, None),
        ("two", 2, None, None),
        ("unknown", 0, None, None),
        ("upright", 3, None, None),
    ]


def test_features_constant_per_market_correlate_across_markets(spark):
    records = 3 * [("DE", 0.1, 0.7), ("UK", 0.3, 0.1)]
    df = create_local_df(spark, records, "market string, energy double, valence double")
    selections = enumerate_market_selections(["DE", "UK"])
    matrix = audio.compute_feature_correlation(df, selections, ["energy", "valence"])
    correlations = rows(
        matrix.filter("feature_a < feature_b"), "selection", "correlation"
    )
    assert correlations == [("DE", None), ("DE+UK", pytest.approx(-1)), ("UK", None)]
    with pytest.raises(ValueError, match="danceability, acousticness"):
        audio.compute_feature_correlation(df)


def test_last_histogram_bin_includes_max_score(spark):
    records = [("DE", score) for score in (0.0, 2.5, 100.0, None)]
    df = create_local_df(spark, records, "market string, success_score double")
    assert rows(score_analysis.compute_score_histogram(df), "bin_no") == [
        (1,),
        (2,),
        (40,),
    ]


def test_filter_by_scope_applies_market_and_year_filters(spark):
    records = [("DE", 2017), ("DE", 2018), ("UK", 2018)]
    df = create_local_df(spark, records, "market string, year int")
    assert filter_by_scope(df, year="ALL").count() == 3
    assert rows(filter_by_scope(df, ["DE"], "2018")) == [("DE", 2018)]
    assert filter_by_scope(df, ["DE"], 2018, GLOBAL).count() == 2


def test_settings_are_parsed_from_dict_and_validated():
    settings = Settings.from_dict(
        {"markets": {"A": "X", "B": "X"}, "weights": {"rank": 5}}
    )
    assert settings.market_codes == ("X",)
    assert (settings.weights.rank, settings.weights.energy) == (5, 15)
    with pytest.raises(ValueError, match="2022 to 2021"):
        Settings(first_year=2022)
