import math
import sys
from datetime import UTC, date, datetime
from urllib.parse import quote

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartlens.functions import dates, genres, numbers, scores, text
from chartlens.functions.columns import map_codes
from chartlens.vocabulary import DEFAULT_KEYWORDS, DEFAULT_RULES
from tests.messy_tables import INVALID_DATES, INVALID_NUMBERS
from tests.support import evaluate

fast_hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def test_clean_numeric_parses_numbers_and_nulls_invalid_values(spark):
    valid_cases = {
        "12.0": 12,
        " 7 ": 7,
        "4.5E4": 45000,
        "+3": 3,
        "-.5": -0.5,
        "2.": 2,
        "1e-999": 0,
    }
    assert_expression_results(
        spark, numbers.clean_numeric("x"), valid_cases | dict.fromkeys(INVALID_NUMBERS)
    )


@pytest.mark.parametrize(
    ("bounds", "expected"),
    [((1, 200), [1, 200]), ((1, None), [1, 250]), ((None, 200), [0, 200])],
)
def test_clipping_preserves_nulls(spark, bounds, expected):
    from_text = evaluate(spark, numbers.clean_numeric("x", *bounds), ["0", "250", "?"])
    from_numbers = evaluate(spark, numbers.clip("x", *bounds), [0, 250, None], "double")
    assert from_text == from_numbers == [*expected, None]


def test_rounding_matches_numpy_without_negative_zero(spark):
    values = np.arange(-2000, 2000) / 1000
    rounded = evaluate(spark, numbers.round_to("x", 2), values.tolist(), "double")
    assert rounded == values.round(2).tolist()
    assert all(math.copysign(1, value) == 1 for value in rounded if value == 0)


def test_parse_chart_date_accepts_only_valid_iso_dates(spark):
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(INVALID_DATES)}
    assert_expression_results(spark, dates.parse_chart_date("x"), cases)


@pytest.mark.parametrize("year", [1969, 2025])
def test_timestamps_truncate_to_slot_and_day_in_utc(spark, year):
    timestamp = datetime(year, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    slot = evaluate(
        spark, F.unix_seconds(dates.slot_start("x")), [timestamp], "timestamp"
    )
    assert slot == [datetime(year, 12, 31, 23, 45, tzinfo=UTC).timestamp()]
    assert evaluate(spark, dates.utc_day("x"), [timestamp], "timestamp") == [
        date(year, 12, 31)
    ]


def test_extract_track_id_returns_first_match(spark):
    cases = {
        "x/track/Ab1?y=track/c": "Ab1",
        "track/?track/c": "c",
        "track:Ab1": None,
        None: None,
    }
    assert_expression_results(spark, text.extract_track_id("x"), cases)


def test_trims_all_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = "".join(
        set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - set(separators)
    )
    assert_expression_results(
        spark,
        text.trim_space("x"),
        {f"{spaces}a b{spaces}": "a b", separators: separators},
    )


def test_artist_credits_split_into_distinct_names(spark):
    assert_expression_results(
        spark, text.lead_artist("x"), {"A\xa0, B": "A", ", B": None, None: None}
    )
    assert_expression_results(
        spark, text.split_artists("x"), {"A, B,A, ,a": ["A", "B", "a"], "": []}
    )


def test_labels_are_truncated_by_code_points(spark):
    assert_expression_results(
        spark, text.truncate_label("x", 3), {"abc": "abc", "🎧🎧🎧🎧": "🎧🎧🎧..."}
    )


@fast_hypothesis_settings
@given(st.lists(st.text(), min_size=1))
def test_percent_encoding_matches_urllib(spark, texts):
    texts = [*texts, "a b+c*~/%2F%7E"]
    assert evaluate(spark, text.percent_encode("x"), texts) == [
        quote(value) for value in texts
    ]


def test_code_lookup_falls_back_to_default(spark):
    lookup = map_codes("x", {"UK": "GB", "JP": None}, F.lit("DE"))
    assert_expression_results(
        spark, lookup, {"UK": "GB", "JP": "DE", "uk": "DE", None: "DE"}
    )


def test_exact_match_takes_precedence_over_earlier_substring_rules(spark):
    cases = {
        "country pop": "Country",
        "modern country pop": "Pop",
        "pop rap": "Pop",
        "latin rock": "Rock",
        "  RAP ": "Hip-Hop",
        "hip-hop": "Other",
        "forró": "Other",
        None: "Other",
    }
    assert_expression_results(spark, genres.harmonize_genre("x", DEFAULT_RULES), cases)
    assert_expression_results(spark, genres.harmonize_genre("x", ()), {"pop": "Other"})


def test_keywords_match_substrings_and_rules_take_precedence(spark):
    by_keywords = genres.classify_by_keywords("x", F.lit("X"), DEFAULT_KEYWORDS)
    cases = {
        "Electric Love": "Pop",
        "Grape": "Hip-Hop",
        "Lil": "Hip-Hop",
        "Quiet": "Other",
    }
    assert_expression_results(
        spark, by_keywords, cases | {"Bebop Love": "Pop", None: "Other"}
    )
    rules_first = genres.classify_by_keywords(
        "x", F.lit("X"), DEFAULT_KEYWORDS, DEFAULT_RULES
    )
    assert_expression_results(spark, rules_first, {"Bebop Love": "Jazz", "Love": "Pop"})


def test_market_potential_caps_growth_index_at_200(spark):
    potential = scores.market_potential(F.lit(0.04), F.lit(57.5), "x")
    assert_expression_results(
        spark, potential, {100.0: 32.27, 200.0: 47.27, 2420.91: 47.27}, "double"
    )


def test_stable_status_bounds_are_inclusive(spark):
    cases = {
        2.0: "STABLE",
        -2.0: "STABLE",
        4.4 - 2.4: "STABLE",
        2.5: "BOOMING",
        -2.5: "DECLINING",
    }
    assert_expression_results(spark, scores.deviation_status("x"), cases, "double")
