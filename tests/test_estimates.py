"""Tests that samples and sketches stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from chartlens.operators.estimates import (
    estimate_distinct_counts,
    estimate_frequent_artists,
)
from chartlens.queries import estimates
from chartlens.queries.panels import scatter_panel
from chartlens.sources.publishing import read_table
from tests.support import as_pandas, run_reference_sql, rows


def test_scatter_sample_is_representative_and_regression_matches_numpy(
    spark, sample_dir
):
    sample = as_pandas(scatter_panel(spark, sample_dir)).set_index(
        "row_id", verify_integrity=True
    )
    population = (
        run_reference_sql(sample_dir, "charts_enriched").to_pandas().set_index("row_id")
    )
    common_columns = list(sample.columns.intersection(population.columns))
    assert len(sample) == 1000
    source_rows = population.loc[sample.index, common_columns]
    pd.testing.assert_frame_equal(
        sample[common_columns], source_rows, check_dtype=False
    )

    for col in (population.market, population.year, population.success_score >= 65):
        diffs = col.value_counts(normalize=True) - col[sample.index].value_counts(
            normalize=True
        )
        assert (diffs.abs() < 0.07).all()
    highlights = sample.sort_values(
        ["success_score", "row_id"], ascending=[False, True]
    ).highlight
    assert list(highlights.iloc[:3]) == [1, 2, 3] and highlights.count() == 3
    for _, market_rows in sample.groupby("market"):
        x, y = market_rows[["danceability", "energy"]].dropna().to_numpy().T
        expected_fit = [*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1] ** 2]
        assert np.allclose(
            market_rows[["slope", "intercept", "r_squared"]], expected_fit
        )


def test_approx_median_imputation_is_within_rank_tolerance(spark, any_dir, tmp_path):
    report = estimates.approx_median_imputation(spark, any_dir, str(tmp_path)).collect()
    groups = (
        run_reference_sql(any_dir, "first_entries")
        .to_pandas()
        .groupby(["market", "year"])
    )
    assert len(report) == groups.ngroups
    for row in report:
        entries = groups.get_group((row.market, row.year))
        observed = entries.streams.dropna()
        track_streams = entries.dropna(subset="track_id").streams
        assert (row.known_streams, row.fillable) == (
            len(observed),
            track_streams.isna().sum(),
        )
        n_below = sum(observed < row.approx_median)
        n_above = sum(observed > row.approx_median)
        assert max(n_below, n_above) <= 0.51 * len(observed) + 1
        assert row.total_streams == pytest.approx(
            track_streams.fillna(row.approx_median).sum()
        )
    exported = as_pandas(read_table(spark, f"{tmp_path}/charts_clean"))
    assert exported.streams.sum() == pytest.approx(
        sum(row.total_streams for row in report)
    )


def test_score_quantiles_are_within_half_a_percentile(spark, any_dir):
    scores = defaultdict(list)
    for entry in run_reference_sql(any_dir, "scored_entries").to_pylist():
        for genre in (entry["genre"], "ALL"):
            scores[entry["market"], genre].append(entry["success_score"])
    result = rows(estimates.approx_score_quantiles(spark, any_dir))
    assert len(result) == 6 * len(scores)
    for market, genre, percentile, n_entries, estimate in result:
        values = np.array(scores[market, genre])
        q = percentile / 100
        assert n_entries == len(values)
        assert sum(values < estimate - 1e-9) <= (q + 0.005) * n_entries + 1
        assert sum(values > estimate + 1e-9) <= (1.005 - q) * n_entries + 1


def test_approx_distinct_counts_are_within_five_percent(spark, any_dir):
    groups = defaultdict(list)
    for row in run_reference_sql(any_dir, "typed_lines").to_pylist():
        if row["region"] and row["year"]:
            for region in (row["region"], ""):
                for year in (str(row["year"]), "ALL"):
                    groups[region, year].append(row)
    result = rows(estimates.approx_distinct_reach(spark, any_dir))
    assert [row[:3] for row in result] == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for region, year, _, *counts in result:
        exact = [
            {row[name] for row in groups[region, year]}
            for name in ("track_id", "artist")
        ]
        assert counts == pytest.approx(
            [len(v - {None, ""}) for v in exact], rel=0.05, abs=3
        )


def test_frequent_artists_include_heavy_hitters_and_exclude_rare_artists(
    spark, any_dir
):
    counts, totals = Counter(), Counter()
    for row in run_reference_sql(any_dir, "typed_lines").to_pylist():
        artist = (row["artist"] or "").split(",")[0].strip()
        if artist and row["year"] in range(2017, 2022):
            counts[row["year"], artist] += 1
            totals[row["year"]] += 1
    result = rows(estimates.approx_frequent_artists(spark, any_dir))
    heavy_hitters = {
        key for key, count in counts.items() if count >= 0.002 * totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in result}
    for year, artist, estimate, total in result:
        assert total == totals[year]
        assert (
            abs(estimate - counts[year, artist])
            <= 0.001 * total
            <= counts[year, artist]
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    charts_df = spark.range(300_000).selectExpr(
        "'2020-01-01' AS chart_date",
        "concat('Region ', id % 2) AS region",
        "concat('track/t', id % 200001) AS url",
        "CASE WHEN id % 500 = 0 THEN 'Often' WHEN id % 1010 = 1 THEN 'Seldom' "
        "ELSE string(id) END AS artist",
    )
    (artist,) = estimate_frequent_artists(charts_df, 2020, 2020).collect()
    assert (artist.lead_artist, artist.approx_entries) == (
        "Often",
        pytest.approx(600, abs=300),
    )
    overall = (
        estimate_distinct_counts(charts_df)
        .where("region = '' AND year_label = 'ALL'")
        .first()
    )
    assert overall.approx_tracks == pytest.approx(200_001, rel=0.05)
