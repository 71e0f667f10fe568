"""Audio feature statistics for charted tracks. Each track counts once per chart entry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.operators.kpis import KPI_KEY, rename_genre_column
from chartlens.operators.selections import (
    DEFAULT_SELECTIONS,
    Selections,
    explode_selections,
)
from chartlens.primitives.joins import complete_combinations
from chartlens.primitives.moments import (
    FEATURE_PAIR_KEY,
    moments_to_struct,
    correlation,
    compute_weighted_pair_moments,
    fit_line,
    moment_aggregates,
    merge_moments,
)
from chartlens.primitives.ranking import sample_per_group, sample_rows
from chartlens.settings import AUDIO_FEATURES, SUCCESS_CUTOFF

SCATTER_COLUMNS = (
    "row_id",
    "market",
    "year",
    "title",
    "artist",
    "danceability",
    "energy",
)


def aggregate_track_totals(entries: DataFrame, *by: str) -> DataFrame:
    """Total ``entries`` and ``streams`` per track and group. Features are constant per track."""
    return entries.groupBy("track_id", *by).agg(
        F.count("*").alias("entries"), F.sum("streams").alias("streams")
    )


def compute_market_moments(
    totals: DataFrame, features: Sequence[str] = AUDIO_FEATURES
) -> DataFrame:
    """Compute the moments of each feature pair per market, which can be merged for any selection.

    ``totals`` is the per-market output of ``aggregate_track_totals`` joined with the features.
    If it has no ``entries`` column, each row has a weight of one.
    """
    if missing := [name for name in features if name not in totals.columns]:
        raise ValueError(f"Missing audio feature columns: {', '.join(missing)}")
    if "entries" not in totals.columns:
        totals = totals.withColumn("entries", F.lit(1))
    return compute_weighted_pair_moments(totals, ["market"], features, "entries")


def compute_feature_correlation(
    totals: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    features: Sequence[str] = AUDIO_FEATURES,
) -> DataFrame:
    """Compute the feature correlation matrix per selection from per-market track totals."""
    return build_correlation_matrix(
        compute_market_moments(totals, features), selections, features
    )


def build_correlation_matrix(
    market_moments: DataFrame,
    selections: Selections,
    features: Sequence[str] = AUDIO_FEATURES,
) -> DataFrame:
    """Build the full Pearson correlation matrix per selection, dropping nulls pairwise."""
    merged_moments = merge_moments(
        explode_selections(market_moments, selections), ["selection", *FEATURE_PAIR_KEY]
    )

    a, b = map(F.col, FEATURE_PAIR_KEY)
    coefficient = correlation(F.col("moments"))
    symmetric_pairs = F.array_distinct(F.array(F.array(a, b), F.array(b, a)))
    matrix = merged_moments.withColumn("cell", F.explode(symmetric_pairs)).select(
        "selection",
        F.get("cell", 0).alias(FEATURE_PAIR_KEY[0]),
        F.get("cell", 1).alias(FEATURE_PAIR_KEY[1]),
        "moments.pairs",
        F.when(a == b, F.signum(coefficient))
        .otherwise(coefficient)
        .alias("correlation"),
    )
    full_matrix = complete_combinations(
        matrix, selection=list(selections), feature_a=features, feature_b=features
    )
    return full_matrix.fillna({"pairs": 0})


def fit_feature_regression(
    enriched: DataFrame, x: str = "danceability", y: str = "energy", by: str = "market"
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group, and include the range of ``x``."""
    moments = F.col("moments")
    return (
        enriched.groupBy(by)
        .agg(moments_to_struct(moment_aggregates(x, y)).alias("moments"))
        .withColumns({"pairs": moments["pairs"], **fit_line(moments)})
        .withColumns({"x_low": moments["min_a"], "x_high": moments["max_a"]})
        .drop("moments")
    )


def build_trend_line(
    fits: DataFrame, num_points: int = 50, by: str = "market"
) -> DataFrame:
    """Generate evenly spaced (``x``, ``fitted``) points for each ``fit_feature_regression`` row."""
    low, high = F.col("x_low"), F.col("x_high")
    return (
        fits.filter(F.isnotnull("slope"))
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", low + (high - low) * F.col("point_no") / (num_points - 1))
        .withColumn("fitted", F.col("slope") * F.col("x") + F.col("intercept"))
        .select(by, "point_no", "x", "fitted")
    )


def rank_sample_highlights(sample: DataFrame, k: int = 3) -> DataFrame:
    """Add a ``highlight`` rank to the ``k`` highest-scoring rows of a small sample."""
    rank = F.row_number().over(Window.orderBy(F.desc("success_score"), "row_id"))
    return sample.withColumn("highlight", F.when(rank <= k, rank))


def sample_scatter_candidates(
    enriched: DataFrame, n: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample at most ``n`` entries per market.

    For any selection, ``scatter_panel`` gives the same result on these as on all entries.
    """
    return sample_per_group(
        enriched.select(*SCATTER_COLUMNS, "success_score"), ["market"], n, seed
    )


def scatter_panel(enriched: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Build a deterministic danceability-energy sample with highlights and per-market fits."""
    sample = sample_rows(enriched.select(*SCATTER_COLUMNS, "success_score"), n, seed)
    market_window = Window.partitionBy("market")
    moments = {
        name: agg.over(market_window)
        for name, agg in moment_aggregates("danceability", "energy").items()
    }
    return (
        rank_sample_highlights(sample)
        .withColumn("moments", moments_to_struct(moments))
        .withColumns(fit_line(F.col("moments")))
        .drop("moments")
    )


def _unpivot_features(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.unpivot(list(id_columns), list(AUDIO_FEATURES), "feature", "value")


def build_genre_audio_profile(totals: DataFrame) -> DataFrame:
    """Compute the mean, stream-weighted mean and range of each feature per market, year and genre.

    ``totals`` is the output of ``aggregate_track_totals`` per market and year, joined with the
    genre and features.
    """
    value = F.col("value")
    entries = F.col("entries")
    streams = F.col("streams")
    non_null_entries, non_null_streams = (
        F.sum(F.when(value.isNotNull(), weight)) for weight in (entries, streams)
    )
    return (
        _unpivot_features(rename_genre_column(totals), *KPI_KEY, "entries", "streams")
        .groupBy(*KPI_KEY, "feature")
        .agg(
            F.zeroifnull(non_null_entries).alias("entries"),
            F.try_divide(F.sum(value * entries), non_null_entries).alias("mean_value"),
            F.try_divide(F.sum(value * streams), non_null_streams).alias(
                "weighted_mean"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def compute_audio_success_correlation(
    enriched: DataFrame, cutoff: float = SUCCESS_CUTOFF
) -> DataFrame:
    """Correlate each feature with score and log streams per market, with hit and non-hit means."""
    value = F.col("value")
    is_hit = F.col("success_score") >= cutoff
    with_log_streams = enriched.withColumn("log_streams", F.log1p("streams"))
    return (
        _unpivot_features(with_log_streams, "market", "success_score", "log_streams")
        .groupBy("market", "feature")
        .agg(
            moments_to_struct(moment_aggregates(value, "success_score")).alias(
                "with_score"
            ),
            moments_to_struct(moment_aggregates(value, "log_streams")).alias(
                "with_streams"
            ),
            F.avg(F.when(is_hit, value)).alias("hit_mean"),
            F.avg(F.when(~is_hit, value)).alias("rest_mean"),
        )
        .select(
            "market",
            "feature",
            F.col("with_score.pairs").alias("entries"),
            correlation(F.col("with_score")).alias("score_correlation"),
            correlation(F.col("with_streams")).alias("streams_correlation"),
            "hit_mean",
            "rest_mean",
        )
    )
