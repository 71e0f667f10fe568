"""Success score distributions, summary statistics and per-term contributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.scores import TERM_INPUTS, ScoreCeilings, score_terms
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.kpis import count_successes
from chartlens.operators.selections import (
    DEFAULT_SELECTIONS,
    Selections,
    explode_selections,
    build_selection_table,
)
from chartlens.primitives.joins import complete_combinations
from chartlens.primitives.medians import compute_exact_medians, compute_value_buckets
from chartlens.runtime.scratch import pin_in_one_task
from chartlens.settings import DEFAULTS, Settings

MAX_SCORE = 100.0
HISTOGRAM_BINS = 40


def _score_bin(num_bins: int) -> Column:
    bin_width = MAX_SCORE / num_bins
    return F.least(
        F.floor(F.col("success_score") / bin_width) + 1, F.lit(num_bins)
    ).cast("int")


def compute_score_histogram(
    enriched: DataFrame,
    by: str = "market",
    num_bins: int = HISTOGRAM_BINS,
    copies: str | None = None,
) -> DataFrame:
    """Count entries per group in equal-width bins over 0-100, with inclusive lower edges.

    Each row counts as one entry unless ``copies`` names a weight column.
    """
    bin_width = MAX_SCORE / num_bins
    bin_no = F.col("bin_no")
    return (
        enriched.filter(F.isnotnull("success_score"))
        .groupBy(by, _score_bin(num_bins).alias("bin_no"))
        .agg((F.sum(copies) if copies else F.count("*")).alias("entries"))
        .withColumns(
            {"bin_low": (bin_no - 1) * bin_width, "bin_high": bin_no * bin_width}
        )
        .select(by, "bin_no", "bin_low", "bin_high", "entries")
    )


def compute_score_buckets(scores: DataFrame, num_bins: int | None = None) -> DataFrame:
    """A few hundred rows per market, which settle a ``score_summary`` but for its median.

    With ``bins``, a bucket that spans an edge of the histogram has a row for either side.
    """
    if num_bins is None:
        return compute_value_buckets(scores, "success_score", ["market"])
    binned = scores.withColumn("bin_no", _score_bin(num_bins))
    return compute_value_buckets(binned, "success_score", ["market", "bin_no"]).drop(
        "bin_no"
    )


def compute_score_distribution(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the score buckets and the score histogram per market in a single pass."""
    buckets = pin_in_one_task(compute_score_buckets(scores, HISTOGRAM_BINS))
    # All scores in a bucket row fall in the same bin, so the minimum determines that bin.
    min_scores = buckets.withColumnRenamed("low", "success_score")
    return buckets, compute_score_histogram(min_scores, copies="rows")


def score_summary(
    scores: DataFrame,
    selections: Selections = DEFAULT_SELECTIONS,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """Compute the count, min, max, mean and exact median of ``success_score`` per selection.

    ``scores`` should be materialized. It is scanned to compute ``buckets``, unless they are
    provided, and after that only for the values in the buckets that contain the medians.
    """
    buckets = (
        pin_in_one_task(compute_score_buckets(scores)) if buckets is None else buckets
    )
    selection_markets = build_selection_table(scores.sparkSession, selections)
    medians = compute_exact_medians(
        scores, "success_score", ["market"], pools=selection_markets, first_pass=buckets
    )
    scored_count = F.sum(F.when(F.isnotnull("bucket"), F.col("rows")))
    stats = (
        explode_selections(buckets, selections)
        .groupBy("selection")
        .agg(
            F.sum("rows").alias("entries"),
            F.min("low").alias("min_score"),
            F.try_divide(F.sum("total"), scored_count).alias("mean_score"),
            F.max("high").alias("max_score"),
        )
    )
    summary = stats.join(
        medians.withColumnRenamed("median", "median_score"), "selection", "left"
    )
    return (
        complete_combinations(summary, selection=list(selections))
        .fillna({"entries": 0})
        .select(
            "selection",
            "entries",
            "min_score",
            "mean_score",
            "median_score",
            "max_score",
        )
    )


def compute_score_term_contributions(
    enriched: DataFrame, ceilings: ScoreCeilings, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each score term's mean points and the successes lost without it, per market-year."""
    score = F.col("success_score")
    cutoff = settings.success_cutoff
    term_stats = [
        F.struct(
            F.lit(term).alias("term"),
            F.avg(points).alias("mean_points"),
            F.count_if(F.isnull(TERM_INPUTS[term])).alias("missing_inputs"),
            count_successes(cutoff).alias("successes"),
            F.count_if((score >= cutoff) & (score - points < cutoff)).alias(
                "successes_lost"
            ),
        )
        for term, points in score_terms(settings.weights, ceilings).items()
    ]
    totals = enriched.groupBy(*MARKET_YEAR).agg(F.array(*term_stats).alias("terms"))
    return totals.select(*MARKET_YEAR, F.inline("terms"))
