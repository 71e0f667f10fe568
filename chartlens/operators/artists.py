"""Artist-level aggregations of chart results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.numbers import percent
from chartlens.functions.text import split_artists, lead_artist
from chartlens.operators.cleaning import MARKET_YEAR
from chartlens.operators.kpis import count_successes
from chartlens.primitives.ranking import with_row_number, top_k_per_group
from chartlens.runtime.scratch import materialize
from chartlens.settings import SUCCESS_CUTOFF

TOP_ARTIST_COUNT = 10


def compute_artist_potential(
    high_potential: DataFrame, cutoff: float = SUCCESS_CUTOFF
) -> DataFrame:
    """Rank artists to sign per market. A track counts in full for every credited artist."""
    artist_stats = (
        high_potential.withColumn("artist_name", F.explode(split_artists("artist")))
        .groupBy("market", "artist_name")
        .agg(
            F.count("*").alias("tracks"),
            count_successes(cutoff).alias("hits"),
            F.sum("total_streams").alias("total_streams"),
            F.avg("success_score").alias("mean_score"),
            F.max("success_score").alias("best_score"),
        )
    )
    order = [F.desc("hits"), F.desc("total_streams"), "artist_name"]
    return with_row_number(artist_stats, ["market"], order)


def compute_artist_concentration(entries: DataFrame) -> DataFrame:
    """Compute lead and new artist counts, diversity and top-10 stream share per market and year."""
    artist_years = materialize(
        entries.withColumn("lead", lead_artist("artist"))
        .filter(F.isnotnull("lead"))
        .groupBy(*MARKET_YEAR, "lead")
        .agg(F.count("*").alias("entries"), F.sum("streams").alias("streams")),
        "artist-years",
    )
    top_artist_streams = (
        top_k_per_group(
            artist_years, MARKET_YEAR, [F.desc("streams")], TOP_ARTIST_COUNT
        )
        .groupBy(*MARKET_YEAR)
        .agg(F.sum("streams").alias("leading_streams"))
    )
    debut_year = F.min("year").over(Window.partitionBy("market", "lead"))
    # Shannon entropy, -sum(p ln p), rearranged so that no row needs its market and year total.
    n, total = F.col("entries"), F.sum("entries")
    diversity = (total * F.log(total) - F.sum(n * F.log(n))) / total
    return (
        artist_years.withColumn("is_new", F.col("year") == debut_year)
        .groupBy(*MARKET_YEAR)
        .agg(
            F.count("*").alias("artists"),
            F.count_if("is_new").alias("new_artists"),
            diversity.alias("diversity"),
            F.sum("streams").alias("streams"),
        )
        .join(top_artist_streams, list(MARKET_YEAR))
        .withColumn("top_ten_share", percent("leading_streams", "streams"))
        .drop("leading_streams", "streams")
    )
