"""Reliability and cross-feed agreement metrics for the live feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlens.functions.columns import map_codes
from chartlens.functions.dates import MINUTE_MICROS, slot_start, utc_day
from chartlens.operators.identity import build_name_keys
from chartlens.operators.kpis import percent_of_total
from chartlens.runtime.concurrency import ensure_min_partitions
from chartlens.sources.feeds import (
    CATALOG,
    HTTP_OK,
    HTTP_RATE_LIMITED,
    LISTENER,
    parse_response_tracks,
)

# Default catalog market code, used when the requested market has no mapping.
FALLBACK_CATALOG_CODE = "DE"
# Maximum gap between consecutive failures of the same outage.
OUTAGE_GAP_MINUTES = 15


def feed_health(
    responses: DataFrame,
    catalog_codes: Mapping[str, str | None],
    listener_countries: Mapping[str, str | None],
) -> DataFrame:
    """Count distinct responses per UTC day, feed, market and outcome."""
    status = F.col("http_status")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status == HTTP_RATE_LIMITED, "rate_limited")
        .when(status.between(500, 599), "server_error")
        .when(status != HTTP_OK, "refused")
        .when(F.size(parse_response_tracks()) > 0, "ok")
        .otherwise("no_tracks")
    )
    catalog_code = map_codes("market", catalog_codes, F.lit(FALLBACK_CATALOG_CODE))
    feed_target = F.when(F.col("feed") == CATALOG, catalog_code).otherwise(
        map_codes("market", listener_countries)
    )
    group_cols = ("fetch_day", "feed", "market")
    return (
        ensure_min_partitions(responses)
        .withColumn("fetch_day", utc_day("fetched_at"))
        .groupBy(*group_cols, outcome.alias("outcome"))
        .agg(F.count_distinct("response_id").alias("responses"))
        .select(*group_cols, "outcome", feed_target.alias("feed_target"), "responses")
        .withColumn("response_percent", percent_of_total("responses", group_cols))
    )


def compute_feed_agreement(tracks: DataFrame) -> DataFrame:
    """Compare the two feeds' songs and genre distributions per UTC day and market.

    Only slots with data from both feeds are included. ``tracks`` holds live tracks with a genre,
    at most 1,920 per market and day. ``genre_gap`` is the total variation distance in percent:
    the share of one feed's tracks whose genre would have to change to match the other feed.
    """
    group_cols = ("fetch_day", "market")
    feeds = (CATALOG, LISTENER)
    in_feed = {feed: F.col("feed") == feed for feed in feeds}
    name_key, artist_key = build_name_keys("track_name").values()
    song_sets = [F.collect_set(F.when(in_feed[feed], F.col("song"))) for feed in feeds]

    def count_feed_rows(feed: str, *extra_cols: str):
        return F.count_if(in_feed[feed]).over(
            Window.partitionBy(*group_cols, *extra_cols)
        )

    catalog_share, listener_share = (
        100 * count_feed_rows(f, "genre") / count_feed_rows(f) for f in feeds
    )
    gaps = F.sort_array(F.collect_set(F.struct("genre", "gap")))["gap"]
    return (
        tracks.withColumn("fetch_day", utc_day("slot_start"))
        .withColumn(
            "song",
            F.when(
                (name_key != "") & (artist_key != ""), F.array(name_key, artist_key)
            ),
        )
        .repartition(*group_cols)
        .withColumn(
            "paired",
            F.least(*(count_feed_rows(feed, "slot_start") for feed in feeds)) > 0,
        )
        .filter("paired")
        .withColumn("gap", F.abs(catalog_share - listener_share))
        .groupBy(*group_cols)
        .agg(
            F.size(F.collect_set("slot_start")).cast("long").alias("slots"),
            *[
                F.size(songs).cast("long").alias(f"{feed}_songs")
                for feed, songs in zip(feeds, song_sets)
            ],
            F.size(F.array_intersect(*song_sets)).cast("long").alias("shared_songs"),
            F.least(F.aggregate(gaps, F.lit(0.0), F.try_add) / 2, F.lit(100.0)).alias(
                "genre_gap"
            ),
        )
    )


def filter_failed_polls(responses: DataFrame) -> DataFrame:
    """Return polls with no response or an error status, dropping payloads but keeping duplicates."""
    failed_polls = responses.filter(~F.col("http_status").eqNullSafe(HTTP_OK))
    return failed_polls.select(
        "response_id", "feed", "market", "fetched_at", "http_status"
    )


def aggregate_failure_bursts(
    responses: DataFrame, gap_minutes: int = OUTAGE_GAP_MINUTES
) -> DataFrame:
    """Aggregate distinct failed polls per feed, market and tumbling window of ``gap_minutes``.

    Failures in the same window always belong to the same outage, so outages can be sessionized
    from this output. Its row count scales with the time range rather than the number of polls.
    """
    status = F.col("http_status")
    return (
        filter_failed_polls(responses)
        .distinct()
        .groupBy(
            "feed", "market", slot_start("fetched_at", gap_minutes).alias("stretch")
        )
        .agg(
            F.min("fetched_at").alias("first_failure"),
            F.max("fetched_at").alias("last_failure"),
            F.count("*").alias("failures"),
            F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
            F.count_if(status.isNull()).alias("no_answer"),
        )
    )


def sessionize_outages(
    bursts: DataFrame, gap_minutes: int = OUTAGE_GAP_MINUTES
) -> DataFrame:
    """Merge ``aggregate_failure_bursts`` rows at most ``gap_minutes`` apart into one row per outage."""
    window = Window.partitionBy("feed", "market").orderBy("stretch")
    gap_micros = F.unix_micros("first_failure") - F.unix_micros(
        F.lag("last_failure").over(window)
    )
    return (
        bursts.withColumn("after_pause", gap_micros > gap_minutes * MINUTE_MICROS)
        .withColumn("spell", F.count_if("after_pause").over(window))
        .groupBy("feed", "market", "spell")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            *[
                F.sum(name).alias(name)
                for name in ("failures", "rate_limited", "no_answer")
            ],
        )
        .drop("spell")
    )
