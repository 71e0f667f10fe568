"""Genre label propagation over the graph of artists who are credited together.

Only short credits produce pairwise edges between artists. Artists who appear in exactly the same
long credits are collapsed into a group (``circle``). Long credits produce edges between groups,
whose votes are weighted by member count. A credit that lists a whole choir therefore adds a few
edges rather than one per pair of singers, regardless of the singers' other credits.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.functions.text import split_artists
from chartlens.operators.genre_upkeep import get_most_common_genre
from chartlens.operators.kpis import rename_genre_column
from chartlens.primitives.joins import HotKeys, salted_join
from chartlens.runtime.scratch import materialize, release, scratch_path
from chartlens.settings import OTHER

SHORT_CREDIT_NAMES = 12
# To limit skew when a credit has many groups, each task joins only this many to the others.
CIRCLES_PER_SLICE = 100
# Two hashes form a 128-bit credit id. XOR-ing these ids identifies a set of credits.
CREDIT_KEY = ["credit_a", "credit_b"]
PROPAGATION_SCHEMA = "artist_name string, genre string, round_no int"


def _assign_artist_groups(artist_credits: DataFrame) -> DataFrame:
    """Assign each artist a ``circle`` id, if any. Its comma avoids collisions with artist names."""
    hash_a, hash_b = (
        F.bit_xor(F.when(F.col("is_long"), F.col(name))) for name in CREDIT_KEY
    )
    group_id = F.concat(hash_a.cast("string"), F.lit(","), hash_b.cast("string"))
    credit_count = F.count("*").alias("count")
    return artist_credits.groupBy("artist_name").agg(
        group_id.alias("circle"), credit_count
    )


def _build_group_edges(artist_credits: DataFrame) -> DataFrame:
    """Build (``party``, ``partner``) edges between groups sharing a credit, with self-loops."""
    credit_groups = materialize(
        artist_credits.filter("is_long").select(*CREDIT_KEY, "circle").distinct(),
        "circles",
    )
    group_counts = credit_groups.groupBy(CREDIT_KEY).count()
    hot_credits = HotKeys(group_counts, CREDIT_KEY, rows_per_slice=CIRCLES_PER_SLICE)
    join_sides = (
        credit_groups.withColumnRenamed("circle", name) for name in ("party", "partner")
    )
    return (
        hot_credits.join(*join_sides, CREDIT_KEY).select("party", "partner").distinct()
    )


def build_collaboration_graph(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the (``artist_name``, ``party``) memberships and the (``party``, ``partner``) edges.

    A node (``party``) is an artist or a group, so each artist belongs to one or two nodes.
    Every collaborator is reachable through exactly one edge.
    """
    artist_credits = (
        credits.select(F.sort_array("names").alias("names"))
        .distinct()
        .withColumns({name: F.xxhash64(F.lit(name), "names") for name in CREDIT_KEY})
        .withColumn("is_long", F.size("names") > SHORT_CREDIT_NAMES)
        .select(*CREDIT_KEY, "is_long", F.explode("names").alias("artist_name"))
    )
    artists = materialize(_assign_artist_groups(artist_credits), "artists")
    artist_credits = HotKeys(artists, ["artist_name"]).join(
        artist_credits, artists, ["artist_name"]
    )
    group_links = materialize(_build_group_edges(artist_credits), "circle-links")

    artist_pairs = materialize(
        artist_credits.filter(~F.col("is_long"))
        .groupBy(CREDIT_KEY)
        .agg(F.collect_list(F.struct("artist_name", "circle")).alias("line_up"))
        .withColumn("a", F.explode("line_up"))
        .withColumn("b", F.explode("line_up"))
        .select("a.artist_name", "b.artist_name", "a.circle", "b.circle")
        .toDF("a", "b", "party", "partner")
        .filter("a != b")
        .distinct(),
        "pairs",
    )
    direct_links = salted_join(
        artist_pairs, group_links, ["party", "partner"], "left_anti"
    ).select("a", "b")
    links = materialize(group_links.union(direct_links), "collaborations")
    release(artist_pairs, group_links)
    nodes = F.explode(F.array_compact(F.array("artist_name", "circle")))
    return artists.select("artist_name", nodes.alias("party")), links


def _propagate_labels(
    seeds: DataFrame, members: DataFrame, links: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Propagate genres breadth-first and return all labelled artists in ``PROPAGATION_SCHEMA``.

    Only the frontier (the artists labelled in the previous round) votes, and only for unlabelled
    artists. Each round keeps just the edges to nodes with unlabelled members, so the work shrinks.
    """
    spark = seeds.sparkSession
    new_labels = seeds
    unlabelled = members
    to_release = []
    rounds_dir = scratch_path(spark, "waves")
    reader = spark.read.schema(PROPAGATION_SCHEMA)
    for round_no in count():
        new_labels.withColumn("round_no", F.lit(round_no)).write.parquet(
            f"{rounds_dir}/{round_no}"
        )
        frontier = reader.parquet(f"{rounds_dir}/{round_no}")
        if frontier.isEmpty():
            release(*to_release)
            return reader.parquet(f"{rounds_dir}/*")
        unlabelled = materialize(
            unlabelled.join(frontier, "artist_name", "anti"), "waiting"
        )
        active_links = hot_nodes.join(
            links, unlabelled.select("party").distinct(), ["party"], "left_semi"
        )
        links = materialize(active_links, "open-links")
        release(*to_release)
        to_release = [unlabelled, links]

        grouped_frontier = members.join(frontier, "artist_name").groupBy(
            F.col("party").alias("partner"), "genre"
        )
        votes = (
            hot_nodes.join(links, grouped_frontier.count(), ["partner"])
            .groupBy("party", "genre")
            .agg(F.sum("count").alias("votes"))
        )
        new_labels = get_most_common_genre(
            hot_nodes.join(unlabelled, votes, ["party"]), "artist_name", "votes"
        )


def propagate_genres(entries: DataFrame) -> DataFrame:
    """Assign each artist the genre of their own tracks, falling back to their collaborators' genre.

    Genres propagate one hop per round; ``round_no`` is the number of hops from an artist with a
    track of known genre.
    """
    credits = materialize(
        rename_genre_column(entries)
        .select("track_id", "genre", "artist")
        .distinct()
        .select("track_id", "genre", split_artists("artist").alias("names")),
        "credits",
    )
    members, links = build_collaboration_graph(credits)
    # Edges are symmetric, so these counts also cover skew on the partner column.
    hot_nodes = HotKeys(
        links[["party"]].union(members[["party"]]).groupBy("party").count(), ["party"]
    )

    labelled_tracks = credits.filter(F.col("genre") != OTHER).select(
        "track_id", "genre", F.explode("names").alias("artist_name")
    )
    labels = _propagate_labels(
        get_most_common_genre(labelled_tracks.distinct(), "artist_name"),
        members,
        links,
        hot_nodes,
    )
    release(credits)

    node_sizes = members.groupBy(F.col("party").alias("partner")).count()
    collaborator_count = F.col("count") - (F.col("party") == F.col("partner")).cast(
        "int"
    )
    degrees = (
        hot_nodes.join(links, node_sizes, ["partner"])
        .groupBy("party")
        .agg(F.sum(collaborator_count).alias("reach"))
    )
    return (
        hot_nodes.join(members, degrees, ["party"], "left")
        .groupBy("artist_name")
        .agg(F.zeroifnull(F.sum("reach")).alias("collaborators"))
        .join(labels, "artist_name", "left")
        .select("artist_name", "genre", "round_no", "collaborators")
        .fillna({"genre": OTHER})
    )
