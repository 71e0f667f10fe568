"""Tests for track identity groups and genre propagation against pure-Python references."""

from collections import Counter, defaultdict
from itertools import count
from random import Random

from chartlens.operators import collaborations
from chartlens.operators.collaborations import (
    build_collaboration_graph,
    propagate_genres,
)
from chartlens.primitives.components import connected_components
from chartlens.queries.scouting import artist_genre_propagation, track_identity_groups
from chartlens.runtime.scratch import create_local_df
from tests.support import run_reference_sql, rows


def test_identity_groups_match_disjoint_set_reference(spark, any_dir):
    entries = [
        row
        for row in run_reference_sql(any_dir, "typed_lines").to_pylist()
        if row["track_id"]
    ]
    entry_counts = Counter(row["track_id"] for row in entries)
    group_by_track = {track: {track} for track in entry_counts}
    first_track_by_key = {}
    for row in entries:
        match_key = tuple(
            (row[column] or "").lower().strip() for column in ("title", "artist")
        )
        if all(match_key) and match_key[0] != "na":
            first_track = first_track_by_key.setdefault(match_key, row["track_id"])
            merged = group_by_track[first_track] | group_by_track[row["track_id"]]
            group_by_track.update(dict.fromkeys(merged, merged))

    assert rows(track_identity_groups(spark, any_dir)) == sorted(
        (track, min(group), len(group), sum(map(entry_counts.get, group)))
        for track, group in group_by_track.items()
    )


def test_long_chain_and_large_star_each_form_one_component(spark, salting):
    chain_edges = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    star_edges = spark.range(3000, 6000).selectExpr("id AS a", "-1 AS b")
    components = connected_components(chain_edges.union(star_edges))
    assert rows(components.groupBy("component").count(), "count") == [(2001,), (3001,)]


def reference_genre_propagation(entries: list[tuple]) -> list[tuple]:
    def get_mode(votes: list[str]) -> str:
        return min(set(votes), key=lambda genre: (-votes.count(genre), genre))

    neighbors = defaultdict(set)
    track_genres = defaultdict(dict)
    for track, credit, genre in entries:
        names = {name.strip() for name in (credit or "").split(",")} - {""}
        for name in names:
            neighbors[name] |= names - {name}
            if genre != "Other":
                track_genres[name][track] = genre

    labels = {
        name: (get_mode(list(genres.values())), 0)
        for name, genres in track_genres.items()
    }
    for iteration in count(1):
        votes = {
            name: [
                labels[neighbor][0]
                for neighbor in neighbors[name]
                if neighbor in labels
            ]
            for name in neighbors.keys() - labels.keys()
        }
        if not any(votes.values()):
            break
        labels |= {
            name: (get_mode(genres), iteration)
            for name, genres in votes.items()
            if genres
        }
    return sorted(
        (n, *labels.get(n, ("Other", None)), len(neighbors[n])) for n in neighbors
    )


def test_genre_propagation_matches_python_reference(spark, any_dir):
    entries = (
        run_reference_sql(any_dir, "scored_entries")
        .select(["track_id", "artist", "genre"])
        .to_pylist()
    )
    expected = reference_genre_propagation([tuple(entry.values()) for entry in entries])
    assert rows(artist_genre_propagation(spark, any_dir)) == expected


def test_genre_propagation_handles_ties_chains_and_long_credits(spark, salting):
    long_credit = ", ".join(f"Voice {n}" for n in range(300))
    entries = [
        ("1", "A", "Rock"),
        ("2", "B, B2, B3", "Pop"),
        ("3", "C", "Jazz"),
        ("4", "A, X, C", "Other"),
        ("5", "A, X", "Other"),
        ("6", "Y, B", "Other"),
        ("7", f"X, Y, Z, {long_credit}", "Other"),
        ("8", "Z, W, Voice 1, Voice 2", "Other"),
        ("9", "Lone, Pair", "Other"),
        ("10", "B, B2, C, V", "Other"),
    ]
    df = create_local_df(
        spark, entries, "track_id string, artist string, genre_harmonized string"
    )
    assert rows(propagate_genres(df)) == reference_genre_propagation(entries)


def test_long_credit_is_not_exploded_into_artist_pairs(spark):
    credit = ", ".join(f"Voice {n}" for n in range(50_000))
    entries = [
        ("1", "Lead", "Jazz"),
        ("2", f"Lead, {credit}", "Other"),
        ("3", credit, "Other"),
    ]
    df = create_local_df(
        spark, entries, "track_id string, artist string, genre_harmonized string"
    )
    counts = propagate_genres(df).groupBy("genre", "round_no", "collaborators").count()
    assert rows(counts) == [("Jazz", 0, 50_000, 1), ("Jazz", 1, 50_000, 50_000)]


def test_graph_stays_sparse_when_long_credit_artists_have_solo_tracks(spark):
    names = [f"Voice {n}" for n in range(20_000)]
    entries = [(name, name, "Other") for name in names[3:]] + [
        ("all", ",".join(names), "Other")
    ]
    entries += [
        (name, name, genre) for name, genre in zip(names, ["Jazz", "Pop", "Pop"])
    ]
    df = create_local_df(
        spark, entries, "track_id string, artist string, genre_harmonized string"
    )
    counts = propagate_genres(df).groupBy("genre", "round_no", "collaborators").count()
    assert rows(counts.drop("collaborators")) == [
        ("Jazz", 0, 1),
        ("Pop", 0, 2),
        ("Pop", 1, 19_997),
    ]
    assert set(rows(counts, "collaborators")) == {(19_999,)}
    members, edges = build_collaboration_graph(
        df.selectExpr("split(artist, ',') AS names")
    )
    assert (members.count(), edges.count()) == (40_000, 1)


def test_overlapping_long_and_short_credits_count_each_collaborator_once(
    spark, monkeypatch
):
    monkeypatch.setattr(collaborations, "SHORT_CREDIT_NAMES", 3)
    monkeypatch.setattr(collaborations, "CIRCLES_PER_SLICE", 2)
    rng, entries = Random(0), []
    for track in range(120):
        artists = [f"A{track // 2 + offset}" for offset in range(14)]
        genre = rng.choice(["Pop", "Rock"]) if track % 50 < 2 else "Other"
        entries.append(
            (str(track), ",".join(rng.sample(artists, rng.randint(1, 6))), genre)
        )
    df = create_local_df(
        spark, entries, "track_id string, artist string, genre_harmonized string"
    )
    assert rows(propagate_genres(df)) == reference_genre_propagation(entries)
