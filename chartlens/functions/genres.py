"""Derive main genres from free-text styles and track names.

The rules are embedded in the query plan as one array literal, so matching needs no join and the
generated code does not grow with the number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlens.functions.columns import (
    ColumnOrName,
    as_column,
    nested_literal,
    evaluate_once,
)
from chartlens.functions.text import normalize_text, null_to_empty
from chartlens.settings import OTHER, GenreRule


def _filter_matching_rules(text: Column, ordered_rules: list[GenreRule]) -> Column:
    rules_array = nested_literal(
        [rule._asdict() for rule in ordered_rules],
        "array<struct<priority bigint, pattern string, label string>>",
    )
    return F.filter(rules_array, lambda rule: F.contains(text, rule["pattern"]))


def matching_rules(style: ColumnOrName, rules: Iterable[GenreRule]) -> Column:
    """Return the rules whose pattern occurs in a normalized style, in priority order."""
    return _filter_matching_rules(as_column(style), sorted(rules))


def select_best_rule(style: ColumnOrName, matches: ColumnOrName) -> Column:
    """Return the rule that matches the style exactly, falling back to the first match."""
    exact_matches = F.filter(matches, lambda rule: rule["pattern"] == as_column(style))
    return F.coalesce(F.get(exact_matches, 0), F.get(matches, 0))


def harmonize_genre(raw_genre: ColumnOrName, rules: Iterable[GenreRule]) -> Column:
    """Map a free-text style to its main genre, or to Other if it is null or matches no rule."""

    def resolve_rule(style: Column) -> Column:
        return evaluate_once(
            matching_rules(style, rules),
            lambda matches: select_best_rule(style, matches),
        )

    return F.coalesce(
        evaluate_once(normalize_text(raw_genre), resolve_rule)["label"], F.lit(OTHER)
    )


def track_search_text(name: ColumnOrName, artist: ColumnOrName) -> Column:
    """Concatenate and lowercase track name and artist, the only track metadata in live feeds."""
    return F.lower(F.concat_ws(" ", null_to_empty(name), null_to_empty(artist)))


def classify_by_keywords(
    name: ColumnOrName,
    artist: ColumnOrName,
    keywords: Iterable[GenreRule],
    rules: Iterable[GenreRule] = (),
) -> Column:
    """Infer a genre from the highest-priority keyword found in a track's name or artist.

    Style ``rules``, if given, take precedence over keywords. Matching is by substring and ignores
    word boundaries.
    """
    ordered_rules = sorted(rules) + sorted(keywords)
    matches = evaluate_once(
        track_search_text(name, artist),
        lambda text: _filter_matching_rules(text, ordered_rules),
    )
    return F.coalesce(F.get(matches, 0)["label"], F.lit(OTHER))
