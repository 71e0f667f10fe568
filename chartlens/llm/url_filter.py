"""URL allowlist and blocklist filtering using a broadcast trie.

Each rule is keyed by its host labels in reverse order, followed by its path segments. Classifying
a URL therefore takes only a few lookups, regardless of the number of rules.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.functions.columns import ColumnOrName
from chartlens.llm.tasks import decode_utf8, to_utf8_bytes
from chartlens.runtime.scratch import materialize, release

ALLOW, BLOCK = "allow", "block"
MATCH_TYPE = "struct<text: string, verdict: string>"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each Python worker holds one trie at a time. This limit allows about a million domains per trie.
MAX_RULE_CHARS = 20_000_000


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


class RuleTrie(NamedTuple):
    """A trie of URL rules. Nodes are integer IDs, and the root is 0."""

    labels: dict[tuple[int, str], int]
    segments: dict[tuple[int, str], int]
    # Per node, the lengths of segments without a trailing slash, which also match as prefixes.
    stubs: dict[int, set[int]]
    rules: dict[int, tuple[str, str]]

    @classmethod
    def of(cls, rules: Iterable[UrlRule]) -> "RuleTrie":
        trie = cls({}, {}, {}, {})
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK) or not host or path[:1] not in ("", "/"):
                raise ValueError(f"Not a URL rule: {verdict} {host}{path}")
            trie._add(verdict, host.translate(LOWER_ASCII), path)
        return trie

    def _add(self, verdict: str, host: str, path: str) -> None:
        def get_or_add_child(
            edges: dict[tuple[int, str], int], parent: int, key: str
        ) -> int:
            return edges.setdefault(
                (parent, key), len(self.labels) + len(self.segments) + 1
            )

        node = 0
        for label in reversed(host.split(".")):
            node = get_or_add_child(self.labels, node, label)
        for segment in SEGMENT_PATTERN.findall(path):
            if not segment.endswith("/"):
                self.stubs.setdefault(node, set()).add(len(segment))
            node = get_or_add_child(self.segments, node, segment)
        if verdict == BLOCK or node not in self.rules:
            self.rules[node] = host + path, verdict

    def _along_path(self, node: int, segments: list[str]) -> Iterator[int | None]:
        yield node
        for segment in segments:
            for length in self.stubs.get(node, ()):
                yield self.segments.get((node, segment[:length]))
            if (node := self.segments.get((node, segment))) is None:
                return
            yield node

    def longest_match(
        self, host: str, path: str, prev_match: tuple[str, str] | None = None
    ) -> tuple[str, str] | None:
        """Return the text and verdict of the longest matching rule, preferring block rules on ties.

        ``prev_match`` is a match from another trie to include in the comparison.
        """
        node = 0
        matches = [prev_match] if prev_match else []
        segments = SEGMENT_PATTERN.findall(path)
        for label in reversed(host.split(".")):
            if (node := self.labels.get((node, label))) is None:
                break
            matches += filter(
                None, map(self.rules.get, self._along_path(node, segments))
            )
        return max(
            matches, key=lambda rule: (len(rule[0]), rule[1] == BLOCK), default=None
        )


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, 2)


def _build_tries(rules: Iterable[UrlRule], max_chars: int) -> Iterator[RuleTrie]:
    """Yield one or more tries, each with at most ``max_chars`` of rule text or a single rule."""
    batch, batch_chars = [], 0
    for rule in map(UrlRule._make, rules):
        rule_chars = len(rule.host) + len(rule.path)
        if batch and batch_chars + rule_chars > max_chars:
            yield RuleTrie.of(batch)
            batch, batch_chars = [], 0
        batch.append(rule)
        batch_chars += rule_chars
    yield RuleTrie.of(batch)


def _apply_trie(pages: DataFrame, trie: RuleTrie) -> DataFrame:
    """Update the ``rule`` column wherever this trie has a higher-priority match."""
    trie_bc = pages.sparkSession.sparkContext.broadcast(tuple(trie))

    @F.arrow_udf(MATCH_TYPE)
    def match_rules(hosts: pa.Array, paths: pa.Array, matches: pa.Array) -> pa.Array:
        previous = (match and tuple(match.values()) for match in matches.to_pylist())
        best = map(
            RuleTrie(*trie_bc.value).longest_match,
            decode_utf8(hosts),
            decode_utf8(paths),
            previous,
        )
        return pa.array(list(best), matches.type)

    return pages.withColumn(
        "rule", match_rules(to_utf8_bytes("host"), to_utf8_bytes("path"), "rule")
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url: str = "url",
    default: str = ALLOW,
    max_rule_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and the ``verdict`` to every row.

    The longest matching rule applies, and block takes precedence over allow on ties. If no rule
    matches, ``rule`` is null and ``verdict`` is ``default``. This includes null URLs and URLs
    without ``://``, whose host and path are empty. Existing columns with these names are overwritten.
    URLs are never truncated. Duplicate rows are preserved, and empty input returns no rows.

    Rule lists exceeding ``max_rule_chars`` are split into batches, each taking one pass over ``pages``.
    """
    classified = pages.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "rule": F.lit(None).cast(MATCH_TYPE),
        }
    )
    last_materialized = pages
    for batch_index, trie in enumerate(_build_tries(rules, max_rule_chars)):
        if batch_index:
            classified = materialize(classified, "judged-urls")
            release(last_materialized)
            last_materialized = classified
        classified = _apply_trie(classified, trie)
    verdict = F.coalesce("rule.verdict", F.lit(default))
    return classified.withColumns({"rule": F.col("rule.text"), "verdict": verdict})
