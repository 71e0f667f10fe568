import pytest
from hypothesis import given
from hypothesis import strategies as st

from chartlens.llm import queries
from chartlens.llm.url_filter import ALLOW, BLOCK, RuleTrie, UrlRule, classify_urls
from chartlens.runtime.scratch import create_local_df
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, rows

LONG_PATH = "/en/" + "x/" * 100_000
# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/1?q=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", BLOCK),
    ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
    (
        "https://example.com/de/#://org/fr/",
        "example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    ("x/y://Ä.org/fr/\nz", "Ä.org", "/fr/\nz", "org/fr/", ALLOW),
    (
        "ftp://example.net" + LONG_PATH,
        "example.net",
        LONG_PATH,
        "example.net/en/",
        ALLOW,
    ),
    ("example.net/de/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def test_url_verdicts_query_matches_sql_without_shuffle(spark, sample_dir):
    result = queries.url_verdicts(spark, sample_dir)
    assert_same_rows(result, run_sql(queries.URL_VERDICTS_SQL, "pages", sample_dir))
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("trie_chars", [20, 1000])
def test_classifies_edge_case_urls_with_single_or_multiple_tries(spark, trie_chars):
    pages = create_local_df(
        spark, [(i, case[0]) for i, case in enumerate(CASES)], "n int, url string"
    )
    classified_df = classify_urls(
        with_clashing_columns(pages), queries.URL_RULES, max_rule_chars=trie_chars
    )
    actual = rows(classified_df, "n", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == CASES
    assert classify_urls(pages.limit(0), queries.URL_RULES).count() == 0
    assert rows(
        classify_urls(pages, [], default=BLOCK).select("verdict").distinct()
    ) == [(BLOCK,)]


host_strategy = st.text("ab.", min_size=1, max_size=4)
paths = st.just("") | st.text("xy/", max_size=4).map("/".__add__)


@given(
    st.lists(st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), host_strategy, paths)),
    host_strategy,
    paths,
)
def test_trie_lookup_matches_brute_force(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(
        ((len(r.host + r.path), r.verdict) for r in matching_rules), default=None
    )
    actual = RuleTrie.of(rules).longest_match(host, path)
    assert (actual and (len(actual[0]), actual[1])) == expected


def test_rejects_invalid_rule():
    with pytest.raises(ValueError, match="Not a URL rule"):
        RuleTrie.of([UrlRule("maybe", "net")])
