"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from tests.llm.samples import (
    assert_preserves_conflicting_columns,
    records,
    with_conflicting_columns,
)
from tests.support.comparison import assert_matches_sql, collect_sorted_rows
from tests.support.tables import make_df
from wardtalk.llm import sql
from wardtalk.llm.reports import url_verdicts
from wardtalk.llm.url_filters import GlobAutomaton, Rule, filter_urls

PAGES_SCHEMA = "page_id bigint, url string"


def glob_to_regex(glob: str) -> str:
    wildcard_regexes = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*+|.", glob)
    return "".join(
        ".*" if "**" in t else wildcard_regexes.get(t, re.escape(t)) for t in tokens
    )


@pytest.mark.parametrize("seed", range(5))
def test_automaton_with_many_states_matches_regex_reference(seed):
    rng = random.Random(seed)
    globs = ["".join(rng.choices("aabé/.*?", k=rng.randint(4, 9))) for _ in range(60)]
    globs += ["ab" * 100 + "*", ""]
    texts = ["".join(rng.choices("abé/.", k=rng.randint(0, 9))) for _ in range(2000)]
    texts += ["ab" * 100, "ab" * 99]

    match_indices = GlobAutomaton(globs).first_matches(
        pa.array(texts).cast(pa.binary())
    )

    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    assert match_indices.tolist() == [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), -1)
        for text in texts
    ]


def test_longest_site_rule_takes_precedence_over_spam_globs(spark):
    long_path = "/de/" + "x" * 50_000
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://É.example.net:80/": ("É.example.net:80", "/", None, "allow"),
        "a://b/c://example.com/de/": ("b", "/c://example.com/de/", None, "allow"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/de/",
            "block",
        ),
        "http://casino.example.org/fr/\n": (
            "casino.example.org",
            "/fr/\n",
            "org/fr/",
            "allow",
        ),
        "http://casino.example.org/de/": ("casino.example.org", "/de/", None, "block"),
        "http://example.org/casino/": ("example.org", "/casino/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    result = filter_urls(make_df(spark, PAGES_SCHEMA, enumerate(expected)))

    actual = collect_sorted_rows(result, "url", "host", "path", "rule", "verdict")
    assert {url: tuple(rest) for url, *rest in actual} == expected


def test_handles_rule_ties_duplicate_rows_and_conflicting_columns(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, "http://a.example/x")] * 2 + [(1, "http://b.example/")],
    )
    rules = [
        Rule("allow", ".a.example/?", "first"),
        Rule("block", ".?.example/x", "second"),
    ]

    result = records(
        filter_urls(with_conflicting_columns(pages, "rule", "host"), rules, "block")
    )

    assert_preserves_conflicting_columns(result)
    verdicts = [(row["rule"], row["verdict"]) for row in result]
    assert verdicts == [("first", "allow"), ("first", "allow"), (None, "block")]


def test_accepts_empty_pages_or_rules_and_rejects_invalid_verdict(spark):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://example.net/")])
    assert collect_sorted_rows(filter_urls(make_df(spark, PAGES_SCHEMA, []))) == []
    assert collect_sorted_rows(filter_urls(pages, []), "verdict") == [("allow",)]
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(pages, [Rule("deny", "**")])


def test_report_matches_sql(spark, sample_dir):
    report = url_verdicts(spark, sample_dir).drop("verdict", "glob")
    assert_matches_sql(report, sample_dir, sql.LONGEST_SITE_RULES)
