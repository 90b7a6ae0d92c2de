import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.llm.queries import SITE_RULES, classify_page_urls
from creditloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    classify_urls,
)
from creditloom.session import SizeLimitExceededError
from tests.support import collect_tuples


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abé*?#", max_size=7), max_size=60),
    st.lists(st.text("abé#", max_size=9), min_size=1),
)
def test_glob_automaton_matches_equivalent_regexes(globs, texts):
    patterns = [
        re.sub(r"\*+", "[^#]*", glob.replace("?", "[^#]")) for glob in globs
    ] + [".*"]
    expected = [
        next(i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    assert (
        GlobAutomaton(globs, 1000).first_matches(pa.array(texts)).tolist() == expected
    )


def test_applies_rules_and_handles_edge_case_rows(spark):
    # Synthetic URLs.
    cases = {
        "http://a.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, ALLOW),
        "x://É.org/fr/://net/": ("É.org", "/fr/://net/", "org/fr/", ALLOW),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", ALLOW),
        "http://casino.org/de/": ("casino.org", "/de/", None, BLOCK),
        f"http://{'a.' * 10_000}net/": (f"{'a.' * 10_000}net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = spark.createDataFrame(
        list(enumerate(cases)) * 2, "page_id int, url string"
    ).withColumn("rule", F.lit(1))
    classified_df = classify_urls(pages, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert collect_tuples(classified_df) == [
        (i, *case) for i, case in enumerate(cases.values()) for _ in range(2)
    ]
    assert classify_urls(pages.limit(0), SITE_RULES).count() == 0
    assert classify_urls(pages, [], []).where("verdict = 'allow'").count() == 26


def test_block_rule_takes_precedence_on_equal_length(spark):
    pages = spark.createDataFrame([("http://ab.org/",)], "url string")
    assert (
        classify_urls(pages, [UrlRule(ALLOW, "ab.org"), UrlRule(BLOCK, "A?.org")])
        .first()
        .rule
        == "A?.org"
    )
    with pytest.raises(SizeLimitExceededError):
        classify_urls(pages, SITE_RULES, max_states=10)


def test_every_page_gets_longest_matching_rule(spark, medium_root):
    rows = classify_page_urls(spark, medium_root).collect()
    for row in rows:
        matching = [
            r
            for r in SITE_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        longest = max(matching, key=lambda rule: len(rule.name), default=None)
        fallback = (None, BLOCK if row.fallback_rule else ALLOW)
        assert (row.rule, row.verdict) == (
            (longest.name, longest.verdict) if longest else fallback
        )
    assert len(rows) == 250
