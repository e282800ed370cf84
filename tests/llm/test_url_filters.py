from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytolake.llm import url_filters
from cytolake.llm.queries import SITE_VERDICTS, url_verdicts
from cytolake.llm.url_filters import (
    canonicalize_address,
    file_type_rules,
    filter_urls,
    host_word_rules,
    site_rules,
)
from cytolake.llm.wildcards import GlobAutomaton
from tests.llm.corpus import create_df, sort_rows
from tests.support import collect_sorted_tuples

WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def glob_to_regex(glob):
    return "".join(
        WILDCARDS.get(token, re.escape(token[-1]))
        for token in re.findall(r"\*\*|\\.|.", glob)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("aé/*?\\", max_size=7), max_size=40),
    st.lists(st.text("aé/*", max_size=8), max_size=20),
)
def test_glob_automaton_matches_regex_reference(globs, texts):
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.fullmatch(text)), None)
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_thousands_of_patterns_across_word_boundaries():
    automaton = GlobAutomaton(
        [f"*.site{i}.org/{'x' * (i % 90)}**" for i in range(2_000)]
    )
    urls = [f".www.site{i}.org/{'x' * 45}" for i in range(0, 2_000, 7)]
    expected = [i if i % 90 <= 45 else None for i in range(0, 2_000, 7)]
    assert automaton.first_match(pa.array(urls)).to_pylist() == expected


def test_filters_urls_without_canonicalization(spark):
    # Synthetic test cases: (url, host, path, rule, verdict).
    cases = [
        (
            "https://WWW.Example.com/en/1?x#y",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com?u=/en/", "example.com", "", None, "allow"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("x://net/fr/", "net", "/fr/", "net/fr/", "block"),
        ("http://a.org/b.net/es/://c", "a.org", "/b.net/es/://c", None, "allow"),
        (
            "http://m.casino-win.org",
            "m.casino-win.org",
            "",
            "host word casino",
            "block",
        ),
        ("http://casino.com/", "casino.com", "/", "com/", "allow"),
        ("http://occasinos.org/.casino.", "occasinos.org", "/.casino.", None, "allow"),
        (
            f"http://a.org/{'é/' * 9_000}.exe",
            "a.org",
            f"/{'é/' * 9_000}.exe",
            "file type exe",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/")),
    ]
    rules = (
        site_rules(SITE_VERDICTS)
        + host_word_rules("block", ["casino"])
        + file_type_rules("block", ["exe"])
    )
    pages_df = create_df(spark, cases, url=pa.string()).withColumns(
        {"host": F.lit(1), "_fields": F.lit(2)}
    )
    result_df = filter_urls(pages_df, rules, as_written=True)
    assert collect_sorted_tuples(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert collect_sorted_tuples(
        filter_urls(pages_df, [], default="block").select("rule", "verdict").distinct()
    ) == [(None, "block")]
    assert collect_sorted_tuples(filter_urls(pages_df.limit(0), rules)) == []


def test_equivalent_urls_cannot_bypass_block_rule(strained):
    # Synthetic URLs; the credentials embedded in one of them are fake.
    equivalent_urls = [
        "http://example.com/en/1",
        "https://EXAMPLE.com.:443/en/1",
        "http://www.example.com:nothing@example.com/en/1",
        "http://%45xample.com/%65%6e/1",
        "http://example.com//en/./1",
        "http://example.com/de/%2E%2E/../en/1",
        "http://example.com\\en\\1",
        f"http://example.com/{'a/../' * 50_000}en/1",
    ]
    other_urls = [
        "http://example.com",
        "http://example.com/en%2F1",
        "http://example.com/en/..",
        "x://example.com/en",
    ]
    cases = [(url, "example.com/en/") for url in equivalent_urls] + [
        (url, "com/") for url in other_urls
    ]
    cases += [
        ("http://[::1]:80/A.EXE", "file type exe"),
        ("http://example.com@a.org/en/", None),
        (None, None),
    ]
    rules = site_rules(SITE_VERDICTS) + file_type_rules("block", ["exe"])
    assert collect_sorted_tuples(
        filter_urls(create_df(strained, cases, url=pa.string()), rules), "url", "rule"
    ) == sort_rows(cases)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("aé2e./\\%:@\n", max_size=9).map(".".__add__), max_size=9))
def test_batch_canonicalization_skips_only_canonical_addresses(addresses):
    actual = url_filters._canonicalize_addresses(pa.array(addresses, pa.string()))
    assert actual.to_pylist() == [
        canonicalize_address(address) for address in addresses
    ]


def test_url_verdicts_reports_site_only_if_raw_url_matches(spark, tmp_path):
    # Synthetic URLs.
    urls = [
        "http://a.net/es/",
        "http://a.net:80/es/",
        "http://casino.com/",
        "http://c%61sino.org",
        None,
    ]
    pages_df = create_df(
        spark, list(enumerate(urls)), page_id=pa.int64(), url=pa.string()
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert collect_sorted_tuples(url_verdicts(spark, str(tmp_path))) == [
        (0, "a.net", "/es/", "net/es/", "block", "net/es/"),
        (1, "a.net:80", "/es/", None, "block", "net/es/"),
        (2, "casino.com", "/", "com/", "allow", "com/"),
        (3, "c%61sino.org", "", None, "block", "host word casino"),
        (4, "", "", None, "allow", None),
    ]
