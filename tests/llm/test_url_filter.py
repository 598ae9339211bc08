"""Tests for URL rule matching, link resolution and block propagation. All URLs are fictitious."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, concat_ws

from tests.llm.support import make_dirty_df
from tests.support import collect_by_key, create_df, collect_sorted_rows
from tightknit.llm.queries import SCHEMAS, URL_RULES
from tightknit.llm.url_filter import classify_urls
from tightknit.llm.urls import resolve_url

pytestmark = pytest.mark.usefixtures("no_python")


def run_url_filter(spark, pages, rules=URL_RULES, redirects=()):
    pages_df = create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    rules = create_df(spark, rules, "host string, path string, verdict string")
    redirects_df = create_df(spark, redirects, "url string, target string")
    return [
        row[1:]
        for row in collect_sorted_rows(
            classify_urls(make_dirty_df(pages_df, "page_id"), rules, redirects_df)
        )
    ]


def make_canonical_link_html(url):
    return f'<html><LINK href="{url}" REL=Canonical>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://M.Example.NET/en/x?q=/#f": (
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net?u=http://x/y": ("É.net", "", None, "allow"),
        "http://tie.io/a": ("tie.io", "/a", "tie.io", "allow"),
        f"x://{'a.' * 10**5}org/fr/": (
            f"{'a.' * 10**5}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("tie.io", None, "block"),
        ("TIE.io", "", "allow"),
        (None, "", "block"),
    ]
    actual = run_url_filter(spark, [(url, None) for url in cases], rules * 2)
    assert [row[:4] for row in actual] == list(cases.values())


@pytest.mark.usefixtures("either_plan")
def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(spark):
    meta_refresh = "<meta content='0; URL=../a?utm_source=x' http-equiv='Refresh'>"
    blocked_link = make_canonical_link_html("http://spam.net/x")
    pages = {
        ("http://one.io/a", "x" * 10**6 + make_canonical_link_html("//spam.net/x")): (
            "block",
            "spam.net/x",
        ),
        ("https://one.io/b/c", meta_refresh): ("block", "spam.net/x"),
        ("https://ONE.io:443/a#top", None): ("block", "spam.net/x"),
        ("http://short.io/9", ""): ("block", "spam.net/x"),
        ("http://one.io/a?page=2", f"<!-- {blocked_link} --><script>{blocked_link}"): (
            "allow",
            None,
        ),
        ("http://two.io/", make_canonical_link_html("http://example.net/en/")): (
            "allow",
            None,
        ),
        ("http://example.net/en/", make_canonical_link_html("http://ads.net/")): (
            "allow",
            None,
        ),
        ("http://ads.net/", make_canonical_link_html("http://two.io")): ("block", None),
        (None, blocked_link): ("allow", None),
    }
    redirects = [
        (f"http://short.io/{hop + 1}", f"http://short.io/{hop}") for hop in range(9)
    ]
    redirects += [("http://short.io/0", "http://one.io/b/c"), ("http://two.io/", None)]
    actual = run_url_filter(spark, pages, redirects=redirects)
    assert [row[3:] for row in actual] == list(pages.values())


def test_url_resolution_matches_urljoin(spark):
    links = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../../../g",
        "ftp://x/y",
    ]
    rows = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    links_df = create_df(spark, rows, "base string, link string")
    resolved_df = links_df.select(
        concat_ws(" ", "base", "link"), resolve_url(col("base"), col("link"))
    )
    assert collect_by_key(resolved_df) == {
        f"{base} {link}": urljoin(base, link) for base, link in rows
    }


def test_handles_empty_tables(spark):
    assert run_url_filter(spark, []) == []
    assert run_url_filter(spark, [("http://a.net/", "")], rules=[]) == [
        ("a.net", "/", None, "allow", None)
    ]
