"""Verdicts on web addresses, over addresses made up for the tests."""

from __future__ import annotations

import random

from starledger.llm import url_filter


def test_parts_and_rules(spark):
    expected = {
        "https://Blog.Example.NET/en/a?b=/x#c": ("blog.example.net", "/en/a", "example.net/en/", "allow"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.com/de/1": ("myexample.com", "/de/1", None, None),
        "x://example.com/de/?q": ("example.com", "/de/", "example.com/de/", "block"),
        "https://a.org/fr/://b.net/": ("a.org", "/fr/://b.net/", "org/fr/", "allow"),
        "https://net#/": ("net", "", None, None),
        "http://É.Org/\n/fr/": ("É.org", "/\n/fr/", None, None),
        "://": ("", "", None, None),
        "example.net/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "extra", 2.0) for i, url in enumerate(expected)], "page_id long, url string, host string, score double")
    rows = url_filter.judge_urls(pages).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"]) for r in rows] == [e[:3] for e in expected.values()]
    assert all(r["verdict"] == e[3] if e[3] else r["verdict"] in ("allow", "block") for r, e in zip(rows, expected.values(), strict=True))


def test_learns_parts_of_names(spark):
    draw = random.Random(4)

    def address(bad: bool) -> tuple[str, str, bool]:
        name = "".join(draw.choices("abcdefghijklmnop", k=4))
        return f"{name}{'casino' if bad else 'school'}.test", f"/{draw.randrange(10**6)}", bad

    known, others = ([address(i % 2 == 0) for i in range(n)] for n in (400, 200))
    model = url_filter.fit_urls(spark.createDataFrame([*known, (None, "/", True)], "host string, path string, blocked boolean"))
    scores = {(r["host"], r["path"]): r["score"] for r in url_filter.score_urls(spark.createDataFrame(others, "host string, path string, blocked boolean"), model).collect()}
    assert sum((scores[host, path] > 0.5) == bad for host, path, bad in others) >= 196


def test_without_labelled_or_any_addresses(spark):
    pages = spark.createDataFrame([(None, "https://a.test/"), (1, "https://a.test/"), (1, "https://a.test/")], "page_id long, url string")
    assert [(r["verdict"], r["score"]) for r in url_filter.judge_urls(pages).collect()] == [("allow", 0.5)] * 3
    assert url_filter.judge_urls(pages.filter("false")).count() == 0
