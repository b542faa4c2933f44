"""Address rules and shared decisions on small made-up tables."""

import random
import re

from posrisk.llm.url_rules import RULES, judge_pages, page_verdicts


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_on_all_pages(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id])
        assert r.rule is None or r.verdict == RULES[r.rule]


def test_aliases_take_over_decisions(spark):
    link = '<LINK href="{}" rel="canonical">'
    rows = [
        (1, "http://a.net/es/1", None),
        (2, "http://b.org/x", link.format("https://a.net/es/1")),
        (3, "http://c.org/y", '<meta http-equiv="refresh" content="0; url=http://b.org/x">'),
        (4, "http://www.d.org/p.html?utm_source=q", link.format("http://e.net/fr/1")),
        (5, "http://e.net/fr/1", ""),
        (6, "HTTP://M.D.org/p/", None),
        (7, "http://shop.com/ok", link.format("http://m.d.org/p/")),
        (8, None, None),
        (9, "no address", None),
        (10, "http://", None),
        (11, "http://f.org/z#top", None),
        (11, "http://f.org/z#top", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_pages(pages).collect()}
    blocked = {1, 2, 3, 5}
    assert got == {i: "block" if i in blocked else "allow" for i in range(1, 12)}
    moved = spark.createDataFrame([("http://f.org/z", "http://a.net/es/1"), (None, "x")], "source string, target string")
    got = {r.page_id: r.verdict for r in judge_pages(pages, redirects=moved).collect()}
    assert got[11] == "block"
    assert judge_pages(pages.limit(0)).count() == 0


def test_links_within_a_site_and_redirectors(spark):
    canonical, moved = '<link rel=canonical href="{}">', '<meta http-equiv=refresh content="0; url={}">'
    rows = [
        (1, "http://r.org/out?u=1", moved.format("http://shop.com/")),
        (2, "http://r.org/out?u=2", moved.format("http://a.net/es/2")),
        (3, "http://r.org/out?u=3&amp=1", None),
        (4, "http://a.net/de/x", moved.format("/es/1")),
        (5, "http://a.net/de/deep/x", canonical.format("../../es/./2")),
        (6, "http://a.net/de/y?z=1", canonical.format("?z=2&amp;utm_id=5")),
        (7, "http://a.net/de/y?z=2", moved.format("//a.net/fr/1")),
        (8, "http://a.net/de/z", canonical.format("#top") + moved.format("mailto:x")),
        (9, "http://a.net", moved.format("es/3")),
    ]
    rows += [(10 + i, f"http://a.net/{path}", None) for i, path in enumerate(["es/1", "es/2", "es/3", "fr/1"])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id for r in judge_pages(pages).collect() if r.verdict == "block"}
    assert got == {2, 4, 5, 6, 7, 9, 10, 11, 12, 13}


def test_decisions_on_random_links(spark):
    """Every page takes over what is decided anywhere in its part of a random graph."""
    rng = random.Random(5)
    url = lambda i: f"http://{'shop.com/' if i % 19 == 0 else 'a.net/es/' if i % 7 == 0 else 'b.org/'}{i}"
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    group = list(range(120))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    pages = spark.createDataFrame([(i, url(i), None) for i in range(120)], "page_id long, url string, html string")
    moved = spark.createDataFrame([(url(a), url(b)) for a, b in links], "source string, target string")
    for r in judge_pages(pages, redirects=moved).collect():
        same = [i for i in range(120) if group[i] == group[r.page_id]]
        allowed, blocked = any(i % 19 == 0 for i in same), any(i % 19 and i % 7 == 0 for i in same)
        own = r.page_id % 19 == 0 or r.page_id % 7 == 0
        want = ("allow" if r.page_id % 19 == 0 else "block") if own else "block" if blocked and not allowed else "allow"
        assert r.verdict == want
