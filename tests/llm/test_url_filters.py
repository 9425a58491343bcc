"""URL filters and connected components against small searches by hand."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.url_filters import RULES, full_url, judge_urls, page_links, page_verdicts


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 200 + i) for i in range(50)]
    edges += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)] + [(3, 3), (None, 4), (5, None)]
    lowest = {x: x for e in edges if None not in e and e[0] != e[1] for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in lowest and b in lowest and a != b and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                changed = True
    df = spark.createDataFrame(edges * 2, "src long, dst long")
    rows = connected_components(df).collect()
    assert {r.node: r.component for r in rows} == lowest and len(rows) == len(lowest)
    assert connected_components(df.limit(0)).count() == 0


def judged(url):
    url = url or ""
    rest = url.partition("://")[2]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    tail = rest[end:]
    path = tail[:min((tail.find(c) for c in "?#" if c in tail), default=len(tail))]
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES
            if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    return host, path, max(fits)[1:] if fits else (None, None)


# Pages made up for the test.
PAGES = [
    (1, "http://EXAMPLE.com/en/a", None), (2, "https://www.example.com/en/a?x", ""), (3, None, None), (4, "no scheme", "x"),
    (5, "http://x.net/es/b", "<p>"), (6, "https://mirror.org/b", '<LINK href="http://x.net/es/b" rel=canonical>'),
    (7, "http://short.org/1", '<meta http-equiv="refresh" content="0; url=https://mirror.org/b">'),
    (8, "https://ok.com/2", '<link rel="canonical" href="http://x.net/es/b">'), (9, "ftp://net/es/", None),
    (10, "http://x.com", None), (11, "http://mirror.org/c", "<link rel='canonical' href='/d'>"), (5, "http://x.net/es/b", "<p>"),
    (15, "https://rel.org/a/b/c.html?x=1", "<link rel=canonical href='../../es/b?q=1'>"),
    (16, "https://rel.org/es/", '<META content="5; URL=./b?q=1" http-equiv=refresh>'), (17, "https://rel.org/es/b?q=1",
     '<link rel=canonical href="http://x.net/es/b">'), (18, "https://rel.org/z", "<link rel=canonical href='mailto:a@x.net'>"),
    (12, "http://a.b\nc.net/fr/?q#://", None), (13, "http://" + "a." * 5000 + "net/fr/", None), (14, "http://?", None),
]


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, verdict string")
    got = judge_urls(pages, page_links(pages)).collect()
    assert len(got) == len(PAGES)
    urls = {p[0]: p[1] for p in PAGES}
    for r in got:
        host, path, (rule, verdict) = judged(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if r.page_id in (6, 7, 15, 16, 17) else "allow"))
    assert judge_urls(pages.limit(0), page_links(pages.limit(0))).count() == 0


def test_links_lead_where_a_browser_goes(spark):
    page = "http://a.org/x/y/z.html?k=1#top"
    targets = ["n.html", "../n", "./n/./m", "../../../n", "?p=2", "/r/../s?b#c", "//b.org/t", "https://c.org", "#here", "", "mailto:x@y.z"]
    rows = spark.createDataFrame([(page, t) for t in targets], "url string, target string")
    want = [urljoin(page, t) for t in targets[:8]] + [None] * 3
    assert [r[0] for r in rows.select(full_url(F.col("url"), F.col("target"))).collect()] == want


def test_every_page_has_its_rule(spark, sf_dir):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url").collect()}
    rows = page_verdicts(spark, sf_dir).collect()
    assert len(rows) == len(urls)
    assert all((r.host, r.path, r.rule) == (*judged(urls[r.page_id])[:2], judged(urls[r.page_id])[2][0]) for r in rows)
