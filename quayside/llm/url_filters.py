"""URL filters that follow redirects.

Rules block or allow a host with its subdomains below a path.  A page
without a rule of its own is blocked if it is an alias of a blocked one:
pages are aliases if redirects or canonical links connect them, over any
number of steps.  An explicit allow rule always holds for its page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.session import read_table

# Verdict, then host and path prefix.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host in lower case: from the first ``://`` up to ``/``, ``?``, ``#`` or
    the end; empty for a null or a text without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_url(url: Column) -> Column:
    """Address that sites redirect a URL's usual variants to: https, no
    ``www.`` or ``m.``, no fragment, tracking parameters, ``index.html`` or
    closing slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    wanted = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(
        "^(utm_[^=]*|ref|fbclid|gclid)(=|$)")), "&")
    return F.concat(F.lit("https://"), F.regexp_replace(url_host(url), r"^(www|m)\.(?=.*\.)", ""),
                    F.regexp_replace(url_path(url), r"(/index\.html?)?/*$", ""),
                    F.when(wanted == "", "").otherwise(F.concat(F.lit("?"), wanted)))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps carried out."""
    return F.array_join(F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))), "/")


def full_url(url: Column, target: Column) -> Column:
    """Address that a link with ``target`` leads to from the page ``url``; null
    for an empty one, a place on the same page and schemes like ``mailto:``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?:)//", 1)
    site = F.concat(scheme, F.lit("//"), url_host(url))
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_replace(F.when(url_path(url) == "", "/").otherwise(url_path(url)), r"[^/]*$", "")
    return (F.when((target == "") | target.startswith("#"), None)
            .when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("/"), F.concat(site, without_dots(path), rest))
            .when(target.startswith("?"), F.concat(site, url_path(url), target))
            .otherwise(F.concat(site, without_dots(F.concat(folder, path)), rest)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Edges from each page's URL to where it redirects: its plain form, its
    canonical link and its refresh target (columns src, dst)."""
    url, html = F.col(url_col), F.col(html_col)
    link = F.regexp_extract(html, r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)", 1)
    canonical = F.regexp_extract(link, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    meta = F.regexp_extract(html, r"(?is)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)", 1)
    refresh = F.regexp_extract(meta, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.where(url.contains("://")).select(url.alias("src"), canonical.alias("canonical"), refresh.alias("refresh"))
    seen = found.select("src", F.explode(F.array_compact(F.array(
        "src", full_url(F.col("src"), F.col("canonical")), full_url(F.col("src"), F.col("refresh"))))).alias("seen"))
    return seen.select("src", F.explode(F.array("seen", plain_url(F.col("seen")))).alias("dst")).where("src <> dst")


def matching_rules(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Longest rule that fits each row's ``host`` and ``path``, if any
    (columns of ``urls``, then rule and ruled).  ``urls`` must be distinct."""
    listed = [(verdict, rule, *rule.partition("/")[::2]) for verdict, rule in rules]
    table = urls.sparkSession.createDataFrame(
        [(v, rule, host, "/" + path) for v, rule, host, path in listed],
        "ruled string, rule string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    most = max((host.count(".") + 1 for _, _, host, _ in listed), default=1)
    ends = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(most)), lambda n: F.array_join(
        F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")))
    fits = urls.withColumn("rule_host", F.explode(ends)).join(table, "rule_host").where(
        F.col("path").startswith(F.col("rule_path")))
    best = fits.groupBy("url").agg(F.max_by(F.struct("rule", "ruled"), F.length("rule")).alias("best"))
    return urls.join(best.select("url", "best.*"), "url", "left")


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Rule and verdict for each page (page_id, host, path, rule, verdict, alias_of).

    ``links`` has columns src and dst.  Every URL in it can carry a block to
    its aliases, whether it has a page or not.  ``alias_of`` is the component's
    number, null without links.  URLs are judged once each, so repeated rows
    get the same verdict.  A null URL has no host, rule or alias: allowed.
    """
    wanted = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    nodes = links.select(F.xxhash64("src").alias("a"), F.xxhash64("dst").alias("b"))
    groups = connected_components(nodes)
    urls = wanted.select("url").union(links.select("src")).union(links.select("dst")).where(
        "url IS NOT NULL").distinct()
    urls = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = matching_rules(urls, rules).withColumn("node", F.xxhash64("url")).join(groups, "node", "left")
    # A URL without links is a group of its own, so that these don't meet in one task.
    ruled = ruled.withColumn("group", F.coalesce("component", "node"))
    blocked = ruled.where("ruled = 'block'").select("group").distinct().withColumn("alias_blocked", F.lit(True))
    verdicts = ruled.join(blocked, "group", "left").select(
        "url", "host", "path", "rule", F.col("component").alias("alias_of"),
        F.coalesce("ruled", F.when(F.col("alias_blocked"), "block"), F.lit("allow")).alias("verdict"))
    none = F.lit("")
    return wanted.join(verdicts, "url", "left").select(
        "page_id", F.coalesce("host", none).alias("host"), F.coalesce("path", none).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), "alias_of")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter verdict of every crawled page."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, page_links(pages))
