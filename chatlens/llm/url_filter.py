"""Which pages to keep by their address, with decisions carried over to aliases.

Block and allow rules name a host, with all its subdomains, and the beginning of
a path.  A blocked page often has other addresses: without ``www.``, with
tracking parameters, behind a redirect, or named as its own canonical address.
Redirects and canonical links are edges between addresses; a block decision
reaches every address of a connected component, unless one of them is allowed
by a rule.  Everything here is DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.common import connected_components, read_columns, stored

# (verdict, host, beginning of the path); the longest rule that fits decides.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*&?"


def host_of(url: str | Column) -> Column:
    """Host with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: str | Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def plain_address(url: str | Column) -> Column:
    """One spelling for addresses that lead to the same page."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(/index)?\.html?$|/+$", "")
    query = F.regexp_replace(F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), _TRACKING, ""),
                             r"[?&]$", "")
    return F.when(url.contains("://"), F.concat(host, F.when(path == "", F.lit("/")).otherwise(path), query))


def resolved(target: str, source: str) -> Column:
    """The full address of a link on the page ``source``."""
    link, page = F.col(target), F.regexp_replace(source, r"(?s)[?#].*$", "")
    root = F.regexp_extract(page, r"(?s)^(.*?://[^/]*)", 1)
    folder = F.concat(root, F.regexp_extract(page, r"(?s)^.*?://[^/]*(.*/)?", 1))
    folder = F.when(folder == root, F.concat(root, F.lit("/"))).otherwise(folder)
    full = (F.when(link.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
            .when(link.startswith("/"), F.concat(root, link))
            .when(link.rlike("^[?#]"), F.concat(page, link))
            .otherwise(F.concat(folder, link)))
    # Steps "." and ".." of the path are walked.
    path = F.regexp_replace(path_of(full), r"/(\.\.?)$", "/$1/")
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(path.rlike(r"/\.\.?/"), F.concat(
        F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), F.array_join(steps, "/"),
        F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1))).otherwise(full)


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)`` of the canonical links and redirects that pages state in their HTML."""
    tag = F.explode(F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    return (pages.select(F.col("url").alias("source"), tag.alias("target")).where("target <> ''")
            .withColumn("target", resolved("target", "source")))


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``verdict`` of the longest rule that fits (else null).

    A rule fits its host and the hosts below it where the path starts with the
    rule's.  Of rules equally long, an allowing one wins.
    """
    out = urls.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    rule = verdict = F.lit(None).cast("string")
    ranked = sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), r[0] == "allow"))
    for decision, host, path in ranked:
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule = F.when(fits, F.lit(host + path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return out.withColumn("rule", rule).withColumn("verdict", verdict)


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Block or allow every page: by its own rule, else by what its aliases are.

    ``pages`` has ``page_id`` and ``url``, ``links`` has ``source`` and ``target``
    addresses.  Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``alias_of``, the smallest address of the page's component.  Pages whose
    aliases decide nothing are allowed, as are null and broken addresses.
    """
    links = links.select("source", "target", plain_address("source").alias("left"),
                         plain_address("target").alias("right")).dropna()
    aliases = connected_components(links, native=True)
    judged = match_rules(pages.select("page_id", "url"), rules).withColumn("node", plain_address("url"))
    judged = (judged.join(aliases, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    # The addresses that decide: those of pages and both ends of links, as written and in plain spelling.
    ends = (links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
            .withColumn("node", plain_address("url")).join(aliases, "node", "left")
            .select(F.coalesce("component", "node").alias("component"), "url"))
    named = match_rules(
        ends.unionByName(aliases.select("component", F.concat(F.lit("://"), "node").alias("url")))
        .unionByName(judged.select("component", F.concat(F.lit("://"), "node").alias("url"))), rules)
    decided = (named.select("component", "verdict").unionByName(judged.select("component", "verdict"))
               .where("verdict is not null and component is not null")
               .groupBy("component").agg(F.min("verdict").alias("alias_verdict")))  # "allow" comes first
    return (judged.join(decided, "component", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
                    F.col("component").alias("alias_of")))


def judge_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page, with the aliases that pages name themselves."""
    pages = read_columns(spark, root, "pages", "page_id", "url", "html")
    return judge_pages(pages, stored(page_links(pages), "page_links"))
