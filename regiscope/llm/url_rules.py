"""Allow and block rules for web pages, carried over to their aliases.

A page is judged by the longest rule that fits its address.  Pages without a fitting rule follow
their aliases: redirects and canonical links tie addresses together, and if a rule blocks any of
them, it blocks the pages of the whole group.  A page that a rule allows stays allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.llm.components import connected_components
from regiscope.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)([^#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*['"]?([^"'\s>]+)"""


def part(url: Column, group: int) -> Column:
    """1: host, 2: path, 3: query; empty for NULL and for addresses without ``://``."""
    found = F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))
    return F.translate(found, UPPER, LOWER) if group == 1 else found


def address(url: Column) -> Column:
    """What two spellings of one page share: no scheme, no fragment; NULL without a host."""
    host = part(url, 1)
    return F.when(host != "", F.concat(host, part(url, 2), part(url, 3)))


def resolved(link: Column, url: Column) -> Column:
    """A link found on the page at ``url`` as a whole address; NULL for an empty link."""
    root = F.concat(F.lit("http://"), part(url, 1))
    folder = F.regexp_extract(part(url, 2), "(?s)^(.*/)", 1)
    return (
        F.when(link == "", None)
        .when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule for the host (or a parent domain) and path, and its verdict; NULL if none fits.

    ``rules`` are (verdict, host/path) pairs of a hand-kept list, so they are part of the expression.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    Aliases come from canonical links and refresh redirects in ``html`` and from ``redirects``
    (source, target), such as a crawl log.  Without a rule and without a blocked alias the verdict
    is allow.  NULL addresses and those without ``://`` have an empty host and path and no alias.
    """
    url, html = F.col("url"), F.col("html")
    linked = pages.where(html.rlike("(?i)canonical|refresh")).select(
        "url", F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))).alias("link")
    )
    edges = linked.select(url.alias("source"), resolved(F.col("link"), url).alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    edges = staged(edges.where(address(F.col("source")) != address(F.col("target"))).distinct(), "aliases")
    ends = edges.select(F.explode(F.array("source", "target")).alias("url"))
    known = ends.select(address(url).alias("node"), fitting_rule(part(url, 1), part(url, 2), rules)[1].alias("verdict"))
    groups = connected_components(edges.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b")))
    blocked = groups.join(known.where("verdict = 'block'").select("node").distinct(), "node").select("component").distinct()
    tainted = groups.join(blocked, "component").select(F.col("node").alias("tainted"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", address(url).alias("node"), part(url, 1).alias("host"), part(url, 2).alias("path"))
    judged = judged.withColumns({"rule": rule, "own": verdict}).join(tainted, F.col("node") == F.col("tainted"), "left")
    inherited = F.when(F.col("tainted").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("own", inherited).alias("verdict"))
