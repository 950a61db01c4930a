"""URL filters that follow redirects and canonical links.

Rules name a host and the beginning of a path.  Sites dodge them by serving the
same page from another address, so addresses that redirect to each other or name
the same canonical page are taken as one: a block that hits one of them holds
for its aliases, unless one of them is explicitly allowed.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import column
from quarry.operators.graph import connected_components
from quarry.session import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
#: Without its semicolon, ``&copy`` in an address begins a parameter.
_REFERENCE = re.compile(r"&#?\w+;")
_ABSOLUTE = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


class UrlRule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with its subdomains and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) for every page that names a canonical address or refreshes to another one.

    Relative addresses are resolved against the page's own, or the one that its ``base`` element names.
    """
    canonical, refresh, base = (F.regexp_extract(column(html), p, 1) for p in (_CANONICAL, _REFRESH, _BASE))
    found = pages.select(column(url).alias("source"), base.alias("base"), F.explode(F.array(canonical, refresh)).alias("target"))
    return found.where("target <> ''").select("source", F.udf(resolved, "string", useArrow=False)("source", "base", "target").alias("target"))


def resolved(page: str | None, base: str, link: str) -> str:
    """The address that a link in a page's markup leads to; one that cannot be resolved stays as it is."""
    base, link = (_REFERENCE.sub(lambda found: markup.unescape(found[0]), x) for x in (base, link))
    if _ABSOLUTE.match(link):
        return link
    try:
        return urljoin(urljoin(page or "", base), link)
    except ValueError:  # an address with a malformed host
        return link


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], links: DataFrame, url: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    Of the rules that fit an address the longest (host and path together) decides; an allow
    wins over an equally long block.  ``rule`` is NULL if none fits.  Then the verdict is
    ``block`` if ``links`` (source, target: redirects and canonical links, followed both ways
    and through others) joins the address to a blocked one and to no explicitly allowed one,
    else ``allow``.  An address that is NULL or has no ``://`` has an empty host and path.
    Columns with the results' names are replaced.
    """
    edges = links.select("source", "target").where("source IS NOT NULL AND target IS NOT NULL")
    groups = connected_components(edges, "source", "target").withColumnRenamed("node", "url")
    # Linked addresses count even if no page of theirs is at hand.
    members = stored(groups.select("url", "component", _decided("url", rules).alias("found")), "linked-urls")
    verdicts = members.groupBy("component").agg(
        F.max(F.col("found.verdict") == "allow").alias("allowed"), F.max(F.col("found.verdict") == "block").alias("blocked")
    )
    blocked = verdicts.where("blocked AND NOT coalesce(allowed, false)").select("component")
    aliases = stored(members.where("found IS NULL").join(blocked, "component").select("url"), "blocked-aliases")

    results = ["host", "path", "rule", "verdict"]
    own = [column(c) for c in pages.columns]
    rows = pages.select(F.struct(*own).alias("page"), column(url).alias("url"))
    rows = rows.withColumn("found", _decided("url", rules)).join(aliases.withColumn("alias", F.lit(True)), "url", "left")
    return rows.select(
        *[column(c, "page") for c in pages.columns if c not in results],
        _host("url").alias("host"),
        _path("url").alias("path"),
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("alias"), F.lit("block")), F.lit("allow")).alias("verdict"),
    )


def _host(url: str) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 1), _UPPER, _LOWER)


def _path(url: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, 2)


def _decided(url: str, rules: Sequence[UrlRule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL."""
    host, path = _host(url), _path(url)
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow"))
    return F.coalesce(
        *[
            F.when(
                ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
            )
            for r in ordered
        ],
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
