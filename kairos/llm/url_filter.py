"""Allow and block decisions for URLs, carried over to their aliases.

A short list of rules decides what its hosts and paths cover.  Pages that no
rule covers follow their aliases: pages joined by redirects and canonical links
are one equivalence class, and a block decision for one member holds for all,
unless a rule explicitly allows a member.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from kairos.llm.components import connected_components
from kairos.llm.tables import keep, lower_ascii


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that covers a host and path, as a struct of ``rule`` and ``verdict``; else null.

    The rules become one expression, which suits policies of up to a few hundred rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def address(url: Column) -> Column:
    """The URL without scheme and fragment, its host in lower case: http and https are one address."""
    rest = F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1)
    return F.concat(F.lit("//"), url_host(url), F.when(rest == "", "/").otherwise(rest))


def _absolute(link: Column, url: Column) -> Column:
    """A link as it is followed from the page at ``url``."""
    folder = F.regexp_extract(url_path(url), "^(.*/)[^/]*$", 1)
    here = F.concat(F.lit("http://"), url_host(url))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("/"), F.concat(here, link))
            .otherwise(F.concat(here, F.when(folder == "", "/").otherwise(folder), link)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects (meta refresh) and canonical links found in the pages' html, as ``from_url`` and ``to_url``."""
    canonical = F.regexp_extract(F.regexp_extract("html", _LINK, 0), _HREF, 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _TARGET, 1)
    found = pages.select("url", F.explode(F.array(canonical, refresh)).alias("link")).where("link <> ''")
    return found.select(F.col("url").alias("from_url"), _absolute(F.col("link"), F.col("url")).alias("to_url"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, links: DataFrame | None = None) -> DataFrame:
    """Judge every page by its URL and its aliases.

    Reads ``page_id``, ``url`` and ``html``; ``links`` (``from_url``,
    ``to_url``) adds redirects from elsewhere, such as a crawler's log.
    Returns per row ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``alias_of`` (the first address of its class, null
    without aliases).  A page under a rule has the rule's verdict.  Any other
    is allowed, unless its class has a blocked address and no allowed one.  A
    URL that is null or has no ``://`` has an empty host and path and no aliases.
    """
    judged = pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
                          F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    edges = page_links(pages)
    if links is not None:
        edges = edges.unionByName(links.select("from_url", "to_url"))
    edges = edges.where("instr(from_url, '://') > 0 and instr(to_url, '://') > 0")
    edges = edges.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b"))
    aliases = connected_components(edges)
    url = F.concat(F.lit("http:"), F.col("vertex"))
    own = matching_rule(url_host(url), url_path(url), rules)["verdict"]
    classes = aliases.withColumn("own", own).groupBy("component").agg(
        F.coalesce(F.bool_or(F.col("own") == "allow"), F.lit(False)).alias("allowed"),
        F.coalesce(F.bool_or(F.col("own") == "block"), F.lit(False)).alias("blocked"))
    aliases = keep(aliases.join(keep(classes), "component").select(
        F.col("vertex").alias("address"), F.col("component").alias("alias_of"), (F.col("blocked") & ~F.col("allowed")).alias("blocks")))
    known = F.when(F.instr("url", "://") > 0, address(F.col("url")))
    method = F.when(F.col("blocks"), "block").otherwise("allow")
    return (judged.withColumn("address", known).join(aliases, "address", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce(F.col("found.verdict"), method).alias("verdict"), "alias_of"))
