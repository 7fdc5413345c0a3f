"""URL filters: path rules first, then trust that spreads over links between hosts.

Hosts with allowed pages are trusted seeds, and trust follows their links as in
a personalised PageRank.  Hosts with blocked pages are distrusted seeds, and
distrust runs against the links, to those that link to them.  A host whose
distrust outweighs its trust is blocked.  Everything is DataFrame work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.sources.staging import stage


class UrlRule(NamedTuple):
    """A host with its subdomains, the start of a path, and what becomes of it."""

    host: str
    path: str
    verdict: str


TOLERANCE = 1e-6
LINK = r"""(?i)\shref\s*=\s*["']?(https?://[^\s"'<>]+)"""


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other characters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end, else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def spread(links: DataFrame, seeds: DataFrame, stay: float) -> DataFrame:
    """Personalised PageRank ``(host, mass)`` from ``seeds`` over ``(source, target, share)``.

    Each round passes ``1 - stay`` of a host's mass along its links in equal
    parts and adds ``stay`` of the seeds' own; the mass of hosts without links
    ends there.  Mass only grows, so the growth of its sum tells what is still
    under way; the rounds end when that is below ``TOLERANCE`` for all hosts together.
    """
    start = seeds.select("host", (F.col("mass") * stay).alias("mass"))
    mass, total = start, 0.0
    while True:
        for _ in range(4):
            moved = links.join(mass.withColumnRenamed("host", "source"), "source").select(
                F.col("target").alias("host"), (F.col("mass") * F.col("share") * (1 - stay)).alias("mass")
            )
            mass = start.unionByName(moved).groupBy("host").agg(F.sum("mass").alias("mass"))
        mass, before = stage(mass, "mass"), total
        total = mass.agg(F.sum("mass")).first()[0] or 0.0
        if total - before < TOLERANCE:
            return mass


def _shares(links: DataFrame, source: str, target: str) -> DataFrame:
    degree = links.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("_degree"))
    sides = links.select(F.col(source).alias("source"), F.col(target).alias("target"))
    return sides.join(degree, "source").select("source", "target", (1 / F.col("_degree")).alias("share"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], stay: float = 0.15) -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` of each page.

    The verdict is that of the longest rule for the url; without one, the page
    is blocked if its host has more distrust than trust.  Seeds weigh by the
    share of a host's pages that the rules allow or block.  Pages without a url
    have an empty host and path, no rule, and are allowed; repeated rows are
    judged alike.  Pages without html have no links.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("_found.verdict")
    hosts = judged.filter("host <> ''").groupBy("host").agg(
        F.avg((F.coalesce(verdict, F.lit("")) == "allow").cast("double")).alias("allowed"),
        F.avg((F.coalesce(verdict, F.lit("")) == "block").cast("double")).alias("blocked"),
    )
    hosts = stage(hosts, "hosts")
    targets = F.explode(F.array_distinct(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1))))
    links = pages.select(url_host(F.col("url")).alias("a"), targets.alias("_url")).select(
        "a", url_host(F.col("_url")).alias("b")
    )
    links = stage(links.filter("a <> '' AND b <> '' AND a <> b").distinct(), "host_links")
    trust = spread(_shares(links, "a", "b"), hosts.filter("allowed > 0").select("host", F.col("allowed").alias("mass")), stay)
    distrust = spread(_shares(links, "b", "a"), hosts.filter("blocked > 0").select("host", F.col("blocked").alias("mass")), stay)
    scored = hosts.select("host").join(trust.withColumnRenamed("mass", "trust"), "host", "left").join(
        distrust.withColumnRenamed("mass", "distrust"), "host", "left"
    )
    scored = stage(scored.fillna(0.0), "host_trust")
    own = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return judged.join(scored, "host", "left").select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"), F.coalesce(verdict, own).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
