"""URL filters: allow and block rules, extended to other hosts over the links between them.

Rules decide the pages they fit. Hosts whose pages mostly fit rules of one kind are seeds:
trust flows from allowed hosts along links, distrust from blocked hosts against them (who links
to a bad host is suspect), both as personalised PageRank. Other pages follow their host:
blocked where distrust outweighs trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table
from tessera.workspace import cut_lineage

#: Share of a host's score that comes from its neighbours.
DAMPING = 0.85
#: Steps of propagation; what longer paths would add is below ``DAMPING ** STEPS``, 4 percent.
STEPS = 20
#: A host is blocked where distrust is more than this share of both scores.
MAX_DISTRUST = 0.5
#: Steps between writes to the checkpoint folder, which keep plans short.
STEPS_PER_CHECKPOINT = 5


class Rule(NamedTuple):
    """A verdict, ``allow`` or ``block``, for a host with its subdomains and paths with a prefix."""

    verdict: str
    host: str
    path: str


#: The rules of :func:`page_verdicts`.
RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = "://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; NULL where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones come first
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(src, dst)`` for each pair of different hosts of which one links to the other."""
    found = pages.select(host_of(F.col(url)).alias("src"), F.explode(F.regexp_extract_all(html, F.lit(LINK), 1)).alias("to"))
    to = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    return found.select("src", host_of(to).alias("dst")).where("src <> '' AND dst <> '' AND src <> dst").distinct()


def propagate(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, trust, distrust)`` over ``links(src, dst)``.

    Each host passes its trust on in equal parts to the hosts it links to, and its distrust to
    those that link to it. Scores lost at hosts without links are not handed out again; that
    scales all scores of a kind alike. A host with very many links is split by the skew join.
    """
    nodes = links.select(F.col("src").alias("host")).union(links.select("dst")).distinct()
    start = cut_lineage(
        seeds.unionByName(nodes.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust")))
        .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    )
    outward = links.groupBy("src").agg(F.count("*").alias("n"))
    inward = links.groupBy("dst").agg(F.count("*").alias("n"))
    forward = links.join(outward, "src").select(F.col("src").alias("host"), F.col("dst").alias("to"), (1 / F.col("n")).alias("t"), F.lit(0.0).alias("d"))
    back = links.join(inward, "dst").select(F.col("dst").alias("host"), F.col("src").alias("to"), F.lit(0.0).alias("t"), (1 / F.col("n")).alias("d"))
    parts = cut_lineage(forward.unionByName(back))
    scores = start
    for step in range(1, steps + 1):
        got = (
            parts.join(scores, "host")
            .groupBy(F.col("to").alias("host"))
            .agg(F.sum(F.col("t") * F.col("trust")).alias("more_trust"), F.sum(F.col("d") * F.col("distrust")).alias("more_distrust"))
        )
        mixed = [((1 - DAMPING) * F.col(c) + DAMPING * F.coalesce(f"more_{c}", F.lit(0.0))).alias(c) for c in ("trust", "distrust")]
        scores = start.join(got, "host", "left").select("host", *mixed)
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = cut_lineage(scores)
    return scores


def judge_pages(pages: DataFrame, rules: Sequence[Rule], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict, trust, distrust)`` of every row of ``pages``.

    A URL that is NULL or lacks ``://`` has an empty host and path and is allowed, as is any
    page whose host neither rules nor links speak about.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    ruled = pages.select(F.col(page_id), host.alias("host"), path.alias("path")).withColumn("rule", rule).withColumn("_ruled", verdict)
    share = {v: F.count_if(F.col("_ruled") == v) / F.count("*") for v in ("allow", "block")}
    hosts = ruled.where("host <> ''").groupBy("host").agg(share["allow"].alias("a"), share["block"].alias("b"), F.count("*").alias("n"))
    weights = hosts.select("host", *[F.when(F.col(c) > 0.5, F.col("n")).otherwise(0).alias(c) for c in ("a", "b")])
    total = {c: weights.agg(F.sum(c).cast("double")).scalar() for c in ("a", "b")}
    seeds = weights.select("host", *[F.coalesce(F.try_divide(F.col(c), total[c]), F.lit(0.0)).alias(name) for c, name in (("a", "trust"), ("b", "distrust"))])
    scores = propagate(seeds, cut_lineage(host_links(pages, url, html)))
    blocked = F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust"))
    by_host = F.when(F.coalesce(blocked, F.lit(False)), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(page_id, "host", "path", "rule", F.coalesce("_ruled", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every crawled page by :data:`RULES` and the links between hosts."""
    return judge_pages(read_table(spark, data_dir, "pages"), RULES)
