"""Judgement of web pages by their address and by who links to whom.

Rules decide the hosts and paths they name.  All other pages go by their host: trust
flows along links from hosts that the rules allow, distrust flows backward from hosts
that the rules block to those that link to them.  Both are PageRanks that start at these
seeds only.  A host is blocked when distrust is the larger part of what it got.

Ranks are whole numbers, so a verdict never depends on the order in which Spark adds
them up.  Everything runs as column expressions, joins and sums."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tables import written
from snapdiff.session import broadcast_if_small

#: The whole of the trust, and of the distrust, that seeds hand out.
WHOLE = 10**15
#: Rounds between two writes of the ranks, which cut their lineage.
STRIDE = 5
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: The host in the address of a link, where it names one.
LINKED = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""


@dataclass(frozen=True)
class Rule:
    """A verdict on the pages of a host and its subdomains whose path starts like this."""

    verdict: str
    host: str
    path: str = "/"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def addressed(pages: DataFrame) -> DataFrame:
    """page_id, host and path of each page; both are empty where the url has no '://'."""
    url = F.coalesce(F.col("url"), F.lit(""))
    return pages.select("page_id", lower_ascii(F.regexp_extract(url, ADDRESS, 1)).alias("host"), F.regexp_extract(url, ADDRESS, 2).alias("path"))


def fitting(rules: Sequence[Rule]) -> Column:
    """The rule that fits an address, as a struct: the longest one, the longer host
    among those, then a block."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict == "block")):
        host = (F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")
        this = F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
        found = F.when(host & F.col("path").startswith(r.path), this).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links of pages to other hosts: host and to, each pair once."""
    html = F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED), 1))
    host = lower_ascii(F.regexp_extract("url", ADDRESS, 1)).alias("host")
    return pages.select(host, F.explode(html).alias("to")).select("host", lower_ascii(F.col("to")).alias("to")).where("host != '' and host != to").distinct()


def host_ranks(seeds: DataFrame, links: DataFrame, rounds: int = 20, follow: int = 85) -> DataFrame:
    """Trust and distrust of each host that any reaches: host, trust, distrust.

    Seeds hold host, trusted and blocked, their weights.  Each round hands on `follow` per
    cent of what a host has, in equal shares: trust to the hosts it links to, distrust to
    those that link to it.  Paths longer than `rounds` carry nothing."""
    links = written(links.where("host != to").select("host", "to").distinct(), "links")
    ways = [("trust", "host", "to"), ("distrust", "to", "host")]
    flows = None
    for kind, start, end in ways:
        degree = links.groupBy(F.col(start).alias("from")).agg(F.count("*").alias("shares"))
        flow = links.select(F.lit(kind).alias("kind"), F.col(start).alias("from"), F.col(end).alias("host")).join(degree, "from")
        flows = flow if flows is None else flows.unionByName(flow)
    flows = written(flows, "flows")
    weights = seeds.select("host", F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).cast("bigint").alias("weight")) for k, c in (("trust", "trusted"), ("distrust", "blocked")))))).where("weight > 0")
    total = weights.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = written(weights.join(F.broadcast(total), "kind").selectExpr("kind", "host", f"{WHOLE * (100 - follow) // 100} * weight div total as rank"), "seeds")
    ranks = start
    for i in range(1, rounds + 1):
        passed = flows.join(ranks.withColumnRenamed("host", "from"), ["kind", "from"]).selectExpr("kind", "host", f"rank * {follow} div (100 * shares) as rank")
        ranks = start.unionByName(passed).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % STRIDE == 0:
            ranks = written(ranks, "ranks")
    sums = [F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0)).alias(k) for k, _, _ in ways]
    return ranks.groupBy("host").agg(*sums)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None, tolerated: int = 50) -> DataFrame:
    """Allow or block each page.

    Returns page_id, host, path, rule (host and path of the one that decided, else null),
    verdict, and the host's trust and distrust.  Without a rule, a page is blocked if over
    `tolerated` per cent of its host's ranks are distrust; hosts that no rank reaches are
    allowed.  `links` holds pairs of hosts (host, to); by default those in the pages' html.
    A host's weight as a seed is the share of its pages that the rules allow or block.

    A null url, or one without '://', has no host and no path, so no rule fits it.  Null
    html has no links.  Repeated rows are judged alike, texts of any length are read whole,
    other columns are ignored, and an empty table gives no rows."""
    judged = addressed(pages).withColumn("by", fitting(rules)).select("page_id", "host", "path", "by.rule", "by.verdict")
    share = lambda verdict: F.expr(f"count_if(verdict = '{verdict}') * 1000 div count(*)")
    seeds = judged.where("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    ranks = written(host_ranks(seeds, page_links(pages) if links is None else links), "hosts")
    none = F.lit(0).cast("bigint")
    found = judged.join(broadcast_if_small(ranks), "host", "left").withColumns({k: F.coalesce(k, none) for k in ("trust", "distrust")})
    blocked = F.col("distrust") * 100 > (F.col("trust") + F.col("distrust")) * tolerated
    verdict = F.coalesce("verdict", F.when(blocked, "block").otherwise("allow"))
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
