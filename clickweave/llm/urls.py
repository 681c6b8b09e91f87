"""URL filter: rules for hosts and paths, and link analysis where no rule fits.

Rules judge the pages they cover. What they say about a host also speaks about its
neighbours: trust flows along links from hosts with allowed pages, as sites link to
sites they vouch for, and distrust flows against links from hosts with blocked pages,
as those who link to them promote them. Both are personalised PageRanks over the links
between hosts. A host that receives clearly more distrust than trust is blocked.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from clickweave.operators.skew import salted_join
from clickweave.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
LINK_PATTERN = r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict on the pages of a host and its subdomains whose path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What stands behind the first `://`, up to a slash, question mark, hash or the end,
    A-Z in lower case; empty for a null or a text without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def by_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """rule and verdict of the longest rule that fits, blocking ones first among equals; else null.

    Each url is held against the whole list, which suits lists of some hundred rules.
    """
    def fits(rule: Rule) -> Column:
        return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)

    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK))
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in order],
                      F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and n: how many pages of a host link to another host. Links
    within a host, and those without a host of their own, say nothing here."""
    target = F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK_PATTERN), 1),
                                                    lambda link: url_host(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link)))))
    found = pages.select(url_host(F.col("url")).alias("source"), target.alias("target"))
    return found.where("source != '' and target != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("n"))


def received_rank(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """side, host and received: the personalised PageRank that reaches a host from others.

    ``links`` has side, source, target and share, the part of the source's rank that
    the target gets; ``seeds`` has side, host and seed. A host's rank is its seed plus
    ``damping`` times what it receives. Steps go on until the ranks change by less than
    ``tolerance`` of the seeds' sum, which the damping brings about for every graph;
    each is written, so that a lost executor repeats one step at most.
    """
    total = seeds.agg(F.sum("seed")).first()[0] or 0.0
    fresh = seeds.select("side", "host", F.col("seed").alias("rank"))
    flows = []
    while True:
        # Only what arrived newly in the last step is passed on in this one.
        fresh = cut_lineage(fresh.join(links, (fresh["side"] == links["side"]) & (fresh["host"] == links["source"]))
                                 .groupBy(links["side"], F.col("target").alias("host"))
                                 .agg((F.sum(F.col("rank") * F.col("share")) * damping).alias("rank")), "rank-step")
        flows.append(fresh)
        if (fresh.agg(F.sum("rank")).first()[0] or 0.0) <= tolerance * total:
            break
    return reduce(DataFrame.unionAll, flows).groupBy("side", "host").agg(F.sum("rank").alias("received"))


def filter_urls(pages: DataFrame, rules: list[Rule], margin: float = 0.25) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of every page.

    ``pages`` has page_id, url and html, whose links are read. The longest rule that
    fits a url decides. Pages without one follow their host: it is blocked if the
    distrust it receives exceeds its trust by more than ``margin``, where 1 is what a
    wholly blocked host gives off; pages without a host are allowed. A host's own blocked
    pages don't weigh on its others, as a rule for one section says nothing of the rest.
    A null url has an empty host and path, a null html no links; repeated rows are
    judged each; an empty table gives no rows. Other columns are not read.
    """
    host, path = url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    judged = cut_lineage(pages.select("page_id", host, path)
                              .withColumn("found", by_rule(F.col("host"), F.col("path"), rules))
                              .select("page_id", "host", "path", "found.rule", "found.verdict"), "urls-by-rule")
    links = cut_lineage(host_links(pages), "host-links")
    given, taken = (links.groupBy(end).agg(F.sum("n").alias("all")) for end in ("source", "target"))
    share = (F.col("n") / F.col("all")).alias("share")
    sides = cut_lineage(links.join(given, "source").select(F.lit(ALLOW).alias("side"), "source", "target", share).unionAll(
        links.join(taken, "target").select(F.lit(BLOCK), F.col("target"), F.col("source"), share)), "host-links")
    covered = judged.where("host != ''").groupBy("host").agg(
        *[(F.count_if(F.col("verdict") == v) / F.count("*")).alias(v) for v in (ALLOW, BLOCK)])
    seeds = covered.select("host", F.explode(F.create_map(*[x for v in (ALLOW, BLOCK) for x in (F.lit(v), F.col(v))])).alias("side", "seed"))
    seeds = cut_lineage(seeds.where("seed > 0"), "seed-hosts")
    ranks = received_rank(sides, seeds).unionAll(seeds.where(F.col("side") == ALLOW).select("side", "host", "seed"))
    signed = F.when(F.col("side") == BLOCK, F.col("received")).otherwise(-F.col("received"))
    blocked = ranks.groupBy("host").agg(F.sum(signed).alias("excess")).where(F.col("excess") > margin).select("host")
    return salted_join(judged, blocked, ["host"], split_hash=["page_id"], how="left", split_alias="p", copy_alias="h").select(
        "p.page_id", "p.host", "p.path", "p.rule",
        F.coalesce("p.verdict", F.when(F.col("h.host").isNotNull(), BLOCK).otherwise(ALLOW)).alias("verdict"))
