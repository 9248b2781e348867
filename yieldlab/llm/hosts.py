"""URL verdicts from host and path rules and from trust spread over the host graph.

A rule decides the pages it fits. For all others the host decides: trust flows
along links from hosts with allowed pages (personalised PageRank), distrust
flows against them from hosts with blocked pages, because linking to a bad host
is a bad sign. A link carries the share it has among all links of its host, in
both directions: a host's distrust grows with the part of its links that lead to
bad hosts, however many other hosts link there too. Both scores are on the scale of the seeds, which are shares of a
host's pages: a host with only blocked pages has a distrust of 1 or more. A host
is blocked where distrust reaches a threshold and passes its trust.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlab.operators.components import written

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _spread(edges: DataFrame, seeds: DataFrame, source: str, target: str, steps: int, damping: float) -> DataFrame:
    """``host, score`` after ``steps`` of spreading ``seeds`` from ``source`` to ``target``.

    From the linking to the linked host this is personalised PageRank, divided by ``1 - damping``.
    """
    degree = edges.groupBy("source").agg(F.sum("links").alias("all_links"))
    weighted = edges.join(degree, "source").select(F.col(source).alias("host"), F.col(target).alias("to"),
                                                 (F.col("links") / F.col("all_links")).alias("share"))
    start = seeds.select("host", F.col("seed").alias("score"))
    ranks = start
    for _ in range(steps):
        moved = weighted.join(ranks, "host").select(F.col("to").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
        ranks = start.union(moved).groupBy("host").agg(F.sum("score").alias("score"))
    return ranks


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], threshold: float = 0.1, steps: int = 5,
               damping: float = 0.85) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``pages`` (``page_id, url, html``).

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and
    all subdomains where the path starts with the rule's; the longest wins. Null
    html has no links; pages without a host are allowed unless a rule fits.
    """
    host, path = split_url(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + rest)

    ranked = sorted(rules, key=lambda r: -len(r[1]))
    choose = lambda value: reduce(lambda chain, r: chain.when(fits(r[1]), value(r)), ranked[1:],
                                  F.when(fits(ranked[0][1]), value(ranked[0]))) if ranked else F.lit(None).cast("string")
    judged = placed.withColumn("rule", choose(lambda r: F.lit(r[1]))).withColumn("ruled", choose(lambda r: F.lit(r[0])))
    edges = written(judged.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
                    .withColumn("target", F.translate("target", CAPITALS, SMALL)).where("source <> '' and source <> target")
                    .groupBy("source", "target").agg(F.count("*").alias("links")))
    share = lambda verdict: F.avg((F.coalesce("ruled", F.lit("")) == verdict).cast("double"))
    seeds = written(judged.where("host <> ''").groupBy("host").agg(share("allow").alias("good"), share("block").alias("bad")))
    trust = _spread(edges, seeds.select("host", F.col("good").alias("seed")), "source", "target", steps, damping)
    distrust = _spread(edges, seeds.select("host", F.col("bad").alias("seed")), "target", "source", steps, damping)
    hosts = written(trust.withColumnRenamed("score", "trust").join(distrust.withColumnRenamed("score", "distrust"), "host", "full")
                    .select("host", F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
    own = F.when((F.col("distrust") >= threshold) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return (judged.drop("html").join(hosts, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", own).alias("verdict"), "trust", "distrust"))
