"""URL rules, and trust that spreads over links between hosts.

Rules name a host and a path.  Hosts of which rules decide most pages are
seeds.  Trust runs from the trusted seeds along links (personalised PageRank);
distrust runs from the blocked ones against them, as a host answers for what it
links to.  Each host is then allowed or blocked by which of the two it has more
of, and that settles the pages that no rule covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.llm.connected import cut

#: ``(verdict, host, path)``
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.85
#: Rounds between two writes to the shared folder, and the most that a rank may change over them, as a share of itself, to count as settled.
ROUNDS_AT_ONCE = 8
LEAST_CHANGE = 0.01
#: Ranks below this aren't passed on, so endless chains of hosts come to an end after about 115 links; a seed starts with 0.15.
FAINTEST = 1e-9
#: Share of distrust in a host's trust and distrust above which it is blocked.
MOST_DISTRUST = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; of equally long ones the first in the alphabet; else null.

    A rule fits its host and all subdomains, where the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own, start in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[1] + r[2]), reverse=True):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, weight)``: the links between different hosts in ``host`` and ``html``, counted.

    A host and its parent domain, such as ``blog.example.org`` and
    ``example.org``, have one owner and count as linked once each way.
    """
    link = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
    written = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(link), F.lit(1))).alias("target"))
    linked = written.select("source", F.translate("target", UPPER, LOWER).alias("target")).groupBy("source", "target").count()
    hosts = pages.select("host").distinct()
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("parent"))
    family = parents.join(hosts.select(F.col("host").alias("parent")), "parent")
    both = family.select(F.explode(F.array(F.struct("host", "parent"), F.struct(F.col("parent").alias("host"), F.col("host").alias("parent")))).alias("x"))
    return (linked.unionByName(both.select(F.col("x.host").alias("source"), F.col("x.parent").alias("target"), F.lit(1).cast("long").alias("count")))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.sum("count").alias("weight")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, rank)``: personalised PageRank from ``seeds`` (``host``) along ``links``.  Hosts never reached are left out.

    Ranks only grow from round to round.  It ends once no rank changes much and no further host is reached.
    """
    total = links.groupBy("source").agg(F.sum("weight").alias("all"))
    steps = cut(links.join(total, "source").select("source", "target", (F.col("weight") / F.col("all")).alias("share")))
    start = cut(seeds.select("host", F.lit(1 - DAMPING).alias("rank")))
    ranks = start
    while True:
        before = ranks.withColumnRenamed("rank", "was")
        for _ in range(ROUNDS_AT_ONCE):
            moved = ranks.where(F.col("rank") >= FAINTEST).join(steps, F.col("host") == F.col("source")).select(
                F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
            ranks = start.unionByName(moved).groupBy("host").agg(F.sum("rank").alias("rank"))
        ranks = cut(ranks)
        change = ranks.join(before, "host", "left").agg(F.max(1 - F.coalesce("was", F.lit(0.0)) / F.col("rank"))).first()[0]
        if change is None or change <= LEAST_CHANGE:
            return ranks


def host_scores(pages: DataFrame) -> DataFrame:
    """``(host, distrust)``: the share of distrust, 0 to 1, of hosts that any reached.

    ``pages`` has ``host``, ``html`` and the ``verdict`` of the rules, if any.
    """
    links = cut(host_links(pages))
    decided = cut(pages.where("host != ''").groupBy("host").agg(
        F.avg(F.expr("if(verdict <=> 'allow', 1, 0)")).alias("allowed"), F.avg(F.expr("if(verdict <=> 'block', 1, 0)")).alias("blocked")))
    trust = spread(links, decided.where("allowed > 0.5"))
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = spread(against, decided.where("blocked > 0.5"))
    both = trust.select("host", "rank", F.lit(0.0).alias("bad")).unionByName(distrust.select("host", F.lit(0.0).alias("rank"), F.col("rank").alias("bad")))
    return both.groupBy("host").agg(F.round(F.sum("bad") / (F.sum("bad") + F.sum("rank")), 9).alias("distrust"))


def judge(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, distrust)`` of every page.

    The rule's verdict goes first.  Without a rule, pages of hosts with more
    distrust than trust are blocked, and all others allowed, including those
    whose host is unknown or that neither reached.
    """
    parts = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("own", rule_for(F.col("host"), F.col("path"), rules))
    scores = host_scores(ruled.select("host", "html", "own.verdict"))
    method = F.when(F.col("distrust") > MOST_DISTRUST, "block").otherwise("allow")
    return ruled.drop("html").join(scores, "host", "left").select(
        "page_id", "host", "path", "own.rule", F.coalesce("own.verdict", method).alias("verdict"), "distrust")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return judge(spark.read.parquet(f"{tables}/pages.parquet"))
