"""Which URLs to crawl or keep: rules where they fit, trust in the host elsewhere.

Hosts form a graph: a link in a page joins its host to the linked one, and a subdomain and
its parent domain join each other. Trust starts at the hosts whose pages the rules allow and
follows the links (personalised PageRank). Distrust starts at the hosts whose pages the rules
block and follows the links backwards, to those that link to them. A host whose distrust
outweighs its trust is blocked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sizes import if_small
from ledgerline.operators.components import Rounds
from ledgerline.session import ensure_checkpoint_dir

DAMPING = 0.85
#: Trust and distrust spread until less than this share of either is left to pass on; the rest counts as none.
TOLERANCE = 1e-6
#: Share of distrust in a host's trust and distrust above which it is blocked.
THRESHOLD = 0.5
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _domains(host: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host the rules for it or a domain above it, as ``host, rules`` (path, verdict, name)."""
    listed = rules.select(F.col("host").alias("domain"), F.struct("path", "verdict", F.concat("host", "path").alias("name")).alias("rule"))
    return hosts.select("host", F.explode(_domains(F.col("host"))).alias("domain")).join(listed, "domain").groupBy("host").agg(F.collect_list("rule").alias("rules"))


def longest_rule(rules: Column, path: Column) -> Column:
    """The longest of a host's rules whose path begins the url's path; null if none does."""
    fitting = F.transform(F.filter(rules, lambda r: F.startswith(path, r["path"])), lambda r: F.struct(F.length(r["name"]).alias("size"), r["name"].alias("name"), r["verdict"].alias("verdict")))
    return F.array_max(fitting)


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted links ``a, b`` between hosts: from the pages' links, and between subdomains and parent domains."""
    links = pages.select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", _UPPER, _LOWER).alias("b")).where("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    hosts = pages.select("host").union(links.select("b")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    tree = hosts.select(F.explode(_domains(F.col("host"))).alias("host")).distinct().select(F.col("host").alias("a"), above.alias("b")).where("b <> ''")
    both = tree.union(tree.select("b", "a")).select("a", "b", F.lit(1.0).alias("weight"))
    return links.union(both).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank for each kind of seed at once, to within ``TOLERANCE``.

    Each round passes on at most ``DAMPING`` of what the one before did, which gives the number of
    rounds: seeds reach hosts up to 86 links away.

    ``links``: ``kind, a, b, weight``; ``seeds``: ``kind, host, seed``. Returns ``kind, host, rank``.
    """
    total = links.groupBy("kind", "a").agg(F.sum("weight").alias("total"))
    steps = links.join(total, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (DAMPING * F.col("weight") / F.col("total")).alias("share"))
    steps = Rounds("links").store(steps)
    whole = seeds.groupBy("kind").agg(F.sum("seed").alias("whole"))
    start = seeds.join(whole, "kind").select("kind", "host", ((1 - DAMPING) * F.col("seed") / F.col("whole")).alias("rank"))
    start = Rounds("links").store(start)
    rank, rounds = start, Rounds("links")
    for i in range(1, math.ceil(math.log(TOLERANCE, DAMPING)) + 1):
        moved = rank.join(steps, ["kind", "host"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("share")).alias("rank"))
        rank = moved.union(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        rank = rounds.store(rank) if i % 5 == 0 else rank
    return rank


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """A verdict for every page: ``id, host, path, rule, verdict, trust, distrust``.

    ``rules``: ``host, path, verdict`` (allow or block). A null url, or one without ``://``, has an
    empty host and is allowed, as is a host that neither trust nor distrust reaches.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    read = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    named = read.where("host <> ''")
    links = host_links(named)
    by_host = if_small(rules_by_host(read.select("host").distinct(), rules).checkpoint())
    ruled = read.drop("html").join(by_host, "host", "left").withColumn("rule", longest_rule(F.col("rules"), F.col("path"))).drop("rules")
    share = lambda verdict: F.avg(F.coalesce(F.col("rule.verdict") == verdict, F.lit(False)).cast("double"))
    seeds = ruled.where("host <> ''").groupBy("host").agg(share("allow").alias("trust"), share("block").alias("distrust")).unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0")
    ways = links.select(F.lit("trust").alias("kind"), "a", "b", "weight").union(links.select(F.lit("distrust"), "b", "a", "weight"))
    ranks = propagate(ways, seeds)
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    hosts = if_small(ranks.groupBy("host").agg(of("trust"), of("distrust")).checkpoint())
    doubtful = F.coalesce(F.col("distrust") > THRESHOLD * (F.col("trust") + F.col("distrust")), F.lit(False))
    verdict = F.coalesce(F.col("rule.verdict"), F.when(doubtful, "block").otherwise("allow"))
    return ruled.join(hosts, "host", "left").select("id", "host", "path", F.col("rule.name").alias("rule"), verdict.alias("verdict"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")))
