"""URL filters: prefix rules first, then trust that spreads over links.

A list of host and path prefixes allows or blocks pages.  Hosts without a rule
are judged by their links: trust flows from allowed hosts to the hosts they
link to (personalised PageRank), and distrust flows from blocked hosts back to
those that link to them.  A host is blocked when its distrust clearly exceeds
its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulescore.llm.texts import materialise, read

# Verdict for a host (and its subdomains) and the start of the path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# What a link passes on at least, so that no rank is rounded to zero on a long way.
LEAST_FLOW = 1e-300

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands between the first :// and the path, in lower case; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_column(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else NULL."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def spread(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Personalised PageRank (host, rank) over edges (source, target, share).

    ``seeds`` has every host with its restart weight.  Links are summed per
    target before the shuffle, so a host that is linked from everywhere stays a
    small group.  Ends when no rank moves by more than ``tolerance``, nor by more
    than that share of itself: a host that gets its first rank, however small,
    still passes it on.  Ranks only grow, so rounding can't keep them moving.
    """
    ranks = seeds.select("host", "seed", (F.col("seed") * (1 - damping)).alias("rank"))
    moving = True
    while moving:
        flows = edges.join(ranks.filter("rank > 0").select(F.col("host").alias("source"), "rank"), "source").groupBy(F.col("target").alias("host"))
        flow = F.greatest(F.sum(F.col("rank") * F.col("share")), F.lit(LEAST_FLOW)).alias("flow")
        after = F.greatest("rank", F.col("seed") * (1 - damping) + damping * F.coalesce("flow", F.lit(0.0)))
        moves = after - F.col("rank") > tolerance * F.least(after, F.lit(1.0))
        ranks = materialise(ranks.join(flows.agg(flow), "host", "left").select("host", "seed", after.alias("rank"), moves.alias("moves")), "host_ranks")
        moving = ranks.agg(F.max("moves")).first()[0]
    return ranks.select("host", "rank")


def host_scores(pages: DataFrame, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Trust and distrust of every host of ``pages`` (host, html, verdict).

    The seed weight of a host is the share of its pages that rules allow, or
    block.  Links within a host don't count.
    """
    hosts = pages.groupBy("host").agg(*[F.avg((F.coalesce("verdict", F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")])
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target"))).filter("source != target AND source != ''")
    links = materialise(links.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")), "host_links")
    if links.isEmpty():
        return hosts.select("host", F.col("allow").alias("trust"), F.col("block").alias("distrust"))
    nodes = links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "full").na.fill(0.0)
    nodes = materialise(nodes, "hosts")
    ranks = {}
    for name, source, target in (("allow", "source", "target"), ("block", "target", "source")):
        total = links.groupBy(source).agg(F.sum("links").alias("total"))
        edges = links.join(total, source).select(F.col(source).alias("source"), F.col(target).alias("target"), (F.col("links") / F.col("total")).alias("share"))
        # Every round reads the edges again.
        ranks[name] = spread(materialise(edges, "host_edges"), nodes.select("host", F.col(name).alias("seed")), damping, tolerance)
    return ranks["allow"].withColumnRenamed("rank", "trust").join(ranks["block"].withColumnRenamed("rank", "distrust"), "host")


def judge(pages: DataFrame, rules: dict[str, str], url_col: str = "url", html_col: str = "html", ratio: float = 2.0) -> DataFrame:
    """``pages`` without ``html_col``, with host, path, rule and verdict.

    A page without a rule is blocked if the distrust of its host is over
    ``ratio`` times its trust, and allowed otherwise; so are pages without a
    host.  Columns of the same names are replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, "host", "path", "rule", "verdict")]
    url = F.col(url_col)
    split = pages.select(*others, F.col(html_col).alias("_html"), host_of(url).alias("host"), path_of(url).alias("path"))
    split = split.withColumn("rule", rule_column(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = split.withColumn("verdict", verdicts[F.col("rule")])
    scores = host_scores(ruled.select("host", F.col("_html").alias("html"), "verdict"))
    blocked = scores.filter((F.col("host") != "") & (F.col("distrust") > ratio * F.col("trust"))).select("host", F.lit("block").alias("_judged"))
    # Read from a table, the hosts bring no partitioning that the join would have
    # to keep, so Spark can split a host with very many pages.
    blocked = materialise(blocked, "blocked_hosts")
    found = ruled.drop("_html").join(blocked, "host", "left")
    return found.select(*others, "host", "path", "rule", F.coalesce("verdict", "_judged", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict for the url of every page."""
    return judge(read(spark, base_dir, "pages").select("page_id", "url", "html"), RULES)
