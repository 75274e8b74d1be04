"""Allow and block pages by rules on their address, and by how the web links to their host.

A rule names a host, whose subdomains it covers, and the start of a path; the longest one that fits
decides. For all other pages the graph of links between hosts does: trust starts at hosts whose pages
are allowed and follows links, distrust starts at hosts whose pages are blocked and goes back to those
that link there. Both are personalised PageRanks, summed up step by step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidelake.llm.tables import corpus_table, stored

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}

DAMPING, STEPS = 0.85, 20
#: A host is blocked if its distrust exceeds its trust by a fiftieth of what a blocked host starts with.
LEAST_DISTRUST = (1 - DAMPING) / 50

ADDRESS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
# An anchor's address on a named host, up to its path.
LINK = r"""(?i)<a(?:rea)?\s[^<>]*?\bhref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def placed(pages: DataFrame) -> DataFrame:
    """page_id, host and path of each page, both empty without an address, and the other hosts it links to."""
    part = [F.coalesce(F.regexp_extract("url", ADDRESS, i), F.lit("")) for i in (1, 2)]
    links = F.transform(F.coalesce(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)), F.array().cast("array<string>")), ascii_lower)
    rows = pages.select("page_id", ascii_lower(part[0]).alias("host"), part[1].alias("path"), links.alias("links"))
    return rows.withColumn("links", F.array_except("links", F.array("host")))


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with the rule that decides on their host and path, and its verdict; null if none fits."""
    rules = rules.select("rule", "verdict", ascii_lower(F.substring_index("rule", "/", 1)).alias("domain"))
    rules = rules.withColumn("start", F.expr("substr(rule, length(domain) + 1)"))
    most = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(most, 1)))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    found = pages.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(rules, "domain")
    # The longest first; of equal ones, the one that blocks.
    by_host = found.groupBy(F.col("host").alias("on_host")).agg(F.sort_array(
        F.collect_list(F.struct(F.length("rule").alias("length"), "verdict", "rule", "start")), False).alias("rules"))
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    first = F.get(fits, F.lit(0))
    return (pages.join(by_host, F.col("host") == F.col("on_host"), "left")
            .select(*pages.columns, first["rule"].alias("rule"), first["verdict"].alias("verdict")))


def spread(seeds: DataFrame, links: DataFrame, steps: int = STEPS) -> DataFrame:
    """PageRank of every host from the seeds' weights along the links, each kind for itself.

    ``seeds`` has kind, host and weight; ``links`` has kind, host, to and n, the pages with such a link.
    A host passes on its rank by those numbers. What it gets in each step is added up; after
    20 steps, 4% of a seed's weight is still under way.
    """
    outgoing = links.groupBy("kind", "host").agg(F.sum("n").alias("of"))
    shares = stored(links.join(outgoing, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("of")).alias("share")),
                    "link-shares")
    waves = [stored(seeds.select("kind", "host", ((1 - DAMPING) * F.col("weight")).alias("rank")), "ranks")]
    for _ in range(steps):
        flow = waves[-1].join(shares, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        wave = stored(flow.agg((DAMPING * F.sum(F.col("rank") * F.col("share"))).alias("rank")), "ranks")
        if wave.isEmpty():
            break
        waves.append(wave)
    return reduce(DataFrame.union, waves).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))


def host_scores(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Trust and distrust of every host that either reaches; ``pages`` as ``judged`` returns them.

    Trust starts at hosts with over half of their pages allowed by rules, distrust at those with over half
    of them blocked: a rule for one section doesn't make the site a seed. A host that is only linked to is
    judged by its home page.
    """
    links = stored(pages.select("host", F.explode("links").alias("to")).groupBy("host", "to").agg(F.count("*").alias("n")), "links")
    linked = links.select(F.col("to").alias("host")).distinct().join(pages.select("host").distinct(), "host", "left_anti")
    known = judged(linked.withColumn("path", F.lit("/")), rules).select("host", "verdict").union(pages.select("host", "verdict"))
    shares = known.where("host <> ''").groupBy("host").agg(*(F.avg((F.coalesce("verdict", F.lit("")) == v).cast("int")).alias(v)
                                                            for v in ("allow", "block")))
    seeds = shares.select("host", F.explode(F.create_map(F.lit("trust"), "allow", F.lit("distrust"), "block")).alias("kind", "weight"))
    there = links.select(F.lit("trust").alias("kind"), "host", "to", "n")
    back = links.select(F.lit("distrust"), "to", "host", "n")
    ranks = spread(seeds.where("weight > 0.5").withColumn("weight", F.lit(1.0)), there.union(back))
    return ranks.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)).alias(k)
                                       for k in ("trust", "distrust")))


def filter_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") of every row of ``pages`` (page_id, url, html).

    ``rules`` maps a host with a path's start, such as ``example.com/en/``, to a verdict. Pages that no
    rule fits are blocked if distrust of their host clearly exceeds trust. Pages without a host and hosts
    that no link connects with a seed are allowed.
    """
    table = pages.sparkSession.createDataFrame(list(rules.items()), "rule string, verdict string")
    pages = stored(judged(placed(pages), table), "judged")
    scores = host_scores(pages, table)
    blocked = scores.where(F.col("distrust") - F.col("trust") > LEAST_DISTRUST).select("host", F.lit("block").alias("by_links"))
    return (pages.join(blocked, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return filter_urls(corpus_table(spark, folder, "pages"), RULES)
