"""Allow or block web pages by rules, and by the link graph where no rule fits.

A rule names a host and a path prefix. It fits the host and its subdomains,
and the longest fitting rule decides. Pages without a rule are judged by their
host: trust spreads along links from trusted hosts, because good sites rarely
link to bad ones, and distrust spreads against the links from blocked hosts,
because whoever links to a bad site answers for it. Both are personalised
PageRanks over the same host graph, followed until they settle, however far a host
lies from the seeds. A host is blocked when its distrust is greater than its trust.

A host is a trusted (blocked) seed when rules allow (block) more than half of
its pages. Links that stay on a host are no edges. A null address or one
without ``://`` has an empty host and path, which no rule fits and which is
allowed. Rows that repeat a page are judged alike. A null page text has no
links. Extra columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import stored
from balancete.sources.tables import read_table

DAMPING = 0.85
# Rounds between two writes, which keep the lineage short.
WRITE_EVERY = 5
# Ranks have settled when none grows by a larger share between two writes.
SETTLED = 1e-4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?is)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def address_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def ruled_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, and the ``rule`` and ``ruling`` of the
    longest rule that fits, else null."""
    path = F.regexp_extract(F.coalesce("url", F.lit("")), ADDRESS, 2)
    parts = pages.select("page_id", address_host(F.col("url")).alias("host"), path.alias("path"))
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))

    def first(value: str) -> Column:
        fitting = [F.when(rule.fits(), getattr(rule, value)) for rule in longest_first]
        return F.coalesce(*fitting, F.lit(None).cast("string"))

    return parts.select("*", first("name").alias("rule"), first("verdict").alias("ruling"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target``, ``links``."""
    links = pages.select(
        address_host(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link")
    )
    target = address_host(F.concat(F.lit("x:"), F.regexp_replace("link", "^[A-Za-z]+:", "")))
    pairs = links.select("source", target.alias("target")).where("source != '' AND target != '' AND source != target")
    return pairs.groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def propagated(edges: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of every host that a walk from the seeds meets.

    ``edges``: ``kind``, ``source``, ``target``, ``links``; ``seeds``:
    ``kind``, ``host``. Each kind is a walk of its own. A walk starts at a
    seed, follows links by their number, and starts anew with probability
    ``1 - DAMPING`` or where no link leads on (that part just fades)."""
    starts = seeds.join(seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("n")), "kind").select(
        "kind", "host", ((1 - DAMPING) / F.col("n")).alias("rank")
    )
    starts = stored(starts, "seeds")
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("out"))
    steps = edges.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (DAMPING * F.col("links") / F.col("out")).alias("share")
    )
    steps = stored(steps, "host-steps")
    ranks = starts
    if steps.isEmpty():
        return ranks
    while True:
        before = ranks
        for _ in range(WRITE_EVERY):
            moved = ranks.join(steps, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"), (F.col("rank") * F.col("share")).alias("rank")
            )
            ranks = moved.unionByName(starts).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host-ranks")
        # Ranks only grow, and a host that was just reached had none before.
        old = before.withColumnRenamed("rank", "old")
        growth = F.col("rank") - F.coalesce("old", F.lit(0.0))
        if ranks.join(old, ["kind", "host"], "left").where(growth > settled * F.col("rank")).isEmpty():
            return ranks


def judged_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` (null
    when none fits), ``verdict``, and the host's ``trust`` and ``distrust``."""
    ruled = ruled_pages(pages, rules)
    share = ruled.where("host != ''").groupBy("host").agg(
        F.avg((F.coalesce("ruling", F.lit("")) == "allow").cast("int")).alias("allowed"),
        F.avg((F.coalesce("ruling", F.lit("")) == "block").cast("int")).alias("blocked"),
    )
    kind = F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust")
    seeds = share.select(kind.alias("kind"), "host").where("kind IS NOT NULL")
    links = stored(host_links(pages), "host-links")
    edges = links.select(F.lit("trust").alias("kind"), "source", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    )
    ranks = propagated(edges, seeds)
    scores = ranks.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"),
    )
    judged = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    bad = F.col("distrust") > F.col("trust")
    verdict = F.coalesce("ruling", F.when(bad, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on the address of every stored page."""
    return judged_pages(read_table(spark, source_dir, "pages"))
