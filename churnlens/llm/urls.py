"""Judge web addresses by rules and, where no rule fits, by what their host links to and is linked from.

Trust starts at hosts that the rules allow and follows links.  Distrust starts at hosts that the
rules block and follows links backwards, to the hosts that send readers there.  Both are
personalised PageRank; a host is blocked if its distrust outweighs its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.contamination import LOWER, UPPER
from churnlens.llm.tables import sendable
from churnlens.storage import checkpointed

#: Verdict, host and path.  Lists like these are written by people and stay short.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z in lower case) and path (up to ``?`` or ``#``); empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Longest fitting rule as (verdict, rule), or NULL.  A rule covers its host and all subdomains."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Absolute links of the pages: ``url`` of the page and ``target``."""
    found = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target")
    return pages.select("url", found).withColumn("target", F.regexp_replace("target", "^//", "http://"))


def host_edges(links: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``n``."""
    source, target = host_and_path(F.col("url"))[0], host_and_path(F.col("target"))[0]
    edges = links.select(source.alias("source"), target.alias("target"))
    return edges.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(edges: DataFrame, seeds: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """Personalised PageRank of trust along the edges and of distrust against them, in one run.

    ``seeds`` has ``host``, ``trust`` and ``distrust``.  Returns the same columns with the final scores.
    Scores are summed before they are shuffled, so a host with very many links is no bottleneck.
    """
    forward = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n")
    backward = edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n")
    both = forward.unionByName(backward)
    sums = both.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    flows = checkpointed(both.join(sums, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")))
    start = seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, score)")).where("score > 0")
    totals = start.groupBy("kind").agg(F.sum("score").alias("total"))
    start = checkpointed(
        start.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("score") / F.col("total")).alias("score"))
    )
    scores = start
    restart = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
    for done in range(1, rounds + 1):
        moved = flows.join(scores, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")
        )
        scores = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if done % 4 == 0:
            scores = checkpointed(scores)
    return scores.groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust"))
    )


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most_distrust: float = 3.0
) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs ``page_id`` and ``url``; ``links`` has ``url`` and ``target``.  Returns one row per page:
    ``page_id``, ``host``, ``path``, the ``rule`` that decided or NULL, the ``verdict``, and the host's
    ``trust`` and ``distrust``.  Without a rule, a host is blocked if its distrust exceeds
    ``most_distrust`` times its trust.  Hosts that no score reaches, and addresses that are NULL
    or have no host, are allowed.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", rule_for(F.col("host"), F.col("path"), rules))
    verdict = F.col("found.verdict")
    seeds = (
        rows.groupBy("host")
        .agg(F.count_if(verdict == "allow").alias("allowed"), F.count_if(verdict == "block").alias("blocked"))
        .select(
            "host",
            F.when(F.col("blocked") == 0, F.col("allowed")).otherwise(0).alias("trust"),
            F.col("blocked").alias("distrust"),
        )
    )
    scores = sendable(propagate(host_edges(links), seeds))
    doubtful = F.coalesce(F.col("distrust") > most_distrust * F.col("trust"), F.lit(False))
    return rows.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(verdict, F.when(doubtful, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
