"""Helpers shared by the corpus operators: table access, checked broadcasts, connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.storage import checkpointed

#: Largest table, in bytes, that is sent whole to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def size_of(table: DataFrame) -> int:
    """Estimated bytes of a table's rows in memory."""

    def width_of(name: str, kind: str) -> Column:
        if kind == "string":
            return F.octet_length(name)
        if kind.startswith("array<string>"):
            return F.octet_length(F.array_join(name, "")) + 24 * F.size(name)
        return 2 * F.octet_length(F.to_json(F.struct(name))) if "<" in kind else F.lit(16)

    width = sum(F.coalesce(width_of(name, kind), F.lit(0)) for name, kind in table.dtypes)
    return table.agg(F.sum(width + F.lit(32))).first()[0] or 0


def sendable(small: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``small``, marked for broadcast only if its measured size is within ``limit``.

    The table is materialised first, so that measuring it does not compute it twice.
    Beyond the limit it stays an ordinary table and joins shuffle it.
    """
    small = checkpointed(small)
    return F.broadcast(small) if size_of(small) <= limit else small


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a``, ``b``) to the smallest node it can reach.

    Alternates two steps that hang each node under the smallest of its neighbours: first its
    larger neighbours, then its smaller ones.  The links turn into one star per component in
    a number of rounds that grows with the logarithm of the longest chain.  No step gathers
    the neighbours of a node: minima are aggregated before the shuffle and joined back.
    Returns ``node`` and ``component``; self-links and repeated links change nothing.
    """
    a, b = F.col("a"), F.col("b")
    links = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        links = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b"))
        links = links.where(a != b).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        joined = links.join(least, "a")
        links = checkpointed(
            joined.select(b.alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b")))
            .where(a != b)
            .distinct()
        )
    return links.select(a.alias("node"), b.alias("component")).unionByName(
        links.select(b.alias("node"), b.alias("component")).distinct()
    )
