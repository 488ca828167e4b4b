"""Near-duplicate documents by SimHash, found through an index in Gray-code order.

Fingerprints sorted by their rank in the Gray code have neighbours that share long bit
patterns.  Runs of that order form the nodes of a tree, and each node stores the bits all of
its fingerprints agree on.  Two nodes whose agreed bits already differ in too many places
cannot hold a near pair, so they are dropped with everything below them.

Two fingerprints within ``k`` bits agree on at least one of ``k + 1`` bit ranges.  The index is
therefore built once per range, with the rows of one range value together, which spreads the
search over the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import connected_components
from churnlens.storage import checkpointed

#: Fingerprints that one search task is meant to hold.
ROWS_PER_TASK = 40_000
LEAF = 32
SEED = 42


def simhash(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash of the word shingles of ``text``; zero without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(ends), 1 << 16):
        part = ends[i : i + (1 << 16)]
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[i : i + len(part)], part, strict=True)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """Id, ``row_key`` (a hash of id and text) and ``fingerprint`` (its 64 bits as a long) of every row."""

    def hashed(batches):
        for batch in batches:
            made = [simhash(t, shingle_words) for t in batch.column(2).to_pylist()]
            bits = pa.array(np.array(made, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), bits], ["id", "row_key", "fingerprint"])

    rows = docs.select(
        F.col(id_column).alias("id"), row_key(id_column, text_column), F.col(text_column).cast("binary").alias("text")
    )
    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, row_key long, fingerprint long")


def row_key(id_column: str, text_column: str):
    """Hash of id and text that tells NULL from the empty text."""
    return F.xxhash64(F.col(id_column), F.col(text_column).isNull(), F.col(text_column)).alias("row_key")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray code."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking ``a[i]`` with ``b[i]``; a label is the smallest index of its set."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        open_ = low != high
        if not open_.any():
            return label
        np.minimum.at(label, high[open_], low[open_])
        while (label[label] != label).any():
            label = label[label]


def near_links(values: np.ndarray, range_bits: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct ``values`` within ``max_bits`` and with equal top ``range_bits``.

    Returns one link per connected value, not one per near pair: pairs whose nodes are already
    one set need no comparison, which keeps large groups of near copies cheap.
    """
    rank = gray_rank(values)
    order = np.argsort(rank)
    values, top = values[order], rank[order] >> np.uint64(64 - range_bits)
    n = len(values)
    label = np.arange(n)
    close = np.flatnonzero((np.bitwise_count(values[1:] ^ values[:-1]) <= max_bits) & (top[1:] == top[:-1]))
    label = joined(label, close, close + 1)

    starts = np.arange(0, n, LEAF)
    ones, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
    levels = [(ones, ~(ones ^ some), top[starts], top[np.minimum(starts + LEAF, n) - 1])]
    while len(levels[-1][0]) > 1:
        ones, same, first, last = levels[-1]
        left = np.arange(0, len(ones), 2)
        right = np.minimum(left + 1, len(ones) - 1)
        same = same[left] & same[right] & ~(ones[left] ^ ones[right])
        levels.append((ones[left], same, first[left], last[right]))

    def possible(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        ones, same, first, last = levels[level]
        apart = np.bitwise_count((ones[a] ^ ones[b]) & same[a] & same[b])
        return (apart <= max_bits) & (last[a] >= first[b])

    a = b = np.zeros(1, np.int64)
    for level in range(len(levels) - 2, -1, -1):
        a, b = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1]), np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        fits = (a <= b) & (b < len(levels[level][0]))
        a, b = a[fits], b[fits]
        fits = possible(level, a, b)
        a, b = a[fits], b[fits]

    offsets = np.arange(LEAF)
    for i in range(0, len(a), 2048):
        x, y = a[i : i + 2048], b[i : i + 2048]
        low, high = np.minimum.reduceat(label, starts), np.maximum.reduceat(label, starts)
        todo = ~((low[x] == high[x]) & (low[y] == high[y]) & (low[x] == low[y]))
        x, y = x[todo], y[todo]
        left = np.minimum(x[:, None] * LEAF + offsets, n - 1)
        right_ = np.minimum(y[:, None] * LEAF + offsets, n - 1)
        apart = np.bitwise_count(values[left][:, :, None] ^ values[right_][:, None, :])
        hit, p, q = np.nonzero(apart <= max_bits)
        label = joined(label, left[hit, p], right_[hit, q])
    linked = np.flatnonzero(label != np.arange(n))
    return values[linked], values[label[linked]]


def search(frame: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links inside one group of fingerprints that may agree on bit range ``part``."""
    start, width = bit_ranges(max_bits)[int(frame["part"].iloc[0])]
    values = frame["fingerprint"].to_numpy().view(np.uint64)
    up, down = np.uint64(start), np.uint64((64 - start) % 64)
    turned = (values << up) | (values >> down) if start else values
    pair = near_links(turned, width, max_bits)
    a, b = ((x >> up) | (x << down) if start else x for x in pair)
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def bit_ranges(max_bits: int) -> list[tuple[int, int]]:
    """``max_bits + 1`` ranges (first bit from the top, width) that cover 64 bits."""
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``row_key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the group.  Texts without words (NULL, empty, white
    space) have fingerprint zero and are linked like any other.  NULL ids never name a group
    unless all of its ids are NULL.  Columns of ``docs`` other than id and text are ignored.
    """
    marked = checkpointed(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")))
    spread = max(0, (distinct.count() // ROWS_PER_TASK).bit_length())
    parts = F.array(
        *(
            F.struct(
                F.lit(i).alias("part"),
                F.shiftrightunsigned(F.shiftleft("fingerprint", start), 64 - min(spread, width)).alias("bucket")
                if spread
                else F.lit(0).cast("long").alias("bucket"),
            )
            for i, (start, width) in enumerate(bit_ranges(max_bits))
        )
    )

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        return search(frame, max_bits)

    links = (
        distinct.select("fingerprint", F.inline(parts))
        .groupBy("part", "bucket")
        .applyInPandas(linked, "a long, b long")
    )
    groups = distinct.join(
        connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id", "component")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_column),
        "row_key",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of every group: the row with the smallest id, and one only if it is repeated."""
    groups = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = first.groupBy("component").agg(F.min("row_key").alias("__key")).select("__key")
    kept = docs.withColumn("__key", row_key("doc_id", "text")).join(chosen, "__key", "left_semi")
    return kept.dropDuplicates(["__key"]).select(docs.columns)
