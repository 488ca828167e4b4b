"""Remove passages that occur more than once in a corpus, within one document or across several.

Every window of consecutive words gets a 64-bit hash.  Documents are dealt into groups; a group
sends its distinct window hashes, packed, to shards by hash value, and each shard answers with
those that occur at least twice.  The groups then drop the words that repeated windows cover.
A passage copied into a third of all documents costs each group one hash per window, so no
task gathers its copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes one group of documents is meant to hold, and hash bytes one shard is meant to hold.
GROUP_BYTES = 8 * 1024 * 1024
SHARD_BYTES = 16 * 1024 * 1024
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hash of each word, computed once while the vocabulary of a task lasts."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def window_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Hash of each window of ``size`` words: the windows of up to ``size`` words are joined by doubling."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    made, length, width = None, 0, 1
    while True:
        if size & width:
            made = power if made is None else scrambled(made[: len(words) - length - width + 1], power[length:])
            length += width
        width *= 2
        if width > size:
            return made[:n]
        power = scrambled(power[: -width // 2], power[width // 2 :])


def scrambled(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the pairs (left, right), different for (right, left)."""
    n = min(len(left), len(right))
    mixed = (left[:n] ^ (left[:n] >> np.uint64(29))) * MIX + right[:n]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xD6E8FEB86659FD93)


def repeated_spans(table: pa.Table, size: int) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    hashes = WordHashes()
    for i, text in enumerate(table.column("text").to_pylist()):
        words = (text or b"").split()
        yield i, words, window_hashes(words, size, hashes)


def drop_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = 35
) -> DataFrame:
    """Drop each word covered by a window of ``window_words`` words that starts anywhere else too.

    Windows are compared on the input, so every copy of a passage goes, the first included.
    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the
    remaining words joined by single spaces.  Repeated rows count as copies of each other.  NULL
    and empty texts have no words; documents shorter than a window lose nothing.  Other columns
    of ``docs`` are not read.
    """
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups, shards = 1 + total // GROUP_BYTES, 1 + 2 * total // SHARD_BYTES
    texts = docs.select(
        F.pmod(F.xxhash64(id_column, text_column), F.lit(groups)).alias("group"),
        F.col(id_column).alias("id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    id_type = texts.schema["id"].dataType.simpleString()

    def send(table: pa.Table) -> pa.Table:
        """One row per shard: its distinct hashes in this group, those seen twice here first."""
        found = [h for _, _, h in repeated_spans(table, window_words)]
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        shard = (values >> np.uint64(32)) % np.uint64(shards)
        order = np.lexsort((counts < 2, shard))
        values, twice, shard = values[order], counts[order] > 1, shard[order]
        cuts = np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))
        rows = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        return pa.table(
            {
                "group": pa.array([table.column("group")[0].as_py()] * len(rows), pa.int64()),
                "shard": pa.array([s for s, _, _ in rows], pa.int64()),
                "n_twice": pa.array([int(twice[a:b].sum()) for _, a, b in rows], pa.int64()),
                "hashes": pa.array([values[a:b].tobytes() for _, a, b in rows], pa.binary()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        """For each group, those of its hashes that occur twice or more in the corpus."""
        sent = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        pooled = np.concatenate(sent + [h[:n] for h, n in zip(sent, table.column("n_twice").to_pylist(), strict=True)])
        pooled.sort()
        repeated = np.unique(pooled[1:][pooled[1:] == pooled[:-1]])
        del pooled
        back = [h[member(h, repeated)].tobytes() for h in sent]
        return pa.table({"group": table.column("group"), "hashes": pa.array(back, pa.binary())})

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = [np.frombuffer(x.as_buffer(), np.uint64) for x in answers.column("hashes")]
        repeated = np.sort(np.concatenate([np.empty(0, np.uint64), *known]))
        total, removed, kept = [], [], []
        for _, words, hashes in repeated_spans(texts, window_words):
            edges = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(member(hashes, repeated))
            edges[starts] += 1
            edges[starts + window_words] -= 1
            drop = np.cumsum(edges[:-1]) > 0
            total.append(len(words))
            removed.append(int(drop.sum()))
            if removed[-1]:
                words = [words[i] for i in np.flatnonzero(~drop).tolist()]
            kept.append(b" ".join(words))
        return pa.table(
            {
                "id": texts.column("id"),
                "n_words": pa.array(total, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    sent = texts.groupBy("group").applyInArrow(send, "group long, shard long, n_twice long, hashes binary")
    answers = sent.groupBy("shard").applyInArrow(answer, "group long, hashes binary")
    return (
        texts.groupBy("group")
        .cogroup(answers.groupBy("group"))
        .applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_column)
    )


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def with_digest(cleaned: DataFrame) -> DataFrame:
    """Replace ``kept_text`` by its SHA-256, for comparing corpora without their texts."""
    return cleaned.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
