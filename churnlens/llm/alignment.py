"""Align the tokens of two tokenizers over the same texts.

No token of either reaches over the start of a word, a single blank between two other characters.
The words of a text therefore have the same tokens alone as in the text, and each different word is
encoded and aligned once and then remembered.  A word's groups end where both tokenizers end a token,
and two tokens are linked if their bytes overlap.

How often a pair of ids is linked in the whole corpus tells which pairs correspond.  These counts are
aggregated per task before they are shuffled, and are looked up by a broadcast join only while they
are small.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import sendable
from churnlens.storage import work_root

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
#: Words remembered by a task before it starts afresh, and links sent to Spark at once.
REMEMBERED = 500_000
BATCH_LINKS = 1_000_000
#: Characters of texts whose new words are learned together.
TOGETHER = 500_000
#: Blank of pieces.
PIECE_BLANK = "▁"
#: Blank at which a word starts.  What comes before it never changes how it is encoded.
WORD_START = re.compile(r" (?<=\S )(?=\S)")
#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Bytes behind the characters that byte-level vocabularies write.

    Printable bytes stand for themselves; the others take the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Bytes of every token of a vocabulary, with their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids]) == text


def byte_level(content: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """A byte-level tokenizer from the content of its file, without its special tokens.

    Ids number the merges in their order, so that they also serve as ranks.
    """
    described = json.loads(content)
    special = {token["content"] for token in described["added_tokens"]}
    known = byte_of_character()
    ranks = {
        bytes(known[c] for c in entry): number
        for entry, number in described["model"]["vocab"].items()
        if entry not in special
    }
    tokens = [b""] * (1 + max(ranks.values()))
    for token, number in ranks.items():
        tokens[number] = token
    encoding = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
    return encoding, Vocabulary(tokens)


def pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """A piece tokenizer from the content of its file."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = []
    for i in range(processor.vocab_size()):
        piece = processor.id_to_piece(i)
        tokens.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace(PIECE_BLANK, " ").encode())
    return processor, Vocabulary(tokens)


class Aligner:
    """Aligns texts and remembers the words it has seen.

    A link is one number: its first id times the size of the second vocabulary, plus its second id.
    """

    def __init__(self, byte_content: str, piece_content: bytes):
        self.encoder, self.a = byte_level(byte_content)
        self.processor, self.b = pieces(piece_content)
        # Pieces that go on after a blank could join two words; texts then stay whole.
        self.by_word = not any(b" " in token.lstrip(b" ") for token in self.b.tokens)
        #: Tokens of either side, groups, their text and packed links; None if a tokenizer changes the word.
        self.known: dict[str, tuple[int, int, int, str, bytes] | None] = {}
        # Every id as it is written inside a group and at the end of its half.
        self.written = [f"{i}{mark}" for i in range(len(self.a.tokens)) for mark in ",|"]
        self.written += [f"{i}{mark}" for i in range(len(self.b.tokens)) for mark in ",;"]

    def learn(self, words: list[str]) -> None:
        """Encode, align and remember new words."""
        encoded = []
        for word, ids_b in zip(words, self.processor.encode(words, num_threads=1), strict=True):
            spaced = f" {word}"
            ids_a, raw = self.encoder.encode_ordinary(spaced), spaced.encode()
            if self.a.spells(ids_a, raw) and self.b.spells(ids_b, raw):
                encoded.append((word, ids_a, ids_b))
            else:
                self.known[word] = None
        if encoded:
            self.align_words(*zip(*encoded, strict=True))

    def align_words(self, words: tuple[str, ...], ids_a: tuple[list[int], ...], ids_b: tuple[list[int], ...]) -> None:
        """Remember the alignments of words from their ids, computed for all of them in a row."""
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        n_a, n_b = [*map(len, ids_a)], [*map(len, ids_b)]
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        word_ends = ends_a[np.cumsum(n_a) - 1]
        # Each stretch between two neighbouring ends, of either side, is one link.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] * len(self.b.tokens) + b[np.searchsorted(ends_b, ends)]
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        codes = np.append(2 * a + (shared[group_a] == ends_a), 2 * (b + len(self.a.tokens)) + (shared[group_b] == ends_b))
        order = np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")
        written = [self.written[code] for code in codes[order].tolist()]
        counts = np.diff(np.searchsorted(shared, word_ends, "right"), prepend=0).tolist()
        packed, bounds = links.tobytes(), (8 * np.searchsorted(ends, word_ends, "right")).tolist()
        place = start = 0
        for word, in_a, in_b, count, end in zip(words, n_a, n_b, counts, bounds, strict=True):
            groups = "".join(written[place : place + in_a + in_b])[:-1]
            self.known[word] = (in_a, in_b, count, groups, packed[start:end])
            place, start = place + in_a + in_b, end

    def align(self, texts: Iterable[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Numbers of tokens and groups, digest of the groups, and all links of every text.

        The new words of neighbouring texts are learned together.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append([] if not text else WORD_START.split(text) if self.by_word else [text])
            size += len(text or "")
            if size > TOGETHER:
                yield from self.align_split(waiting)
                waiting, size = [], 0
        yield from self.align_split(waiting)

    def align_split(self, texts: list[list[str]]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Align texts given as their words."""
        words = set(chain.from_iterable(texts))
        new = words.difference(self.known)
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = words
        if new:
            self.learn(list(new))
        for text in texts:
            found = [self.known[word] for word in text]
            if not found or None in found:
                yield 0, 0, 0, "", np.zeros(0, np.int64)
                continue
            n_a, n_b, counts, groups, links = zip(*found, strict=True)
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            yield sum(n_a), sum(n_b), sum(counts), digest, np.frombuffer(b"".join(links), np.int64)


def align_tokens(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizers: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Align all texts; returns the alignments and the links.

    Alignments have one row per input row: ``row``, a number for the row, the id, ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, ``groups_sha256`` and ``links``, the text's distinct links as
    ``code`` and how often each occurs, ``times``.  Texts that are NULL, empty or not reproduced byte for
    byte by both tokenizers have no tokens and an empty digest.  Links have one row per linked pair of
    ids in the corpus: its ``code``, its ``count`` and whether that is the ``best`` of its second id.

    ``tokenizers`` is the folder of the vocabulary files, by default that of the environment variable
    ``TOKENIZER_DIR``.  Only the driver reads it.  Other columns of ``docs`` are not read.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as file:
        byte_content = file.read()
    with open(os.path.join(folder, PIECE_BPE), "rb") as file:
        piece_content = file.read()
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pair = pa.struct([("code", pa.int64()), ("times", pa.int64())])
    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_content, piece_content)

        def packed(ids: list, rows: list, codes: list, times: list) -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, codes)]).astype(np.int32)
            values = pa.StructArray.from_arrays([np.concatenate(codes), np.concatenate(times)], fields=list(pair))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), *columns, pa.ListArray.from_arrays(offsets, values)], names=names
            )

        for batch in batches:
            id_type = batch.schema.field(0).type
            ids, rows, codes, times, size = [], [], [], [], 0
            keys, texts = batch.columns
            aligned = aligner.align(text.as_py() for text in texts)
            for key, (n_a, n_b, n_groups, digest, links) in zip(keys, aligned, strict=True):
                distinct, repeats = np.unique(links, return_counts=True)
                ids.append(key.as_py())
                rows.append((n_a, n_b, n_groups, len(links), digest))
                codes.append(distinct)
                times.append(repeats)
                size += len(distinct)
                if size > BATCH_LINKS:
                    yield packed(ids, rows, codes, times)
                    ids, rows, codes, times, size = [], [], [], [], 0
            if ids:
                yield packed(ids, rows, codes, times)

    schema = (
        f"id {source.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long,"
        " groups_sha256 string, links array<struct<code: long, times: long>>"
    )
    path = f"{work_root(spark)}/alignments/{uuid.uuid4().hex}"
    numbered = source.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id())
    numbered.withColumnRenamed("id", id_column).write.parquet(path)
    aligned = spark.read.parquet(path)
    counts = aligned.select(F.inline("links")).groupBy("code").agg(F.sum("times").alias("count"))
    second = F.pmod("code", F.lit(sentencepiece.SentencePieceProcessor(model_proto=piece_content).vocab_size()))
    counts = counts.withColumn("second", second)
    highest = counts.groupBy("second").agg(F.max("count").alias("highest"))
    links = counts.join(highest, "second").select("code", "count", (F.col("count") == F.col("highest")).alias("best"))
    return aligned, links


def score_alignments(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """Replace the links of every alignment by how common they are in the corpus.

    Adds ``n_best``, the links whose pair is the most frequent one of its second id (ties included), and
    ``count_sum``, the sum of their pairs' counts.  Texts without tokens have 0 in both.
    """
    each = aligned.select("row", F.inline("links")).join(sendable(links), "code")
    scores = each.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return aligned.drop("links").join(scores, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
