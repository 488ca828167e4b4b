"""Web archives whose records are compressed one by one with a shared dictionary.

Each archive is a ``.warc.zst`` file: a skippable frame holding the dictionary, then one
Zstandard frame per record.  Spark's text writer puts the frames on disk, so the files are
committed like any other output and can lie in any store Spark writes to.  It ends every
line with a separator; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import sendable

DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is fitted on about this many records and at most twice as many, of which it sees the first bytes.
SAMPLE_RECORDS, SAMPLE_BYTES = 1000, 8 * 1024
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str | None, payload: bytes, digest: str, first: str | None) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if first is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(body)}",
    ]
    if url is not None:
        headers.insert(3, f"WARC-Target-URI: {quote(url, safe=SAFE)}")
    if first is not None:
        headers.insert(3, f"WARC-Refers-To: <urn:page:{first}>\r\nWARC-Profile: {PROFILE}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


#: Characters of a URL that are written as they are; all others are percent-encoded.
SAFE = "!#$&'()*+,/:;=?@[]~%"


def parse(raw: bytes) -> tuple[str, int, str, str, str | None]:
    """Page, payload length, digest, type and page referred to, checked against the payload."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or sha1_base32(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return page_of(fields["WARC-Record-ID"]), length, digest, kind, refers and page_of(refers)


def page_of(uri: str) -> str:
    return uri.removeprefix("<urn:page:").removesuffix(">")


def fit_dictionary(pages: DataFrame) -> bytes:
    """Dictionary fitted on the beginnings of a bounded sample of pages; empty if there are too few."""
    # A share of all hash values, so that no task sends more than its part of the sample.
    share = SAMPLE_RECORDS / max(1, pages.count())
    place = (F.shiftright(F.xxhash64("page_id", "url"), 32) + F.lit(2**31)) / F.lit(2.0**32)
    sample = pages.where((place < share) & F.col("html").isNotNull()).limit(2 * SAMPLE_RECORDS)
    samples = [
        record(str(r.page_id), r.url, (r.html or "").encode(), "A" * 32, None)
        for r in sample.select("page_id", "url", F.substring("html", 1, SAMPLE_BYTES // 2).alias("html")).collect()
    ]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, level: int = 6) -> None:
    """Write one record per page into archives under ``path``, one archive per partition.

    Pages with equal payloads of at least ``min_revisit_bytes`` are stored once, under the smallest
    page_id; the others refer to it.  A NULL html is an empty payload.  A row that repeats
    the page_id of the stored page is stored too, and NULL page_ids are stored or refer like any
    other.  Columns other than ``page_id``, ``url`` and ``html`` are not read.
    """
    dictionary = fit_dictionary(pages)
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    firsts = (
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    linked = rows.join(sendable(firsts), "digest", "left").select(
        F.col("page_id").cast("string").alias("page"),
        "url",
        F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).cast("string").alias("first"),
        "payload",
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=level, dict_data=fitted)
        frame = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
        for batch in batches:
            frames = [frame] if frame else []
            frame = b""
            for page, url, first, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                frames.append(packer.compress(record(str(page), url, payload, sha1_base32(payload), first)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    frames = linked.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR.decode("latin-1")).text(path)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """Decompressed records of one archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with its dictionary")
    fitted = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if size else None
    at, view = 8 + size, memoryview(archive)
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        unpacker = zstandard.ZstdDecompressor(dict_data=fitted).decompressobj()
        parts = []
        while not unpacker.eof:
            piece = view[at : at + (1 << 16)]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(piece))
            at += len(piece)
        at -= len(unpacker.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """Records of all archives under ``path``; payloads are checked against their digests.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``
    and, for revisits, ``refers_to``.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page", "payload_bytes", "payload_digest", "record_type", "refers"]
        for batch in batches:
            for archive in batch.column(0):
                rows = [parse(raw) for raw in frames_of(archive.as_py())]
                kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
                columns = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInArrow(
        unpack, "page string, payload_bytes long, payload_digest string, record_type string, refers string"
    )
    return records.select(
        F.when(F.col("page") != "None", F.col("page")).cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers").cast(id_type).alias("refers_to"),
    )
