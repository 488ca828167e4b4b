"""Turn documents into fill-in-the-middle examples, and back.

A document is cut into prefix, middle and suffix between tokens, and the parts are put into an order
that shows the model both ends before the middle.  Nothing is copied until the end: a document is a
list of pieces, each a range of one of two unchanging buffers, its text and the markers.  Cutting
splits a piece, an order permutes the pieces, its inverse restores them, and digests read them one by one.

Forms: ``plain`` is the text; ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle,
each part after its marker.  Texts that are empty or hold a marker stay plain, so that every output
can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers of prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Order of the parts (0 prefix, 1 middle, 2 suffix) in each form.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
#: Marker of each part.
MARKER_OF = (0, 2, 1)
#: Bytes of output in a batch, and characters encoded at once for a digest or a search for token ends.
BATCH_BYTES = 16 * 1024 * 1024
CHUNK = 1 << 20

#: (buffer, start, end): buffer 0 is the text, buffer 1 the markers.
Piece = tuple[int, int, int]


def token_ends(text: str) -> np.ndarray:
    """End of every token: a word with the white space before it, or white space at the end of the text."""
    found = []
    for start in range(0, len(text), CHUNK):
        part = text[start : start + CHUNK + 1]
        codes = np.frombuffer(part.encode("utf-32-le"), "<u4")
        space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        found.append(np.flatnonzero(~space[:-1] & space[1:]) + start + 1)
    return np.append(np.concatenate(found), len(text)) if text else np.zeros(0, np.int64)


def cut(piece: Piece, offsets: list[int]) -> list[Piece]:
    """Split one piece at ascending offsets from its start."""
    buffer, start, end = piece
    places = [start, *(start + offset for offset in offsets), end]
    return [(buffer, a, b) for a, b in zip(places, places[1:], strict=False)]


def arrange(parts: list[Piece], form: str, markers: tuple[str, ...]) -> list[Piece]:
    """Put prefix, middle and suffix into the order of ``form``, each after its marker."""
    ends = np.cumsum([len(m) for m in markers]).tolist()
    pieces = []
    for part in ORDERS[form]:
        marker = MARKER_OF[part]
        pieces += [(1, ends[marker] - len(markers[marker]), ends[marker]), parts[part]]
    return pieces


def rearranged(output: str, form: str, markers: tuple[str, ...]) -> list[Piece]:
    """Pieces of ``output`` in the order of the original text."""
    if form == "plain":
        return [(0, 0, len(output))]
    order = ORDERS[form]
    found, start = {}, len(markers[MARKER_OF[order[0]]])
    for part, following in zip(order, order[1:], strict=False):
        marker = markers[MARKER_OF[following]]
        end = output.index(marker, start)
        found[part], start = (0, start, end), end + len(marker)
    found[order[-1]] = (0, start, len(output))
    return [found[part] for part in range(3)]


def read(pieces: list[Piece], buffers: tuple[str, str]) -> str:
    return "".join(buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece], buffers: tuple[str, str]) -> str:
    """SHA-256 of the UTF-8 text of the pieces, without joining them."""
    found = hashlib.sha256()
    for buffer, start, end in pieces:
        for place in range(start, end, CHUNK):
            found.update(buffers[buffer][place : min(place + CHUNK, end)].encode())
    return found.hexdigest()


def infill(text: str | None, name: str, seed: int, rate: int, spm_rate: int, markers: tuple[str, ...]) -> tuple:
    text = text or ""
    ends = token_ends(text)
    drawn = hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()
    first, second, apply, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    pieces, form, sizes, buffers = [(0, 0, len(text))], "plain", (None, None), (text, "".join(markers))
    if text and apply % 100 < rate and not any(marker in text for marker in markers):
        form = "spm" if order % 100 < spm_rate else "psm"
        units = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
        offsets = [int(ends[unit - 1]) if unit else 0 for unit in units]
        sizes = offsets[0], offsets[1] - offsets[0]
        pieces = arrange(cut(pieces[0], offsets), form, markers)
    return len(ends), form, *sizes, read(pieces, buffers), digest(pieces, buffers)


def in_batches(rows: Iterator[tuple], names: list[str], kinds: list[pa.DataType], text: int) -> Iterator[pa.RecordBatch]:
    """Collect rows into batches bounded by the length of their text in column ``text``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + 4 * len(row[text] or "")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds)], names=names)


def infill_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 42,
    rate: int = 50,
    spm_rate: int = 80,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Rearrange ``rate`` percent of the documents, ``spm_rate`` percent of these with the suffix first.

    The cuts and the form depend on the seed and the document's id only, so rows that repeat an id are
    treated alike.  Returns one row per input row: the id (NULL stays NULL), the number of tokens
    ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (NULL for plain texts), ``output`` and its
    digest ``output_sha256``.  A NULL text counts as empty and gives an empty output.  Other columns
    are not read.
    """
    source = docs.select(
        F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("name"), F.col(text_column).alias("text")
    )
    names = ["id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            rows = (
                (key.as_py(), *infill(text.as_py(), name.as_py() or "", seed, rate, spm_rate, markers))
                for key, name, text in zip(*batch.columns, strict=True)
            )
            yield from in_batches(rows, names, kinds, 5)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def restore_documents(infilled: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add the original text, ``restored``, and its digest ``restored_sha256``, from ``output`` and ``form`` alone.

    All other columns are kept but for ``output``, which the text replaces.  Columns that already have
    one of the two names are overwritten.
    """
    added = ("restored", "restored_sha256")
    kept = [name for name in infilled.columns if name not in ("output", *added)]
    source = infilled.select(*kept, F.col("form").alias("__form"), F.col("output").alias("__output"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, forms, outputs = batch.columns
            texts, digests = [], []
            for form, output in zip(forms.to_pylist(), outputs.to_pylist(), strict=True):
                pieces, buffers = rearranged(output, form, markers), (output, "")
                texts.append(read(pieces, buffers))
                digests.append(digest(pieces, buffers))
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(texts, pa.string()), pa.array(digests, pa.string())], names=[*kept, *added]
            )

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-2]]
    return source.mapInArrow(run, ", ".join([*kinds, "restored string", "restored_sha256 string"]))
