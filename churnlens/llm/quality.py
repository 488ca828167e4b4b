"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

Lines fail for three reasons: symbols or shouting punctuation make up much of the line,
close separators show that it is a menu, or known phrases of page furniture make up much of it.  A document is kept
if its whole text has enough words that are not repetition, and cleaning leaves most of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Characters that structure prose sparingly and junk densely.
PUNCTUATION = b"!#$%&*+/<=>?@[\\]^_`{|}~"
SEPARATORS = (" | ", " > ", " » ", " • ", " · ", " :: ")
#: Characters a separator in a menu, at most.  Characters, because not every script puts blanks between words.
MENU_ENTRY = 50
#: Share of a line's characters from which phrases of page furniture make all of it boilerplate.
BOILERPLATE_SHARE = 0.4
#: Phrases of page furniture, lower case: English, German, French, Spanish.
BOILERPLATE = (
    "accept all cookies",
    "all rights reserved",
    "back to top",
    "click here to subscribe",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "alle cookies akzeptieren",
    "alle rechte vorbehalten",
    "allgemeine geschäftsbedingungen",
    "datenschutzerklärung",
    "nach oben",
    "newsletter abonnieren",
    "nutzungsbedingungen",
    "accepter tous les cookies",
    "conditions d'utilisation",
    "haut de page",
    "mentions légales",
    "politique de confidentialité",
    "s'abonner à la newsletter",
    "tous droits réservés",
    "aceptar todas las cookies",
    "aviso legal",
    "condiciones de uso",
    "política de privacidad",
    "suscríbete al boletín",
    "todos los derechos reservados",
    "volver arriba",
)
#: The longest match at each place, so that no character counts twice.
BOILERPLATE_PATTERN = re.compile("|".join(map(re.escape, sorted(BOILERPLATE, key=len, reverse=True))))

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_failed_lines long, lost_share double, base_failed boolean, kept boolean, clean_text string"
)


def repeated_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice in ``words``."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: set = set()
    twice = {w for w in windows if w in seen or seen.add(w)}
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if window in twice:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def line_fails(line: str) -> str | None:
    """The rule that ``line`` breaks: ``punctuation``, ``navigation``, ``boilerplate`` or None."""
    raw = line.encode()
    marks = len(raw) - len(raw.translate(None, PUNCTUATION))
    if marks >= 4 and 8 * marks > len(raw):
        return "punctuation"
    separators = sum(line.count(s) for s in SEPARATORS)
    if separators >= 3 and len(line) <= MENU_ENTRY * separators:
        return "navigation"
    lower = line.lower()
    if any(phrase in lower for phrase in BOILERPLATE):
        if sum(map(len, BOILERPLATE_PATTERN.findall(lower))) >= BOILERPLATE_SHARE * len(lower.strip()):
            return "boilerplate"
    return None


def judge(text: str | None, min_words: int, max_repeated: float, max_lost: float) -> tuple:
    text = text or ""
    words = text.encode().split()  # on the six ASCII white-space characters, as for SPACES
    n_repeat = repeated_words(words)
    lines = text.split("\n")
    seen: set[str] = set()
    duplicates = failed = lost = 0
    clean = []
    for line in lines:
        size = len(line)
        if line.strip(SPACES):
            if line in seen:
                duplicates += 1
            seen.add(line)
            if line_fails(line):
                failed += 1
                lost += size
                continue
        clean.append(line)
    base_failed = len(words) < min_words or n_repeat > max_repeated * len(words)
    share = lost / max(1, len(text))
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        n_repeat,
        len(lines),
        failed,
        share,
        base_failed,
        not base_failed and share <= max_lost,
        "\n".join(clean),
    )


def line_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: tuple[str, ...] = (),
    min_words: int = 50,
    max_repeated: float = 0.5,
    max_lost: float = 0.3,
    with_text: bool = True,
) -> DataFrame:
    """Clean every text line by line and decide whether to keep the document.

    Returns the id, the columns named in ``carry`` and the columns of ``RESULT``; other columns
    of ``docs`` are not read.  One row comes out for each row that goes in, repeated rows and
    NULL ids included.  A NULL or empty text has no words and is rejected.  ``clean_text`` holds
    the lines that passed, in order; ``with_text=False`` leaves it out.
    """
    source = docs.select(id_column, *carry, F.col(text_column).alias("__text"))
    wanted = RESULT if with_text else RESULT.rpartition(",")[0]
    others = [source.schema[name] for name in (id_column, *carry)]
    width = wanted.count(",") + 1

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t, min_words, max_repeated, max_lost) for t in batch.column(len(others)).to_pylist()]
            columns = list(zip(*rows, strict=True))[:width] if rows else [()] * width
            kinds = chain([pa.int64()] * 7, [pa.float64(), pa.bool_(), pa.bool_(), pa.string()])
            made = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=False)]
            names = [f.name for f in others] + [part.split()[0] for part in wanted.split(", ")]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], *made], names=names)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [wanted])
    return source.mapInArrow(clean, schema)


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with failing lines removed and ``n_chars`` counted anew.

    All other columns keep their values, whatever their names.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    renamed = {name: f"__other{i}" for i, name in enumerate(others)}
    judged = line_quality(docs.withColumnsRenamed(renamed), carry=tuple(renamed.values()), **rules).where("kept")
    made = {"doc_id": F.col("doc_id"), "text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return judged.select(*[made.get(c, F.col(renamed.get(c, c))).alias(c) for c in docs.columns])
