"""Find license notices in documents by matching templates word for word.

A template is the wording of a notice with two kinds of markup.  ``[...]`` encloses words that may be
missing, ``{n}`` stands for up to ``n`` words of any kind, such as a name.  All other words are mandatory.
Templates are compiled into automata over words, so layout, case and punctuation play no part, but
a notice with one changed, missing or added mandatory word is not accepted.

The mandatory words at the start of a template are looked for in the text; the automaton only runs
where they stand.  Its work there is bounded by the template's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short phrases that name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wording of license notices by label.
TEMPLATES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation"
        " the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to"
        " permit persons to whom the software is furnished to do so subject to the following conditions the above"
        " copyright notice and this permission notice [including the next paragraph] shall be included in all copies"
        " or substantial portions of the software",
    ),
    (
        "isc",
        "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met [1] redistributions of source code must retain the above copyright notice"
        " this list of conditions and the following disclaimer [2] redistributions in binary form must reproduce the"
        " above copyright notice this list of conditions and the following disclaimer in the documentation and or"
        " other materials provided with the distribution",
    ),
    ("apache-2", "licensed under the apache license version 2 0 [the license]"),
    ("gpl-2", "licensed under the [terms of the] gnu general public license version 2 [or [at your option] any later version]"),
    ("gpl-3", "licensed under the [terms of the] gnu general public license version 3 [or [at your option] any later version]"),
    (
        "gpl",
        "is free software you can redistribute it and or modify it under the terms of the gnu {2} general public license"
        " as published by the free software foundation",
    ),
    ("cc-by", "licensed under a creative commons attribution {1} international license"),
    ("cc-by", "licensed under [a] cc by 4 0"),
    ("cc-by-nc", "licensed under [a] cc by nc [4 0]"),
    ("cc-by-sa", "licensed under [a] cc by sa [4 0]"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "copyright {8} all rights reserved"),
]

#: All bytes but digits, small letters and those of other scripts become blanks.
TO_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


@dataclass(frozen=True)
class Automaton:
    """A compiled template.

    ``steps`` are its words and gaps in order: a word to match, or the number of words that may be
    passed over.  ``skips`` maps a step to those that may follow without it.
    """

    label: str
    steps: tuple[bytes | int, ...]
    skips: dict[int, tuple[int, ...]]
    opening: bytes

    def closure(self, states: set[tuple[int, int]]) -> set[tuple[int, int]]:
        """States reachable without reading a word.  A state is a step and the words its gap has taken."""
        waiting, reached = list(states), set()
        while waiting:
            state = waiting.pop()
            if state in reached:
                continue
            reached.add(state)
            step = state[0]
            waiting += [(target, 0) for target in self.skips.get(step, ())]
            if step < len(self.steps) and isinstance(self.steps[step], int):
                waiting.append((step + 1, 0))
        return reached

    def end(self, words: list[bytes], start: int) -> int | None:
        """End of the longest text from ``start`` that the template accepts, or None."""
        states, accepted, place = self.closure({(0, 0)}), None, start
        while states:
            if any(step == len(self.steps) for step, _ in states):
                accepted = place
            if place == len(words):
                break
            word, following = words[place], set()
            for step, taken in states:
                wanted = self.steps[step] if step < len(self.steps) else None
                if wanted == word:
                    following.add((step + 1, 0))
                elif isinstance(wanted, int) and taken < wanted:
                    following.add((step, taken + 1))
            states, place = self.closure(following), place + 1
        return accepted


def compile_template(label: str, template: str) -> Automaton:
    """Compile a template.  It must start with a mandatory word and close every bracket it opens."""
    steps: list[bytes | int] = []
    skips: dict[int, tuple[int, ...]] = {}
    opened: list[int] = []
    opening: list[bytes] = []
    plain = True
    for part in template.replace("[", " [ ").replace("]", " ] ").split():
        if part == "[":
            opened.append(len(steps))
        elif part == "]":
            start = opened.pop()
            skips[start] = (*skips.get(start, ()), len(steps))
        elif part.startswith("{"):
            steps.append(int(part.strip("{}")))
        else:
            steps.append(part.encode())
        plain = plain and isinstance(steps[-1] if steps else 0, bytes) and part != "["
        if plain:
            opening.append(steps[-1])
    if opened or not opening:
        raise ValueError(f"template of {label} must start with a word and close its brackets")
    return Automaton(label, tuple(steps), skips, b" " + b" ".join(opening) + b" ")


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Number of the first word of every place where ``phrase`` stands; both have blanks around every word."""
    position, counted, word = joined.find(phrase), 0, 0
    while position >= 0:
        word += joined.count(b" ", counted, position)
        counted = position
        yield word
        position = joined.find(phrase, position + 1)


def covered(spans: list[tuple[int, int]]) -> int:
    """Words inside at least one span."""
    total, reached = 0, 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total


def scan(text: str | None, phrases: dict[bytes, str], automata: list[Automaton]) -> tuple:
    words = (text or "").encode().lower().translate(TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    named = [(at, at + phrase.count(b" ") - 1, label) for phrase, label in phrases.items() for at in places(joined, phrase)]
    notices = []
    for automaton in automata:
        for at in places(joined, automaton.opening):
            end = automaton.end(words, at)
            if end is not None:
                notices.append((at, end, automaton.label))
    notices = sorted(set(notices))
    base = {label for _, _, label in named}
    return (
        len(words),
        len(named),
        min((at for at, _, _ in named), default=None),
        max((at for at, _, _ in named), default=None),
        ",".join(sorted(base)),
        ",".join(sorted(base | {label for _, _, label in notices})),
        covered([(a, b) for a, b, _ in named + notices]) / max(1, len(words)),
        [{"first_word": a, "end_word": b, "label": label} for a, b, label in notices],
    )


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """Find phrases that name a license, and whole notices.

    Words are runs of letters and digits, compared in lower case (A to Z).  Returns one row per input
    row: the id, ``n_words``; of the phrases, their number ``n_base``, the smallest and largest start,
    ``first_word`` and ``last_word`` (NULL if there is none), and ``base_labels``; then ``labels`` of
    phrases and notices, ``score``, the share of the words that belong to either, and ``notices``
    with the label, first word and end (exclusive) of every notice.  A NULL or empty text has no words
    and scores 0.  Other columns are not read.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = {f" {phrase} ".encode(): label for phrase, label in phrases.items()}
    automata = [compile_template(label, template) for label, template in templates]
    count, text = pa.int64(), pa.string()
    span = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("label", pa.string())])
    kinds = [count, count, count, count, text, text, pa.float64(), pa.list_(span)]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(text.as_py(), wanted, automata) for text in batch.column(1)]
            columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
            made = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], names=["id", *names])

    kind = source.schema["id"].dataType.simpleString()
    schema = (
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, notices array<struct<first_word: long, end_word: long, label: string>>"
    )
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)
