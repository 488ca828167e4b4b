"""Builders of small tables with odd rows."""

from __future__ import annotations

import pytest

WORDS = "amber birch cedar delta ember fjord grove heron inlet jetty knoll larch maple north ocean pearl quartz river".split()


def prose(seed: int, words: int) -> str:
    """Distinct word sequences with a full stop after every ninth word."""
    state, out = seed * 7919 + 17, []
    for i in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        word = WORDS[state // 7 % len(WORDS)] + WORDS[state // 977 % len(WORDS)]
        out.append(word + (".\n" if i % 9 == 8 else ""))
    return " ".join(out)


@pytest.fixture
def documents(spark):
    """Documents from (id, text) pairs, with columns whose names could clash with internal ones."""

    def build(rows):
        full = [(i, t, "en", "web", None if t is None else len(t), "x", 1) for i, t in rows]
        kinds = "doc_id long, text string, lang string, source string, n_chars long, `group` string, term int"
        return spark.createDataFrame(full, kinds)

    return build
