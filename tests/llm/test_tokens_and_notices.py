"""Fill-in-the-middle, license notices and token alignment against plain versions on made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnlens.llm import alignment, infilling, licenses
from tests.llm.conftest import prose

# Made up: NULL, empty and blank texts, markers and other scripts inside texts, repeated rows.
TEXTS = [None, "", " \n\t ", "one", "a  b c ", "x<S>y " * 9, "éü 漢字 \U0001f600 mixed\r\n\tlínes", "a▁b", "<|endoftext|> </s> <unk>", " lead"]
ROWS = [*enumerate(TEXTS), *((100 + i, prose(i, 40 + i)) for i in range(60)), (100, prose(0, 40))]
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_infilling_matches_slices_and_restores(documents):
    docs = documents(ROWS)
    infilled = infilling.infill_documents(docs)
    got = infilled.collect()
    assert len(got) == len(ROWS) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t in ROWS}
    for row in got:
        text, h = texts[row.doc_id], hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
        ends = [0, *(m.end() for m in TOKEN.finditer(text))]
        a, b = sorted(ends[x % len(ends)] for x in (h1, h2))
        form = "plain" if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50 else "spm" if h4 % 100 < 80 else "psm"
        want = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        assert (row.n, row.form, row.output, row.output_sha256) == (len(ends) - 1, form, want[form], sha(want[form]))
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
    restored = infilling.restore_documents(infilled).collect()
    assert Counter((r.doc_id, r.restored) for r in restored) == Counter((i, t or "") for i, t in ROWS)
    assert all(r.restored_sha256 == sha(r.restored) for r in restored)
    assert infilling.restore_documents(infilling.infill_documents(docs.limit(0))).count() == 0


def test_token_ends_across_chunks(monkeypatch):
    monkeypatch.setattr(infilling, "CHUNK", 7)
    for text in ["a bc  def \n ghi jklmnop  ", "       x", prose(3, 50), "ab cdef gh"]:
        assert infilling.token_ends(text).tolist() == [m.end() for m in TOKEN.finditer(text)]


def test_templates_need_every_mandatory_word():
    notice = licenses.compile_template("x", "a b [c [d] e] {2} f")
    accepted = {"a b f": 3, "a b c e f g": 5, "a b c d e x y f": 8, "a b x y f f": 5, "a b x y z f": None, "a c f": None, "a b": None}
    assert {text: notice.end(text.encode().split(), 0) for text in accepted} == accepted
    for broken in ("[a] b", "a [b"):
        with pytest.raises(ValueError):
            licenses.compile_template("x", broken)


def test_license_phrases_and_notices(documents):
    notice = dict(licenses.TEMPLATES)["isc"].replace("[or]", "or")
    rows = [
        (11, "Under the MIT\nLicense, under-the-mit-license. " + prose(1, 20)),
        (12, f"{prose(2, 9)} {notice.upper()}."),
        (13, notice.replace("hereby", "not")),
        (14, "Licensed under CC BY-NC 4.0."),
        (15, "This is licensed under the GNU General Public License, version 3 or (at your option) any later version"),
        (None, "mit license"),
    ]
    found = licenses.find_licenses(documents(rows + ROWS[:3])).collect()
    got = {r.doc_id: r for r in found}
    assert len(found) == len(rows) + 3
    assert (got[11].n_base, got[11].first_word, got[11].last_word, got[11].base_labels) == (2, 0, 4, "mit")
    assert got[12].labels == "isc" and got[12].base_labels == "" and got[12].notices[0].end_word == got[12].n_words
    assert got[13].labels == "" and got[13].score == 0
    assert (got[14].base_labels, got[14].labels, got[14].score) == ("cc-by-nc", "cc-by-nc", 1.0)
    assert got[15].labels == "gpl-3" and got[15].notices[0].end_word == 18
    assert got[None].n_words == 2 and got[0].n_words == 0 and got[0].first_word is None


def plain_alignment(text, byte_bpe, piece_bpe):
    """Groups and links of one text by comparing every pair of neighbouring tokens' byte ranges."""
    letters = alignment.byte_of_character()
    encoded = byte_bpe.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in byte_bpe.id_to_token(i))) for i in encoded.ids]
    b = [(i, bytes([int(p[3:5], 16)]) if piece_bpe.is_byte(i) else p.replace("▁", " ").encode())
         for i in piece_bpe.encode(text) for p in [piece_bpe.id_to_piece(i)]]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)) or not text:
        return None
    spans = []
    for side in (a, b):
        at, found = 0, []
        for i, token in side:
            found.append((i, at, at + len(token)))
            at += len(token)
        spans.append(found)
    shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups, start = [], 0
    for end in shared:
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in spans))
        start = end
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    return len(a), len(b), groups, links


def test_alignment_matches_plain_version(documents, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 100)  # so that words are forgotten on the way
    folder = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_BPE))
    byte_bpe.encode_special_tokens = True
    piece_bpe = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_BPE))
    plain = [(i, plain_alignment(t or "", byte_bpe, piece_bpe)) for i, t in ROWS]
    counts = Counter(link for _, found in plain if found for link in found[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    want = Counter()
    for i, found in plain:
        if found is None:
            want[(i, 0, 0, 0, 0, "", 0, 0)] += 1
            continue
        n_a, n_b, groups, links = found
        n_best = sum(counts[link] == best[link[1]] for link in links)
        total = sum(counts[link] for link in links)
        want[(i, n_a, n_b, len(groups), len(links), sha(";".join(groups)), n_best, total)] += 1
    docs = documents(ROWS)
    got = alignment.score_alignments(*alignment.align_tokens(docs))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert Counter(map(tuple, got.collect())) == want
    assert alignment.score_alignments(*alignment.align_tokens(docs.limit(0))).count() == 0


def test_words_are_encoded_once_and_as_in_the_whole_text():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECE_BPE), "rb") as b:
        contents = a.read(), b.read()
    by_word, whole = alignment.Aligner(*contents), alignment.Aligner(*contents)
    whole.by_word = False
    plain = prose(5, 80).replace("\n", "")
    # Made up: blanks of all kinds at the edges of words.
    odd = ["it's  'll a\n b \n", " \x1c x\x85 y\xa0 z", "a \u0301b 12 345 !? ... the", "x \t\ty   ", "one\u2581 two", "\x00 \u3000 \u6f22 \u5b57 ab"]
    texts = [*TEXTS, *odd, plain]
    for (*got, links), (*want, all_links) in zip(by_word.align(texts), whole.align(texts), strict=True):
        assert (got, links.tolist()) == (want, all_links.tolist())
    by_word.encoder = by_word.processor = None
    again = [" ".join(reversed(plain.split(" ")))]
    assert next(by_word.align(again))[:4] == next(whole.align(again))[:4]
