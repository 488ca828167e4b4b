"""Operators on documents, against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from churnlens.llm import contamination, mixing, personal, quality, repeats, simhash
from tests.llm.conftest import prose

ODD = [(None, "lone row"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "é ü word")]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_quality_counts_and_verdicts(documents):
    good = prose(1, 200)
    menu = "Home | News | Sport | Shop | Help | More\n"
    rows = [(1, good), (2, good.replace(" ", "&&& ")), (3, menu * 9 + good[:600]), (4, "same " * 80), (5, good + menu)]
    got = by_id(quality.line_quality(documents(rows + ODD)))
    assert [got[i].kept for i in (1, 2, 3, 4, 5)] == [True, False, False, False, True]
    assert menu.strip() not in got[5].clean_text and good[:500] in got[5].clean_text
    assert got[4].n_repeat_words == 80 and got[4].base_failed
    assert got[3].n_dup_lines == 8
    assert got[900].n_words == got[901].n_words == got[902].n_words == 0
    assert got[904].n_words == 2 and got[904].word_chars == 7


def test_long_line_with_a_few_separators_is_no_menu(documents):
    line = " · ".join(prose(seed, 500).replace("\n", "") for seed in range(4))
    menu = "Terms and conditions > Contact our team > Latest company news > Help"
    kept = by_id(quality.keep_good_documents(documents([(1, line), (2, f"{menu}\n{line}")])))
    assert kept[1].text == kept[2].text == line


def test_quality_stage_keeps_columns(documents):
    docs = documents([(1, prose(1, 200)), (2, "short")] + ODD)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [1]
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_repeated_passages_match_brute_force(documents):
    shared = prose(5, 60)
    rows = [(1, prose(1, 90) + " " + shared), (2, shared + " " + prose(2, 50)), (3, prose(3, 70)), (3, prose(3, 70))]
    rows += [(4, "again " * 50), (5, prose(4, 34)), (6, prose(4, 34))]
    docs = documents(rows + ODD)
    words = [(i, (t or "").encode().split()) for i, t in rows + ODD]
    seen = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    expected = []
    for i, w in words:
        drop = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        expected.append((i, len(w), len(drop), b" ".join(x for k, x in enumerate(w) if k not in drop).decode()))
    got = [tuple(r) for r in repeats.drop_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert repeats.drop_repeats(docs.limit(0)).count() == 0


def simhash_by_hand(text):
    words = [w.lower() for w in (text or "").encode().split()]
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_match_brute_force(documents):
    rows = []
    for group in range(12):
        base = prose(group, 400).split(" ")
        for copy in range(group % 4 + 1):
            changed = list(base)
            changed[10 * copy] = f"Changed{copy}"
            rows.append((20 * group + copy, " ".join(changed)))
    rows += [r for r in ODD if r[0] is not None]
    bits = {i: simhash_by_hand(t) for i, t in rows}
    root = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    docs = documents(rows)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in got.items()} == {i: (bits[i], root[i]) for i in bits}
    repeated = docs.unionByName(docs)
    kept = simhash.drop_near_duplicates(repeated)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_index_finds_every_link_in_a_dense_group():
    import numpy as np

    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))}) for _ in range(3000)]
    values = np.unique(rng.choice(centres, 3000) ^ np.array(flips, np.uint64))
    for range_bits in (13, 1):
        a, b = simhash.near_links(values, range_bits, 4)
        root = {int(v): int(v) for v in values} | {int(x): int(y) for x, y in zip(a, b, strict=True)}
        near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
        top = values >> np.uint64(64 - range_bits)
        for i, j in zip(*np.nonzero(near & (top[:, None] == top[None, :])), strict=True):
            assert root[int(values[i])] == root[int(values[j])]


def test_personal_data_positions_and_masking(documents):
    # Made-up numbers from the ranges reserved for documentation and tests.
    text = "é write a.b@c.example or 192.0.2.7, 300.1.1.1; card 4111 1111 1111 1111 or +1 (202) 555-0143"
    account = "account DE89 3704 0044 0532 0130 00, SSN 078-05-1120"
    bare = "part 078-05-1120 and DE88 3704 0044 0532 0130 00"
    docs = documents([(1, text), (2, account), (3, bare), (4, "a" * 200_000 + "1" * 200_000)] + ODD)
    got = by_id(personal.find_personal_data(docs))
    found = [(s.kind, text[s.start : s.end]) for s in got[1].spans]
    expected = [("email", "a.b@c.example"), ("ip", "192.0.2.7"), ("phone", "+1 (202) 555-0143")]
    assert found == expected[:2] + [("card", "4111 1111 1111 1111")] + expected[2:]
    assert [s.kind for s in got[2].spans] == ["iban", "ssn"]
    assert not any(got[i].spans for i in (3, 4, 900, 901, 902, None))
    masked = personal.mask_personal_data(docs)
    assert masked.columns == docs.columns
    clean = by_id(masked)
    assert clean[1].text == "é write [EMAIL] or [IP], 300.1.1.1; card [CARD] or [PHONE]"
    assert clean[1].n_chars == len(clean[1].text) and clean[900].text is None and clean[3].text == bare


def test_account_numbers_end_where_their_country_says(documents):
    # Made-up texts around the example numbers of the account number standard.
    german, british = "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19"
    around = [("", " Please pay"), ("", " BIC COBADEFFXXX"), ("", " 100 EUR"), ("é ref AB12 CODE ", " A"), ("SE13 3456 ", "")]
    rows = [(i, before + german + after) for i, (before, after) in enumerate(around)]
    rows += [(10, f"{german} {british} {german.replace(' ', '')} OK"), (11, f"{german}1 and {german} x"), (12, german[:-1] + "1 EUR")]
    clean = by_id(personal.mask_personal_data(documents(rows)))
    assert [clean[i].text for i in range(len(around))] == [f"{before}[IBAN]{after}" for before, after in around]
    assert clean[10].text == "[IBAN] [IBAN] [IBAN] OK"
    assert clean[11].text == f"{german}1 and [IBAN] x" and clean[12].text == rows[-1][1]


def test_long_texts_are_masked_like_short_ones(documents):
    # Made-up addresses; the second kind overlaps the first.
    part = "é mail a.b@c.example, host 192.0.2.7 or x@10.0.0.1 and "
    row = personal.mask_personal_data(documents([(1, part * 2000)])).first()
    assert row.text == "é mail [EMAIL], host [IP] or [EMAIL] and " * 2000
    assert row.n_chars == len(row.text)


def tokens(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_contamination_matches_brute_force(spark, documents):
    question = prose(7, 25)
    items = [(1, question), (2, "tiny one"), (3, None), (4, ""), (1, question), (5, prose(8, 12)), (None, prose(9, 12))]
    rows = [(1, prose(1, 50) + " " + question.upper()), (2, " ".join(question.split()[:9])), (3, "A TINY one, tiny one")]
    rows += [(4, prose(9, 12)), (5, question + " " + question), (6, prose(2, 40))] + ODD
    windows = {}
    for i, text in items:
        words = tokens(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(i)
    expected = {}
    for i, text in rows:
        words, hit, ids = tokens(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= owners
        expected[i] = (len(words), len(hit), sorted(str(x) for x in ids if x is not None))
    docs, bench = documents(rows), spark.createDataFrame(items, "item_id long, text string")
    got = by_id(contamination.contamination(docs, bench))
    assert {i: (r.n_words, r.n_hit, r.item_ids) for i, r in got.items()} == expected
    kept = contamination.drop_contaminated(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {i for i, e in expected.items() if not e[1]}
    assert kept.columns == docs.columns
    assert contamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_posting_lists_narrow_the_places_but_not_the_matches(spark, documents):
    bench = spark.createDataFrame([(i, prose(i, 25)) for i in range(1, 9)], "item_id long, text string")
    docs = documents([(i, prose(i, 60)) for i in range(1, 12)] + ODD)
    one = contamination.find_passages(docs, bench, lists=1)
    three = contamination.find_passages(docs, bench, lists=3)
    assert sorted(map(str, three.collect())) == sorted(map(str, one.collect()))
    assert {r.item_id for r in three.collect()} == set(range(1, 9))


def test_intersection_keeps_places_that_all_lists_share(spark, documents):
    bench = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    docs = documents([(1, "red green blue"), (2, "red blue green"), (3, "red x green blue"), (4, "blue"), (5, "x red green blue")])
    windows = contamination.windows_of(docs, bench, 10, 3)
    postings = contamination.store_postings(docs, windows.select(F.explode("rare.term").alias("term")))
    assert postings.count() == 13
    places = contamination.intersect(postings, windows, 3)
    assert sorted(r.at - r.offset for r in places.collect()) == [0, 1]
    assert contamination.intersect(postings, windows, 3, reach=5).count() == 4


def test_proximity_match_in_another_order(spark, documents):
    words = [f"word{c}" for c in "abcdefghij"]
    shuffled = words[:4] + ["extra"] + words[4:][::-1]
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    row = contamination.contamination(documents([(1, " ".join(shuffled))]), bench).first()
    assert row.n_hit == 0 and row.n_near > 0


def test_proximity_match_with_the_rarest_word_at_the_other_end(spark, documents):
    words = [f"word{c}" for c in "abcdefghij"]
    bench = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    around = [f"other{i}" for i in range(20)]
    for rarest, moved in ((words[0], words[1:] + words[:1]), (words[-1], words[-1:] + words[:-1])):
        rest = [w for w in words if w != rarest]
        far = [*rest, *around, rarest]
        rows = [(1, around + moved + around), (2, rest * 3), (3, far), (4, [*words, rarest])]
        got = by_id(contamination.contamination(documents([(i, " ".join(w)) for i, w in rows]), bench))
        assert {i: (r.n_hit, r.n_near) for i, r in got.items()} == {1: (0, 1), 2: (0, 0), 3: (0, 0), 4: (10, 0)}


def test_mixture_meets_budgets_and_passes_on_shortages(spark):
    rows = []
    for lang, source, count in (("en", "a", 300), ("en", "b", 20), ("de", "a", 100), (None, "c", 100)):
        rows += [(len(rows) + i, f"{lang} {source} {i} " + "word " * 7, lang, source, 1) for i in range(count)]
    rows += [(9000, None, "en", "a", 1), (9001, "", "en", "a", 1), (rows[0][0], *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, leaf int")
    levels = {"lang": "lang", "source": "source"}
    got = mixing.mix(docs, levels, {"lang": {"en": 2.0}}, total_tokens=4000, max_epochs=2)
    assert got.columns == [*docs.columns, "epochs"]
    read = {(r.lang, r.source): r.n for r in got.groupBy("lang", "source").agg((F.sum("epochs") * 10).alias("n")).collect()}
    # en gets 2000; its source b can fill only 400 of its 1000, the rest goes to its sibling.
    assert read[("en", "b")] == 400
    assert abs(read[("en", "a")] - 1600) <= 10
    assert abs(read[("de", "a")] - 1000) <= 10 and abs(read[(None, "c")] - 1000) <= 10
    assert mixing.mix(docs.limit(0), levels, {}).count() == 0


def test_mixture_gives_the_share_of_left_out_sources_to_others(spark):
    rows = [(i, "word " * 10, "en", "a") for i in range(10)] + [(50 + i, "word " * 10, "en", "b") for i in range(100)]
    rows += [(200 + i, "word " * 10, "de", "c") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mixing.mix(docs, {"lang": "lang", "source": "source"}, {"source": {"b": 0.0}}, total_tokens=1000, max_epochs=2)
    assert got.agg(F.sum("epochs") * 10).first()[0] == 1000
    assert got.where("source = 'b'").count() == 0


def test_prose_about_policies_is_no_boilerplate(documents):
    news = "The company rewrote its privacy policy in May after regulators complained about the old one."
    furniture = ["Privacy Policy | Terms of Use", "Accept all cookies", "Alle Rechte vorbehalten.", "Tous droits réservés", "Volver arriba"]
    text = "\n".join([prose(1, 150), news, *furniture])
    kept = quality.keep_good_documents(documents([(1, text)]).withColumn("kept", F.lit("mine"))).first()
    assert news in kept.text and kept.kept == "mine"
    masked = personal.mask_personal_data(documents([(1, "Write to a@b.example")]).withColumn("spans", F.lit("mine"))).first()
    assert masked.spans == "mine" and "a@b" not in masked.text
    assert not any(line in kept.text for line in furniture)
