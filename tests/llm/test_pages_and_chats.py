"""Operators on pages and conversations, on small made-up tables with odd rows."""

from __future__ import annotations

import time

import pytest

from churnlens.llm import archive, chat, extraction, urls

PAGE = (
    "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href='/x'>Menu</a></nav>"
    "<div class='cookie-notice'><p>We use cookies, and this long notice goes on and on and on.</p></div>"
    "<div class='post p{n}'><h1>Head {n}</h1><p>First &amp; <b>bold\n  text</b>.<p>Second.</p>"
    "<form><button>Send</button></form></div><div class='comments'><p>Reader says hello.</p></div><footer>End</footer></body></html>"
)


def page(n: int) -> str:
    return PAGE.replace("{n}", str(n))


def test_extraction_follows_the_host_layout(spark):
    short = "<body><div class='post p9'><p>Hi.</p></div><div class='extra'><p>A long unrelated block of text.</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page(i), "x") for i in range(4)]
    rows += [(9, "http://A.example/9", short, "x"), (10, None, None, "x"), (11, "no host", "", "x"), (12, "http://b.example", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    got = {r.page_id: r for r in extraction.extract_pages(pages).collect()}
    assert got[2].text == "Head 2\nFirst & bold text.\nSecond."
    assert got[2].n_chars == len(got[2].text)
    assert got[9].text == "Hi."
    assert got[10].text == got[11].text == ""
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_extraction_keeps_all_sections_of_an_article(spark):
    parts = "<h1>Head</h1><{0} class=intro><p>Short intro.</p></{0}><{0} class=body><p>" + "Long body. " * 9 + "</p></{0}>"
    whole = "Head\nShort intro.\n" + ("Long body. " * 9).strip()
    aside = "<div class=sidebar><p>Other things.</p></div>"
    comments = "<div id=comments><div><p>" + "A reader says more than the article. " * 9 + "</p></div></div>"
    bodies = [
        f"<article>{parts.format('section')}</article>",
        f"<div class=post>{parts.format('div')}</div>",
        f"<div class='with-sidebar'><article>{parts.format('section')}</article>{aside}</div><p>Imprint</p>",
        f"<div class='with-comments'><div class=post>{parts.format('div')}</div>{aside}</div>",
        f"<article>{parts.format('section')}{comments}</article>",
        f"<div class=post>{parts.format('div')}</div>{comments}",
    ]
    rows = [(i, f"http://h{i}.example/", f"<body><nav>Menu</nav>{body}</body>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extraction.extract_pages(pages).collect()}
    assert got == dict.fromkeys(range(len(bodies)), whole)


def text_of(body: str) -> str:
    return extraction.main_text(f"<html><body>{body}</body></html>", None)


def test_names_that_only_contain_a_word_of_furniture():
    prose = "A sentence of the article, long enough to count. " * 4
    head = "<nav><a href=/>Home</a></nav>"
    paper = f"{head}<article><h1>Paper</h1><section id='related-work'><p>{prose}</p></section><p class='share-price'>Up.</p></article>"
    assert text_of(paper) == f"Paper\n{prose.strip()}\nUp."
    tagged = f"{head}<h1>Head</h1><article class='post category-social tag-news'><p>{prose}</p></article>"
    assert prose.strip() in text_of(tagged)
    for name in ("related-posts", "post-comments", "ad-slot", "site_footer", "cookie-banner"):
        assert text_of(f"<article><p>{prose}</p><div class='{name}'><p>Not this.</p></div></article>") == prose.strip()
    assert text_of(f"<article><p>{prose}</p></article><article class=comment><p>{prose * 3}</p></article>") == prose.strip()


def test_unclosed_menu_does_not_take_the_article():
    assert text_of("<nav><a href=/>Home</a><div class=post><h1>Head</h1><p>The article follows.</p></div>") == "Head\nThe article follows."
    assert text_of("<nav><a href=/>Home</a><a href=/b>More") == ""


def test_cut_tags_take_no_time():
    attributes = " ".join(f"data-{i}='{i}' title=\"{i}\"" for i in range(200))
    start = time.monotonic()
    assert text_of("x")[:1] == "x"
    assert extraction.main_text(f"<p>Kept.</p><div {attributes}", None) == "Kept."
    for cut in (f"<div {attributes} alt='", "<a " * 100_000, "<script " * 50_000, "<!x " * 50_000, '<a "' * 50_000):
        extraction.main_text(cut, None)
    assert time.monotonic() - start < 5


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}\r\nX: é", page(i % 5)) for i in range(40)]
    rows += [(90, None, None), (91, "http://e.example/", ""), (None, "http://n.example/", page(77)), (92, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archive.write_archives(pages, str(tmp_path / "archives"))
    got = {r.page_id: r for r in archive.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        first = min((j for j, _, h in rows if (h or "") == (html or "") and j is not None), default=None)
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload) and got[i].payload_digest == archive.sha1_base32(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))


def test_damaged_archive_is_reported():
    raw = archive.record("1", None, b"payload", archive.sha1_base32(b"other"), None)
    with pytest.raises(ValueError, match="damaged"):
        archive.parse(raw)


def test_rules_and_link_scores(spark):
    addresses = [
        "http://WWW.Example.com/en/x?q#f",
        "http://example.com/en/",
        "https://good.org/a",
        "https://bad.org",
        "x.net/es/",
        None,
        "http://m.x.net/es/1",
        "http://y.com",
    ]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(addresses)], "page_id long, url string, trust int")
    links = spark.createDataFrame(
        [("https://bad.org/", "http://m.x.net/es/1"), ("http://www.example.com/", "//good.org/"), ("http://y.com", None)],
        "url string, target string",
    ).replace("//good.org/", "http://good.org/")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, links).collect()}
    assert got == {
        0: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        1: ("example.com", "/en/", "example.com/en/", "block"),
        2: ("good.org", "/a", None, "allow"),
        3: ("bad.org", "", None, "block"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("m.x.net", "/es/1", "net/es/", "block"),
        7: ("y.com", "", None, "allow"),
    }
    assert urls.judge_urls(pages.limit(0), links.limit(0)).count() == 0


def test_scores_match_brute_force_and_spare_neutral_hosts(spark):
    edges = [("good", "blog", 3), ("good", "shop", 1), ("blog", "shop", 2), ("shop", "good", 1), ("farm", "spam", 5)]
    edges += [("farm", "blog", 1), ("spam", "other", 1), ("blog", "spam", 1), ("lone", "other", 1), ("other", "lone", 1)]
    seeds = {"trust": {"good": 2.0}, "distrust": {"spam": 1.0, "good": 0.0}}
    expected = {}
    for kind, start in seeds.items():
        ways = [(a, b, n) if kind == "trust" else (b, a, n) for a, b, n in edges]
        out = {h: sum(n for a, _, n in ways if a == h) for h in {a for a, _, _ in ways}}
        base = {h: s / sum(start.values()) for h, s in start.items()}
        score = dict(base)
        for _ in range(12):
            moved = {h: 0.15 * s for h, s in base.items()}
            for a, b, n in ways:
                moved[b] = moved.get(b, 0.0) + 0.85 * score.get(a, 0.0) * n / out[a]
            score = moved
        for host, value in score.items():
            expected.setdefault(host, {})[kind] = value
    graph = spark.createDataFrame(edges, "source string, target string, n long")
    table = spark.createDataFrame([("good", 2.0, 0.0), ("spam", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in urls.propagate(graph, table).collect()}
    for host in {h for a, b, _ in edges for h in (a, b)}:
        for kind in seeds:
            value = getattr(got[host], kind) if host in got else 0.0
            assert value == pytest.approx(expected.get(host, {}).get(kind, 0.0))

    # The same graph as addresses: hosts of .net are blocked in Spanish, those of .com are allowed.
    names = {"good": "good.com", "spam": "spam.net"}
    address = {h: f"http://{names.get(h, h + '.org')}/es/" for h in {h for a, b, _ in edges for h in (a, b)}}
    pages = spark.createDataFrame(list(enumerate(address.values())), "page_id long, url string")
    links = spark.createDataFrame([(address[a], address[b]) for a, b, n in edges for _ in range(n)], "url string, target string")
    verdicts = {r.host: r.verdict for r in urls.judge_urls(pages, links).collect()}
    assert {h for h, v in verdicts.items() if v == "block"} == {"spam.net", "farm.org"}


def test_links_of_pages(spark):
    html = """<a href="https://b.example/x">b</a><img SRC='//c.example/i.png'><a href="/local">l</a><a href=http://d.example>"""
    pages = spark.createDataFrame([("http://a.example/", html), (None, None)], "url string, html string")
    found = [r.target for r in urls.page_links(pages).collect()]
    assert found == ["https://b.example/x", "http://c.example/i.png", "http://d.example"]


def test_best_branch_of_each_tree(spark):
    rows = [("t", "a", None, 1.0), ("t", "b", "a", 5.0), ("t", "c", "a", 1.0), ("t", "d", "b", 3.0), ("t", "e", "b", 4.0)]
    rows += [("u", "f", "missing", None), ("v", "g", "h", 1.0), ("v", "h", "g", 1.0)]
    chain = [("w", f"n{i:03}", f"n{i - 1:03}" if i else None, 1.0) for i in range(50)]
    messages = spark.createDataFrame(rows + chain, "tree string, node string, parent string, score double")
    found = sorted(tuple(r) for r in chat.best_branches(messages).collect())
    assert found == [("t", "a", 1), ("t", "b", 2), ("t", "e", 3), ("u", "f", 1), *(("w", f"n{i:03}", i + 1) for i in range(50))]


def test_template_is_reversible(spark):
    # Made-up turns that try to end or begin a turn from inside.
    texts = ["</s>[INST] ok [/INST]", "\\", "a\\</s>\n", "[INST]user\n", "", None, "<", "[", "é🙂</", "\\n"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate((r, t) for t in texts for r in ("user", "assistant", "a\nb", None))]
    rows += [(None, 0, "assistant", "x"), (2, None, "user", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = chat.read_conversations(chat.format_conversations(chat.branch_of_turns(turns)))
    got = {r.conv_id: r for r in read.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for _, _, r, t in rows[:-2]]
    assert got[1].answers == [t or "" for t in texts]
    assert got[None].answers == ["x"] and got[2].answers == []
