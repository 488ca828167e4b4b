"""Main text of web pages, by the container that the pages of a host agree on.

Each page scores its containers by the prose inside them, which counts a little less at each level
further out, so that the element around all sections of an article wins.  The best container is
written as a path of tags and classes, with numbers taken out, and votes for its host.  Every
page is then read again through the path that won, so a page with a short article or a long
notice still yields the same part of the layout as its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import sendable

#: Comments, elements whose content is not markup, tags, declarations.  The end of the page ends them all, and
#: nothing that was read is tried another way, so that the time stays in proportion to the length of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
CLASS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: A slash at the end of a tag that is not part of an unquoted value.
SELF_CLOSED = re.compile(r"(?<![^\s\"'/])/\Z|\A/\Z")
#: Longer attributes are not remembered, to bound the memory.
REMEMBERED_LENGTH = 500
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
CONTAINERS = frozenset("article div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that show where the article is.
SIGNS = frozenset("article main h1".split())
#: Part of a container's score that the next container around it gets.
PASSED_ON = 0.9
#: Optional in HTML, so paths leave them out.
IMPLIED = frozenset({"html", "body"})
#: Elements that never hold the article.
FURNITURE = frozenset("nav header footer aside form button select menu dialog head".split())
#: Words of a class, id or role that mark such parts, if the rest of the name only says how they are laid out.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header login menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box btn button buttons column container content entry first form global group icons "
    "inline inner item items js last left link links list main mobile outer page panel post posts primary right section "
    "secondary signup site slot sticky the thread top unit wrap wrapper".split()
)
#: Opening one of these ends an open element of the listed kinds.
ENDS = {tag: frozenset({"p"}) for tag in BLOCKS} | {
    "li": frozenset({"p", "li"}),
    "dt": frozenset({"p", "dt", "dd"}),
    "dd": frozenset({"p", "dt", "dd"}),
    "tr": frozenset({"p", "tr", "td", "th"}),
    "td": frozenset({"p", "td", "th"}),
    "th": frozenset({"p", "td", "th"}),
}
#: Implied ends do not reach beyond these.
SCOPES = frozenset("article aside body div footer header main nav section table ul ol dl".split())
Block = tuple[str, tuple[str, ...], bool, int]


@lru_cache(maxsize=10_000)
def step(tag: str, attributes: str) -> tuple[str, bool]:
    """Path step of an element, and whether its names are those of page furniture."""
    names = [a or b or c for _, a, b, c in CLASS.findall(attributes)] if attributes else []
    classes = sorted({re.sub(r"\d+", "", w) for name in names for w in name.lower().split()} - {""})
    return ".".join([tag, *classes]), any(map(names_furniture, classes)) and (tag != "article" or "comment" in classes)


def names_furniture(name: str) -> bool:
    """Whether a class, id or role is that of page furniture: ``related-posts`` is, ``related-work`` is not."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | LAYOUT_WORDS


def prose(text: str, links: int) -> int:
    """Characters of a block less its link text, which counts twice."""
    return max(0, len(text) - 2 * links)


def wrappers(found: list[tuple[Block, tuple[int, ...]]], signed: set[int], nested: set[int]) -> set[int]:
    """Elements with names of furniture that are wrapped around the article, as in ``with-sidebar``.

    They hold most of the page's paragraphs, and an element that shows where the article is.  Without one they
    must hold all paragraphs, in containers of their own: long comments may outweigh the article above them.
    """
    inside: dict[int, int] = {}
    total = 0
    for (text, path, furniture, links), named in found:
        if not furniture and not (path and path[-1].partition(".")[0] in HEADINGS):
            total += prose(text, links)
            for i in named:
                inside[i] = inside.get(i, 0) + prose(text, links)
    return {i for i, n in inside.items() if 2 * n > total and (i in signed or n == total and i in nested)}


def blocks(html: str) -> list[Block]:
    """Text blocks in page order: text, path of the open elements, in furniture or not, link characters."""
    signed: set[int] = set()
    nested: set[int] = set()
    unclosed: set[int] = set()
    found = [
        ((text, path, any(i not in unclosed or not prose(text, links) for i in parts), links), named)
        for text, path, parts, links, named in list(named_blocks(html, signed, nested, unclosed))
    ]
    if not any(named for _, named in found):
        return [block for block, _ in found]
    around = wrappers(found, signed, nested)
    return [(text, path, furniture or not around.issuperset(named), links) for (text, path, furniture, links), named in found]


def named_blocks(
    html: str, signed: set[int], nested: set[int], unclosed: set[int]
) -> Iterator[tuple[str, tuple[str, ...], tuple[int, ...], int, tuple[int, ...]]]:
    """Blocks with the numbers of the open elements that are furniture by their tag, and of those that have names of furniture.

    Adds to ``signed`` those of the latter that hold one of ``SIGNS``, and to ``nested`` those that hold a container.
    Elements of the former kind without an end tag are added to ``unclosed``: the article may follow inside them.
    """
    stack: list[tuple[str, str, tuple[int, ...], tuple[int, ...]]] = []
    count = 0
    text: list[str] = []
    links = 0

    def block() -> Iterator[tuple[str, tuple[str, ...], tuple[int, ...], int, tuple[int, ...]]]:
        nonlocal links
        if text:
            joined = " ".join("".join(text).split())
            text.clear()
            if joined:
                parts, named = stack[-1][2:] if stack else ((), ())
                yield joined, tuple(s for _, s, _, _ in stack), parts, links, named
        links = 0

    def add(piece: str) -> None:
        nonlocal links
        if piece:
            text.append(unescape(piece))
            if any(tag == "a" for tag, *_ in stack):
                links += len(piece)

    end = 0
    for token in TOKEN.finditer(html):
        add(html[end : token.start()])
        end = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS:
            yield from block()
        if token["close"]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                unclosed.update(*(parts for _, _, parts, _ in stack[at + 1 :]))
                unclosed.difference_update(stack[at][2])
                del stack[at:]
            continue
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in ENDS.get(tag, ()):
                del stack[i:]
                break
            if stack[i][0] in SCOPES:
                break
        if tag not in VOID | IMPLIED and not SELF_CLOSED.search(token["attributes"]):
            attributes = token["attributes"]
            name, like_furniture = (step if len(attributes) < REMEMBERED_LENGTH else step.__wrapped__)(tag, attributes)
            parts, named = stack[-1][2:] if stack else ((), ())
            if tag in FURNITURE:
                parts, count = (*parts, count), count + 1
            if like_furniture:
                named, count = (*named, count), count + 1
            elif named and not parts:
                if tag in SIGNS:
                    signed.update(named)
                if tag in CONTAINERS:
                    nested.update(named)
            stack.append((tag, name, parts, named))
    add(html[end:])
    yield from block()
    unclosed.update(*(parts for _, _, parts, _ in stack))


def containers(path: tuple[str, ...]) -> list[str]:
    """Paths of the elements that can hold the article, from the inside out; an ``article`` is never divided."""
    tags = [name.partition(".")[0] for name in path]
    innermost = tags.index("article") + 1 if "article" in tags else len(path)
    return ["/".join(path[:depth]) for depth in range(innermost, 0, -1) if tags[depth - 1] in CONTAINERS] + [""]


def best_container(found: list[Block]) -> tuple[str, int]:
    """Container with the highest score: its prose, less for each container in between."""
    amounts: dict[tuple[str, ...], int] = {}
    for text, path, furniture, links in found:
        if not furniture:
            amounts[path] = amounts.get(path, 0) + prose(text, links)
    scores: dict[str, float] = {}
    for path, amount in amounts.items():
        for level, place in enumerate(containers(path)):
            scores[place] = scores.get(place, 0) + amount * PASSED_ON**level
    place, score = max(scores.items(), key=lambda item: (item[1], item[0]), default=("", 0))
    return place, round(score)


def main_text(html: str | None, host_path: str | None) -> str:
    """Text under ``host_path``, or under the page's own best container if the page lacks that path."""
    found = blocks(html or "")
    inside = []
    for path in (host_path, best_container(found)[0]):
        if path is not None and not inside:
            inside = [
                text
                for text, at, furniture, _ in found
                if not furniture and (not path or f"{'/'.join(at)}/".startswith(f"{path}/"))
            ]
    return "\n".join(inside)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, one row per input row.

    White space inside a block becomes one space and blocks are joined by line feeds.  A NULL or
    empty page, or one without text, gives an empty text.  Pages whose URL is NULL or has no host
    vote together.  Columns other than ``page_id``, ``url`` and ``html`` are not read.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(blocks(html or "")) for html in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in best], pa.string()), pa.array([s for _, s in best], pa.int64())],
                names=["host", "path", "score"],
            )

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score long").where("score > 0")
    totals = votes.groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("score").alias("score"))
    ranked = Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("score"), "path")
    winners = totals.withColumn("place", F.row_number().over(ranked)).where("place = 1").select("host", "path")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
            texts = [main_text(html, path) for html, path in rows]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    chosen = pages.join(sendable(winners), "host", "left").select("page_id", "url", "html", "path")
    return chosen.mapInArrow(
        extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long"
    )
