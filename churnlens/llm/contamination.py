"""Find benchmark passages in a corpus with a positional inverted index.

The index stores where the rarest words of each benchmark window occur in the corpus.  Moving a
word's postings back by its offset in the window gives the places where the window could start;
only places that are on the lists of all these words are compared with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import sendable
from churnlens.storage import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of letters and digits; A-Z in lower case, all characters beyond ASCII count as letters."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def text_key(text: Column) -> Column:
    """Stands for a whole text in joins, so that ids may be missing or repeated."""
    return F.struct(F.xxhash64(text).alias("hash"), F.coalesce(F.octet_length(text), F.lit(-1)).alias("size"))


def windows_of(docs: DataFrame, items: DataFrame, window_words: int, lists: int) -> DataFrame:
    """The windows of the items with their words that are rarest in the corpus.

    One row per item and window: a ``number``, ``item_id``, the words of the ``window`` and ``rare``, an array of ``lists``
    (term, offset) from the rarest on.  A window with fewer words repeats its last one there.  Windows
    with a word that the corpus lacks are left out.
    """
    items = items.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    places = items.select("item_id", "words", F.posexplode("words").alias("at", "term"))
    vocabulary = sendable(places.select("term").distinct())
    terms = docs.select(F.explode_outer(words_of(F.col("text"))).alias("term"))
    counts = terms.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("total"))
    length = F.least(F.size("words"), F.lit(window_words))
    ahead = Window.partitionBy("item_id", "words").orderBy("at").rowsBetween(0, window_words - 1)
    by_total = F.array_sort(F.collect_list(F.struct(F.coalesce("total", F.lit(0)).alias("total"), "at", "term")).over(ahead))

    def nth(i: int) -> Column:
        word = F.get("rare", F.least(F.lit(i), F.size("rare") - 1))
        return F.struct(word["term"].alias("term"), (word["at"] - F.col("at")).alias("offset"))

    found = (
        places.join(sendable(counts), "term", "left")
        .withColumn("rare", by_total)
        .where((F.col("at") <= F.size("words") - length) & (F.get("rare", F.lit(0))["total"] > 0))
        .select(
            F.monotonically_increasing_id().alias("number"),
            "item_id",
            F.slice("words", F.col("at") + 1, length).alias("window"),
            F.array(*(nth(i) for i in range(lists))).alias("rare"),
        )
    )
    return checkpointed(found)


def store_postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the ``terms`` occur: ``term``, the ``key`` of the text and ``at``, written once.  Equal texts share their postings."""
    texts = docs.select(text_key(F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    places = texts.select("key", F.posexplode_outer("words").alias("at", "term"))
    return checkpointed(places.join(sendable(terms), "term").distinct())


def intersect(postings: DataFrame, windows: DataFrame, lists: int, reach: int | None = None) -> DataFrame:
    """Places on the posting lists of all rare words of a window: ``key``, window ``number`` and ``at``.

    ``at`` is where the rarest word stands.  Without ``reach`` the lists are adjusted by the words' offsets, so
    the words stand as in the window.  With it, they stand in any order, less than about twice ``reach`` words from the rarest.
    """

    def word(i: int, name: str) -> Column:
        return F.get("rare", F.lit(i))[name]

    first = sendable(windows.select("number", "rare", word(0, "term").alias("term")))
    found = postings.join(first, "term").select("key", "number", "rare", "at")
    lists_by_place = postings.select("key", "term", (F.col("at") if reach is None else F.floor(F.col("at") / reach)).alias("place"))
    if reach is not None:
        lists_by_place = lists_by_place.distinct()
    for i in range(1, lists):
        if reach is None:
            place = F.col("at") - word(0, "offset") + word(i, "offset")
        else:
            cell = F.floor(F.col("at") / reach)
            place = F.explode(F.array(cell - 1, cell, cell + 1))
        sought = found.select("*", word(i, "term").alias("term"), place.alias("place"))
        found = sought.join(lists_by_place, ["key", "term", "place"], "left_semi").select("key", "number", "rare", "at")
        if reach is not None:
            found = found.distinct()
    return found.select("key", "number", "at", word(0, "offset").alias("offset"))


def find_passages(docs: DataFrame, items: DataFrame, window_words: int = 10, slop: int = 2, lists: int = 2) -> DataFrame:
    """Windows of the items that occur in the documents.

    An item shorter than ``window_words`` is one window.  Returns one row per text, item and
    place: ``key``, ``item_id``, ``start`` and ``end`` in the document's words, and ``exact``.  Places that are
    not exact hold all words of the window in any order, each less than the window's length and ``slop`` words
    away from the rarest, and no exact occurrence of it.  With a ``slop`` of 0 only exact places are returned.  Texts without
    a match have no row.

    The posting lists of the ``lists`` rarest words of each window are intersected.  The documents are read three
    times whatever the size of the benchmark: to count words, to store postings, and to compare the places left.
    """
    windows = windows_of(docs, items, window_words, lists)
    terms = windows.select(F.explode("rare.term").alias("term")).distinct()
    postings = store_postings(docs, terms)
    places = intersect(postings, windows, lists)
    if slop:
        places = places.unionByName(intersect(postings, windows, lists, window_words + slop)).distinct()
    places = places.groupBy("key").agg(F.collect_list(F.struct("number", "at", "offset")).alias("places"))

    texts = docs.select(text_key(F.col("text")).alias("key"), "text").join(sendable(places), "key")
    placed = texts.select("key", words_of(F.col("text")).alias("doc"), "places").select("key", "doc", F.inline("places"))
    start, n, window = F.col("at") - F.col("offset"), F.size("window"), F.col("window")
    exact = (start >= 0) & (F.slice("doc", F.greatest(start, F.lit(0)) + 1, n) == window)
    # The rarest word may stand at either end of the passage.
    reach = n + slop
    first = F.greatest(F.col("at") - reach + 1, F.lit(0))
    around = F.slice("doc", first + 1, F.col("at") - first + reach)

    def spelled(words: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    near = (F.size(F.array_except(window, around)) == 0) & ~F.contains(spelled(around), spelled(window))
    sought = sendable(windows.select("number", "item_id", "window"))
    return (
        placed.join(sought, (placed.number == sought.number) & (exact | near if slop else exact))
        .select(
            "key",
            "item_id",
            F.when(exact, start).otherwise(first).alias("start"),
            F.when(exact, start + n).otherwise(F.least(F.col("at") + reach, F.size("doc"))).alias("end"),
            exact.alias("exact"),
        )
        .distinct()
    )


def covered(intervals: Column) -> Column:
    """Number of positions in the union of (start, end) intervals."""

    def add(state: Column, part: Column) -> Column:
        return F.struct(
            F.greatest(state["to"], part["end"]).alias("to"),
            (state["total"] + F.greatest(part["end"] - F.greatest(part["start"], state["to"]), F.lit(0))).alias("total"),
        )

    state = F.struct(F.lit(0).alias("to"), F.lit(0).alias("total"))
    return F.aggregate(F.array_sort(intervals), state, add, lambda s: s["total"].cast("long"))


def contamination(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", window_words: int = 10, slop: int = 2
) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns one row per input row: the id, ``key``, ``n_words``, ``n_hit`` (words inside an exact occurrence),
    ``item_ids`` (those of the items with one, sorted as strings), ``n_near`` (places with only
    a proximity match) and ``contaminated``.  NULL and empty texts have no words; an item whose id
    is NULL counts as a hit but is not listed.  Other columns are not read.
    """
    exact = F.col("exact")
    hits = (
        find_passages(docs, items, window_words, slop)
        .groupBy("key")
        .agg(
            covered(F.collect_set(F.when(exact, F.struct("start", "end")))).alias("n_hit"),
            F.sort_array(F.collect_set(F.when(exact, F.col("item_id").cast("string")))).alias("item_ids"),
            F.count_if(~exact).alias("n_near"),
        )
    )
    rows = docs.select(
        F.col(id_column), text_key(F.col("text")).alias("key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return rows.join(hits, "key", "left").select(
        id_column,
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        (n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item."""
    found = find_passages(docs, items, window_words, slop=0).where("exact").select("key").distinct()
    marked = docs.withColumn("__key", text_key(F.col("text")))
    return marked.join(sendable(found.withColumnRenamed("key", "__key")), "__key", "left_anti").select(docs.columns)


def with_digest(marked: DataFrame) -> DataFrame:
    """Count and SHA-256 of the item ids instead of the list."""
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )
