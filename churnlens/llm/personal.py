"""Personal data in text: patterns propose, checksums confirm, nearby words adjust the score.

All of it runs as Spark expressions.  Java's matcher gives the texts of the matches and, through
``split``, the texts between them, from which their positions follow.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on either side of a match that are searched for context words.
CONTEXT_CHARS = 40
#: Matches whose positions are worked out together, and characters of a text that are masked together.
RUN, BLOCK = 256, 16_384
LETTERS_AND_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_sum(digits: Column) -> Column:
    chars = F.filter(F.split(digits, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), lambda total, c: total + c.cast("int"))


def small_octets(value: Column) -> Column:
    """Four numbers of at most 255."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    backwards = F.reverse(digits_of(value))
    plain = F.regexp_replace(backwards, "(.).?", "$1")
    doubled = F.translate(F.regexp_replace(backwards, ".(.?)", "$1"), "0123456789", "0246813579")
    fits = F.length(backwards).between(13, 19)
    return F.when(fits, (digit_sum(plain) + digit_sum(doubled)) % 10 == 0).otherwise(False)


def phone_length(value: Column) -> Column:
    return F.length(digits_of(value)).between(9, 15)


def mod_97(value: Column) -> Column:
    """International account number: the check digits make the remainder one."""
    compact = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(compact, 5, 40), F.substring(compact, 1, 4))
    chars = F.filter(F.split(turned, ""), lambda c: c != "")

    def add(rest: Column, char: Column) -> Column:
        number = F.position(char, F.lit(LETTERS_AND_DIGITS)) - 1
        return (rest * F.when(number < 10, 10).otherwise(100) + number) % 97

    return F.aggregate(chars, F.lit(0), add) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``hint`` is a cheap pattern without which the text holds no match.

    A confirmed match scores ``score``, and 0.4 more with one of the ``context`` words nearby.
    ``group`` is the group of the pattern that holds the value.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    group: int = 0


LOCAL = "A-Za-z0-9._%+-"
#: A whole run of 13 to 19 digits with single blanks or hyphens between them.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
#: Characters of an international account number by country, without blanks.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def account_pattern() -> str:
    """An account number of its country's length; of other countries, the longest run of whole words.

    Only the first four characters are passed over, so that a code which looks like the beginning of a number
    does not hide the number after it.  Group 1 is the whole number.
    """
    known = [f"(?:{codes.replace(' ', '|')})..(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items()]
    other = f"(?!{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})....(?: ?[A-Z0-9]){{11,30}}"
    whole = "|".join([*known, other])
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{whole})(?![A-Za-z0-9])))[A-Z0-9]{{4}}"


#: Where a run of the characters may begin: after another character, or where the last match ended.
#: Matching from inside a run finds nothing new and would take quadratic time on long runs.
KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        0.9,
        "mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        small_octets,
        0.6,
        "address|host|server|login",
    ),
    Kind("card", CARD, "[0-9]", luhn, 0.8, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", phone_length, 0.6, "phone|call|tel|mobile|fax"),
    Kind(
        "iban",
        account_pattern(),
        "[A-Z]{2}[0-9]{2}",
        mod_97,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
        group=1,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "[0-9]-[0-9]",
        lambda v: F.lit(True),
        0.2,
        "ssn|social security",
    ),
)
#: Confirmed matches below this score are left alone: those that only context words make likely.
LEAST_SCORE = 0.5


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, the combination of those before it, beginning with zero.

    Spark copies what ``aggregate`` carries at each step, so no array is carried.  The numbers are combined in
    runs of ``RUN`` first, which keeps long arrays cheap.
    """
    zero = F.lit(0)

    def run_from(run: Column, base: Column) -> Column:
        return F.transform(run, lambda _, i: F.aggregate(F.slice(run, F.lit(1), i), base, combine))

    def joined(runs: Column, totals: Column) -> Column:
        def one(run: Column, i: Column) -> Column:
            base = F.aggregate(F.slice(totals, F.lit(1), i), zero, combine)
            return bound(base, lambda b: run_from(run, b))

        return F.flatten(F.transform(runs, one))

    def by_runs(numbers: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(RUN))
        runs = F.transform(firsts, lambda first: F.slice(numbers, first, F.lit(RUN)))
        return bound(runs, lambda r: bound(F.transform(r, lambda run: F.aggregate(run, zero, combine)), lambda t: joined(r, t)))

    return bound(values, by_runs)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Non-overlapping matches from the left: array of (start, end, value, around), in code points, end exclusive.

    The value is the ``group`` of the match.  It begins where the match does and may reach beyond it, also into the next.

    ``around`` holds the match with ``CONTEXT_CHARS`` characters on either side, but no more than one
    match before it and none after it.
    """

    def parts(found: Column) -> Column:
        n = F.size(found["matched"])
        before, after = F.slice(found["between"], F.lit(1), n), F.slice(found["between"], F.lit(2), n)
        values = found["values" if group else "matched"]
        return F.arrays_zip(
            found["matched"].alias("matched"), values.alias("value"), before.alias("before"), after.alias("after")
        )

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["before"]) + F.length(p["matched"]))

        def place(part: Column, i: Column) -> Column:
            last = F.get(parts, i - 1)
            before = F.concat_ws("", last["before"], last["matched"], part["before"])
            start = part["offset"] + F.length(part["before"])
            beyond = F.length(part["value"]) - F.length(part["matched"])
            return F.struct(
                start.alias("start"),
                (start + F.length(part["value"])).alias("end"),
                part["value"].alias("value"),
                F.concat(
                    F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS),
                    part["matched"],
                    F.substring(part["after"], F.lit(1), beyond + CONTEXT_CHARS),
                ).alias("around"),
            )

        with_offset = F.zip_with(parts, running(sizes, lambda a, b: a + b), lambda p, at: p.withField("offset", at))
        return F.transform(with_offset, place)

    found = [F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matched"), F.split(text, pattern, -1).alias("between")]
    if group:
        found.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"))
    return bound(bound(F.struct(*found), parts), placed)


def spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: array of (kind, start, end, score)."""

    def scored(match: Column) -> Column:
        near = F.lower(match["around"]).rlike(kind.context)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.round(F.lit(kind.score) + F.when(near, 0.4).otherwise(0.0), 1).alias("score"),
        )

    confirmed = F.filter(matches(text, kind.pattern, kind.group), lambda m: kind.confirm(m["value"]))
    likely = F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= LEAST_SCORE)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return F.when(text.rlike(kind.hint), likely).otherwise(none)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``spans``: kind, start, end (code points, end exclusive) and score of each find.

    Spans are listed by kind and then by start; spans of different kinds may overlap.  NULL and
    empty texts have none.  A column of ``docs`` already called ``spans`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumn("spans", F.concat(*(spans(text, kind) for kind in KINDS)))


def masked(text: Column, found: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one.

    The text is masked in blocks of ``BLOCK`` characters, because cutting a piece out of a text reads it from
    the start.  The label stands in the block where its span starts.
    """

    def with_reach(spans: Column) -> Column:
        """Each span with ``at``, up to where the spans before it reach."""
        reach = running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        return F.zip_with(spans, reach, lambda s, at: s.withField("at", at))

    def masked_block(block: Column, low: Column, spans: Column) -> Column:
        def piece(span: Column) -> Column:
            at = F.greatest(span["at"], low)
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] >= at, F.concat(F.substring(block, at - low + 1, span["start"] - at), label))

        here = F.filter(spans, lambda s: (s["end"] > low) & (s["start"] < low + BLOCK))
        return bound(
            here,
            lambda h: F.concat(
                F.array_join(F.transform(h, piece), ""),
                F.substring(block, F.coalesce(F.array_max(F.transform(h, lambda s: s["end"])), low) - low + 1, F.lit(BLOCK)),
            ),
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    whole = bound(
        bound(ordered, with_reach),
        lambda spans: F.array_join(F.transform(blocks, lambda block, i: masked_block(block, i * BLOCK, spans)), ""),
    )
    return F.when(F.size(found) > 0, whole).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind and ``n_chars`` counted anew.  Other columns keep their values."""
    own = docs.withColumnRenamed("spans", "__spans")
    found = find_personal_data(own).withColumn("text", masked(F.col("text"), F.col("spans")))
    counted = found.withColumn("n_chars", F.length("text").cast("long")).select(own.columns)
    return counted.withColumnRenamed("__spans", "spans")


def summarise(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of the four basic kinds, a digest of their spans, and all spans as ``kind:start:end``."""
    basic = [kind.name for kind in KINDS[:4]]
    every = F.col("spans")

    def spelled(chosen: Column) -> Column:
        parts = F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(parts, ",")

    def count(name: str) -> Column:
        return F.size(F.filter(every, lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        id_column,
        *map(count, basic),
        F.sha2(spelled(F.filter(every, lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        spelled(every).alias("spans"),
    )
