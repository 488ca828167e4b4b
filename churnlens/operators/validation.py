"""Validate extract rows against the declared table and resolve repeated keys.

Row rules (a row breaking any of them is rejected, and kept aside in quarantine):

* ``null_key``: customer_id is NULL;
* ``too_long:<column>``: a string longer, in characters, than declared;
* ``int_range:<column>``: an integer outside the 32-bit range;
* ``money_range:<column>``: a money value of absolute value 100000000 or more.

Accepted rows are resolved per customer_id with one partially aggregated
``groupBy``: the row with the latest ``loaded_at`` wins, and an id whose latest
rows differ is dropped (rule ``duplicate_key``).  Only the winner is carried whole; the
smallest and largest digest of the latest rows tell whether they differ.  Aggregating
instead of using a window keeps a hot id from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    INT32_MAX,
    INT32_MIN,
    INTEGER_COLUMNS,
    MONEY_COLUMNS,
    MONEY_LIMIT,
    STRING_LIMITS,
)

RULE = "rule"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"


def rule_checks() -> list[tuple[str, str, Column]]:
    """(column, rule kind, condition) for every per-row rule, in declared column order."""
    checks: list[tuple[str, str, Column]] = [("customer_id", NULL_KEY, F.col("customer_id").isNull())]
    for name in CUSTOMER_COLUMNS:
        c = F.col(name)
        if name in STRING_LIMITS:
            checks.append((name, "too_long", F.length(c) > STRING_LIMITS[name]))
        elif name in INTEGER_COLUMNS:
            checks.append((name, "int_range", ~c.between(INT32_MIN, INT32_MAX)))
        elif name in MONEY_COLUMNS:
            checks.append((name, "money_range", F.abs(c) >= MONEY_LIMIT))
    return checks


def broken_rules() -> Column:
    """Array of the rules a row breaks (``null_key``, ``too_long:state``, ...); empty if none."""
    labels = [
        F.when(cond, F.lit(kind if kind == NULL_KEY else f"{kind}:{name}"))
        for name, kind, cond in rule_checks()
    ]
    return F.filter(F.array(*labels), lambda x: x.isNotNull())


def is_rejected() -> Column:
    """True when a row breaks any per-row rule (NULL values break only ``null_key``).

    Each rule family is one ``greatest`` over its columns (which skips NULLs), so
    the predicate stays small enough to compile into fast generated code.
    """
    too_long = F.greatest(*[F.length(F.col(c)) - F.lit(n) for c, n in STRING_LIMITS.items()]) > 0
    out_of_int = F.greatest(*[F.greatest(F.col(c), F.lit(-1) - F.col(c)) for c in INTEGER_COLUMNS]) > INT32_MAX
    too_much = F.greatest(*[F.abs(F.col(c)) for c in MONEY_COLUMNS]) >= MONEY_LIMIT
    return (
        F.col("customer_id").isNull()
        | F.coalesce(too_long, F.lit(False))
        | F.coalesce(out_of_int, F.lit(False))
        | F.coalesce(too_much, F.lit(False))
    )


def accepted_rows(extract: DataFrame) -> DataFrame:
    return extract.filter(~is_rejected())


def row_digest() -> Column:
    """128-bit digest of the 32 declared columns; hashes pass over NULLs, so one of them also reads their places."""
    places = [F.col(c).isNull() for c in CUSTOMER_COLUMNS]
    return F.struct(F.xxhash64("__row", *places).alias("a"), F.xxhash64(F.lit(2), "__row").alias("b"))


def resolve(accepted: DataFrame, extra: list[str], *within: str) -> DataFrame:
    """Per id (and per value of ``within``): the latest row, and the extreme digests of all rows of that time.

    ``hi`` and ``top`` are maxima and ``lo`` is a minimum, so that resolutions of parts of the rows can be
    merged.  See :func:`undisputed`.
    """
    time = F.col("loaded_at")
    digested = accepted.withColumn("__row", F.struct(*CUSTOMER_COLUMNS)).withColumn("__digest", row_digest())
    return digested.groupBy("customer_id", *within).agg(
        F.max(F.struct(time, F.col("__row").alias("row"), *[F.col(c) for c in extra])).alias("hi"),
        F.max(F.struct(time, F.col("__digest").alias("digest"))).alias("top"),
        F.min(F.struct((-F.unix_micros(time)).alias("t"), F.col("__digest").alias("digest"))).alias("lo"),
    )


def undisputed() -> Column:
    """Whether all latest rows of a resolved id are the same."""
    return F.col("top.digest") == F.col("lo.digest")


def to_customer_types(df: DataFrame) -> DataFrame:
    """Cast the 32 columns to their declared types, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields])


def resolve_customers(accepted: DataFrame, keep_source: bool = False) -> DataFrame:
    """One row per customer_id from accepted rows: latest ``loaded_at`` wins.

    Ids whose rows at the latest ``loaded_at`` differ in any of the 32 columns are
    dropped.  With ``keep_source`` the winner's ``extract_file`` and ``loaded_at``
    are kept as two extra columns.
    """
    resolved = resolve(accepted, ["extract_file"]).filter(undisputed())
    out = to_customer_types(resolved.select("hi.row.*"))
    if keep_source:
        out = (
            resolved.select(
                "hi.row.*",
                F.col("hi.extract_file").alias("extract_file"),
                F.col("hi.loaded_at").alias("loaded_at"),
            )
            .select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMER_SCHEMA.fields], "extract_file", "loaded_at")
        )
    return out


def conflicting_ids(accepted: DataFrame) -> DataFrame:
    """Ids dropped because different rows share their latest ``loaded_at``."""
    return (
        resolve(accepted, [])
        .filter(~undisputed())
        .select("customer_id")
    )


def load_customers(extract: DataFrame) -> DataFrame:
    """The customer table: validated, keys resolved, declared types."""
    return resolve_customers(accepted_rows(extract))


def quarantine_rows(extract: DataFrame, conflicts: DataFrame | None = None) -> DataFrame:
    """Every rejected extract row with all its columns, once per rule it breaks.

    ``conflicts`` may pass ids already found by :func:`conflicting_ids`.
    """
    rejected = extract.filter(is_rejected()).select("*", F.explode(broken_rules()).alias(RULE))
    accepted = accepted_rows(extract)
    if conflicts is None:
        conflicts = conflicting_ids(accepted)
    dropped = accepted.join(conflicts, "customer_id", "left_semi").withColumn(RULE, F.lit(DUPLICATE_KEY))
    return rejected.unionByName(dropped)


def resolution(extract: DataFrame) -> DataFrame:
    """Per-id resolution of accepted rows, for sharing between outputs."""
    return resolve(accepted_rows(extract), ["extract_file"])


def resolution_by(accepted: DataFrame, column: str) -> DataFrame:
    """Resolution of accepted rows within each value of ``column``."""
    return resolve(accepted, [], column)


def customers_from_resolution(resolved: DataFrame) -> DataFrame:
    return to_customer_types(resolved.filter(undisputed()).select("hi.row.*"))


def conflicts_from_resolution(resolved: DataFrame) -> DataFrame:
    return resolved.filter(~undisputed()).select("customer_id")


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("customer_id", "extract_file", "loaded_at", RULE)


def constraint_violations(extract: DataFrame) -> DataFrame:
    """Rows breaking each declared rule, per column and rule, zero counts included.

    One aggregate pass counts the per-row rules.  Uniqueness, the gap between ids and distinct ids,
    comes from a pass of its own over the ids, so that no other counter is shuffled per customer.
    """
    measures = [(("customer_id", "null_key"), F.count_if(F.col("customer_id").isNull()))]
    for name, kind, cond in rule_checks()[1:]:
        measures.append(((name, kind), F.count_if(cond)))
    aliases = [f"m{i}" for i in range(len(measures))]
    totals = extract.agg(*[m.cast("long").alias(a) for (_, m), a in zip(measures, aliases)])
    entries = F.array(
        *[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(a).alias("violation_count"))
            for ((col, rule), _), a in zip(measures, aliases)
        ]
    )
    repeats = extract.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg((F.count("*") - 1).alias("repeats"))
    unique = repeats.agg(F.coalesce(F.sum("repeats"), F.lit(0)).alias("violation_count"))
    unique = unique.select(F.lit("customer_id").alias("column_name"), F.lit("unique").alias("rule"), "violation_count")
    return totals.select(F.inline(entries)).unionByName(unique)
