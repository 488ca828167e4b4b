"""Merge spelling variants: outer spaces and the case of the letters A to Z.

Only values with more than one spelling are looked up; all others need no more than trimming.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.schemas import STRING_LIMITS
from churnlens.storage import checkpointed


def folded(value: Column) -> Column:
    """``value`` with A to Z in lower case; other letters stay."""
    return F.translate(value, string.ascii_uppercase, string.ascii_lowercase)


def usual_spellings(trimmed: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and folded value with several spellings, the one in the most rows; ties go to the smallest."""
    cells = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in columns])
    counts = trimmed.select(F.inline(cells)).where("value IS NOT NULL").groupBy("name", "value").agg(F.count("*").alias("rows"))
    best = F.min(F.struct(-F.col("rows"), F.col("value"))).alias("best")
    return (
        counts.groupBy("name", folded(F.col("value")).alias("folded"))
        .agg(F.count("*").alias("spellings"), best)
        .where("spellings > 1")
        .select("name", "folded", F.col("best.value").alias("usual"))
    )


def standardize(extract: DataFrame) -> DataFrame:
    """The extract rows with every declared string column trimmed and in its usual spelling."""
    columns = list(STRING_LIMITS)
    trimmed = extract.withColumns({name: F.trim(name) for name in columns})
    usual = checkpointed(usual_spellings(trimmed, columns))
    varied = {row[0] for row in usual.select("name").distinct().collect()}
    out = trimmed
    for name in columns:
        if name in varied:
            spelled = usual.where(F.col("name") == name).select(F.col("folded").alias("__folded"), F.col("usual").alias("__usual"))
            out = out.join(spelled, folded(F.col(name)) == F.col("__folded"), "left")
            out = out.withColumn(name, F.coalesce("__usual", name)).drop("__folded", "__usual")
    return out
