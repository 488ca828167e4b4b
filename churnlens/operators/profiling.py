"""Profiling of the raw extract: counts, a preview, repeated keys and NULL counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_PROFILE_COLUMNS = [
    "customer_id",
    "gender",
    "age",
    "value_deal",
    "internet_type",
    "monthly_charge",
    "total_revenue",
]


def record_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats and NULL keys included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("total_records"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by file and position in it, with all columns: the same rows on every run.

    ``df`` must be read from Parquet files.  The positions come from the files' metadata, so choosing the
    rows reads no column, and the columns are then read only from the files that hold chosen rows.
    """
    place = [F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row")]
    chosen = df.select(*place).orderBy("__file", "__row").limit(n).groupBy("__file").agg(F.max("__row").alias("last")).collect()
    wanted = F.lit(False)
    for file in chosen:
        wanted = wanted | ((F.col("_metadata.file_path") == file["__file"]) & (F.col("_metadata.row_index") <= file["last"]))
    return df.where(wanted).limit(n)


def duplicate_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys carried by two or more rows, compared exactly; NULL keys form one group."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).cast("long").alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def null_profile(df: DataFrame, columns: Sequence[str] = NULL_PROFILE_COLUMNS) -> DataFrame:
    """Row count and per-column NULL counts in one pass."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in columns],
    )


def band_distribution(cust: DataFrame) -> DataFrame:
    """Customers per (revenue band, tenure band, age group) combination that occurs."""
    keys = ["revenue_category", "tenure_category", "age_group"]
    return (
        cust.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("long").alias("customer_count"))
        .orderBy(*[F.col(k).asc() for k in keys])
    )
