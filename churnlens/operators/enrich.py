"""Clean and widen the customer table.

All steps are one projection: missing text filled, then profit margin and three
bands added.  ``withColumns`` replaces columns that already exist, so enriching an
enriched table gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.sources.schemas import CUSTOMER_COLUMNS

FILLED_COLUMNS = ["value_deal", "internet_type"]
FILL_TEXT = "None"
ENRICHED_COLUMNS = CUSTOMER_COLUMNS + ["profit_margin", "revenue_category", "tenure_category", "age_group"]


def fill_missing(df: DataFrame) -> DataFrame:
    """NULL value_deal and internet_type become 'None'; empty strings stay."""
    return df.fillna(FILL_TEXT, subset=FILLED_COLUMNS)


def profit_margin() -> Column:
    """Percent of revenue left after refunds, extra-data and long-distance charges.

    Exact decimal division rounded to 2 places; 0 when revenue is not positive,
    NULL when a deduction is NULL.  A margin beyond ``decimal(10,2)`` is an error.
    """
    rev = F.col("total_revenue")
    kept = rev - F.col("total_refunds") - F.col("total_extra_data_charges") - F.col("total_long_distance_charges")
    margin = F.round(kept * F.lit(100) / rev, 2)
    return F.when(rev > 0, margin).otherwise(F.lit(0)).cast("decimal(10,2)")


def with_profit_margin(df: DataFrame) -> DataFrame:
    return df.withColumn("profit_margin", profit_margin())


def with_revenue_category(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue_category", bands.revenue_category())


def with_tenure_category(df: DataFrame) -> DataFrame:
    return df.withColumn("tenure_category", bands.tenure_category())


def with_age_group(df: DataFrame) -> DataFrame:
    return df.withColumn("age_group", bands.age_group())


def enrich(customers: DataFrame) -> DataFrame:
    """The enriched table: 32 columns with two filled, then four derived columns."""
    filled = fill_missing(customers)
    return filled.withColumns(
        {
            "profit_margin": profit_margin(),
            "revenue_category": bands.revenue_category(),
            "tenure_category": bands.tenure_category(),
            "age_group": bands.age_group(),
        }
    ).select(*ENRICHED_COLUMNS)
