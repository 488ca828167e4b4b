"""Search for customer segments that lose more customers than the average."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.exact import churned_count, exact_ratio, percent
from churnlens.storage import checkpointed

#: Text columns that name the customer or tell the outcome, and so describe no segment.
NOT_ATTRIBUTES = {"customer_id", "customer_status", "churn_category", "churn_reason"}


def churn_segment_search(enriched: DataFrame) -> DataFrame:
    """Customers and churn for every pair of values of two text attributes, most excess churners first.

    Excess churners are those beyond the number that the overall churn rate would give.  Rows are
    counted per pair before the shuffle, and the customer table is read once: every attribute pair
    covers all customers, so the totals come from the counts of one of them.
    """
    names = sorted(c for c, kind in enriched.dtypes if kind == "string" and c not in NOT_ATTRIBUTES)
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names])

    def with_later(first: Column, at: Column) -> Column:
        return F.transform(
            F.slice(values, at + 2, len(names)),
            lambda second: F.struct(
                first["name"].alias("attribute_1"),
                first["value"].alias("value_1"),
                second["name"].alias("attribute_2"),
                second["value"].alias("value_2"),
            ),
        )

    pairs = enriched.select("customer_status", F.inline(F.flatten(F.transform(values, with_later))))
    counts = checkpointed(
        pairs.groupBy("attribute_1", "value_1", "attribute_2", "value_2").agg(
            F.count(F.lit(1)).alias("customer_count"), churned_count().cast("long").alias("churned_count")
        )
    )
    one_pair = (F.col("attribute_1") == names[0]) & (F.col("attribute_2") == names[1])
    customers, churned = counts.filter(one_pair).agg(F.sum("customer_count"), F.sum("churned_count")).first()
    whole = F.lit(customers).cast("decimal(20,0)")
    excess = F.col("churned_count").cast("decimal(20,0)") * whole - F.col("customer_count").cast(
        "decimal(20,0)"
    ) * F.lit(churned).cast("decimal(20,0)")
    return counts.select(
        "attribute_1",
        "value_1",
        "attribute_2",
        "value_2",
        "customer_count",
        "churned_count",
        percent(F.col("churned_count"), F.col("customer_count")).alias("churn_rate"),
        exact_ratio(excess.cast("decimal(22,0)"), whole, 2, "decimal(20,2)").alias("excess_churners"),
    ).orderBy(F.col("excess_churners").desc())
