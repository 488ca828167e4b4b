"""How long customers stay, and the fees to expect from those who are still there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import churned_count

#: Months that the revenue forecast looks ahead.
FORECAST_MONTHS = 12


def tenure_survival(enriched: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per contract over the tenures that occur.

    Customers who have not left count as at risk up to their tenure.  Rows with a NULL or
    negative tenure are left out.  Customers are reduced to one row per contract and tenure
    before any window, so windows hold tenures, not customers.
    """
    leaving = (
        enriched.filter(F.col("tenure_in_months") >= 0)
        .groupBy("contract", "tenure_in_months")
        .agg(F.count(F.lit(1)).alias("_customers"), churned_count().cast("long").alias("churned_count"))
    )
    contract = Window.partitionBy("contract")
    so_far = contract.orderBy("tenure_in_months").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("_customers").over(contract) - F.sum("_customers").over(so_far) + F.col("_customers")
    return (
        leaving.withColumn("at_risk", at_risk.cast("long"))
        .withColumn("_stays", F.lit(1.0) - F.col("churned_count") / F.col("at_risk"))
        .select(
            "contract",
            "tenure_in_months",
            "at_risk",
            "churned_count",
            F.product("_stays").over(so_far).alias("survival_probability"),
        )
    )


def expected_customer_revenue(enriched: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Fees to expect from every active customer over the next ``months`` months.

    A month counts with the chance that a customer of this contract and tenure is still there.
    The curve never rises, so its value at a later tenure is the minimum up to there.
    """
    ahead = Window.partitionBy("contract").orderBy(F.col("tenure_in_months").cast("long"))
    later = [F.min("survival_probability").over(ahead.rangeBetween(0, k)) for k in range(1, months + 1)]
    curve = tenure_survival(enriched).select(
        F.col("contract").alias("_contract"),
        F.col("tenure_in_months").alias("_tenure"),
        F.try_divide(sum(later[1:], later[0]), F.col("survival_probability")).alias("expected_months"),
    )
    active = enriched.filter(~F.col("customer_status").eqNullSafe("Churned"))
    same = F.col("contract").eqNullSafe(F.col("_contract")) & (F.col("tenure_in_months") == F.col("_tenure"))
    return active.join(curve, same, "left").select(
        "customer_id",
        "contract",
        "monthly_charge",
        "expected_months",
        (F.col("monthly_charge").cast("double") * F.col("expected_months")).alias("expected_revenue"),
    )
