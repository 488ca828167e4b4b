"""Banding rules and additive scores.

Each band is a first-match rule list; a NULL input matches no rule and takes the
last ("otherwise") label.  Thresholds and labels are parameters whose defaults are
the published report definitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue bands: at least 5000 is High Value, at least 2000 Medium Value, else Low Value.
REVENUE_BANDS = ((5000, "High Value"), (2000, "Medium Value"))
REVENUE_OTHERWISE = "Low Value"

# Tenure bands in months: at least 36 Long-term, at least 12 Medium-term, else Short-term.
TENURE_BANDS = ((36, "Long-term"), (12, "Medium-term"))
TENURE_OTHERWISE = "Short-term"

# Age groups: under 30 is 18-29, under 45 is 30-44, under 60 is 45-59, else 60+.
AGE_GROUPS = ((30, "18-29"), (45, "30-44"), (60, "45-59"))
AGE_OTHERWISE = "60+"

# Tenure cohorts in months: up to 6, up to 12, up to 24, else 25+ months.
COHORTS = ((6, "0-6 months"), (12, "7-12 months"), (24, "13-24 months"))
COHORT_OTHERWISE = "25+ months"

# Value segments by overall score: at least 4, 3, 2, else At Risk.
VALUE_SEGMENTS = ((4, "Champions"), (3, "Loyal Customers"), (2, "Potential Loyalists"))
VALUE_OTHERWISE = "At Risk"

# Churn risk rules: points added for each rule that holds.
RISK_TENURE_MONTHS = 12
RISK_POINTS = {
    "short_tenure": 30,
    "month_to_month": 25,
    "paperless": 10,
    "bank_withdrawal": 15,
    "no_referrals": 20,
}


def band(value: Column, rules: Sequence[tuple[float, str]], otherwise: str, op: str) -> Column:
    """First-match banding: ``op`` is one of ``>=``, ``<`` or ``<=`` against each threshold."""
    compare = {
        ">=": lambda v, t: v >= t,
        "<": lambda v, t: v < t,
        "<=": lambda v, t: v <= t,
    }[op]
    expr = None
    for threshold, label in rules:
        cond = compare(value, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def revenue_category(revenue: str = "total_revenue") -> Column:
    return band(F.col(revenue), REVENUE_BANDS, REVENUE_OTHERWISE, ">=")


def tenure_category(tenure: str = "tenure_in_months") -> Column:
    return band(F.col(tenure), TENURE_BANDS, TENURE_OTHERWISE, ">=")


def age_group(age: str = "age") -> Column:
    return band(F.col(age), AGE_GROUPS, AGE_OTHERWISE, "<")


def cohort(tenure: str = "tenure_in_months") -> Column:
    return band(F.col(tenure), COHORTS, COHORT_OTHERWISE, "<=")


def value_segment(score: Column) -> Column:
    return band(score, VALUE_SEGMENTS, VALUE_OTHERWISE, ">=")


def label_order(c: Column, labels: Sequence[str]) -> Column:
    """Sort key placing ``labels`` in the given order, anything else after them."""
    expr = None
    for i, label in enumerate(labels):
        cond = c == F.lit(label)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(labels)))


def points(cond: Column, weight: int) -> Column:
    """``weight`` when ``cond`` holds, else 0; a NULL condition adds nothing."""
    return F.when(cond, F.lit(weight)).otherwise(F.lit(0))


def churn_risk_score() -> Column:
    """Five-rule additive risk score from 0 to 100."""
    p = RISK_POINTS
    return (
        points(F.col("tenure_in_months") < RISK_TENURE_MONTHS, p["short_tenure"])
        + points(F.col("contract") == "Month-to-Month", p["month_to_month"])
        + points(F.col("paperless_billing") == "Yes", p["paperless"])
        + points(F.col("payment_method") == "Bank Withdrawal", p["bank_withdrawal"])
        + points(F.col("number_of_referrals") == 0, p["no_referrals"])
    ).cast("int")


def total_services(columns: Sequence[str]) -> Column:
    """Number of ``columns`` equal to exactly 'Yes'."""
    total = None
    for c in columns:
        term = points(F.col(c) == "Yes", 1)
        total = term if total is None else total + term
    return total.cast("int")
