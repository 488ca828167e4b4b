"""Exact decimal arithmetic for money, rates and means.

Spark's ``avg`` on decimals rounds to a fixed scale before any later rounding, and
``/`` on integers gives a double.  These helpers divide exact decimals instead,
then round once, halves away from zero (Spark's ``round`` on decimals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHURNED = "Churned"
STAYED = "Stayed"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(numerator: Column, denominator: Column, scale: int, out: str) -> Column:
    """``numerator / denominator`` rounded to ``scale`` places; NULL for a zero divisor."""
    return F.round(F.try_divide(numerator, denominator), scale).cast(out)


def exact_mean(c: str | Column, scale: int = 6, out: str = "decimal(14,6)") -> Column:
    """Mean of the non-NULL values, exact, rounded once; NULL when there are none."""
    x = col_(c)
    return exact_ratio(F.sum(x), F.count(x).cast("decimal(20,0)"), scale, out)


def exact_int_mean(c: str | Column, scale: int, out: str) -> Column:
    """Mean of an integer column, exact (the sum is made decimal before dividing)."""
    x = col_(c)
    return exact_ratio(F.sum(x).cast("decimal(20,0)"), F.count(x).cast("decimal(20,0)"), scale, out)


def percent(part: Column, whole: Column, scale: int = 2, out: str = "decimal(10,2)") -> Column:
    """``100 * part / whole`` exactly, rounded to ``scale`` places."""
    return exact_ratio(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"), scale, out)


def money_share(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for money sums, ``decimal(20,2)``; NULL if either is NULL or whole is 0."""
    return exact_ratio(part * F.lit(100), whole, 2, "decimal(20,2)")


def churned_count(status: str = "customer_status") -> Column:
    """Rows whose status is exactly 'Churned' (case and spaces matter)."""
    return F.count_if(F.col(status) == F.lit(CHURNED))


def churn_rate(status: str = "customer_status") -> Column:
    """``100 * churned / rows`` in exact decimal, rounded to 2 places."""
    return percent(churned_count(status), F.count(F.lit(1)))


def money_sum(c: str) -> Column:
    """Sum of non-NULL money values as ``decimal(20,2)``; NULL when there are none."""
    return F.sum(F.col(c)).cast("decimal(20,2)")
