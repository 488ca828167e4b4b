"""The fourteen report views as SQL over a customer table.

Each statement returns the columns, types and rows of the job of the same name, from whatever the
table holds when the view is read.  Means and rates divide exact decimals and are rounded once.
"""

from __future__ import annotations

from churnlens.functions import bands
from churnlens.operators import ranking_sql
from churnlens.operators.ranking_sql import case, total_services

CHURNED = "count_if(customer_status = 'Churned')"
COUNT = "count(*)"


def mean(column: str, places: int = 6, kind: str = "DECIMAL(14,6)") -> str:
    """Mean of the non-NULL values of a number column."""
    total = f"CAST(sum({column}) AS DECIMAL(22,2))"
    return f"CAST(round(try_divide({total}, CAST(count({column}) AS DECIMAL(20,0))), {places}) AS {kind})"


def money(column: str) -> str:
    return f"CAST(sum({column}) AS DECIMAL(20,2))"


def churn_rate() -> str:
    """Churned customers in percent of all rows."""
    share = f"try_divide(CAST({CHURNED} AS DECIMAL(20,0)) * 100, CAST({COUNT} AS DECIMAL(20,0)))"
    return f"CAST(round({share}, 2) AS DECIMAL(10,2))"


def in_order(value: str, labels: list[str]) -> str:
    """Sort key that puts labels in the given order."""
    return f"array_position(array({', '.join(repr(label) for label in labels)}), {value})"


def business_metrics(customers: str) -> str:
    return f"""SELECT count(DISTINCT customer_id) AS total_customers, {money("total_revenue")} AS total_revenue,
  {mean("total_revenue")} AS avg_revenue_per_customer, {money("total_charges")} AS total_charges,
  {money("total_refunds")} AS total_refunds, {mean("profit_margin")} AS avg_profit_margin,
  {CHURNED} AS churned_customers, count_if(customer_status = 'Stayed') AS retained_customers, {churn_rate()} AS churn_rate
FROM {customers}"""


def revenue_by_category(customers: str) -> str:
    return f"""SELECT *, CAST(round(try_divide(total_revenue * 100, sum(total_revenue) OVER ()), 2) AS DECIMAL(20,2)) AS revenue_percentage
FROM (
  SELECT revenue_category, {COUNT} AS customer_count, {money("total_revenue")} AS total_revenue,
    {mean("total_revenue")} AS avg_revenue
  FROM {customers} GROUP BY revenue_category
)
ORDER BY total_revenue DESC NULLS FIRST"""


def churn_by_state(customers: str) -> str:
    return f"""SELECT state, {COUNT} AS total_customers, {CHURNED} AS churned_customers, {churn_rate()} AS churn_rate,
  {money("total_revenue")} AS total_revenue, {mean("monthly_charge")} AS avg_monthly_charge
FROM {customers} GROUP BY state ORDER BY churn_rate DESC NULLS FIRST"""


def tenure_revenue_trend(customers: str) -> str:
    labels = [bands.TENURE_OTHERWISE] + [label for _, label in reversed(bands.TENURE_BANDS)]
    return f"""SELECT tenure_category, {COUNT} AS customer_count, {money("total_revenue")} AS total_revenue,
  {mean("monthly_charge")} AS avg_monthly_charge, {mean("profit_margin")} AS avg_profit_margin, {CHURNED} AS churned_count
FROM {customers} GROUP BY tenure_category ORDER BY {in_order("tenure_category", labels)}"""


def churn_reasons(customers: str) -> str:
    return f"""SELECT churn_category, churn_reason, {COUNT} AS customer_count, {money("total_revenue")} AS lost_revenue,
  {mean("tenure_in_months", 1, "DECIMAL(12,1)")} AS avg_tenure_months, {mean("monthly_charge")} AS avg_monthly_charge
FROM {customers} WHERE customer_status = 'Churned' GROUP BY churn_category, churn_reason ORDER BY customer_count DESC"""


def customer_segmentation(customers: str) -> str:
    return f"""SELECT age_group, gender, revenue_category, {COUNT} AS customer_count, {money("total_revenue")} AS total_revenue,
  {mean("profit_margin", 2, "DECIMAL(14,2)")} AS avg_profit_margin, {CHURNED} AS churned_count, {churn_rate()} AS segment_churn_rate
FROM {customers} GROUP BY age_group, gender, revenue_category ORDER BY total_revenue DESC NULLS FIRST"""


def contract_performance(customers: str) -> str:
    return f"""SELECT contract, {COUNT} AS customer_count, {money("total_revenue")} AS total_revenue,
  {mean("monthly_charge")} AS avg_monthly_charge, {mean("tenure_in_months", 6, "DECIMAL(16,6)")} AS avg_tenure_months,
  {CHURNED} AS churned_count, {churn_rate()} AS churn_rate
FROM {customers} GROUP BY contract ORDER BY churn_rate NULLS LAST"""


def cohort_analysis(customers: str) -> str:
    labels = [label for _, label in bands.COHORTS] + [bands.COHORT_OTHERWISE]
    return f"""SELECT cohort, {COUNT} AS customer_count, {money("total_revenue")} AS total_revenue,
  {mean("total_revenue", 2, "DECIMAL(14,2)")} AS avg_revenue, min(total_revenue) AS min_revenue, max(total_revenue) AS max_revenue,
  round(stddev_samp(total_revenue), 2) AS stddev_revenue, {CHURNED} AS churned_count, {churn_rate()} AS churn_rate
FROM (SELECT *, {case("tenure_in_months", "<=", bands.COHORTS, bands.COHORT_OTHERWISE)} AS cohort FROM {customers})
GROUP BY cohort ORDER BY {in_order("cohort", labels)}"""


def service_adoption(customers: str) -> str:
    return f"""SELECT customer_id, {total_services()} AS total_services, total_revenue, customer_status, tenure_in_months
FROM {customers}"""


def service_adoption_summary(customers: str) -> str:
    return f"""SELECT total_services, {COUNT} AS customer_count, {mean("total_revenue")} AS avg_revenue,
  {CHURNED} AS churned_count, {churn_rate()} AS churn_rate
FROM ({service_adoption(customers)}) GROUP BY total_services ORDER BY total_services"""


#: View name to the function that states it for a customer table.
VIEWS = {
    "vw_business_metrics": business_metrics,
    "vw_revenue_by_category": revenue_by_category,
    "vw_churn_by_state": churn_by_state,
    "vw_top_revenue_drivers": ranking_sql.top_revenue_drivers,
    "vw_tenure_revenue_trend": tenure_revenue_trend,
    "vw_churn_reasons": churn_reasons,
    "vw_customer_segmentation": customer_segmentation,
    "vw_contract_performance": contract_performance,
    "vw_cohort_analysis": cohort_analysis,
    "vw_revenue_trends": ranking_sql.revenue_trends,
    "vw_churn_risk_score": ranking_sql.churn_risk_score,
    "vw_customer_value_segmentation": ranking_sql.customer_value_segmentation,
    "vw_service_adoption": service_adoption,
    "vw_service_adoption_summary": service_adoption_summary,
}
