"""Grouped reports over the enriched table.

Every report is a partial/final hash aggregate on a few low-cardinality keys,
followed by a sort of the grouped rows.  Shares of a total are computed over the
grouped rows (a handful), never by scanning the customer table twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.functions.exact import (
    STAYED,
    churn_rate,
    churned_count,
    exact_int_mean,
    exact_mean,
    exact_ratio,
    money_share,
    money_sum,
)
from churnlens.sources.schemas import SERVICE_COLUMNS


@dataclass(frozen=True)
class GroupedReport:
    """A report with one row per group of customers.  Call it with the enriched table.

    ``keys`` name columns of :func:`with_group_columns`, ``measures`` gives the aggregates by name, and
    ``finish`` orders the grouped rows and adds what depends on all of them.
    """

    keys: tuple[str, ...]
    measures: Callable[[], dict[str, Column]]
    finish: Callable[[DataFrame], DataFrame]

    def __call__(self, cust: DataFrame) -> DataFrame:
        measures = [measure.alias(name) for name, measure in self.measures().items()]
        return self.finish(with_group_columns(cust).groupBy(*self.keys).agg(*measures))


def with_group_columns(cust: DataFrame) -> DataFrame:
    """The enriched table with the group columns that are not stored in it."""
    return cust.withColumns(
        {
            "cohort": bands.cohort(),
            "total_services": bands.total_services(SERVICE_COLUMNS),
            "lost": F.coalesce(F.col("customer_status") == "Churned", F.lit(False)),
        }
    )


def group_once(cust: DataFrame, reports: Mapping[str, GroupedReport]) -> DataFrame:
    """The groups of all ``reports`` from one pass over the customers, as grouping sets.

    Columns are all keys, ``grouping`` (which keys a row is grouped by, see :func:`finish_report`) and each
    report's measures, prefixed with its name.  Measures that several reports share are computed once.
    """
    keys = group_keys(reports)
    sets = sorted({tuple(sorted(report.keys)) for report in reports.values()})
    measures = [m.alias(f"{name}.{n}") for name, report in reports.items() for n, m in report.measures().items()]
    return with_group_columns(cust).groupingSets([[F.col(k) for k in s] for s in sets], *keys).agg(
        F.grouping_id().alias("grouping"), *measures
    )


def group_keys(reports: Mapping[str, GroupedReport]) -> list[str]:
    return sorted({key for report in reports.values() for key in report.keys})


def finish_report(groups: DataFrame, name: str, reports: Mapping[str, GroupedReport]) -> DataFrame:
    """One report from the rows of :func:`group_once`."""
    report = reports[name]
    # Spark sets a bit for every key, from the first as the highest, that a row is not grouped by.
    unused = int("".join("0" if key in report.keys else "1" for key in group_keys(reports)), 2)
    measures = [F.col(f"`{name}.{n}`").alias(n) for n in report.measures()]
    return report.finish(groups.where(F.col("grouping") == unused).select(*report.keys, *measures))


def row_count() -> Column:
    """Row count as bigint."""
    return F.count(F.lit(1)).cast("long")


def business_metrics(cust: DataFrame) -> DataFrame:
    """Nine whole-business KPIs in one row (an empty table gives zero counts and NULLs)."""
    return cust.agg(
        F.count_distinct("customer_id").cast("long").alias("total_customers"),
        money_sum("total_revenue").alias("total_revenue"),
        exact_mean("total_revenue").alias("avg_revenue_per_customer"),
        money_sum("total_charges").alias("total_charges"),
        money_sum("total_refunds").alias("total_refunds"),
        exact_mean("profit_margin").alias("avg_profit_margin"),
        churned_count().cast("long").alias("churned_customers"),
        F.count_if(F.col("customer_status") == STAYED).cast("long").alias("retained_customers"),
        churn_rate().alias("churn_rate"),
    )


def _with_revenue_share(grouped: DataFrame) -> DataFrame:
    everything = F.sum("total_revenue").over(Window.partitionBy())
    return grouped.withColumn(
        "revenue_percentage", money_share(F.col("total_revenue"), everything)
    ).orderBy(F.col("total_revenue").desc_nulls_first())


#: Revenue per revenue band and its share of all revenue.
revenue_by_category = GroupedReport(
    ("revenue_category",),
    lambda: {
        "customer_count": row_count(),
        "total_revenue": money_sum("total_revenue"),
        "avg_revenue": exact_mean("total_revenue"),
    },
    _with_revenue_share,
)


#: Churn rate, customers and revenue per state, highest rate first.
churn_by_state = GroupedReport(
    ("state",),
    lambda: {
        "total_customers": row_count(),
        "churned_customers": churned_count().cast("long"),
        "churn_rate": churn_rate(),
        "total_revenue": money_sum("total_revenue"),
        "avg_monthly_charge": exact_mean("monthly_charge"),
    },
    lambda grouped: grouped.orderBy(F.col("churn_rate").desc_nulls_first()),
)


TENURE_ORDER = [bands.TENURE_OTHERWISE] + [label for _, label in reversed(bands.TENURE_BANDS)]

#: Revenue, charge, margin and churned count per tenure band, shortest first.
tenure_revenue_trend = GroupedReport(
    ("tenure_category",),
    lambda: {
        "customer_count": row_count(),
        "total_revenue": money_sum("total_revenue"),
        "avg_monthly_charge": exact_mean("monthly_charge"),
        "avg_profit_margin": exact_mean("profit_margin"),
        "churned_count": churned_count().cast("long"),
    },
    lambda grouped: grouped.orderBy(bands.label_order(F.col("tenure_category"), TENURE_ORDER)),
)


#: Lost customers and revenue per churn category and reason, most common first.
churn_reasons = GroupedReport(
    ("lost", "churn_category", "churn_reason"),
    lambda: {
        "customer_count": row_count(),
        "lost_revenue": money_sum("total_revenue"),
        "avg_tenure_months": exact_int_mean("tenure_in_months", 1, "decimal(12,1)"),
        "avg_monthly_charge": exact_mean("monthly_charge"),
    },
    lambda grouped: grouped.where("lost").drop("lost").orderBy(F.col("customer_count").desc()),
)


#: Metrics per (age group, gender, revenue band), highest revenue first.
customer_segmentation = GroupedReport(
    ("age_group", "gender", "revenue_category"),
    lambda: {
        "customer_count": row_count(),
        "total_revenue": money_sum("total_revenue"),
        "avg_profit_margin": exact_mean("profit_margin", 2, "decimal(14,2)"),
        "churned_count": churned_count().cast("long"),
        "segment_churn_rate": churn_rate(),
    },
    lambda grouped: grouped.orderBy(F.col("total_revenue").desc_nulls_first()),
)


#: Revenue, charge, tenure and churn per contract, lowest churn first.
contract_performance = GroupedReport(
    ("contract",),
    lambda: {
        "customer_count": row_count(),
        "total_revenue": money_sum("total_revenue"),
        "avg_monthly_charge": exact_mean("monthly_charge"),
        "avg_tenure_months": exact_int_mean("tenure_in_months", 6, "decimal(16,6)"),
        "churned_count": churned_count().cast("long"),
        "churn_rate": churn_rate(),
    },
    lambda grouped: grouped.orderBy(F.col("churn_rate").asc_nulls_last()),
)


COHORT_ORDER = [label for _, label in bands.COHORTS] + [bands.COHORT_OTHERWISE]

#: Revenue spread and churn in four tenure cohorts, shortest first.
cohort_analysis = GroupedReport(
    ("cohort",),
    lambda: {
        "customer_count": row_count(),
        "total_revenue": money_sum("total_revenue"),
        "avg_revenue": exact_mean("total_revenue", 2, "decimal(14,2)"),
        "min_revenue": F.min("total_revenue").cast("decimal(10,2)"),
        "max_revenue": F.max("total_revenue").cast("decimal(10,2)"),
        "stddev_revenue": F.round(F.stddev_samp("total_revenue"), 2).cast("double"),
        "churned_count": churned_count().cast("long"),
        "churn_rate": churn_rate(),
    },
    lambda grouped: grouped.orderBy(bands.label_order(F.col("cohort"), COHORT_ORDER)),
)


def service_adoption(cust: DataFrame) -> DataFrame:
    """Number of the nine services each customer holds (exact 'Yes' only)."""
    return cust.select(
        "customer_id",
        bands.total_services(SERVICE_COLUMNS).alias("total_services"),
        "total_revenue",
        "customer_status",
        "tenure_in_months",
    )


#: Customers, average revenue and churn per number of services held.
service_adoption_summary = GroupedReport(
    ("total_services",),
    lambda: {
        "customer_count": row_count(),
        "avg_revenue": exact_mean("total_revenue"),
        "churned_count": churned_count().cast("long"),
        "churn_rate": churn_rate(),
    },
    lambda grouped: grouped.orderBy("total_services"),
)


def kpi_summary(cust: DataFrame) -> DataFrame:
    """Four headline KPIs as display strings, from one aggregate pass.

    Numbers are formatted from exact decimals, so there are no exponents or
    thousands separators; a NULL number leaves only its '$' or '%'.
    """
    totals = cust.agg(
        row_count().alias("n"),
        money_sum("total_revenue").alias("revenue"),
        churn_rate().alias("rate"),
        exact_mean("total_revenue", 2, "decimal(14,2)").alias("mean"),
    )
    def kv(metric: str, value: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"))

    rows = F.array(
        kv("Total Customers", F.col("n").cast("string")),
        kv("Total Revenue", F.concat_ws("", F.lit("$"), F.col("revenue").cast("string"))),
        kv("Churn Rate", F.concat_ws("", F.col("rate").cast("string"), F.lit("%"))),
        kv("Avg Revenue per Customer", F.concat_ws("", F.lit("$"), F.col("mean").cast("string"))),
    )
    return totals.select(F.inline(rows))


def high_risk_segments(cust: DataFrame) -> DataFrame:
    """Average risk score and actual churn per (contract, tenure band), riskiest first."""
    return (
        cust.withColumn("churn_risk_score", bands.churn_risk_score())
        .groupBy("contract", "tenure_category")
        .agg(
            row_count().alias("customer_count"),
            exact_int_mean("churn_risk_score", 2, "decimal(10,2)").alias("avg_risk_score"),
            churned_count().cast("long").alias("churned_count"),
            churn_rate().alias("churn_rate"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.col("avg_risk_score").desc_nulls_last())
    )


def risk_score_distribution(cust: DataFrame) -> DataFrame:
    """Customers, churn and revenue per risk score value, lowest score first."""
    return (
        cust.withColumn("churn_risk_score", bands.churn_risk_score())
        .groupBy("churn_risk_score")
        .agg(
            row_count().alias("customer_count"),
            churned_count().cast("long").alias("churned_count"),
            churn_rate().alias("churn_rate"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .orderBy("churn_risk_score")
    )


# Risk score from which an active customer counts as likely to leave.
HIGH_RISK_SCORE = 70
ACTIVE_STATUSES = ["Stayed", "Joined"]


def revenue_at_risk_by_state(cust: DataFrame, threshold: int = HIGH_RISK_SCORE) -> DataFrame:
    """Per state: active customers, how many score high on churn risk, and the money they carry.

    Active means status exactly 'Stayed' or 'Joined'.  ``charge_at_risk_pct`` is
    the share of the state's active monthly charge held by high-risk customers;
    states with the most monthly charge at risk come first.
    """
    active = cust.filter(F.col("customer_status").isin(ACTIVE_STATUSES)).withColumn(
        "_high", bands.churn_risk_score() >= F.lit(threshold)
    )
    high = F.col("_high")
    return (
        active.groupBy("state")
        .agg(
            row_count().alias("active_customers"),
            F.count_if(high).cast("long").alias("high_risk_customers"),
            F.sum(F.when(high, F.col("monthly_charge"))).cast("decimal(20,2)").alias("monthly_charge_at_risk"),
            F.sum(F.when(high, F.col("total_revenue"))).cast("decimal(20,2)").alias("revenue_at_risk"),
            exact_ratio(
                F.sum(F.when(high, F.col("monthly_charge"))) * F.lit(100), F.sum("monthly_charge"), 2, "decimal(20,2)"
            ).alias("charge_at_risk_pct"),
        )
        .orderBy(F.col("monthly_charge_at_risk").desc_nulls_last(), F.col("state").asc_nulls_last())
    )
