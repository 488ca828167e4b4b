"""Dashboard KPIs: the headline figures of the interactive churn and revenue report.

All KPIs come from one aggregation over the enriched table, so the table is read
once and every task pre-aggregates its rows before the single-row merge.  The
wide result is then unpivoted to one row per KPI, which is the shape a dashboard
tile list or a KPI table in a BI tool reads.

Every value is exact decimal arithmetic: counts, money sums, means and percents
rounded once, halves away from zero.  Status, contract and flag values are
compared exactly as stored, as in the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.functions.exact import CHURNED, STAYED, exact_int_mean, exact_mean, exact_ratio, percent
from churnlens.sources.schemas import SERVICE_COLUMNS

VALUE_TYPE = "decimal(24,4)"
JOINED = "Joined"
CHURN_CATEGORIES = ["Competitor", "Dissatisfaction", "Attitude", "Price", "Other"]
CONTRACTS = ["Month-to-Month", "One Year", "Two Year"]
STREAMING_COLUMNS = ["streaming_tv", "streaming_movies", "streaming_music"]


def _status(value: str) -> Column:
    return F.col("customer_status") == F.lit(value)


def _count(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _sum_if(cond: Column, c: str) -> Column:
    return F.sum(F.when(cond, F.col(c))).cast("decimal(20,2)")


def _rate(cond: Column, among: Column | None = None) -> Column:
    """Percent of rows (or of rows where ``among`` holds) for which ``cond`` holds."""
    if among is None:
        return percent(F.count_if(cond), F.count(F.lit(1)))
    return percent(F.count_if(among & cond), F.count_if(among))


def _yes(c: str) -> Column:
    return F.col(c) == F.lit("Yes")


def kpi_definitions() -> list[tuple[str, str, str, Column]]:
    """(group, name, unit, aggregate) for every KPI, in display order."""
    churned, stayed, joined = _status(CHURNED), _status(STAYED), _status(JOINED)
    services = bands.total_services(SERVICE_COLUMNS)
    any_streaming = F.greatest(*[_yes(c).cast("int") for c in STREAMING_COLUMNS]) == 1
    revenue = F.sum("total_revenue")
    kpis = [
        ("customers", "total_customers", "customers", F.count(F.lit(1)).cast("long")),
        ("customers", "churned_customers", "customers", _count(churned)),
        ("customers", "stayed_customers", "customers", _count(stayed)),
        ("customers", "joined_customers", "customers", _count(joined)),
        ("customers", "churn_rate", "percent", _rate(churned)),
        ("customers", "retention_rate", "percent", _rate(~churned | F.col("customer_status").isNull())),
        ("customers", "new_customer_rate", "percent", _rate(joined)),
        ("revenue", "total_revenue", "currency", revenue.cast("decimal(20,2)")),
        ("revenue", "avg_revenue_per_customer", "currency", exact_mean("total_revenue", 2, "decimal(20,2)")),
        ("revenue", "revenue_lost_to_churn", "currency", _sum_if(churned, "total_revenue")),
        (
            "revenue",
            "revenue_lost_share",
            "percent",
            exact_ratio(F.sum(F.when(churned, F.col("total_revenue"))) * F.lit(100), revenue, 2, "decimal(20,2)"),
        ),
        ("revenue", "revenue_from_stayed", "currency", _sum_if(stayed, "total_revenue")),
        ("revenue", "revenue_from_joined", "currency", _sum_if(joined, "total_revenue")),
        ("revenue", "total_charges", "currency", F.sum("total_charges").cast("decimal(20,2)")),
        ("revenue", "total_refunds", "currency", F.sum("total_refunds").cast("decimal(20,2)")),
        (
            "revenue",
            "total_extra_data_charges",
            "currency",
            F.sum("total_extra_data_charges").cast("decimal(20,2)"),
        ),
        (
            "revenue",
            "total_long_distance_charges",
            "currency",
            F.sum("total_long_distance_charges").cast("decimal(20,2)"),
        ),
        (
            "revenue",
            "refund_rate",
            "percent",
            exact_ratio(F.sum("total_refunds") * F.lit(100), F.sum("total_charges"), 2, "decimal(20,2)"),
        ),
        ("revenue", "avg_profit_margin", "percent", exact_mean("profit_margin", 2, "decimal(20,2)")),
        (
            "revenue",
            "monthly_recurring_revenue",
            "currency",
            _sum_if(~churned | F.col("customer_status").isNull(), "monthly_charge"),
        ),
        ("revenue", "monthly_revenue_lost", "currency", _sum_if(churned, "monthly_charge")),
        ("revenue", "avg_monthly_charge", "currency", exact_mean("monthly_charge")),
        ("revenue", "avg_monthly_charge_churned", "currency", exact_mean(F.when(churned, F.col("monthly_charge")))),
        ("revenue", "avg_monthly_charge_stayed", "currency", exact_mean(F.when(stayed, F.col("monthly_charge")))),
        (
            "revenue",
            "high_value_customers",
            "customers",
            _count(F.col("revenue_category") == F.lit(bands.REVENUE_BANDS[0][1])),
        ),
        ("tenure", "avg_tenure_months", "months", exact_int_mean("tenure_in_months", 2, "decimal(20,2)")),
        (
            "tenure",
            "avg_tenure_churned",
            "months",
            exact_int_mean(F.when(churned, F.col("tenure_in_months")), 2, "decimal(20,2)"),
        ),
        (
            "tenure",
            "avg_tenure_stayed",
            "months",
            exact_int_mean(F.when(stayed, F.col("tenure_in_months")), 2, "decimal(20,2)"),
        ),
        (
            "tenure",
            "short_term_churn_rate",
            "percent",
            _rate(churned, F.col("tenure_category") == F.lit(bands.TENURE_OTHERWISE)),
        ),
        ("tenure", "long_term_churn_rate", "percent", _rate(churned, F.col("tenure_category") == F.lit(bands.TENURE_BANDS[0][1]))),
    ]
    for contract in CONTRACTS:
        key = contract.lower().replace("-", "_").replace(" ", "_")
        kpis.append(("contract", f"{key}_customers", "customers", _count(F.col("contract") == F.lit(contract))))
        kpis.append(("contract", f"{key}_churn_rate", "percent", _rate(churned, F.col("contract") == F.lit(contract))))
    kpis += [
        ("services", "avg_services_per_customer", "services", exact_int_mean(services, 2, "decimal(20,2)")),
        ("services", "phone_adoption_rate", "percent", _rate(_yes("phone_service"))),
        ("services", "internet_adoption_rate", "percent", _rate(_yes("internet_service"))),
        ("services", "streaming_adoption_rate", "percent", _rate(any_streaming)),
        ("services", "premium_support_rate", "percent", _rate(_yes("premium_support"))),
        ("services", "churn_rate_with_internet", "percent", _rate(churned, _yes("internet_service"))),
        ("services", "churn_rate_without_internet", "percent", _rate(churned, F.col("internet_service") == "No")),
        ("billing", "paperless_billing_rate", "percent", _rate(_yes("paperless_billing"))),
        ("billing", "bank_withdrawal_churn_rate", "percent", _rate(churned, F.col("payment_method") == "Bank Withdrawal")),
        ("demographics", "avg_age", "years", exact_int_mean("age", 2, "decimal(20,2)")),
        ("demographics", "senior_customer_rate", "percent", _rate(F.col("age_group") == F.lit(bands.AGE_OTHERWISE))),
        ("demographics", "avg_referrals", "referrals", exact_int_mean("number_of_referrals", 2, "decimal(20,2)")),
        ("demographics", "referring_customer_rate", "percent", _rate(F.col("number_of_referrals") > 0)),
    ]
    for category in CHURN_CATEGORIES:
        kpis.append(
            ("churn_reasons", f"churned_{category.lower()}", "customers", _count(churned & (F.col("churn_category") == category)))
        )
    return kpis


def dashboard_kpis(cust: DataFrame) -> DataFrame:
    """One row per KPI: group, name, unit, value (``decimal(24,4)``) and display order."""
    defs = kpi_definitions()
    wide = cust.agg(*[agg.cast(VALUE_TYPE).alias(name) for _, name, _, agg in defs])
    long = wide.unpivot([], [name for _, name, _, _ in defs], "kpi", "value")
    spark = cust.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, group, name, unit) for i, (group, name, unit, _) in enumerate(defs)],
        "kpi_order int, kpi_group string, kpi string, unit string",
    )
    return (
        long.join(F.broadcast(meta), "kpi")
        .select("kpi_order", "kpi_group", "kpi", "unit", "value")
        .orderBy("kpi_order")
    )
