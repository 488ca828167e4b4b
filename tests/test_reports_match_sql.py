"""Every report with reference SQL returns exactly the rows that SQL states."""

from __future__ import annotations

import pytest

from churnlens.operators import reference_sql as R
from churnlens.plans import jobs
from tests.compare import duck, duck_rows, same_rows, spark_rows

CHECKED = [
    "record_count",
    "null_profile",
    "duplicate_keys",
    "constraint_violations",
    "load_subscriber_table",
    "enrich_subscriber_table",
    "fill_missing_values",
    "profit_margin",
    "revenue_category",
    "tenure_category",
    "age_group",
    "band_distribution",
    "business_metrics",
    "revenue_by_category",
    "churn_by_state",
    "tenure_revenue_trend",
    "churn_reasons",
    "customer_segmentation",
    "contract_performance",
    "cohort_analysis",
    "service_adoption",
    "service_adoption_summary",
    "kpi_summary",
    "risk_score_distribution",
    "high_risk_segments",
    "revenue_at_risk_by_state",
    "top_revenue_drivers",
    "revenue_trends",
    "churn_risk_score",
    "customer_value_segmentation",
    "customer_value_segmentation_flipped",
    "value_segment_summary",
    "top_revenue_share",
    "top_drivers_by_status",
    "publish_report_views",
    "tenure_survival",
    "churn_segment_search",
    "events_before_churn",
    "plan_change_revenue",
    "unpaid_charges_by_age",
    "returns_after_churn",
    "recurring_revenue_bridge",
    "standardize_subscriber_table",
    "duplicate_event_ids",
    "event_null_profile",
    "late_subscriber_events",
    "churn_events_by_month",
    "orphan_events",
    "status_mismatches",
    "extract_file_quality",
    "quarantine_subscriber_rows",
]


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    got = spark_rows(getattr(jobs, name)(spark, odd_dir))
    want = duck_rows(odd_con, getattr(R, name.upper()))
    ok, msg = same_rows(got, want)
    assert ok, msg


ORDERED = ["revenue_by_category", "tenure_revenue_trend", "cohort_analysis", "top_revenue_drivers", "band_distribution"]


@pytest.mark.parametrize("name", ORDERED)
def test_row_order(spark, sf0001, name):
    con = duck(sf0001)
    got = spark_rows(getattr(jobs, name)(spark, sf0001))
    want = duck_rows(con, getattr(R, name.upper()))
    ok, msg = same_rows(got, want, ordered=True)
    assert ok, msg


def test_each_month_shows_the_customer_table_of_its_end(spark, odd_dir, odd_con):
    months = spark_rows(jobs.monthly_kpi_history(spark, odd_dir))
    starts = sorted(row[0] for row in months)
    assert starts == [row[0] for row in duck_rows(odd_con, """SELECT CAST(unnest(generate_series(
        date_trunc('month', min(loaded_at)), max(loaded_at), INTERVAL 1 MONTH)) AS DATE) FROM subscriber_extract""")]
    for start, *figures in months:
        after = start.replace(year=start.year + start.month // 12, month=start.month % 12 + 1)
        assert [tuple(figures)] == duck_rows(odd_con, R.customer_table_totals(after.isoformat()))


def test_expected_revenue_of_active_customers(spark, odd_dir, odd_con):
    got = {row[0]: row[1:] for row in jobs.expected_customer_revenue(spark, odd_dir).collect()}
    want = {row[0]: row[1:] for row in odd_con.execute(R.EXPECTED_CUSTOMER_REVENUE).fetchall()}
    assert got.keys() == want.keys()
    for customer, (contract, charge, months, revenue) in got.items():
        assert contract == want[customer][0]
        for value, expected in zip((charge and float(charge), months, revenue), want[customer][1:], strict=True):
            assert value == (None if expected is None else pytest.approx(expected, rel=1e-9))
        assert months is None or 0 <= months <= 12.000001
