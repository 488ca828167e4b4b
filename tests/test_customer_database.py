"""The customer database by name, and rankings against windows over the whole table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.operators import ranking_sql, rankings
from churnlens.plans import database, jobs, pipeline
from churnlens.storage import checkpointed
from tests.compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def customers(spark, odd_dir):
    return checkpointed(jobs.enriched(spark, odd_dir))


def test_views_equal_their_jobs_and_follow_a_reload(spark, customers):
    half = customers.where(F.xxhash64("customer_id") % 2 == 0)
    first = {r.relation_name: r for r in database.build_customer_database(half, "test_data").collect()}
    assert len(first) == 15 and first["customer_churn"].column_count == 36
    assert first["customer_churn"].row_count == half.count()
    reader = spark.newSession()
    assert reader.table("test_data.vw_revenue_trends").count() == half.count()
    database.store_customers(customers, "test_data")
    reader.catalog.refreshTable("test_data.customer_churn")  # it has read the table before
    for session in (reader, spark.newSession()):
        assert session.table("test_data.customer_churn").count() == customers.count()
        assert session.table("test_data.vw_business_metrics").first().total_customers == customers.count()
    for name, job in pipeline.REPORTS.items():
        view, want = spark.table(f"test_data.{name}"), job(customers)
        assert view.dtypes == want.dtypes, name
        ok, message = same_rows(spark_rows(view), spark_rows(want))
        assert ok, f"{name}: {message}"


def test_building_twice_gives_the_same_list(customers):
    again = [database.build_customer_database(customers, "test_twice").collect() for _ in range(2)]
    assert again[0] == again[1]


def test_a_table_with_other_columns_is_left_alone(spark, customers):
    database.store_customers(customers, "test_columns")
    with pytest.raises(ValueError):
        database.store_customers(customers.drop("state"), "test_columns")
    assert spark.table("test_columns.customer_churn").count() == customers.count()


def made_up(spark, rows):
    """Customers with the given (revenue, tenure, charge), numbered, with NULLs where None stands."""
    kinds = "customer_id string, total_revenue decimal(10,2), tenure_in_months int, monthly_charge decimal(10,2)"
    table = spark.createDataFrame(
        [(f"c{i:06d}", r and Decimal(r), t, c and Decimal(c)) for i, (r, t, c) in enumerate(rows)], kinds
    )
    missing = ["customer_status", "state", "contract", "paperless_billing", "payment_method"]
    return table.withColumns({name: F.lit(None).cast("string") for name in missing}).withColumn(
        "number_of_referrals", F.lit(0)
    )


WINDOWS = """SELECT customer_id,
  CAST(sum(monthly_charge) OVER t AS DECIMAL(20,2)) AS running_total,
  rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
  dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_dense_rank,
  ntile(10) OVER r AS revenue_decile,
  percent_rank() OVER (ORDER BY total_revenue NULLS LAST) AS revenue_percentile,
  CAST(sum(monthly_charge) OVER three AS DECIMAL(20,2)) AS three,
  row_number() OVER r AS customer_value_rank, ntile(4) OVER t AS tenure_quartile
FROM {customers}
WINDOW t AS (ORDER BY tenure_in_months NULLS LAST, customer_id ROWS UNBOUNDED PRECEDING),
  r AS (ORDER BY total_revenue DESC NULLS FIRST, customer_id ROWS UNBOUNDED PRECEDING),
  three AS (ORDER BY tenure_in_months NULLS LAST, customer_id ROWS 2 PRECEDING)"""

TABLES = {
    "empty": [],
    "single": [("5.00", 3, "1.50")],
    "three": [("5.00", 3, "1.50"), (None, None, None), ("-1.00", 3, None)],
    "one value": [("0.00", 1, "2.00")] * 3000,
    "hot value and NULLs": [
        ("0.00" if i % 3 else f"{i * 37 % 1000}.5", None if i % 7 == 0 else i % 5, None if i % 11 == 0 else f"{i % 90}.25")
        for i in range(5003)
    ],
}


@pytest.mark.parametrize("case", TABLES)
def test_rankings_equal_whole_table_windows(spark, monkeypatch, case):
    monkeypatch.setattr(ranking_sql, "SAMPLE", 300)
    monkeypatch.setattr(ranking_sql, "RANGES", 70)
    monkeypatch.setattr(ranking_sql, "CODES", 1000)
    table = made_up(spark, TABLES[case])
    want = {r.customer_id: r for r in spark.sql(WINDOWS, customers=table).collect()}
    trends = rankings.revenue_trends(table).collect()
    scores = rankings.churn_risk_score(table).collect()
    assert len(trends) == len(scores) == len(want) == len(TABLES[case])
    for r in trends:
        w = want[r.customer_id]
        for name in ("running_total", "revenue_rank", "revenue_dense_rank", "revenue_decile", "revenue_percentile"):
            assert r[name] == w[name], (r.customer_id, name)
        assert (r.moving_avg_3m is None) == (w.three is None)
    for r in scores:
        w = want[r.customer_id]
        assert (r.customer_value_rank, r.tenure_quartile) == (w.customer_value_rank, w.tenure_quartile)


def test_no_task_gets_all_customers(spark, customers):
    for name in ("revenue_trends", "churn_risk_score", "customer_value_segmentation", "top_revenue_drivers"):
        result = getattr(rankings, name)(customers)
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            assert "Window" not in line or "customer_id" not in line or "place#" in line or "part#" in line, line


def test_only_samples_and_counts_are_searched_with_lambdas(customers):
    """Lambdas are interpreted, which is slow for expressions that run for every customer."""
    for name in ("revenue_trends", "churn_risk_score", "customer_value_segmentation", "top_revenue_drivers"):
        plan = getattr(rankings, name)(customers)._jdf.queryExecution().optimizedPlan().toString()
        for line in plan.splitlines():
            assert "lambda" not in line or "customer_id" not in line, line
