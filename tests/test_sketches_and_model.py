"""Sketch-based orderings against brute force, the churn model on held-out customers,
and dashboard KPIs against the reports they summarise."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators import approx, dashboard, propensity, rankings, reports
from churnlens.plans import jobs


def exact_positions(rows):
    """(customer_id, revenue) sorted as the top-drivers ordering: revenue desc, NULL first, id."""
    return sorted(rows, key=lambda r: (r[1] is not None, -(r[1] or 0), r[0]))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_deciles_within_one_percent_rank(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cust = jobs.enriched(spark, data_dir)
    values = sorted(r[0] for r in cust.select("total_revenue").collect() if r[0] is not None)
    m = len(values)
    got = approx.approx_revenue_deciles(cust).collect()
    assert [r["fraction"] for r in got] == approx.DECILE_FRACTIONS
    previous = None
    for r in got:
        v = r["revenue"]
        assert v in set(values)
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= (r["fraction"] + 0.01) * m
        assert at_or_below >= (r["fraction"] - 0.01) * m
        assert previous is None or v >= previous
        previous = v


def test_deciles_of_no_revenue_are_null(spark):
    cust = spark.createDataFrame([("a", None), ("b", None)], "customer_id string, total_revenue decimal(10,2)")
    assert [r["revenue"] for r in approx.approx_revenue_deciles(cust).collect()] == [None] * 9


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_top_drivers_sketch_meets_bounds(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cust = jobs.enriched(spark, data_dir)
    ordered = exact_positions([(r[0], r[1]) for r in cust.select("customer_id", "total_revenue").collect()])
    n = len(ordered)
    got = {r[0]: r[1] for r in approx.approx_top_revenue_drivers(cust).collect()}
    for pos, (cid, rev) in enumerate(ordered, start=1):
        if pos <= 0.19 * n:
            assert cid in got
        if pos > 0.21 * n:
            assert cid not in got
    lowest = min((v for v in got.values() if v is not None), default=None)
    for cid, rev in ordered:
        if rev is None or (lowest is not None and rev > lowest):
            assert cid in got


def test_top_drivers_sketch_handles_a_huge_tie(spark):
    # Made-up table: one revenue value held by half of all customers, plus NULLs.
    rows = [(f"c{i:05d}", Decimal("10.00") if i % 2 == 0 else Decimal(i)) for i in range(2000)]
    rows += [(f"n{i:03d}", None) for i in range(50)]
    cust = spark.createDataFrame(rows, "customer_id string, total_revenue decimal(10,2)")
    n = len(rows)
    got = {r[0] for r in approx.approx_top_revenue_drivers(cust).collect()}
    ordered = exact_positions(rows)
    for pos, (cid, _) in enumerate(ordered, start=1):
        if pos <= 0.19 * n:
            assert cid in got
        if pos > 0.21 * n:
            assert cid not in got


def test_top_drivers_sketch_is_exact_on_small_tables(spark):
    # Made-up table with NULL and tied revenues.
    rows = [("a", None), ("b", Decimal("5.00")), ("c", Decimal("5.00")), ("d", Decimal("1.00")), ("e", None)]
    rows += [(f"x{i}", Decimal(i)) for i in range(30)]
    cust = spark.createDataFrame(rows, "customer_id string, total_revenue decimal(10,2)")
    full = cust.withColumns(
        {c: F.lit(None).cast("string") for c in ["customer_status", "state", "contract"]}
    ).withColumns({"monthly_charge": F.lit(None).cast("decimal(10,2)"), "tenure_in_months": F.lit(None).cast("int")})
    want = rankings.top_revenue_drivers(full).select("customer_id", "total_revenue").collect()
    got = approx.approx_top_revenue_drivers(full).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)
    assert len(got) == math.ceil(len(rows) / 5)


def auc(pairs):
    """Area under the ROC curve by the rank-sum formula, ties counted half."""
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = 0.0
    negs = sorted(neg)
    import bisect

    for s in pos:
        lo = bisect.bisect_left(negs, s)
        hi = bisect.bisect_right(negs, s)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_churn_model_beats_rule_score_on_held_out(spark, sf001):
    cust = jobs.enriched(spark, sf001)
    scored = propensity.churn_propensity(cust)
    assert os.path.isdir(propensity.table_location(spark, propensity.MODEL_NAME).removeprefix("file://"))
    rows = (
        scored.join(rankings.churn_risk_score(cust).select("customer_id", "churn_risk_score"), "customer_id")
        .join(cust.select("customer_id", "customer_status"), "customer_id")
        .collect()
    )
    assert len(rows) == cust.count()
    assert all(r["churn_probability"] is not None and 0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    labelled = [r for r in rows if r["customer_status"] in ("Churned", "Stayed")]
    held = [r for r in labelled if r["held_out"]]
    assert 0.15 <= len(held) / len(labelled) <= 0.25
    assert not any(r["held_out"] for r in rows if r["customer_status"] not in ("Churned", "Stayed"))
    y = [1 if r["customer_status"] == "Churned" else 0 for r in held]
    model_auc = auc(list(zip([r["churn_probability"] for r in held], y)))
    rule_auc = auc(list(zip([r["churn_risk_score"] for r in held], y)))
    assert model_auc >= rule_auc


def test_churn_model_takes_unseen_text_and_a_bounded_sample(spark, sf0001):
    cust = jobs.enriched(spark, sf0001)
    path = propensity.fit_and_save(cust, propensity.table_location(spark, "models/sample"), fit_rows=100)
    unseen = cust.withColumn("state", F.concat(F.lit("New "), F.col("customer_id"))).withColumn("contract", F.lit(None).cast("string"))
    scores = propensity.score(unseen, path)
    assert scores.where("churn_probability between 0 and 1").count() == cust.count()


def test_dashboard_agrees_with_business_metrics(spark, odd_dir):
    cust = jobs.enriched(spark, odd_dir)
    kpis = {r["kpi"]: r["value"] for r in dashboard.dashboard_kpis(cust).collect()}
    assert len(kpis) >= 40
    metrics = reports.business_metrics(cust).first().asDict()
    assert kpis["total_customers"] == cust.count()
    assert kpis["churned_customers"] == cust.filter(F.col("customer_status") == "Churned").count()
    assert kpis["total_revenue"] == metrics["total_revenue"]
    assert kpis["churn_rate"] == metrics["churn_rate"]


def test_propensity_by_segment_matches_brute_force(spark, sf0001):
    cust = jobs.enriched(spark, sf0001)
    scored = propensity.churn_propensity(cust)
    got = {
        (r["contract"], r["tenure_category"]): r
        for r in propensity.propensity_by_segment(cust, scored, bands.churn_risk_score()).collect()
    }
    rows = scored.join(cust, "customer_id").withColumn("risk", bands.churn_risk_score()).collect()
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["contract"], r["tenure_category"]), []).append(r)
    assert set(got) == set(groups)
    for key, members in groups.items():
        g = got[key]
        assert g["customer_count"] == len(members)
        assert g["churned_count"] == sum(1 for m in members if m["customer_status"] == "Churned")
        assert g["likely_churners"] == sum(1 for m in members if m["churn_probability"] >= 0.5)
        mean = sum(m["churn_probability"] for m in members) / len(members)
        assert abs(g["avg_churn_probability"] - mean) <= 0.00005 + 1e-9
        assert abs(g["avg_risk_score"] - sum(m["risk"] for m in members) / len(members)) <= 0.005 + 1e-9
