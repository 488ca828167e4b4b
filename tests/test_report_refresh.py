"""All reports from one pass over the customers equal the reports computed one by one."""

from __future__ import annotations

import pytest

from churnlens.operators import reports
from churnlens.plans import jobs, pipeline
from churnlens.storage import checkpointed, read_table
from tests.compare import same_rows, spark_rows

GROUPED = {view: report for view, report in pipeline.REPORTS.items() if isinstance(report, reports.GroupedReport)}


@pytest.fixture(scope="module")
def enriched(spark, odd_dir):
    return checkpointed(jobs.enriched(spark, odd_dir))


def test_written_reports_equal_single_ones(spark, enriched):
    counts = {row.view_name: row.row_count for row in pipeline.refresh_report_tables(enriched, "refresh_test/").collect()}
    assert list(counts) == list(pipeline.REPORTS)
    for view, report in pipeline.REPORTS.items():
        written, alone = read_table(spark, f"refresh_test/report_{view}"), report(enriched)
        assert written.dtypes == alone.dtypes, view
        rows = spark_rows(alone)
        equal, difference = same_rows(spark_rows(written), rows)
        assert equal, f"{view}: {difference}"
        assert counts[view] == len(rows)


def test_grouped_reports_scan_the_customers_once(enriched):
    assert len(GROUPED) == 8
    plan = reports.group_once(enriched, GROUPED)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and plan.count("Expand") == 1


def test_no_customers_give_no_groups(enriched):
    counts = {row.view_name: row.row_count for row in pipeline.refresh_report_tables(enriched.limit(0), "refresh_empty/").collect()}
    assert counts == {view: int(view == "vw_business_metrics") for view in pipeline.REPORTS}


def test_tables_of_two_folders_are_kept_apart(spark, odd_dir, sf0001):
    first = jobs.enrich_subscriber_table(spark, odd_dir)
    before = first.count()
    jobs.enrich_subscriber_table(spark, sf0001)
    assert first.count() == before
