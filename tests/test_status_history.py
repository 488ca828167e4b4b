"""The written status history, merged load by load."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from churnlens.plans import jobs, pipeline
from churnlens.storage import table_location


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_periods_close_when_the_status_changes(spark, odd_dir):
    known = jobs.customers(spark, odd_dir).select("customer_id").limit(1)
    row = jobs.extract(spark, odd_dir).join(known, "customer_id", "left_semi").limit(1)
    sample = spark.createDataFrame(row.collect(), row.schema)

    def load(customer, day, status):
        return sample.withColumns(
            {
                "customer_id": F.lit(customer),
                "loaded_at": F.lit(datetime(2024, 1, day)),
                "customer_status": F.lit(status).cast("string"),
            }
        )

    path = table_location(spark, f"status_history_test/{uuid.uuid4().hex}")
    pipeline.merge_status_history(load("a", 1, "Joined").unionByName(load("b", 1, "Stayed")), path)
    pipeline.merge_status_history(load("a", 9, "Churned").unionByName(load("b", 9, "Stayed")), path)
    expected = [
        ("a", datetime(2024, 1, 1), "Joined", datetime(2024, 1, 9), False),
        ("a", datetime(2024, 1, 9), "Churned", None, True),
        ("b", datetime(2024, 1, 1), "Stayed", None, True),
    ]
    again = pipeline.merge_status_history(load("a", 9, "Churned"), path)
    assert rows_of(again) == sorted(expected, key=repr)
    late = rows_of(pipeline.merge_status_history(load("b", 5, None), path))
    assert [r[1:3] for r in late if r[0] == "b"] == [
        (datetime(2024, 1, 1), "Stayed"),
        (datetime(2024, 1, 5), None),
        (datetime(2024, 1, 9), "Stayed"),
    ]
    assert {r[0] for r in rows_of(pipeline.merge_status_history(load("a", 1, "Stayed"), path))} == {"b"}


def test_loads_in_parts_equal_one_load(spark, odd_dir):
    extract = jobs.extract(spark, odd_dir)
    path = table_location(spark, f"status_history_test/{uuid.uuid4().hex}")
    middle = extract.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early = F.unix_micros("loaded_at") < middle
    pipeline.merge_status_history(extract.filter(~early), path)
    merged = rows_of(pipeline.merge_status_history(extract.filter(early), path))
    assert merged == rows_of(jobs.customer_status_history(spark, odd_dir))
    assert merged
