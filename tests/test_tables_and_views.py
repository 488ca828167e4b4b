"""Tables in several parts, exact sketches, CSV input and deliveries that disagree."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlens.operators import events as ev
from churnlens.operators import profiling
from churnlens.plans import jobs
from churnlens.sources.readers import read_extract
from churnlens.sources.schemas import EXTRACT_SCHEMA
from churnlens.streaming import extracts
from tests.compare import same_rows, spark_rows

STREAMS = [
    "stream_subscriber_events",
    "hourly_event_counts",
    "stream_apply_subscriber_events",
    "stream_churn_by_state",
    "stream_extract_load",
]


@pytest.fixture(scope="module")
def in_parts(spark, odd_dir, tmp_path_factory) -> str:
    """The odd tables, each written as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("subscriber_events", "subscriber_extract", "extract_manifest"):
        table = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        key = {"subscriber_events": "received_at", "subscriber_extract": "loaded_at"}.get(name, "file_name")
        table.repartitionByRange(3, key).sortWithinPartitions(key).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_in_parts(spark, odd_dir, in_parts, name):
    job = getattr(jobs, name)
    whole, parts = spark_rows(job(spark, odd_dir)), spark_rows(job(spark, in_parts))
    assert whole or name == "stream_extract_load"  # none of these few extract files is complete
    ok, message = same_rows(parts, whole)
    assert ok, message


def test_daily_customers_are_exact_on_small_groups(spark, odd_dir):
    events = jobs.events(spark, odd_dir)
    keys = [F.to_date("event_time").alias("day"), F.col("event_type")]
    want = events.groupBy(*keys).agg(F.count("*"), F.count_distinct("customer_id"))
    ok, message = same_rows(spark_rows(ev.daily_event_customers(events)), spark_rows(want))
    assert ok, message


def test_preview_rows_are_rows_of_the_extract(spark, in_parts):
    whole = Counter(jobs.extract(spark, in_parts).collect())
    shown = jobs.preview_rows(spark, in_parts).collect()
    assert len(shown) == 10 and not Counter(shown) - whole
    assert shown == jobs.preview_rows(spark, in_parts).collect()
    assert profiling.preview(jobs.extract(spark, in_parts), 10**6).count() == sum(whole.values())


def test_csv_keeps_empty_strings_apart_from_null(spark, tmp_path):
    names = EXTRACT_SCHEMA.fieldNames()
    cells = {"customer_id": "00000001-AAA", "value_deal": '""'}
    (tmp_path / "extract.csv").write_text(",".join(names) + "\n" + ",".join(cells.get(n, "") for n in names) + "\n")
    row = read_extract(spark, str(tmp_path / "extract.csv"), "csv").first()
    assert row.value_deal == "" and row.state is None and row.age is None


def test_the_earliest_delivery_decides(spark):
    # Made-up deliveries of one event that disagree in customer and amount.
    day, soon, late = datetime(2025, 1, 2), datetime(2025, 1, 3), datetime(2025, 1, 4)
    rows = [(1, "b", "charge", day, late, 9), (1, "a", "charge", day, soon, 5), (1, "a", "charge", day, soon, 5), (2, "a", "refund", day, soon, -1)]
    events = spark.createDataFrame(
        rows, "event_id long, customer_id string, event_type string, event_time timestamp, received_at timestamp, amount int"
    )
    month = ev.monthly_event_amounts(events).collect()
    assert [(r.customer_id, r.charges, r.payments, r.refunds, r.event_count) for r in month] == [("a", 5, None, -1, 2)]
    seen = {(r.customer_id, r.event_type): (r.event_count, r.last_received_at) for r in ev.customer_event_activity(events).collect()}
    assert seen == {("a", "charge"): (1, late), ("a", "refund"): (1, soon)}


def test_split_and_late_listed_extract_files_load(spark, sf001, tmp_path):
    extract, manifest = jobs.extract(spark, sf001), jobs.manifest(spark, sf001)
    name = extract.first().extract_file
    rows = extract.where(F.col("extract_file") == name).limit(100).repartition(3).cache()
    listed = manifest.limit(1).withColumns(
        {"file_name": F.lit(name), "declared_rows": F.lit(rows.count()).cast("long"), "file_status": F.lit("complete")}
    )
    folder, listing = str(tmp_path / "feed"), str(tmp_path / "manifest")
    rows.write.parquet(folder)
    listed.limit(0).write.parquet(listing)

    def load():
        tables = extracts.stream_extract_files(spark, folder, listing, f"test/split/{tmp_path.name}")
        return extracts.loaded_customers(tables).count()

    assert load() == 0
    listed.write.mode("overwrite").parquet(listing)
    assert load() > 0
    assert load() == jobs.validation.load_customers(rows).count()
