"""Streams end where the batch jobs end, also when stopped and restarted part way.

The feed and extract tables are split into several files in a scratch folder so
each run of a stream sees only some of them; the stream is run after each file
arrives, like a scheduled catch-up job that was stopped in between.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.operators import enrich, reports, validation
from churnlens.operators import events as ev
from churnlens.plans import pipeline, state
from churnlens.sources.readers import read_events, read_extract, read_manifest, table_path
from churnlens.storage import checkpointed
from churnlens.streaming import customers as sc
from churnlens.streaming import events as se
from churnlens.streaming import extracts as sx


def differs(a, b) -> int:
    return a.exceptAll(b).count() + b.exceptAll(a).count()


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    """The odd event feed as three files, in received_at order."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    events = read_events(spark, table_path(odd_dir, "subscriber_events"))
    lo, hi = events.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / 3
    cuts = [lo + step, lo + 2 * step]
    parts = [
        events.filter(F.col("received_at") < cuts[0]),
        events.filter((F.col("received_at") >= cuts[0]) & (F.col("received_at") < cuts[1])),
        events.filter(F.col("received_at") >= cuts[1]),
    ]
    return folder, parts, events


def deliver(spark, folder, part, i, prefix="events"):
    """Write ``part`` as one Parquet file and move it into ``folder`` whole, as a delivery would."""
    staging = os.path.join(folder + "-staging", f"{prefix}{i}")
    part.coalesce(1).write.mode("overwrite").parquet(staging)
    (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.replace(os.path.join(staging, name), os.path.join(folder, f"{prefix}-{i}.parquet"))


def test_event_ingestion_restarts_to_the_batch_result(spark, feed):
    folder, parts, events = feed
    name = f"test/events/{os.path.basename(folder)}"
    for i, part in enumerate(parts):
        deliver(spark, folder, part, i)
        tables = se.stream_events(spark, folder, name, with_hourly=True, name_glob="events-*.parquet")
    first = ev.first_deliveries(events)
    late = F.col("received_at") > F.col("event_time") + F.expr("INTERVAL 3 DAYS")
    assert differs(se.event_table(tables), first.filter(~late)) == 0
    assert differs(se.late_table(tables), first.filter(late)) == 0
    assert differs(se.hourly_report(tables), se.hourly_counts(first.filter(~late))) == 0
    # Hours written as final never change afterwards.
    final = spark.read.parquet(tables.hourly).drop("batch")
    assert differs(final, se.hourly_report(tables).join(final.select("hour_start", "event_type"), ["hour_start", "event_type"], "left_semi")) == 0


def test_event_merge_and_state_report_restart_to_the_batch_result(spark, feed, odd_dir):
    folder, parts, events = feed
    folder = folder + "-customers"
    os.makedirs(folder, exist_ok=True)
    extract = read_extract(spark, table_path(odd_dir, "subscriber_extract"))
    customers = validation.load_customers(extract)
    name = f"test/customers/{os.path.basename(folder)}"
    for i, part in enumerate(parts):
        deliver(spark, folder, part, i)
        tables = sc.stream_customer_updates(
            spark, customers, folder, name, with_state_report=True, name_glob="events-*.parquet"
        )
    applied = pipeline.apply_events_to_table(customers, events, name="test_customer_current")
    assert differs(sc.applied_view(tables), applied.select(*ev.APPLIED_COLUMNS)) == 0
    assert differs(sc.state_report(tables), reports.churn_by_state(enrich.enrich(applied))) == 0


def test_batches_store_only_what_a_merge_reads(spark, feed, odd_dir, monkeypatch):
    folder, _, events = feed
    folder = folder + "-stored"
    os.makedirs(folder, exist_ok=True)
    # Made up for the test: no customer, an unknown status, an event delivered twice.
    status = events.where("event_type = 'status_change' AND customer_id IS NOT NULL").limit(20)
    nobody = status.withColumn("customer_id", F.lit(None).cast("string"))
    unknown = status.withColumn("customer_status", F.lit("?"))
    fed = events.unionByName(nobody).unionByName(unknown).unionByName(status)
    deliver(spark, folder, fed, 0, "stored")
    stored = []
    monkeypatch.setattr(sc, "checkpointed", lambda df: stored.append(checkpointed(df)) or stored[-1])
    customers = validation.load_customers(read_extract(spark, table_path(odd_dir, "subscriber_extract")))
    sc.stream_customer_updates(spark, customers, folder, f"test/stored/{os.path.basename(folder)}")
    (batch,) = stored
    delivered = spark.read.parquet(f"{folder}/stored-0.parquet")
    kinds = {row.event_type for row in batch.select("event_type").distinct().collect()}
    assert kinds == {"status_change", "plan_change"} and batch.where("customer_id IS NULL").count() == 0
    assert not {"note", "channel", "amount"} & set(batch.columns)
    assert differs(state.latest_changes(batch), state.latest_changes(delivered)) == 0
    assert state.latest_changes(sc.change_events(delivered.limit(0))).count() == 0


def test_extract_stream_loads_files_once(spark, odd_dir, sf001):
    for data_dir in (odd_dir, sf001):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        extract = read_extract(spark, table_path(data_dir, "subscriber_extract"))
        manifest_path = table_path(data_dir, "extract_manifest")
        manifest = read_manifest(spark, manifest_path)
        files = sorted(r[0] for r in manifest.select("file_name").distinct().collect())
        name = f"test/extracts/{os.path.basename(folder)}"
        # The first file is delivered twice before the stream runs, and again at the end.
        deliveries = [[files[0], files[0]]] + [[f] for f in files[1:]] + [[files[0]]]
        i = 0
        for group in deliveries:
            for f in group:
                deliver(spark, folder, extract.filter(F.col("extract_file") == f), i, prefix="extract")
                i += 1
            tables = sx.stream_extract_files(spark, folder, manifest_path, name, name_glob="extract-*.parquet")
        source = table_path(data_dir, "subscriber_extract")
        pipeline.incremental_extract_load(extract, manifest, source)
        got = sx.loaded_customers(tables)
        status = pipeline.file_status(extract, manifest)
        if status.filter("loaded").count() == 0:
            assert got.count() == 0
            continue
        want = pipeline.incremental_customer_table(spark, source, keep_source=True).select(*sx.LOADED_COLUMNS)
        assert differs(got, want) == 0
        loaded = extract.join(
            status.filter("loaded").select(F.col("file_name").alias("extract_file")), "extract_file", "left_semi"
        )
        keys = ["customer_id", "extract_file", "loaded_at", validation.RULE]
        want_q = validation.quarantine_rows(loaded).select(*keys)
        assert differs(sx.quarantined_rows(tables).select(*keys), want_q) == 0


@pytest.mark.parametrize("job,sql", [("stream_subscriber_events", "ACCEPTED_EVENTS"), ("hourly_event_counts", "HOURLY_EVENT_COUNTS")])
def test_stream_results_match_reference_sql(spark, odd_dir, job, sql):
    from churnlens.plans import jobs
    from churnlens.streaming import reference_sql
    from tests.compare import duck, duck_rows, same_rows, spark_rows

    got = spark_rows(getattr(jobs, job)(spark, odd_dir))
    want = duck_rows(duck(odd_dir), getattr(reference_sql, sql))
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_replayed_batches_change_nothing(spark, odd_dir):
    """A batch run again after a failure (before its checkpoint commit) leaves every table as one run did."""
    events = read_events(spark, table_path(odd_dir, "subscriber_events"))
    extract = read_extract(spark, table_path(odd_dir, "subscriber_extract"))
    manifest = read_manifest(spark, table_path(odd_dir, "extract_manifest"))
    suffix = os.path.basename(tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    ev_tables = se.EventTables(spark, f"test/replay-events/{suffix}")
    cust_tables = sc.CustomerTables(spark, f"test/replay-customers/{suffix}")
    ext_tables = sx.ExtractTables(spark, f"test/replay-extracts/{suffix}")
    customers = validation.load_customers(extract)
    from churnlens.plans import state

    state.write_customer_table(customers, cust_tables.customers)

    def run_once():
        se.ingest_batch(ev_tables, events)
        se._record_progress(ev_tables, events, 0)
        se._emit_closed_hours(ev_tables, 0)
        state.merge_events(spark, cust_tables.customers, events)
        sx.load_batch(ext_tables, manifest, extract, 0, state.DEFAULT_BUCKETS)

    def snapshot():
        return [
            se.event_table(ev_tables).collect(),
            se.late_table(ev_tables).collect(),
            spark.read.parquet(ev_tables.hourly).collect(),
            sc.current_customers(cust_tables).collect(),
            sx.loaded_customers(ext_tables).collect(),
        ]

    run_once()
    first = snapshot()
    run_once()
    second = snapshot()
    for a, b in zip(first, second):
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
