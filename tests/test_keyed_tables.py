"""Merges into keyed tables: only changed buckets are written, and a stopped merge leaves the table whole."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from churnlens.plans import state
from churnlens.sources.schemas import CUSTOMER_SCHEMA, EVENT_SCHEMA


def table(spark, rows):
    made = spark.createDataFrame(rows, "customer_id string, fee int")
    return made.withColumn(state.BUCKET, state.key_bucket())


def rows_of(spark, path):
    return sorted(tuple(r) for r in state.read_buckets(spark, path).select("customer_id", "fee").collect())


@pytest.fixture
def path(tmp_path):
    return f"file://{tmp_path}/keyed"


def test_one_change_writes_one_bucket(spark, path):
    rows = [(f"c{i}", i) for i in range(100)]
    state.replace_buckets(table(spark, rows), path, whole=True)
    files = lambda: {(r[0], r[1]) for r in state.read_buckets(spark, path).select(state.BUCKET, F.input_file_name()).collect()}
    before = files()
    changed = state.read_buckets(spark, path).join(table(spark, [("c7", 0)]).select(state.BUCKET), state.BUCKET, "left_semi")
    changed = changed.withColumn("fee", F.when(F.col("customer_id") == "c7", -1).otherwise(F.col("fee")))
    state.replace_buckets(changed, path)
    assert len({bucket for bucket, _ in before ^ files()}) == 1
    assert rows_of(spark, path) == sorted((c, -1 if c == "c7" else fee) for c, fee in rows)


def test_a_merge_stopped_before_its_log_row_changes_nothing(spark, path, monkeypatch):
    state.replace_buckets(table(spark, [("a", 1), ("b", 2)]), path, whole=True)
    held = state.read_buckets(spark, path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stop)
        update = held.withColumn("fee", F.col("fee") * 10)
        with pytest.raises(KeyboardInterrupt):
            state.replace_buckets(update, path)
    assert rows_of(spark, path) == [("a", 1), ("b", 2)]
    state.replace_buckets(update, path)
    assert rows_of(spark, path) == [("a", 10), ("b", 20)]
    assert sorted(r.fee for r in held.collect()) == [1, 2]


def test_a_first_write_that_stopped_counts_as_no_table(spark, path):
    table(spark, [("a", 1)]).write.partitionBy(state.BUCKET).parquet(f"{path}/rows/part=unfinished")
    assert not state.is_written(spark, path)


def test_an_empty_table_keeps_its_columns(spark, path):
    state.replace_buckets(table(spark, []), path, whole=True)
    assert state.is_written(spark, path)
    assert state.read_buckets(spark, path).columns == ["customer_id", "fee", state.BUCKET] and rows_of(spark, path) == []


def customers(spark, count):
    ids = spark.range(count).select(F.format_string("c%06d", "id").alias("customer_id"))
    others = [F.lit("Stayed" if f.name == "customer_status" else None).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields[1:]]
    return ids.select("customer_id", *others)


def status_events(spark, rows):
    """Events from (event id, customer, day, status)."""
    made = spark.createDataFrame(
        [(i, c, "status_change", datetime(2025, 1, day), status) for i, c, day, status in rows],
        "event_id long, customer_id string, event_type string, event_time timestamp, customer_status string",
    )
    missing = [f for f in EVENT_SCHEMA.fields if f.name not in made.columns]
    return made.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def churned(spark, path):
    return [r[0] for r in state.read_customers(spark, path).where("customer_status = 'Churned'").orderBy("customer_id").collect()]


def test_one_changed_customer_writes_a_small_file(spark, path):
    state.write_customer_table(customers(spark, 20_000), path)
    files = set(state.read_buckets(spark, path).inputFiles())
    event = status_events(spark, [(1, "c000007", 2, "Churned"), (2, "unknown", 2, "Churned")])
    state.merge_events(spark, path, event)
    assert churned(spark, path) == ["c000007"] and state.read_customers(spark, path).count() == 20_000
    assert set(state.read_buckets(spark, path).inputFiles()) == files
    assert spark.read.parquet(state.changes_path(spark, path)).count() == 2


def test_a_stopped_merge_resumes_and_changes_fold_into_the_table(spark, path, monkeypatch):
    state.write_customer_table(customers(spark, 50), path)
    first = status_events(spark, [(1, "c000001", 5, "Churned"), (2, "c000002", 5, "Churned")])
    later = status_events(spark, [(3, "c000001", 4, "Joined"), (4, "c000002", 6, "Joined"), (5, "c000003", 6, "Churned")])
    state.merge_events(spark, path, first)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(state, "replace_buckets", stop)
        with pytest.raises(KeyboardInterrupt):
            state.merge_events(spark, path, later, fold_after=0)
    assert churned(spark, path) == ["c000001", "c000003"]
    state.merge_events(spark, path, later, fold_after=0)
    assert not state.exists(spark, state.changes_path(spark, path))
    assert churned(spark, path) == ["c000001", "c000003"]
    state.merge_events(spark, path, first)
    assert churned(spark, path) == ["c000001", "c000003"]
