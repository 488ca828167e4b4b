"""Streaming ingestion of the account event feed, and hourly event counts.

Ingestion keeps the first delivery of every event id.  An event is late when that
first delivery arrived more than three days after the event happened; late
events go to a side table.  Redeliveries carry the same ``event_time`` as the
first delivery, so a batch only has to look at the few event dates it touches to
recognise events it has already stored.  The event table is partitioned by UTC
event month and every write is sorted by event date, so that lookup reads one or
two month folders and, within them, only the row groups whose date statistics
match: it never scans the whole table, and the table keeps a few dozen folders
rather than one per day.

The feed is expected in ``received_at`` order across files (it is written that
way); within one batch the earliest delivery wins whatever the row order.

Hourly counts are derived from the event table.  An hour is final once the feed
has reached three days past the hour's end: no on-time event of that hour can
arrive after that.  Final hours are written to the hourly table; hours still open
are computed on request from the event table, so the full result is always
available.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.timeparts import LATE_AFTER_MICROS, utc_date, utc_hour_start
from churnlens.operators.events import first_deliveries, is_late
from churnlens.plans.state import exists
from churnlens.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from churnlens.storage import checkpointed, table_location
from churnlens.streaming.runner import file_stream, run_batches

DATE = "event_date"
MONTH = "event_month"


class EventTables:
    """Locations of the tables one ingestion stream writes."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        root = table_location(spark, name)
        self.events = f"{root}/events"
        self.late = f"{root}/late_events"
        self.progress = f"{root}/progress"
        self.hourly = f"{root}/hourly_counts"

    def read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if exists(self.spark, path) else None


def _dates(df: DataFrame) -> list:
    """Distinct event dates of a batch: at most one per calendar day it spans."""
    return [r[0] for r in df.select(DATE).distinct().collect()]


def _stored_ids(tables: EventTables, dates: list) -> DataFrame | None:
    months = sorted({d.replace(day=1) for d in dates})
    stored = None
    for path in (tables.events, tables.late):
        table = tables.read(path)
        if table is None:
            continue
        ids = table.filter(F.col(MONTH).isin(months) & F.col(DATE).isin(dates)).select("event_id", DATE)
        stored = ids if stored is None else stored.unionByName(ids)
    return stored


def ingest_batch(tables: EventTables, batch: DataFrame) -> DataFrame:
    """Append this batch's new first deliveries; return the accepted (on-time) new events."""
    first = first_deliveries(batch).withColumn(DATE, utc_date(F.col("event_time")))
    first = checkpointed(first)
    dates = _dates(first)
    stored = _stored_ids(tables, dates)
    new = first if stored is None else first.join(stored, ["event_id", DATE], "left_anti")
    new = checkpointed(new.withColumn("_late", is_late(F.col("received_at"), F.col("event_time"))))
    on_time = new.filter(~F.col("_late")).drop("_late")
    late = new.filter(F.col("_late")).drop("_late")
    _append_by_month(on_time, tables.events)
    _append_by_month(late, tables.late)
    return on_time


def _append_by_month(df: DataFrame, path: str) -> None:
    """Append under month folders, rows sorted by date so row-group statistics prune lookups.

    Rebalancing by month keeps the file count low, and AQE splits a month that is
    too large for one task.
    """
    (
        df.withColumn(MONTH, F.trunc(F.col(DATE), "month"))
        .hint("rebalance", MONTH)
        .sortWithinPartitions(MONTH, DATE, "event_id")
        .write.mode("append")
        .partitionBy(MONTH)
        .parquet(path)
    )


def _month_of(ts: Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per (hour_start, event_type): distinct events and distinct non-NULL customers."""
    return (
        events.withColumn("hour_start", utc_hour_start(F.col("event_time")))
        .groupBy("hour_start", "event_type")
        .agg(
            F.count_distinct("event_id").cast("long").alias("event_count"),
            F.count_distinct("customer_id").cast("long").alias("customer_count"),
        )
    )


def _record_progress(tables: EventTables, batch: DataFrame, batch_id: int) -> None:
    """Latest arrival seen by this batch, in a folder named by the batch id."""
    (
        batch.agg(F.max("received_at").alias("max_received_at"))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .parquet(f"{tables.progress}/batch={batch_id}")
    )


def closed_before(tables: EventTables, through_batch: int | None = None):
    """Start of the first hour that may still change after ``through_batch`` (default: all batches).

    None before any batch.  Reading it for a given batch id gives the same value
    when that batch is replayed.
    """
    progress = tables.read(tables.progress)
    if progress is None:
        return None
    if through_batch is not None:
        progress = progress.filter(F.col("batch") <= through_batch)
    latest = F.max("max_received_at") - F.expr(f"INTERVAL {LATE_AFTER_MICROS} MICROSECONDS")
    return progress.agg(utc_hour_start(latest)).first()[0]


def _emit_closed_hours(tables: EventTables, batch_id: int) -> None:
    """Write the hours that this batch closed, in a folder named by the batch id.

    The hours are those from the edge after the previous batch to the edge after
    this one, so every hour is written by exactly one batch, and a replayed batch
    rewrites its folder with the same rows.  The table is small whatever the feed
    size: one row per hour and event type.
    """
    before = closed_before(tables, batch_id - 1) if batch_id > 0 else None
    after = closed_before(tables, batch_id)
    if after is None or (before is not None and after <= before):
        return
    events = tables.read(tables.events)
    if events is None:
        return
    hi = F.lit(after)
    days = (F.col(MONTH) <= _month_of(hi)) & (F.col(DATE) <= utc_date(hi))
    hours = F.col("hour_start") < hi
    if before is not None:
        days &= (F.col(MONTH) >= _month_of(F.lit(before))) & (F.col(DATE) >= utc_date(F.lit(before)))
        hours &= F.col("hour_start") >= F.lit(before)
    closed = hourly_counts(events.filter(days)).filter(hours)
    closed.coalesce(1).write.mode("overwrite").parquet(f"{tables.hourly}/batch={batch_id}")


def stream_events(
    spark: SparkSession,
    source: str,
    name: str,
    with_hourly: bool = False,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    name_glob: str | None = None,
):
    """Ingest the event files arriving in folder ``source`` into the tables named ``name``.

    With ``with_hourly`` each batch also writes the hours that became final.
    """
    tables = EventTables(spark, name)

    def batch(df: DataFrame, batch_id: int) -> None:
        ingest_batch(tables, df)
        _record_progress(tables, df, batch_id)
        if with_hourly:
            _emit_closed_hours(tables, batch_id)

    stream = file_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger, name_glob)
    run_batches(stream, batch, name, processing_time)
    return tables


def event_table(tables: EventTables) -> DataFrame:
    """The ingested events: one row per accepted event id, the 13 feed columns."""
    table = tables.read(tables.events)
    if table is None:
        return tables.spark.createDataFrame([], EVENT_SCHEMA)
    return table.select(*EVENT_COLUMNS)


def late_table(tables: EventTables) -> DataFrame:
    table = tables.read(tables.late)
    if table is None:
        return tables.spark.createDataFrame([], EVENT_SCHEMA)
    return table.select(*EVENT_COLUMNS)


def hourly_report(tables: EventTables) -> DataFrame:
    """Final hours from the hourly table plus the still-open hours from the event table."""
    cols = ["hour_start", "event_type", "event_count", "customer_count"]
    edge = closed_before(tables)
    events = tables.read(tables.events)
    if events is None:
        return hourly_counts(tables.spark.createDataFrame([], EVENT_SCHEMA)).select(*cols)
    final = tables.read(tables.hourly)
    if edge is None or final is None:
        return hourly_counts(events).select(*cols)
    final = final.filter(F.col("hour_start") < F.lit(edge))
    recent = (F.col(MONTH) >= _month_of(F.lit(edge))) & (F.col(DATE) >= utc_date(F.lit(edge)))
    open_hours = hourly_counts(events.filter(recent)).filter(
        F.col("hour_start") >= F.lit(edge)
    )
    return final.select(*cols).unionByName(open_hours.select(*cols))
