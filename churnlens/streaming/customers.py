"""Keeping the customer table, and churn by state, current from the event stream.

The changes in each micro-batch of events are merged into the customer table with the
same rule as the batch job: per customer and per kind of change (status, plan)
the latest ``(event_time, event_id)`` wins, so arrival order does not matter,
late events still win when they happened later, and replaying a batch changes
nothing.

Churn by state is kept as per-(bucket, state) partial sums.  After a batch, the
partials of every bucket the batch's events point at are recomputed from the
customer table and replaced, and the report table (one row per state) is
rewritten from the partials.  Recomputing
instead of adding deltas keeps a replayed batch exact, and only the touched
buckets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.exact import CHURNED, exact_ratio, percent
from churnlens.operators import enrich
from churnlens.operators.events import APPLIED_COLUMNS, PLAN_CHANGE, STATUS_CHANGE
from churnlens.plans import state
from churnlens.sources.schemas import EVENT_SCHEMA
from churnlens.storage import checkpointed, table_location
from churnlens.streaming.runner import file_stream, run_batches


class CustomerTables:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        root = table_location(spark, name)
        self.customers = f"{root}/customers"
        self.partials = f"{root}/state_partials"
        self.report = f"{root}/churn_by_state"


def state_partials(customers: DataFrame, buckets: int = state.DEFAULT_BUCKETS) -> DataFrame:
    """Per (bucket, state) of the enriched rows: customers, churned, revenue sum, charge sum and count."""
    rows = enrich.enrich(customers).withColumn(state.BUCKET, state.key_bucket(buckets=buckets))
    return rows.groupBy(state.BUCKET, "state").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("customer_status") == F.lit(CHURNED)).cast("long").alias("churned"),
        F.sum("total_revenue").cast("decimal(30,2)").alias("revenue_sum"),
        F.sum("monthly_charge").cast("decimal(30,2)").alias("charge_sum"),
        F.count("monthly_charge").cast("long").alias("charge_count"),
    )


def churn_by_state_from_partials(partials: DataFrame) -> DataFrame:
    """The churn-by-state report from the partial sums, same values as the batch report."""
    totals = partials.groupBy("state").agg(
        F.sum("customers").cast("long").alias("total_customers"),
        F.sum("churned").cast("long").alias("churned_customers"),
        F.sum("revenue_sum").alias("revenue_sum"),
        F.sum("charge_sum").alias("charge_sum"),
        F.sum("charge_count").alias("charge_count"),
    )
    return totals.select(
        "state",
        "total_customers",
        "churned_customers",
        percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"),
        F.col("revenue_sum").cast("decimal(20,2)").alias("total_revenue"),
        exact_ratio(
            F.col("charge_sum").cast("decimal(20,2)"), F.col("charge_count").cast("decimal(20,0)"), 6, "decimal(14,6)"
        ).alias("avg_monthly_charge"),
    ).orderBy(F.col("churn_rate").desc_nulls_first())


#: What a merge reads of an event.
MERGED_COLUMNS = [
    "event_id",
    "customer_id",
    "event_type",
    "event_time",
    "customer_status",
    "contract",
    "monthly_charge",
    "churn_category",
    "churn_reason",
]


def change_events(events: DataFrame) -> DataFrame:
    """The status and plan events that name a customer, with the columns that a merge reads."""
    changed = F.col("event_type").isin(STATUS_CHANGE, PLAN_CHANGE) & F.col("customer_id").isNotNull()
    return events.filter(changed).select(*MERGED_COLUMNS)


def _event_buckets(changed: DataFrame, buckets: int) -> list[int]:
    """Buckets of the customers that this batch's status and plan events name."""
    return [r[0] for r in changed.select(state.key_bucket(buckets=buckets).alias("b")).distinct().collect()]


def _refresh_partials(tables: CustomerTables, touched: list[int] | None, buckets: int) -> None:
    table = state.read_customers(tables.spark, tables.customers)
    if touched is not None:
        if not touched:
            return
        table = table.filter(F.col(state.BUCKET).isin(touched))
    state.replace_buckets(checkpointed(state_partials(table, buckets)), tables.partials)
    _write_report(tables)


def _write_report(tables: CustomerTables) -> None:
    """Rewrite the report table from the partials: one row per state, small at any scale."""
    report = churn_by_state_from_partials(state.read_buckets(tables.spark, tables.partials))
    report.coalesce(1).write.mode("overwrite").parquet(tables.report)


def stream_customer_updates(
    spark: SparkSession,
    customers: DataFrame,
    source: str,
    name: str,
    with_state_report: bool = False,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    name_glob: str | None = None,
    buckets: int = state.DEFAULT_BUCKETS,
) -> CustomerTables:
    """Merge the event files arriving in ``source`` into the customer table ``name``.

    The table is written from ``customers`` on the first run only; a restart
    continues from the stored table and the stream checkpoint.
    """
    tables = CustomerTables(spark, name)
    if not state.is_written(spark, tables.customers):
        state.write_customer_table(customers, tables.customers, buckets)
    if with_state_report and not state.is_written(spark, tables.partials):
        _refresh_partials(tables, None, buckets)

    def batch(df: DataFrame, batch_id: int) -> None:
        events = checkpointed(change_events(df))
        state.merge_events(spark, tables.customers, events)
        if with_state_report:
            _refresh_partials(tables, _event_buckets(events, buckets), buckets)

    stream = file_stream(spark, source, EVENT_SCHEMA, max_files_per_trigger, name_glob)
    run_batches(stream, batch, name, processing_time)
    return tables


def current_customers(tables: CustomerTables) -> DataFrame:
    return state.read_customers(tables.spark, tables.customers).drop(state.BUCKET, "status_event_id", "plan_event_id")


def applied_view(tables: CustomerTables) -> DataFrame:
    return current_customers(tables).select(*APPLIED_COLUMNS)


def state_report(tables: CustomerTables) -> DataFrame:
    """The churn-by-state report table as of the last processed batch."""
    return tables.spark.read.parquet(tables.report).orderBy(F.col("churn_rate").desc_nulls_first())
