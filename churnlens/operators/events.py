"""Jobs over the account event feed.

The feed repeats rows and redelivers events, and one wholesale account holds a
large share of all events.  Every job therefore aggregates partially before it
shuffles: per-customer results come from ``groupBy`` (map-side combine), distinct
event counts shuffle on (key, event_id) first, and joins with the customer table
happen only after the feed is reduced to one row per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.timeparts import LATE_AFTER_MICROS, micros_between, utc_date, utc_month_start
from churnlens.sources.schemas import EVENT_COLUMNS
from churnlens.storage import checkpointed

STATUS_CHANGE = "status_change"
PLAN_CHANGE = "plan_change"
KNOWN_STATUSES = ["Churned", "Stayed", "Joined"]
MONEY_EVENT_TYPES = ["charge", "payment", "refund"]
NULL_PROFILE_COLUMNS = [
    "customer_id",
    "customer_status",
    "contract",
    "monthly_charge",
    "amount",
    "churn_category",
    "churn_reason",
    "channel",
    "note",
]


def first_deliveries(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id: its earliest delivery, with all 13 columns or only ``columns`` beside the id and arrival."""
    rest = columns or [c for c in EVENT_COLUMNS if c not in ("event_id", "received_at")]
    kept = [c for c in EVENT_COLUMNS if c in {"event_id", "received_at", *rest}]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("first")
    return events.groupBy("event_id").agg(first).select(
        *["event_id" if c == "event_id" else F.col(f"first.{c}").alias(c) for c in kept]
    )


def is_late(received_at: Column, event_time: Column) -> Column:
    """Arrived more than three days after it happened (exactly three days is on time)."""
    return micros_between(event_time, received_at) > F.lit(LATE_AFTER_MICROS)


def late_events(events: DataFrame) -> DataFrame:
    """Events whose first delivery came more than three days after they happened."""
    first = first_deliveries(events)
    return first.filter(is_late(F.col("received_at"), F.col("event_time"))).select(
        "event_id",
        "customer_id",
        "event_type",
        "event_time",
        "received_at",
        micros_between(F.col("event_time"), F.col("received_at")).alias("lateness_us"),
    )


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with delivery counts and arrival range."""
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("delivery_count"),
            F.count_distinct("received_at").cast("long").alias("distinct_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("delivery_count") > 1)
    )


def event_null_profile(events: DataFrame) -> DataFrame:
    """Rows and per-column NULL counts per event type, in one pass."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).cast("long").alias(f"null_{c}") for c in NULL_PROFILE_COLUMNS],
    )


def customer_event_activity(events: DataFrame) -> DataFrame:
    """Per (customer_id, event_type): events, first and last occurrence, last arrival.

    Deliveries of one event may disagree; the earliest says whose event it is and when it happened.
    """
    first = F.min(F.struct("received_at", "customer_id", "event_type", "event_time")).alias("first")
    per_event = events.groupBy("event_id").agg(first, F.max("received_at").alias("last_received_at"))
    return per_event.groupBy("first.customer_id", "first.event_type").agg(
        F.count(F.lit(1)).cast("long").alias("event_count"),
        F.min("first.event_time").alias("first_event_time"),
        F.max("first.event_time").alias("last_event_time"),
        F.max("last_received_at").alias("last_received_at"),
    )


def orphan_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Event customer ids that match no customer, with event counts and time range.

    The feed is reduced to one row per id before the anti join, so a hot id never
    skews the join.
    """
    per_id = (
        events.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("event_id").cast("long").alias("event_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return per_id.join(customers.select("customer_id"), "customer_id", "left_anti")


def monthly_event_amounts(events: DataFrame) -> DataFrame:
    """Charges, payments and refunds per customer and UTC month, each event as first delivered."""
    first = F.min(F.struct("received_at", "customer_id", "event_type", "event_time", "amount")).alias("first")
    per_event = (
        events.groupBy("event_id")
        .agg(first)
        .select("first.*")
        .filter(F.col("event_type").isin(MONEY_EVENT_TYPES) & F.col("customer_id").isNotNull())
        .withColumn("month_start", utc_month_start(F.col("event_time")))
    )

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("event_type") == kind, F.col("amount"))).cast("decimal(22,2)")

    return per_event.groupBy("customer_id", "month_start").agg(
        total("charge").alias("charges"),
        total("payment").alias("payments"),
        total("refund").alias("refunds"),
        F.count(F.lit(1)).cast("long").alias("event_count"),
    )


def churn_events_by_month(events: DataFrame) -> DataFrame:
    """Customers and events churning per UTC month and churn category."""
    churn = events.filter(
        (F.col("event_type") == STATUS_CHANGE)
        & (F.col("customer_status") == "Churned")
        & F.col("customer_id").isNotNull()
    )
    return (
        churn.withColumn("month_start", utc_month_start(F.col("event_time")))
        .groupBy("month_start", "churn_category")
        .agg(
            F.count_distinct("customer_id").cast("long").alias("churned_customers"),
            F.count_distinct("event_id").cast("long").alias("churn_events"),
        )
    )


def retention_by_event_cohort(events: DataFrame) -> DataFrame:
    """Customers still active N months after the month of their first event.

    The feed is first reduced to one row per customer and month.  Each cohort then needs only the
    number of customers who left or came back in a month, summed up over the months.
    """
    values = ["event_time", "event_type", "customer_status"]
    first = F.min(F.struct("received_at", "customer_id", *values)).alias("first")
    known = events.filter(F.col("customer_id").isNotNull()).groupBy("event_id").agg(first).select("event_id", "first.*")
    counts = (F.col("event_type") == STATUS_CHANGE) & F.col("customer_status").isin(KNOWN_STATUSES)
    latest = F.max(F.when(counts, F.struct("event_time", "event_id", "customer_status")))
    months = known.groupBy("customer_id", utc_month_start(F.col("event_time")).alias("month")).agg(
        (latest["customer_status"] == "Churned").cast("int").alias("churned")
    )
    customer = Window.partitionBy("customer_id").orderBy("month")
    now = F.coalesce(F.last("churned", ignorenulls=True).over(customer), F.lit(0))
    states = months.select("customer_id", "month", now.alias("now"), F.min("month").over(customer).alias("cohort_month"))
    change = F.col("now") - F.coalesce(F.lag("now").over(customer), F.lit(0))
    changes = checkpointed(
        states.withColumn("change", change)
        .groupBy("cohort_month", "month")
        .agg(F.sum("change").alias("left"), F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"))
    )
    span = changes.agg(F.max("month").alias("last"))
    cohorts = changes.groupBy("cohort_month").agg(F.sum("joined").alias("cohort_customers"))
    each = F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month")
    grid = cohorts.join(F.broadcast(span), F.lit(True)).select("cohort_month", "cohort_customers", each)
    so_far = Window.partitionBy("cohort_month").orderBy("month")
    churned = F.sum(F.coalesce("left", F.lit(0))).over(so_far)
    active = F.col("active_customers").cast("decimal(18,0)") * 100
    return (
        grid.join(changes.select("cohort_month", "month", "left"), ["cohort_month", "month"], "left")
        .withColumn("active_customers", F.col("cohort_customers") - churned)
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_customers",
            "active_customers",
            F.round(active / F.col("cohort_customers").cast("decimal(18,0)"), 2).cast("decimal(10,2)").alias("retention_rate"),
        )
    )


def daily_event_customers(events: DataFrame, log_nominal_entries: int = 12) -> DataFrame:
    """Exact rows and approximate distinct customers per UTC day and event type.

    Theta sketches merge map-side, so a hot customer or day costs no more than any
    other.  They are exact up to 2 ** ``log_nominal_entries`` customers.
    """
    return (
        events.withColumn("day", utc_date(F.col("event_time")))
        .groupBy("day", "event_type")
        .agg(
            F.count(F.lit(1)).cast("long").alias("delivery_rows"),
            F.coalesce(
                F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_nominal_entries)), F.lit(0)
            )
            .cast("long")
            .alias("approx_customers"),
        )
    )


def latest_status_events(events: DataFrame) -> DataFrame:
    """Per customer: the latest valid status event (ties: larger event_id).

    Repeated deliveries do not change a maximum, so no de-duplication is needed.
    """
    valid = events.filter(
        (F.col("event_type") == STATUS_CHANGE)
        & F.col("customer_status").isin(KNOWN_STATUSES)
        & F.col("customer_id").isNotNull()
    )
    latest = F.max(
        F.struct("event_time", "event_id", "customer_status", "churn_category", "churn_reason")
    ).alias("s")
    return valid.groupBy("customer_id").agg(latest).select(
        "customer_id",
        F.col("s.event_time").alias("status_changed_at"),
        F.col("s.customer_status").alias("event_status"),
        F.when(F.col("s.customer_status") == "Churned", F.col("s.churn_category")).alias("event_churn_category"),
        F.when(F.col("s.customer_status") == "Churned", F.col("s.churn_reason")).alias("event_churn_reason"),
    )


APPLIED_COLUMNS = [
    "customer_id",
    "customer_status",
    "churn_category",
    "churn_reason",
    "contract",
    "monthly_charge",
    "status_changed_at",
    "plan_changed_at",
]


def status_mismatches(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Customers whose latest status event disagrees with the table's status.

    ``customers`` must carry the winning row's ``loaded_at``.
    """
    latest = latest_status_events(events)
    joined = customers.select("customer_id", "customer_status", "loaded_at").join(latest, "customer_id")
    differs = F.coalesce(F.col("customer_status") != F.col("event_status"), F.lit(True))
    return joined.filter(differs).select(
        "customer_id",
        F.col("customer_status").alias("extract_status"),
        "event_status",
        F.col("status_changed_at").alias("event_time"),
        "loaded_at",
        (F.col("status_changed_at") > F.col("loaded_at")).alias("event_after_load"),
    )
