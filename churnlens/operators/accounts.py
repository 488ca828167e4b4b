"""Money owed, recurring fees and returning customers, from the event feed.

One account can hold a tenth of all events.  Sequences within an account are therefore cut into days or
months: sums and last values of the spans before are carried in, and only events of one span are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import CHURNED, percent
from churnlens.functions.timeparts import MICROS_PER_DAY, utc_date, utc_month_start
from churnlens.operators.events import KNOWN_STATUSES, MONEY_EVENT_TYPES, PLAN_CHANGE, STATUS_CHANGE, first_deliveries

#: Upper ends, in days, of the age bands of unpaid charges.
AGE_BANDS = (30, 60, 90)
MONEY = "decimal(22,2)"


def unpaid_charges_by_age(events: DataFrame) -> DataFrame:
    """Per customer what is left of the charges after all credits have paid the oldest ones, by age.

    The days' sums tell on which day the credits run out.  Charges of earlier days are paid, those of later
    days are not, and only the charges of that day are put in order.
    """
    latest = events.agg(F.max("event_time")).scalar()
    known = first_deliveries(events, ["customer_id", "event_type", "event_time", "amount"])
    known = known.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    known = known.where(F.col("event_type").isin(MONEY_EVENT_TYPES)).withColumn("day", utc_date(F.col("event_time")))
    owed = (F.col("event_type") == "charge") & (F.col("amount") > 0)
    charges, other = known.where(owed), known.where(~owed)
    credits = other.groupBy("customer_id").agg(F.sum(F.abs("amount")).alias("credit"))
    so_far = Window.partitionBy("customer_id").orderBy("day")
    days = charges.groupBy("customer_id", "day").agg(F.sum("amount").alias("charged"))
    days = days.withColumn("before", F.sum("charged").over(so_far) - F.col("charged"))
    days = days.join(credits, "customer_id", "left").withColumn("credit", F.coalesce("credit", F.lit(0)))
    unpaid_days = days.where(F.col("before") + F.col("charged") > F.col("credit")).select("customer_id", "day", "before", "credit")
    in_day = Window.partitionBy("customer_id", "day").orderBy("event_time", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    left = F.least(F.col("amount"), F.col("before") + F.sum("amount").over(in_day) - F.col("credit"))
    unpaid = charges.join(unpaid_days, ["customer_id", "day"]).withColumn("left", left).where(F.col("left") > 0)
    age = F.unix_micros(latest) - F.unix_micros("event_time")

    def between(low: int | None, high: int | None) -> Column:
        inside = F.lit(True)
        if low is not None:
            inside = inside & (age > low * MICROS_PER_DAY)
        if high is not None:
            inside = inside & (age <= high * MICROS_PER_DAY)
        return F.sum(F.when(inside, F.col("left")).otherwise(0)).cast(MONEY)

    bands = zip((None, *AGE_BANDS), (*AGE_BANDS, None), strict=True)
    return unpaid.groupBy("customer_id").agg(
        F.sum("left").cast(MONEY).alias("unpaid_total"),
        *[between(low, high).alias(f"unpaid_{high or 'older'}") for low, high in bands],
        F.min("event_time").alias("oldest_unpaid_at"),
    )


def median_micros(values: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Exact median per group in days, by narrowing to the days that hold the middle values."""
    counted = values.withColumn("__span", F.floor(F.col(value) / F.lit(MICROS_PER_DAY)))
    same = [F.struct(F.col(k).isNull(), F.col(k)) for k in keys]
    spans = counted.groupBy(*keys, "__span").agg(F.count("*").alias("__size"))
    group = Window.partitionBy(*same)
    spans = spans.withColumns(
        {"__before": F.sum("__size").over(group.orderBy("__span")) - F.col("__size"), "__n": F.sum("__size").over(group)}
    )
    low, high = F.expr("(__n + 1) DIV 2"), F.expr("__n DIV 2 + 1")
    middle = spans.where((F.col("__before") < high) & (F.col("__before") + F.col("__size") >= low))
    renamed = middle.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__span").alias("__at"), "__before", "__n")
    match = [counted[k].eqNullSafe(renamed[f"__{k}"]) for k in keys] + [counted["__span"] == renamed["__at"]]
    ordered = Window.partitionBy(*same, "__span").orderBy(value)
    placed = counted.join(renamed, match).withColumn("__place", F.col("__before") + F.row_number().over(ordered))
    return placed.where(F.col("__place").isin(low, high)).groupBy(*keys).agg((F.avg(value) / F.lit(float(MICROS_PER_DAY))).alias(out))


def returns_after_churn(events: DataFrame) -> DataFrame:
    """Departures per churn category and reason, how many ended in a return, and the median time away."""
    values = ["customer_id", "event_type", "event_time", "customer_status", "churn_category", "churn_reason"]
    known = first_deliveries(events.where(F.col("event_id").isNotNull()), values)
    known = known.where((F.col("event_type") == STATUS_CHANGE) & F.col("customer_status").isin(KNOWN_STATUSES))
    known = known.where(F.col("customer_id").isNotNull()).withColumn("month", utc_month_start(F.col("event_time")))
    gone = F.col("customer_status") == CHURNED
    months = known.groupBy("customer_id", "month").agg(
        F.max(F.struct("event_time", "event_id", gone.alias("gone"))).alias("last"),
        F.min(F.when(~gone, F.struct("event_time", "event_id"))).alias("back"),
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    around = months.select(
        "customer_id",
        "month",
        F.lag("last.gone").over(by_month).alias("gone_before"),
        F.min("back").over(by_month.rowsBetween(1, Window.unboundedFollowing)).alias("back_after"),
    )
    in_month = Window.partitionBy("customer_id", "month").orderBy("event_time", "event_id")
    returned = F.min(F.when(~gone, F.struct("event_time", "event_id"))).over(in_month.rowsBetween(1, Window.unboundedFollowing))
    departures = (
        known.join(around, ["customer_id", "month"])
        .withColumn("was_gone", F.coalesce(F.lag(gone).over(in_month), F.col("gone_before"), F.lit(False)))
        .withColumn("back", F.coalesce(returned, F.col("back_after")))
        .where(gone & ~F.col("was_gone"))
        .withColumn("away", F.unix_micros("back.event_time") - F.unix_micros("event_time"))
    )
    keys = ["churn_category", "churn_reason"]
    totals = departures.groupBy(*keys).agg(F.count("*").alias("departures"), F.count("away").alias("returns"))
    medians = median_micros(departures.where("away IS NOT NULL"), keys, "away", "median_days_away")
    medians = medians.withColumnsRenamed({k: f"__{k}" for k in keys})
    return totals.join(medians, [totals[k].eqNullSafe(medians[f"__{k}"]) for k in keys], "left").select(
        *keys, "departures", "returns", percent(F.col("returns"), F.col("departures")).alias("return_rate"), "median_days_away"
    )


def recurring_revenue_bridge(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Per month, how new, returning, upgraded, downgraded and lost customers changed the recurring fees.

    ``customers`` must carry the winning row's ``loaded_at``.  Each customer's changes are reduced to the last
    fee and status of every month that has any; months without changes keep the fees of the month before.
    """
    known = first_deliveries(events, ["customer_id", "event_type", "event_time", "customer_status", "monthly_charge"])
    fee = F.when(F.col("event_type") == PLAN_CHANGE, F.col("monthly_charge"))
    status = F.when((F.col("event_type") == STATUS_CHANGE) & F.col("customer_status").isin(KNOWN_STATUSES), F.col("customer_status"))
    from_events = known.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("event_time").alias("at"), F.lit(1).alias("source"), "event_id", fee.alias("fee"), status.alias("status")
    )
    from_table = customers.select(
        "customer_id",
        F.col("loaded_at").alias("at"),
        F.lit(0).alias("source"),
        F.lit(0).cast("long").alias("event_id"),
        F.col("monthly_charge").alias("fee"),
        F.col("customer_status").alias("status"),
    )

    def last(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("at", "source", "event_id", name)))[name].alias(name)

    changes = from_events.where("fee IS NOT NULL OR status IS NOT NULL").unionByName(from_table)
    monthly = changes.groupBy("customer_id", utc_month_start(F.col("at")).alias("month")).agg(last("fee"), last("status"))
    monthly = monthly.join(customers.select("customer_id"), "customer_id", "left_semi")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    up_to = by_month.rowsBetween(Window.unboundedPreceding, 0)
    held = monthly.select(
        "customer_id", "month", F.last("fee", True).over(up_to).alias("fee"), F.last("status", True).over(up_to).alias("status")
    )
    paid = held.withColumn("paid", F.when(~F.col("status").eqNullSafe(F.lit(CHURNED)), F.col("fee")))
    paid = paid.withColumns(
        {"before": F.lag("paid").over(by_month), "ever": F.count("paid").over(by_month.rowsBetween(Window.unboundedPreceding, -1)) > 0}
    )
    now, before, ever = F.col("paid"), F.col("before"), F.col("ever")
    parts = {
        "started": F.when(before.isNull() & ~ever, now),
        "returned": F.when(before.isNull() & ever, now),
        "raised": F.when(now > before, now - before),
        "lowered": F.when(now < before, now - before),
        "ended": F.when(now.isNull(), -before),
    }
    sums = paid.groupBy("month").agg(
        *[F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in parts.items()], F.count("paid").alias("payers")
    )
    first = sums.where("payers > 0").agg(F.min("month")).scalar()
    final = utc_month_start(events.agg(F.max("event_time")).scalar())
    span = events.sparkSession.range(1).select(first.alias("first"), final.alias("final")).where("first <= final")
    months = span.select(F.explode(F.sequence("first", "final", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(sums, "month", "left").select("month", *[F.coalesce(name, F.lit(0)).alias(name) for name in parts])
    total = sum((F.col(name) for name in parts), F.lit(0))
    closing = F.sum(total).over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("closing", closing).select(
        F.col("month").alias("month_start"),
        (F.col("closing") - total).cast(MONEY).alias("opening_fees"),
        *[F.col(name).cast(MONEY).alias(name) for name in parts],
        F.col("closing").cast(MONEY).alias("closing_fees"),
    )
