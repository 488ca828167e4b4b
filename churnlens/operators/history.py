"""Status history across extract loads, point-in-time tables and file quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.exact import CHURNED, STAYED, percent
from churnlens.functions.timeparts import utc_month_start
from churnlens.operators import validation
from churnlens.sources.schemas import EXTRACT_SCHEMA


def status_sightings(extract: DataFrame) -> DataFrame:
    """Distinct (id, load time, status) triples of the accepted extract rows."""
    return validation.accepted_rows(extract).select("customer_id", "loaded_at", "customer_status").distinct()


def with_periods(sightings: DataFrame) -> DataFrame:
    """Mark the sightings that start a period, and when it ends.

    A period starts at a customer's first sighting and wherever the status changes (NULL equal to
    NULL).  Customers seen with two statuses at one ``loaded_at`` have no periods.  A customer's
    window holds at most one row per load and status.
    """
    customer = Window.partitionBy("customer_id")
    by_time = customer.orderBy("loaded_at")
    later = customer.orderBy(F.desc("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag(F.struct("loaded_at", "customer_status")).over(by_time)
    changed = F.col("_last").isNull() | ~F.col("_last.customer_status").eqNullSafe(F.col("customer_status"))
    clashes = F.coalesce(F.col("_last.loaded_at") == F.col("loaded_at"), F.lit(False))
    return (
        sightings.withColumn("_last", last)
        .withColumn("_clashes", F.max(clashes).over(customer))
        .withColumn("starts", changed & ~F.col("_clashes"))
        .withColumn("valid_to", F.min(F.when(F.col("starts"), F.col("loaded_at"))).over(later))
        .drop("_last", "_clashes")
    )


def periods(marked: DataFrame) -> DataFrame:
    """One row per period in which a customer kept one status."""
    return marked.filter("starts").select(
        "customer_id",
        F.col("loaded_at").alias("valid_from"),
        "customer_status",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def status_history(extract: DataFrame) -> DataFrame:
    """The status periods that the rows of ``extract`` give by themselves."""
    return periods(with_periods(status_sightings(extract)))


def status_transitions(history: DataFrame) -> DataFrame:
    """Changes between consecutive periods, counted per (from, to) status."""
    by_time = Window.partitionBy("customer_id").orderBy("valid_from")
    pairs = history.select(
        "customer_id",
        F.lag(F.struct("customer_status")).over(by_time).alias("_from"),
        F.col("customer_status").alias("to_status"),
    ).filter(F.col("_from").isNotNull())
    return (
        pairs.withColumn("from_status", F.col("_from.customer_status"))
        .groupBy("from_status", "to_status")
        .agg(
            F.count(F.lit(1)).cast("long").alias("transition_count"),
            F.count_distinct("customer_id").cast("long").alias("customer_count"),
        )
    )


def customers_as_of(extract: DataFrame, as_of) -> DataFrame:
    """The customer table as the load would have built it from rows loaded by ``as_of``.

    The time filter is pushed into the Parquet scan.
    """
    rows = extract.filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp"))
    resolved = validation.resolve_customers(validation.accepted_rows(rows), keep_source=True)
    return resolved.select("customer_id", "customer_status", "total_charges", "total_revenue", "loaded_at")


def monthly_kpi_history(extract: DataFrame) -> DataFrame:
    """Headline KPIs of the customer table as it stood at the end of each UTC month.

    A customer's row holds from the month of its load until the month of the next one.  Each load
    month adds the new row's figures and takes away those of the row before, so the months' totals
    are running sums over one row per month; months without loads repeat the month before.
    """
    loads = validation.resolution_by(
        validation.accepted_rows(extract).withColumn("month_start", utc_month_start(F.col("loaded_at"))), "month_start"
    )
    status, revenue = F.col("hi.row.customer_status"), F.col("hi.row.total_revenue").cast("decimal(10,2)")
    valid = validation.undisputed()
    figures = {
        "customers": valid.cast("long"),
        "churned": (valid & status.eqNullSafe(CHURNED)).cast("long"),
        "stayed": (valid & status.eqNullSafe(STAYED)).cast("long"),
        "priced": (valid & revenue.isNotNull()).cast("long"),
        "revenue": F.when(valid & revenue.isNotNull(), revenue).otherwise(F.lit(0).cast("decimal(10,2)")),
    }
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    now = loads.select("customer_id", "month_start", *[c.alias(n) for n, c in figures.items()])
    before = {n: F.coalesce(F.lag(n).over(by_month), F.lit(0)) for n in figures}
    changes = now.select("month_start", *[(F.col(n) - before[n]).alias(n) for n in figures])
    monthly = changes.groupBy("month_start").agg(*[F.sum(n).alias(n) for n in figures])
    ends = extract.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).filter(F.col("lo").isNotNull())
    months = ends.select(
        F.explode(
            F.sequence(utc_month_start(F.col("lo")), utc_month_start(F.col("hi")), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    )
    so_far = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(monthly, "month_start", "left").select(
        "month_start", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in figures]
    )
    return totals.select(
        "month_start",
        F.col("customers").cast("long").alias("total_customers"),
        F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(20,2)").alias("total_revenue"),
        F.col("churned").cast("long").alias("churned_customers"),
        F.col("stayed").cast("long").alias("retained_customers"),
        percent(F.col("churned"), F.col("customers")).alias("churn_rate"),
    )


def extract_file_quality(extract: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows, repeats, distinct customers and rejected rows per extract file.

    Identical rows are first collapsed with their multiplicity (a shuffle on the
    whole row, which spreads any hot file or key), then summed per file.
    """
    columns = [f.name for f in EXTRACT_SCHEMA.fields]
    distinct_rows = extract.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_copies"), F.max(validation.is_rejected().cast("int")).alias("_rejected")
    )
    per_file = distinct_rows.groupBy("extract_file").agg(
        F.sum("_copies").cast("long").alias("row_count"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.count_distinct("customer_id").cast("long").alias("distinct_customers"),
        F.sum(F.col("_copies") * F.col("_rejected")).cast("long").alias("rejected_rows"),
    )
    listed = manifest.select(F.col("file_name").alias("extract_file")).distinct().withColumn("in_manifest", F.lit(True))
    return per_file.join(listed, "extract_file", "left").withColumn(
        "in_manifest", F.coalesce(F.col("in_manifest"), F.lit(False))
    )
