"""End-to-end pipeline: load, quarantine, enrich and refresh reports.

Written tables live under the shared work folder (see :mod:`churnlens.storage`).
Each step writes its table before the next step reads it, so a failure stops the
run with earlier tables whole, and all fourteen reports of one refresh read the
same version of the enriched table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import bands
from churnlens.operators import enrich, history, ranking_sql, rankings, reports, validation
from churnlens.plans import state
from churnlens.sources.schemas import SERVICE_COLUMNS
from churnlens.storage import checkpointed, table_location, write_table

CUSTOMER_TABLE = "customer_churn"
QUARANTINE_TABLE = "customer_quarantine"
ENRICHED_TABLE = "customer_enriched"
SCORECARD_TABLE = "customer_scorecard"

# Report jobs submitted at once by a refresh.
REFRESH_PARALLELISM = 4

# The fourteen published reports, by view name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vw_business_metrics": reports.business_metrics,
    "vw_revenue_by_category": reports.revenue_by_category,
    "vw_churn_by_state": reports.churn_by_state,
    "vw_top_revenue_drivers": rankings.top_revenue_drivers,
    "vw_tenure_revenue_trend": reports.tenure_revenue_trend,
    "vw_churn_reasons": reports.churn_reasons,
    "vw_customer_segmentation": reports.customer_segmentation,
    "vw_contract_performance": reports.contract_performance,
    "vw_cohort_analysis": reports.cohort_analysis,
    "vw_revenue_trends": rankings.revenue_trends,
    "vw_churn_risk_score": rankings.churn_risk_score,
    "vw_customer_value_segmentation": rankings.customer_value_segmentation,
    "vw_service_adoption": reports.service_adoption,
    "vw_service_adoption_summary": reports.service_adoption_summary,
}


def namespace(source: str) -> str:
    """Short stable name for tables that belong to one input source."""
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def load_table(extract: DataFrame, prefix: str = "") -> DataFrame:
    """Validate the extract, write the quarantine and the customer table, return the table.

    Here and below, ``prefix`` comes before the names of written tables, to keep those of several sources apart.

    Keys are resolved once (checkpointed) and feed both the table and the
    ``duplicate_key`` quarantine rows.
    """
    resolved = checkpointed(validation.resolution(extract))
    write_table(validation.quarantine_rows(extract, validation.conflicts_from_resolution(resolved)), prefix + QUARANTINE_TABLE)
    return write_table(validation.customers_from_resolution(resolved), prefix + CUSTOMER_TABLE)


def enrich_table(customers: DataFrame, prefix: str = "") -> DataFrame:
    return write_table(enrich.enrich(customers), prefix + ENRICHED_TABLE)


def refresh_report_tables(enriched: DataFrame, prefix: str = "", parallel_jobs: int = REFRESH_PARALLELISM) -> DataFrame:
    """Write every report as its own table and return each table's row count.

    The enriched input is checkpointed once so all reports see one version.  The grouped
    reports come from one pass over it.  Jobs of small tables leave cores idle, so several
    reports are written at once from driver threads; Spark schedules their tasks side by side.
    """
    spark = enriched.sparkSession
    source = checkpointed(enriched)
    grouped = {view: report for view, report in REPORTS.items() if isinstance(report, reports.GroupedReport)}
    groups = checkpointed(reports.group_once(source, grouped))

    def refresh(view: str) -> tuple[str, int]:
        rows = reports.finish_report(groups, view, grouped) if view in grouped else REPORTS[view](source)
        return view, write_table(rows, f"{prefix}report_{view}").count()

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        counts = list(pool.map(refresh, REPORTS))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def churn_analysis_run(extract: DataFrame, prefix: str = "") -> DataFrame:
    """Load and validate, enrich, refresh all reports, then return the KPI summary."""
    customers = load_table(extract, prefix)
    enriched = enrich_table(customers, prefix)
    refresh_report_tables(enriched, prefix)
    return reports.kpi_summary(enriched)


def customer_scorecard(enriched: DataFrame, events: DataFrame, prefix: str = "") -> DataFrame:
    """One wide row per customer for dashboards, written as a table.

    The revenue decile and the three value scores share their passes over the customers.
    """
    out = rankings.with_tiles(
        enriched.select(
            "customer_id",
            "customer_status",
            "total_revenue",
            "profit_margin",
            "revenue_category",
            "tenure_category",
            "age_group",
            "tenure_in_months",
            "monthly_charge",
            bands.total_services(SERVICE_COLUMNS).alias("total_services"),
            bands.churn_risk_score().alias("churn_risk_score"),
        ),
        {
            "revenue_decile": (ranking_sql.REVENUE_DESC, 10),
            "_rs": (ranking_sql.REVENUE_DESC, 5),
            "_ts": (ranking_sql.TENURE_DESC, 5),
            "_es": (ranking_sql.CHARGE_DESC, 5),
        },
    )
    score = F.round((F.col("_rs") + F.col("_ts") + F.col("_es")).cast("decimal(10,0)") / F.lit(3), 2)
    out = out.withColumn("value_segment", bands.value_segment(score))
    activity = (
        events.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("event_id").cast("long").alias("event_count"), F.max("event_time").alias("last_event_time"))
    )
    card = out.join(activity, "customer_id", "left").select(
        "customer_id",
        "customer_status",
        "total_revenue",
        "profit_margin",
        "revenue_category",
        "tenure_category",
        "age_group",
        "total_services",
        "churn_risk_score",
        "value_segment",
        "revenue_decile",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("long").alias("event_count"),
        "last_event_time",
    )
    return write_table(card, prefix + SCORECARD_TABLE)


# Incremental loading of delivered files.


def file_status(extract: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per listed file with the rows present and whether it may be loaded."""
    files = manifest.dropDuplicates(["file_name"])
    present = extract.groupBy("extract_file").agg(F.count(F.lit(1)).cast("long").alias("rows_present"))
    joined = files.join(present, files["file_name"] == present["extract_file"], "left")
    rows_present = F.coalesce(F.col("rows_present"), F.lit(0)).cast("long")
    loadable = (
        (F.col("file_status") == "complete")
        & F.col("declared_rows").isNotNull()
        & (F.col("declared_rows") == rows_present)
    )
    return joined.select(
        "file_name",
        "extracted_at",
        "file_status",
        "declared_rows",
        rows_present.alias("rows_present"),
        F.coalesce(loadable, F.lit(False)).alias("loaded"),
    )


def incremental_extract_load(
    extract: DataFrame, manifest: DataFrame, source: str, buckets: int = state.DEFAULT_BUCKETS
) -> DataFrame:
    """Load complete, not yet loaded files into the customer table; hold back the rest.

    Loaded files are recorded after their rows are merged.  A stop before the
    record is written means the files are merged again on resume, which changes
    nothing, so no file is ever loaded twice to different effect.
    """
    spark = extract.sparkSession
    root = table_location(spark, f"incremental/{namespace(source)}")
    state_path, record_path = f"{root}/customer_state", f"{root}/loaded_files"
    status = checkpointed(file_status(extract, manifest))
    pending = status.filter("loaded").select("file_name", "extracted_at")
    if state.exists(spark, record_path):
        pending = pending.join(spark.read.parquet(record_path).select("file_name"), "file_name", "left_anti")
    pending = checkpointed(pending)
    if pending.limit(1).count() > 0:
        rows = extract.join(
            pending.select(F.col("file_name").alias("extract_file")), "extract_file", "left_semi"
        )
        state.merge_customer_state(spark, state_path, validation.accepted_rows(rows), buckets)
        pending.write.mode("append").parquet(record_path)
    status.filter(~F.col("loaded")).write.mode("overwrite").parquet(f"{root}/held_back_files")
    return status.orderBy("extracted_at", "file_name")


def incremental_customer_table(spark: SparkSession, source: str, keep_source: bool = False) -> DataFrame:
    root = table_location(spark, f"incremental/{namespace(source)}")
    return state.customers_from_state(state.read_buckets(spark, f"{root}/customer_state"), keep_source)


def merge_status_history(extract: DataFrame, path: str, buckets: int = state.DEFAULT_BUCKETS) -> DataFrame:
    """Merge the extract's new status sightings into the history table at ``path`` and return its periods.

    A new status closes the customer's current period.  The table keeps every sighting, so extracts
    may come in any order or repeatedly and give the same periods as all of them at once.  Only
    buckets with new sightings are written.
    """
    spark = extract.sparkSession
    keys = ["customer_id", "loaded_at", "customer_status"]
    new = history.status_sightings(extract).withColumn(state.BUCKET, state.key_bucket(buckets=buckets))
    if state.is_written(spark, path):
        old = state.read_buckets(spark, path).select(*keys, state.BUCKET)
        known = old.select(*[F.col(c).alias(f"_{c}") for c in keys])
        new = checkpointed(new.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_anti"))
        touched = [row[0] for row in new.select(state.BUCKET).distinct().collect()]
        if not touched:
            return history.periods(state.read_buckets(spark, path))
        new = old.filter(F.col(state.BUCKET).isin(touched)).unionByName(new)
    state.replace_buckets(history.with_periods(new), path)
    return history.periods(state.read_buckets(spark, path))


# Event changes merged into the stored customer table.


def apply_events_to_table(customers: DataFrame, events: DataFrame, name: str = "customer_current") -> DataFrame:
    """Write the customer table, merge the feed's changes into it, return the result."""
    spark = customers.sparkSession
    path = table_location(spark, name)
    state.write_customer_table(customers, path)
    state.merge_events(spark, path, events)
    return state.read_customers(spark, path).drop(state.BUCKET, "status_event_id", "plan_event_id")
