"""Jobs over a data folder holding ``subscriber_extract``, ``extract_manifest`` and
``subscriber_events`` as Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Report jobs build
the customer and enriched tables from the extract in the same plan.  Validation
and key resolution look at every column (a repeated key is only kept when its
latest rows agree in all 32 columns), so such a plan scans the whole extract
once.  A deployment that has written the enriched table with
``enrich_subscriber_table`` runs the operators in :mod:`churnlens.operators` on
that table instead, and each report then reads only the columns it needs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import (
    accounts,
    approx,
    dashboard,
    enrich,
    groups,
    history,
    profiling,
    propensity,
    rankings,
    reports,
    segments,
    signals,
    spelling,
    survival,
    validation,
    warning,
)
from churnlens.operators import events as ev
from churnlens.plans import database, pipeline
from churnlens.plans.state import exists
from churnlens.functions import bands
from churnlens.storage import read_table, table_location, write_table
from churnlens.streaming import customers as stream_customers
from churnlens.streaming import events as stream_events
from churnlens.streaming import extracts as stream_extracts
from churnlens.sources.readers import (
    EVENTS_TABLE,
    EXTRACT_TABLE,
    MANIFEST_TABLE,
    read_events,
    read_extract,
    read_manifest,
    table_path,
)


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, table_path(data_dir, EXTRACT_TABLE))


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_manifest(spark, table_path(data_dir, MANIFEST_TABLE))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, EVENTS_TABLE))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table built from the extract (not written)."""
    return validation.load_customers(extract(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched table built from the extract (not written)."""
    return enrich.enrich(customers(spark, data_dir))


def written(data_dir: str) -> str:
    """Prefix of the tables written for one data folder."""
    return f"{pipeline.namespace(data_dir)}/"


# Profiling and validation of the raw extract.


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.record_count(extract(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(extract(spark, data_dir), 10)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_keys(extract(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(extract(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.constraint_violations(extract(spark, data_dir))


# Cleaning and enrichment, one column each.


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.fill_missing(customers(spark, data_dir)).select("customer_id", "value_deal", "internet_type")


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_profit_margin(customers(spark, data_dir)).select("customer_id", "profit_margin")


def revenue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_revenue_category(customers(spark, data_dir)).select("customer_id", "revenue_category")


def tenure_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_tenure_category(customers(spark, data_dir)).select("customer_id", "tenure_category")


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.with_age_group(customers(spark, data_dir)).select("customer_id", "age_group")


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.band_distribution(enriched(spark, data_dir))


# Grouped reports.


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_metrics(enriched(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_category(enriched(spark, data_dir))


def churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_by_state(enriched(spark, data_dir))


def tenure_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tenure_revenue_trend(enriched(spark, data_dir))


def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_reasons(enriched(spark, data_dir))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_segmentation(enriched(spark, data_dir))


def contract_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.contract_performance(enriched(spark, data_dir))


def cohort_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_analysis(enriched(spark, data_dir))


def service_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_adoption(enriched(spark, data_dir))


def service_adoption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_adoption_summary(enriched(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_summary(enriched(spark, data_dir))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_segments(enriched(spark, data_dir))


def revenue_at_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_at_risk_by_state(enriched(spark, data_dir))


def risk_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.risk_score_distribution(enriched(spark, data_dir))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_kpis(enriched(spark, data_dir))


# Whole-table rankings.


def top_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_revenue_drivers(enriched(spark, data_dir))


def revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.revenue_trends(enriched(spark, data_dir))


def churn_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.churn_risk_score(enriched(spark, data_dir))


def customer_value_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.customer_value_segmentation(enriched(spark, data_dir))


def customer_value_segmentation_flipped(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.customer_value_segmentation(enriched(spark, data_dir), flipped=True)


def value_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.value_segment_summary(enriched(spark, data_dir))


def top_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_revenue_share(enriched(spark, data_dir))


def top_drivers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_drivers_by_status(enriched(spark, data_dir))


def approx_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_revenue_deciles(enriched(spark, data_dir))


def approx_top_revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_revenue_drivers(enriched(spark, data_dir))


def _model_path(spark: SparkSession, data_dir: str) -> str:
    """Place of the model fitted to the extract's present files; a changed extract gets a model of its own."""
    files = extract(spark, data_dir).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    version = files.distinct().agg(F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()[0]
    return table_location(spark, f"{written(data_dir)}{propensity.MODEL_NAME}/{version}")


def churn_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return propensity.churn_propensity(enriched(spark, data_dir), _model_path(spark, data_dir))


def churn_propensity_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the model saved for this data folder; fitted and saved first if there is none."""
    cust = enriched(spark, data_dir)
    path = _model_path(spark, data_dir)
    if not exists(spark, f"{path}/metadata", "text"):
        propensity.fit_and_save(cust, path)
    scored = propensity.score(cust, path)
    return propensity.propensity_by_segment(cust, scored, bands.churn_risk_score())


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.tenure_survival(enriched(spark, data_dir))


def expected_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return survival.expected_customer_revenue(enriched(spark, data_dir))


def churn_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.churn_segment_search(enriched(spark, data_dir))


def customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every customer; the groups' profile is written beside it."""
    members, profile = groups.customer_groups(enriched(spark, data_dir))
    write_table(profile, f"{written(data_dir)}customer_group_profile")
    return members


# Event feed.


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_event_ids(events(spark, data_dir))


def event_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_null_profile(events(spark, data_dir))


def late_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.late_events(events(spark, data_dir))


def monthly_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.monthly_event_amounts(events(spark, data_dir))


def customer_event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.customer_event_activity(events(spark, data_dir))


def churn_events_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.churn_events_by_month(events(spark, data_dir))


def approx_daily_event_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_event_customers(events(spark, data_dir))


def retention_by_event_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.retention_by_event_cohort(events(spark, data_dir))


def events_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.events_before_churn(events(spark, data_dir))


def customers_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.resolve_customers(validation.accepted_rows(extract(spark, data_dir)), keep_source=True)


def unpaid_charges_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.unpaid_charges_by_age(events(spark, data_dir))


def returns_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.returns_after_churn(events(spark, data_dir))


def recurring_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.recurring_revenue_bridge(customers_with_load_time(spark, data_dir), events(spark, data_dir))


def churn_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    return warning.churn_early_warning(events(spark, data_dir))


def plan_change_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    table = customers_with_load_time(spark, data_dir)
    return signals.plan_change_revenue(table, events(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.orphan_events(events(spark, data_dir), customers(spark, data_dir))


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    table = customers_with_load_time(spark, data_dir)
    return ev.status_mismatches(table, events(spark, data_dir))


def apply_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    name = f"{written(data_dir)}customer_current"
    applied = pipeline.apply_events_to_table(customers(spark, data_dir), events(spark, data_dir), name)
    return applied.select(*ev.APPLIED_COLUMNS)


def current_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    name = f"{written(data_dir)}customer_current"
    applied = pipeline.apply_events_to_table(customers(spark, data_dir), events(spark, data_dir), name)
    return reports.kpi_summary(enrich.enrich(applied))


# Load history and files.


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the folder's extract into its written status history and return the periods."""
    path = table_location(spark, f"status_history/{pipeline.namespace(data_dir)}")
    return pipeline.merge_status_history(extract(spark, data_dir), path)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_transitions(history.status_history(extract(spark, data_dir)))


def monthly_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_kpi_history(extract(spark, data_dir))


def customer_table_as_of(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The table as of ``as_of``, or else as of the midpoint of the extract's load times."""
    rows = extract(spark, data_dir)
    if as_of is not None:
        return history.customers_as_of(rows, as_of)
    bounds = rows.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    as_of = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] is not None else None
    return history.customers_as_of(rows, as_of)


def extract_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.extract_file_quality(extract(spark, data_dir), manifest(spark, data_dir))


def incremental_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, EXTRACT_TABLE)
    return pipeline.incremental_extract_load(extract(spark, data_dir), manifest(spark, data_dir), source)


# Pipeline steps over written tables.


def load_subscriber_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.load_table(extract(spark, data_dir), written(data_dir))


def standardize_subscriber_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer table from rows in their usual spelling, beside the one loaded as delivered."""
    table = validation.load_customers(spelling.standardize(extract(spark, data_dir)))
    return write_table(table, f"{written(data_dir)}customer_standardized")


def quarantine_subscriber_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    pipeline.load_table(extract(spark, data_dir), written(data_dir))
    return validation.quarantine_summary(read_table(spark, written(data_dir) + pipeline.QUARANTINE_TABLE))


def enrich_subscriber_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.enrich_table(customers(spark, data_dir), written(data_dir))


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.publish_report_views(enriched(spark, data_dir))


def build_customer_database(spark: SparkSession, data_dir: str) -> DataFrame:
    return database.build_customer_database(enriched(spark, data_dir))


def refresh_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.refresh_report_tables(enriched(spark, data_dir), written(data_dir))


def churn_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.churn_analysis_run(extract(spark, data_dir), written(data_dir))


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.customer_scorecard(enriched(spark, data_dir), events(spark, data_dir), written(data_dir))


# Streams.  Each reads its table as a file stream from the data folder, runs until
# the files present are processed, and keeps its checkpoint, so running it again
# resumes instead of starting over.


def _stream_name(kind: str, data_dir: str) -> str:
    return f"streams/{kind}/{pipeline.namespace(data_dir)}"


def _stream_source(data_dir: str, table: str) -> str:
    """Pattern for one table: a file stream takes a single file only by pattern, and a folder of parts as well."""
    return f"{table_path(data_dir, table)[:-1]}[t]"


def _ingest_events(spark: SparkSession, data_dir: str):
    """One ingestion stream keeps the event table, the late side table and the hourly counts."""
    return stream_events.stream_events(
        spark, _stream_source(data_dir, EVENTS_TABLE), _stream_name("events", data_dir), with_hourly=True
    )


def stream_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events.event_table(_ingest_events(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_events.hourly_report(_ingest_events(spark, data_dir))


def _merge_event_stream(spark: SparkSession, data_dir: str):
    """One stream keeps the current customer table and its churn-by-state partials."""
    return stream_customers.stream_customer_updates(
        spark,
        customers(spark, data_dir),
        _stream_source(data_dir, EVENTS_TABLE),
        _stream_name("customers", data_dir),
        with_state_report=True,
    )


def stream_apply_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_customers.applied_view(_merge_event_stream(spark, data_dir))


def stream_churn_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_customers.state_report(_merge_event_stream(spark, data_dir))


def stream_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = stream_extracts.stream_extract_files(
        spark,
        _stream_source(data_dir, EXTRACT_TABLE),
        table_path(data_dir, MANIFEST_TABLE),
        _stream_name("extracts", data_dir),
    )
    return stream_extracts.loaded_customers(tables)

