"""Keyed tables that are merged into rather than rewritten.

Plain Parquet has no ``MERGE``.  These tables are split by a hash bucket of
``customer_id``; a merge writes only the buckets that received changes, into a new
folder, and then adds a row to the table's log that says which folder holds each
bucket.  Readers follow the latest log row.  A stop before that row is written
leaves the table as it was, so no reader ever sees half a merge, and repeating the
merge gives the same table.  Folders of earlier versions stay for readers that
still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.operators import validation
from churnlens.operators.events import KNOWN_STATUSES, PLAN_CHANGE, STATUS_CHANGE
from churnlens.sources.schemas import CUSTOMER_COLUMNS
from churnlens.storage import checkpointed

BUCKET = "_bucket"
# Hash buckets per keyed table.  A merge rewrites whole buckets, so size this so a
# bucket holds a few million customers on a large table.
DEFAULT_BUCKETS = 8


def key_bucket(key: str = "customer_id", buckets: int = DEFAULT_BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


LOG_SCHEMA = "version long, folders map<int,string>, schema string"
NOT_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    """Whether files of the given kind have been written to ``path``; other errors are raised."""
    try:
        spark.read.format(kind).load(path).schema
    except AnalysisException as error:
        if error.getCondition() in NOT_WRITTEN:
            return False
        raise
    return True


def _current(spark: SparkSession, path: str) -> Row | None:
    """Latest log row of the keyed table at ``path``, or None before its first version."""
    log = f"{path}/log"
    if not exists(spark, log):
        return None
    return spark.read.schema(LOG_SCHEMA).parquet(log).orderBy(F.col("version").desc()).first()


def is_written(spark: SparkSession, path: str) -> bool:
    return _current(spark, path) is not None


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table at ``path`` as of its latest complete version."""
    current = _current(spark, path)
    if current is None:
        raise ValueError(f"no complete version of a keyed table at {path}")
    schema = StructType.fromJson(json.loads(current.schema))
    if not current.folders:
        return spark.createDataFrame([], schema)
    files = [f"{path}/rows/part={folder}/{BUCKET}={bucket}" for bucket, folder in sorted(current.folders.items())]
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*files).select(*schema.names)


def replace_buckets(df: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the buckets present in ``df``; others stay as they are, or go if ``df`` is the ``whole`` table."""
    spark = df.sparkSession
    before = _current(spark, path)
    folder = f"v{uuid.uuid4().hex}"
    place = f"{path}/rows/part={folder}"
    df.write.partitionBy(BUCKET).parquet(place)
    written = spark.read.schema(df.schema).parquet(place).select(BUCKET).distinct().collect()
    folders = {} if whole or before is None else dict(before.folders)
    folders.update({row[0]: folder for row in written})
    version = 0 if before is None else before.version + 1
    entry = spark.createDataFrame([(version, folders, df.schema.json())], LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")


# Customer state: the resolution of each id, which is all the load needs.


def customer_state(accepted: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Mergeable per-id load state, as of :func:`churnlens.operators.validation.resolve`.

    All of it is maxima and minima, so state built from some files and re-aggregated with
    more files equals state built from all files at once, in any order, and
    loading a file twice changes nothing.
    """
    return validation.resolve(accepted, ["extract_file"]).withColumn(BUCKET, key_bucket(buckets=buckets))


def merge_customer_state(spark: SparkSession, path: str, accepted: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold newly accepted extract rows into the stored customer state."""
    new = customer_state(accepted, buckets)
    if is_written(spark, path):
        old = read_buckets(spark, path)
        touched = new.select(BUCKET).distinct()
        old = old.join(F.broadcast(touched), BUCKET, "left_semi").select(*new.columns)
        new = (
            old.unionByName(new)
            .groupBy("customer_id", BUCKET)
            .agg(F.max("hi").alias("hi"), F.max("top").alias("top"), F.min("lo").alias("lo"))
            .select(*new.columns)
        )
    replace_buckets(checkpointed(new), path)


def customers_from_state(state: DataFrame, keep_source: bool = False) -> DataFrame:
    """The customer table held by a customer state."""
    ok = state.filter(validation.undisputed())
    typed = validation.to_customer_types(ok.select("hi.row.*", "hi.extract_file", "hi.loaded_at"))
    if not keep_source:
        return typed
    return ok.select(
        *[F.col(f"hi.row.{c}").cast(typed.schema[c].dataType).alias(c) for c in CUSTOMER_COLUMNS],
        F.col("hi.extract_file").alias("extract_file"),
        F.col("hi.loaded_at").alias("loaded_at"),
    )


# Customer table with event changes merged in.
#
# A merge appends the latest changes of each customer it concerns to a side table; readers apply them to
# the customer table.  Its size follows the changes, not the table.  After many merges the changes are
# folded into the table's buckets, whose next version starts with an empty side table.

CHANGE_COLUMNS = ["status_changed_at", "status_event_id", "plan_changed_at", "plan_event_id"]
#: Files of changes after which they are folded into the table.
FOLD_AFTER_FILES = 200


def write_customer_table(customers: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write the customer table bucketed by id, with empty change markers."""
    out = customers.withColumns(
        {
            "status_changed_at": F.lit(None).cast("timestamp"),
            "status_event_id": F.lit(None).cast("long"),
            "plan_changed_at": F.lit(None).cast("timestamp"),
            "plan_event_id": F.lit(None).cast("long"),
            BUCKET: key_bucket(buckets=buckets),
        }
    )
    replace_buckets(out, path, whole=True)


def latest_changes(events: DataFrame) -> DataFrame:
    """Per customer the latest status event ``s`` and plan event ``p``; ties go to the larger event id."""
    status = (F.col("event_type") == STATUS_CHANGE) & F.col("customer_status").isin(KNOWN_STATUSES)
    plan = F.col("event_type") == PLAN_CHANGE
    status_values = F.struct("event_time", "event_id", "customer_status", "churn_category", "churn_reason")
    plan_values = F.struct("event_time", "event_id", "contract", "monthly_charge")
    return (
        events.where(F.col("customer_id").isNotNull() & (status | plan))
        .groupBy("customer_id")
        .agg(F.max(F.when(status, status_values)).alias("s"), F.max(F.when(plan, plan_values)).alias("p"))
    )


def with_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with the changes that are later than what it holds, by event time and then event id."""
    later_s = F.struct("s.event_time", "s.event_id") > F.struct("status_changed_at", "status_event_id")
    later_p = F.struct("p.event_time", "p.event_id") > F.struct("plan_changed_at", "plan_event_id")
    marked = table.join(changes, "customer_id", "left").withColumns(
        {
            "has_s": F.col("s").isNotNull() & (F.col("status_changed_at").isNull() | later_s),
            "has_p": F.col("p").isNotNull() & (F.col("plan_changed_at").isNull() | later_p),
        }
    )
    churned = F.col("s.customer_status") == "Churned"
    new = {
        "customer_status": ("has_s", F.col("s.customer_status")),
        "churn_category": ("has_s", F.when(churned, F.col("s.churn_category"))),
        "churn_reason": ("has_s", F.when(churned, F.col("s.churn_reason"))),
        "status_changed_at": ("has_s", F.col("s.event_time")),
        "status_event_id": ("has_s", F.col("s.event_id")),
        "contract": ("has_p", F.col("p.contract")),
        "monthly_charge": ("has_p", F.col("p.monthly_charge").cast("decimal(10,2)")),
        "plan_changed_at": ("has_p", F.col("p.event_time")),
        "plan_event_id": ("has_p", F.col("p.event_id")),
    }
    return marked.withColumns(
        {name: F.when(F.col(wins), value).otherwise(F.col(name)) for name, (wins, value) in new.items()}
    ).select(*table.columns)


def changes_path(spark: SparkSession, path: str) -> str:
    """Side table of the current version of the customer table at ``path``."""
    return f"{path}/changes/v{_current(spark, path).version}"


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer table at ``path`` with all merged changes."""
    table, changes = read_buckets(spark, path), changes_path(spark, path)
    if not exists(spark, changes):
        return table
    merged = spark.read.parquet(changes).groupBy("customer_id").agg(F.max("s").alias("s"), F.max("p").alias("p"))
    return with_changes(table, merged)


def merge_events(spark: SparkSession, path: str, events: DataFrame, fold_after: int = FOLD_AFTER_FILES) -> None:
    """Merge status and plan changes into the stored customer table.

    Only the changes are written.  The latest event by (event_time, event_id) wins whenever it arrives, so
    older events never overwrite newer ones and repeating a merge, whole or stopped halfway, changes
    nothing.  Customers that the table lacks are ignored.
    """
    changes = changes_path(spark, path)
    latest_changes(events).write.mode("append").parquet(changes)
    if len(spark.read.parquet(changes).inputFiles()) > fold_after:
        replace_buckets(checkpointed(read_customers(spark, path)), path)
