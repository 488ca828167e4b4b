"""Loading delivered extract files as a file stream.

Rows of each micro-batch are first staged, in a folder named by the batch id
(rewritten whole if the batch is replayed).  A file becomes loadable when the
manifest lists it as complete and the rows staged for it equal its declared
count; that is the batch incremental load's rule, so a file whose rows arrive
over several batches waits until they are all there.  Loadable files not yet
recorded are validated (broken rows go to the quarantine, one row per broken
rule), folded into the per-customer load state, the customer-table buckets that
received rows are rewritten from that state, and the files are then recorded.  The state
merge is idempotent, so a stop between the merge and the record only repeats a
merge that changes nothing, and a file listed or delivered twice is loaded once.

Every batch looks at all staged files that are not loaded yet and reads the manifest
afresh, and a catch-up run does so once more at its end, so a file listed after its rows
arrived is loaded even if no other file follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import validation
from churnlens.plans import state
from churnlens.sources.readers import read_manifest
from churnlens.sources.schemas import EXTRACT_SCHEMA
from churnlens.storage import checkpointed, table_location
from churnlens.streaming.runner import file_stream, run_batches

LOADED_COLUMNS = ["customer_id", "customer_status", "total_revenue", "extract_file", "loaded_at"]


class ExtractTables:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        root = table_location(spark, name)
        self.staged = f"{root}/staged_rows"
        self.state = f"{root}/customer_state"
        self.loaded = f"{root}/loaded_files"
        self.quarantine = f"{root}/quarantine"
        self.customers = f"{root}/customers"

    def read(self, path: str) -> DataFrame | None:
        return self.spark.read.parquet(path) if state.exists(self.spark, path) else None

    def current_customers(self) -> DataFrame | None:
        return state.read_buckets(self.spark, self.customers) if state.is_written(self.spark, self.customers) else None


SOURCE = "_source_file"


def ready_files(tables: ExtractTables, manifest: DataFrame) -> DataFrame:
    """(extract_file, source file) pairs of staged files that are complete and not yet loaded.

    A file is complete when one delivered copy holds the declared rows, so a second delivery
    neither doubles its count nor is loaded again; the first complete copy by name is used.
    Without one, it is complete when all its source files together hold the declared rows.
    """
    staged = tables.spark.read.parquet(tables.staged)
    loaded = tables.read(tables.loaded)
    if loaded is not None:
        staged = staged.join(loaded.select("extract_file").distinct(), "extract_file", "left_anti")
    counts = staged.groupBy("extract_file", SOURCE).agg(F.count(F.lit(1)).cast("long").alias("rows_staged"))
    listed = manifest.filter((F.col("file_status") == "complete") & F.col("declared_rows").isNotNull())
    listed = listed.select(F.col("file_name").alias("extract_file"), "declared_rows").distinct()
    whole = F.min(F.when(F.col("declared_rows") == F.col("rows_staged"), F.col(SOURCE)))
    copies = counts.join(listed, "extract_file").groupBy("extract_file", "declared_rows").agg(
        whole.alias("whole"), F.sum("rows_staged").alias("together"), F.collect_list(SOURCE).alias("parts")
    )
    parts = F.when(F.col("whole").isNotNull(), F.array("whole")).when(
        F.col("together") == F.col("declared_rows"), F.col("parts")
    )
    return copies.select("extract_file", F.explode(parts).alias(SOURCE)).distinct()


def load_ready(tables: ExtractTables, manifest: DataFrame, label: int, buckets: int) -> None:
    """Load every staged file that has become complete; ``label`` names its quarantine folder."""
    spark = tables.spark
    ready = checkpointed(ready_files(tables, manifest))
    if ready.limit(1).count() == 0:
        return
    rows = loaded_rows(spark.read.parquet(tables.staged), ready)
    rejected = rows.filter(validation.is_rejected()).select("*", F.explode(validation.broken_rules()).alias("rule"))
    rejected.write.mode("overwrite").parquet(f"{tables.quarantine}/batch={label}")
    accepted = validation.accepted_rows(rows)
    state.merge_customer_state(spark, tables.state, accepted, buckets)
    _upsert_customers(tables, accepted, buckets)
    ready.write.mode("append").parquet(tables.loaded)


def load_batch(tables: ExtractTables, manifest: DataFrame, batch: DataFrame, batch_id: int, buckets: int) -> None:
    batch.withColumn(SOURCE, F.input_file_name()).write.mode("overwrite").parquet(f"{tables.staged}/batch={batch_id}")
    load_ready(tables, manifest, batch_id, buckets)


def load_late_listed(tables: ExtractTables, manifest: DataFrame, buckets: int) -> None:
    """Load files whose manifest row came after their last batch.

    The label counts the files loaded so far, so a repeated attempt replaces its own quarantine
    rows and no others.
    """
    if tables.read(tables.staged) is None:
        return
    loaded = tables.read(tables.loaded)
    load_ready(tables, manifest, -1 - (0 if loaded is None else loaded.count()), buckets)


def loaded_rows(staged: DataFrame, files: DataFrame) -> DataFrame:
    """The staged rows of the chosen copy of each file, extract columns only."""
    rows = staged.join(files, ["extract_file", SOURCE], "left_semi")
    return rows.drop("batch", SOURCE)


def _upsert_customers(tables: ExtractTables, accepted: DataFrame, buckets: int) -> None:
    """Rewrite the customer-table buckets that received rows, from the merged load state.

    Each id is kept with a ``duplicate_key`` flag instead of being left out, so a
    rewritten bucket is never empty and a flag cleared by a later file replaces
    the old row.
    """
    touched = [r[0] for r in accepted.select(state.key_bucket(buckets=buckets)).distinct().collect()]
    current = state.read_buckets(tables.spark, tables.state).filter(F.col(state.BUCKET).isin(touched))
    typed = validation.to_customer_types(current.select("hi.row.*"))
    resolved = current.select(
        *[F.col(f"hi.row.{c}").cast(typed.schema[c].dataType).alias(c) for c in typed.columns],
        F.col("hi.extract_file").alias("extract_file"),
        F.col("hi.loaded_at").alias("loaded_at"),
        (~validation.undisputed()).alias(validation.DUPLICATE_KEY),
        F.col(state.BUCKET),
    )
    state.replace_buckets(checkpointed(resolved), tables.customers)


def stream_extract_files(
    spark: SparkSession,
    source: str,
    manifest_path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    name_glob: str | None = None,
    buckets: int = state.DEFAULT_BUCKETS,
) -> ExtractTables:
    """Load extract files arriving in folder ``source`` into the customer state ``name``."""
    tables = ExtractTables(spark, name)

    def batch(df: DataFrame, batch_id: int) -> None:
        manifest = read_manifest(spark, manifest_path)
        load_batch(tables, manifest, df, batch_id, buckets)

    stream = file_stream(spark, source, EXTRACT_SCHEMA, max_files_per_trigger, name_glob)
    run_batches(stream, batch, name, processing_time)
    if processing_time is None:
        load_late_listed(tables, read_manifest(spark, manifest_path), buckets)
    return tables


def loaded_customers(tables: ExtractTables) -> DataFrame:
    """The customer table of the loaded files: status, revenue and the winning row's file and load time."""
    current = tables.current_customers()
    if current is None:
        return tables.spark.createDataFrame(
            [], "customer_id string, customer_status string, total_revenue decimal(10,2), "
            "extract_file string, loaded_at timestamp"
        )
    return current.filter(~F.col(validation.DUPLICATE_KEY)).select(*LOADED_COLUMNS)


def quarantined_rows(tables: ExtractTables) -> DataFrame | None:
    """Rows of loaded files kept out of the table: one row per broken rule, plus every row of a duplicate key."""
    broken = tables.read(tables.quarantine)
    current = tables.current_customers()
    if current is None:
        return broken
    staged = loaded_rows(tables.spark.read.parquet(tables.staged), tables.read(tables.loaded))
    conflicts = current.filter(F.col(validation.DUPLICATE_KEY)).select("customer_id")
    dropped = validation.accepted_rows(staged).join(conflicts, "customer_id", "left_semi")
    dropped = dropped.withColumn(validation.RULE, F.lit(validation.DUPLICATE_KEY))
    return dropped if broken is None else broken.drop("batch", SOURCE).unionByName(dropped)
