"""Where jobs keep the tables and stream checkpoints they write.

Everything lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so executors and a restarted application see the same
tables.  Only a local-mode session without that setting gets a private folder,
made once per application.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_ROOT_KEY = "churnlens.workRoot"


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables, quarantine and stream checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/churnlens"
    own = spark.conf.get(_ROOT_KEY, None)
    if own:
        return own
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        root = current.rstrip("/") + "/churnlens"
    elif sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="churnlens-")
        sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        root = "file://" + folder
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.conf.set(_ROOT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable; it writes into the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = work_root(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root + "/checkpoints")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_location(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/tables/{name}"


def stream_location(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/streams/{name}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace table ``name`` with the rows of ``df`` and return a read of it."""
    spark = df.sparkSession
    path = table_location(spark, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, name))


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        spark.read.parquet(table_location(spark, name)).schema
    except Exception:
        return False
    return True
