"""Typed readers.  Schemas are always declared, never inferred."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.schemas import EVENT_SCHEMA, EXTRACT_SCHEMA, MANIFEST_SCHEMA

EXTRACT_TABLE = "subscriber_extract"
MANIFEST_TABLE = "extract_manifest"
EVENTS_TABLE = "subscriber_events"


def table_path(data_dir: str, table: str) -> str:
    """Location of one Parquet table in a data folder laid out as ``<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read extract rows with the wide declared schema.

    CSV extracts keep the empty string distinct from NULL: only an unquoted empty
    field is NULL, matching how the files are written.
    """
    reader = spark.read.schema(EXTRACT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", "\\N").option("emptyValue", "").csv(path)
    return reader.format(fmt).load(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)
