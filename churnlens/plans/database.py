"""The customer database: one named table and fourteen live report views, open to SQL users.

The table's files are written to a new folder for every load.  The catalog then points the table at
that folder in one step, so readers see either the old rows or the new ones, a failed load changes
nothing, and queries that still read the old files can finish.  Folders of earlier loads are kept;
remove them when no query reads them any more.

The views are stored as SQL and compute their rows from the table whenever they are read.  As with any
table, another session that is already open and has read it before needs ``REFRESH TABLE`` to see a new load.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.report_sql import VIEWS
from churnlens.storage import table_location

NAMESPACE = "customer_data"
TABLE = "customer_churn"
#: Relations that are counted at once.
PARALLEL_COUNTS = 4


def store_customers(enriched: DataFrame, namespace: str = NAMESPACE, table: str = TABLE) -> str:
    """Replace the rows of the named customer table and return its full name.

    The namespace and the table are created if missing.  A table of that name with other columns is
    left alone and raises ``ValueError``.
    """
    spark = enriched.sparkSession
    name = f"{namespace}.{table}"
    path = f"{table_location(spark, namespace)}/{table}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    known = spark.catalog.tableExists(name)
    if known and spark.table(name).dtypes != enriched.dtypes:
        raise ValueError(f"{name} exists with other columns; drop it first")
    enriched.write.parquet(path)
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def define_views(spark: SparkSession, namespace: str = NAMESPACE, table: str = TABLE) -> list[str]:
    """Define the report views over the named table, replacing older definitions, and return their names."""
    for view, statement in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view} AS {statement(f'{namespace}.{table}')}")
    return list(VIEWS)


def build_customer_database(enriched: DataFrame, namespace: str = NAMESPACE, table: str = TABLE) -> DataFrame:
    """Store the customer table, define its views, and list all relations with the size found when read by name."""
    spark = enriched.sparkSession
    store_customers(enriched, namespace, table)
    kinds = {table: "table"} | dict.fromkeys(define_views(spark, namespace, table), "view")

    def describe(name: str) -> tuple[str, str, int, int]:
        relation = spark.table(f"{namespace}.{name}")
        return name, kinds[name], len(relation.columns), relation.count()

    with ThreadPoolExecutor(max_workers=PARALLEL_COUNTS) as pool:
        rows = list(pool.map(describe, kinds))
    return spark.createDataFrame(rows, "relation_name string, relation_type string, column_count int, row_count bigint")


def publish_report_views(enriched: DataFrame, namespace: str = NAMESPACE, table: str = TABLE) -> DataFrame:
    """Store the customer table, define its views, and make them readable by their bare names in this session."""
    spark = enriched.sparkSession
    store_customers(enriched, namespace, table)
    names = define_views(spark, namespace, table)
    for name in names:
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM {namespace}.{name}")
    return spark.createDataFrame([(name,) for name in names], "view_name string")
