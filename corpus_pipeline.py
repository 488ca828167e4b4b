"""From raw documents to a training mixture, in stages that are each written before the next reads them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import contamination, mixing, personal, quality, simhash
from churnlens.llm.jobs import LEVELS, WEIGHTS
from churnlens.llm.tables import read
from churnlens.storage import work_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail or lose too much text."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold passages of the benchmark."""
    return contamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose documents and their epochs for the target mixture."""
    return mixing.mix(docs, LEVELS, WEIGHTS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the mixture."""
    docs = read(spark, folder, "documents")
    place = f"{work_root(spark)}/pipeline/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
