"""Corpus jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.llm import (
    alignment,
    archive,
    contamination,
    extraction,
    infilling,
    licenses,
    mixing,
    personal,
    quality,
    repeats,
    simhash,
    urls,
)
from churnlens.llm.tables import read
from churnlens.storage import work_root

#: Mixture of the corpus: sources are named by their domain and a number, and English gets half of the tokens of each domain.
LEVELS = {
    "domain": "regexp_extract(source, '^[^0-9]*', 0)",
    "lang": "lang",
    "source": "source",
}
WEIGHTS = {"lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether line-first cleaning keeps it."""
    return quality.line_quality(read(spark, folder, "documents"), with_text=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied passages, and a digest of the rest."""
    return repeats.with_digest(repeats.drop_repeats(read(spark, folder, "documents")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, or else by the links between hosts."""
    pages = read(spark, folder, "pages")
    return urls.judge_urls(pages, urls.page_links(pages))


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_pages(read(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and position."""
    return personal.summarise(personal.find_personal_data(read(spark, folder, "documents")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    path = f"{work_root(spark)}/archives/{uuid.uuid4().hex}"
    archive.write_archives(read(spark, folder, "pages"), path)
    return archive.read_archives(spark, path)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return contamination.with_digest(found)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen for the target mixture, with the number of epochs each is read."""
    docs = read(spark, folder, "documents")
    return mixing.mix(docs, LEVELS, WEIGHTS).select("doc_id", "lang", "source", "n_chars", "epochs")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange documents for fill-in-the-middle training, and restore them from what was written."""
    infilled = infilling.infill_documents(read(spark, folder, "documents"))
    return infilling.restore_documents(infilled).drop("restored")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that documents name or whose notice they carry."""
    return licenses.find_licenses(read(spark, folder, "documents")).drop("notices")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return alignment.score_alignments(*alignment.align_tokens(read(spark, folder, "documents")))
