"""From raw documents to a training mix, in stages that each store what they keep.

``STAGES`` names the stages in order. Each takes ``(spark, docs, folder)``, ``folder`` holding
the tables ``labels`` and ``benchmark``, and returns documents with the same columns. ``run``
applies them to the table ``documents``; every stage reads what its predecessor has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.llm import decontamination, near_duplicates, quality_rules, secret_scan, source_mix
from docflow.llm.common import documents, stored
from docflow.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    return quality_rules.good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_duplicates.distinct_documents(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, the secrets in their texts masked."""
    return secret_scan.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
