"""Readers of the input tables kept as Parquet in one folder.

``timesheet_docs`` is the raw document folder after the layout decoder ran,
``timesheet_pdfs`` uploaded files with their bytes,
``export_files`` the output folder of flat files (one row per file, with its text),
``processing_ledger`` the append-only processing history, and ``pages`` raw web pages.
Column pruning and filters reach the Parquet scan because every reader is a plain
``spark.read.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def timesheet_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "timesheet_docs")


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "export_files")


def processing_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "processing_ledger")


def timesheet_pdfs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "timesheet_pdfs")


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "pages")


def orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "orders")


def read_if_exists(spark: SparkSession, location: str) -> DataFrame | None:
    """The Parquet table at ``location``, or None when nothing is there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(location)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def store(df: DataFrame, location: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``location`` (one job) and return the stored table.

    Used to cut lineage: later actions read the stored rows instead of recomputing
    them, so a lost executor never re-runs the upstream work."""
    df.write.mode(mode).parquet(location)
    return df.sparkSession.read.parquet(location)
