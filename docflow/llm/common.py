"""Helpers shared by the text operators: table access, words, and stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.session import new_run_dir
from docflow.sources.tables import read_table, store

# A word is a run of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
SPACE = "\\x20\\x09-\\x0D"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, folder, "documents")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_hash(text: Column | str = "text") -> Column:
    """A hash that tells rows with the same id, or none, apart by their texts."""
    return F.xxhash64(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def word_array(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.regexp_replace(text, "[\\x09-\\x0D]", " "), " "), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step once to the shared work folder and read it back, so later steps and
    lost executors never repeat it."""
    return store(df, f"{new_run_dir(df.sparkSession, name)}/{name}")


def dealt_out(rows: DataFrame) -> DataFrame:
    """Few aggregated rows dealt out by all their columns. A join by their key then shuffles both
    of its sides, which lets Spark split a key that has very many rows on the other side."""
    return rows.repartition(*rows.columns)


def task_count(spark: SparkSession) -> int:
    """Number of reduce tasks the session plans for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sampled(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``column`` at most, chosen by the hash of ``doc_id``:
    the bounded sample that a classifier is fitted on."""
    chance = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    shares = {r[column]: most / r["count"] for r in rows.groupBy(column).count().collect()}
    keep = F.lit(False)
    for value, share in shares.items():
        keep = keep | ((F.col(column) == F.lit(value)) & (chance < share))
    return rows.filter(keep)
