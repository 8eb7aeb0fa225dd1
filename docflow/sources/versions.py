"""Tables that readers change over to together.

A catalog is a folder of commit records. A record names where each of its tables lies, and is
written last, in one piece; readers follow the newest complete record. New tables are built next to
the current ones, so until the record is there, or if the build fails, nothing changes for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.sources import files


def publish(spark: SparkSession, catalog: str, **locations: str) -> None:
    """Make these tables current, all at once. Tables not named here are no longer in the catalog."""
    record = spark.createDataFrame(list(locations.items()), "name string, location string")
    record.coalesce(1).write.parquet(files.new_generation(catalog))


def read_current(spark: SparkSession, catalog: str, *names: str) -> list[DataFrame]:
    """The current tables of these names, all taken from one commit record."""
    record = files.latest_generation(catalog)
    if record is None:
        raise FileNotFoundError(f"nothing is published in {catalog}")
    locations = {r["name"]: r["location"] for r in spark.read.parquet(record).collect()}
    return [spark.read.parquet(locations[name]) for name in names]
