"""Bronze and Silver fed by Structured Streaming, batch by batch, restartable.

Both streams run with an ``availableNow`` trigger: they load everything that has
arrived, record progress in their checkpoint and stop. Each micro-batch is written
by ``foreachBatch`` with an anti join on ``source_file`` against the target tables,
so a batch replayed after a failure writes nothing twice, and files that arrive late
for old weeks load like any other (nothing is dropped for lateness).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.operators import medallion
from docflow.plans.runs import LayerTables, append_bronze, append_silver

BRONZE_SCHEMA = "source_file string, format string, payload string, file_modified timestamp, ingested_at timestamp"


def run_bronze_stream(files: DataFrame, tables: LayerTables, checkpoint: str) -> None:
    """Load a streaming DataFrame of flat-file rows (``path, modification_time,
    length, payload``) into Bronze until the available files are loaded."""
    def load(batch: DataFrame, batch_id: int) -> None:
        append_bronze(batch, tables.bronze)

    query = (
        files.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_silver_stream(spark: SparkSession, tables: LayerTables, checkpoint: str, work_dir: str) -> None:
    """Feed Silver and its error table from the Bronze table read as a stream."""
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(tables.bronze)

    def load(batch: DataFrame, batch_id: int) -> None:
        append_silver(batch, tables, f"{work_dir}/batch-{batch_id}")

    query = (
        bronze.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def flat_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 10000) -> DataFrame:
    """A folder of flat files as a stream of ``export_files`` rows, one per new file;
    a file rewritten later under the same name is not read again."""
    from pyspark.sql import functions as F

    text = (
        spark.readStream.format("text").option("wholetext", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger).load(folder)
    )
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("payload"),
    )


def listing_stream(spark: SparkSession, table_location: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet listing of the output folder (one row per file) read as a stream.
    ``table_location`` may be a folder of Parquet files or a single file.

    Unless limited, one batch takes everything that has arrived: every batch looks up its keys
    in the tables it feeds, so many small batches would read those tables over and over."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    location = table_location.rstrip("/")
    if location.endswith(".parquet"):
        # A one-name glob: the file source then lists the parent folder instead of
        # taking the file itself as its base folder.
        parent, name = location.rsplit("/", 1)
        location = f"{parent}/{{{name}}}"
    return reader.parquet(location)


__all__ = ["BRONZE_SCHEMA", "run_bronze_stream", "run_silver_stream", "flat_file_stream", "listing_stream", "medallion"]
