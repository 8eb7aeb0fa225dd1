"""Exact duplicates, found by a stream that remembers every text it has seen.

Texts are equal if they are identical once A to Z are lower-cased; a null text is an empty one.

1. The table is read as a stream. Its state is kept on disk, by a 64-bit digest and without expiry:
   how many rows had this digest, and the id and place (file and row) of the one to keep. Texts
   themselves are neither moved nor kept. A later run with the same folder goes on where the last
   one stopped.
2. Where a digest has several rows, their whole texts are compared. A bitmap of fixed size picks
   these rows during a scan, so other texts stay where they are; a row picked needlessly is only
   compared needlessly. Each distinct text of a digest is a group of its own.
3. Rows find their group by the digest and the SHA-256 of their text together.

Of equal texts the row with the largest id stays (rows without an id come last, ties go to the
later place), so the result does not depend on the order in which rows arrive.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import dealt_out, stored
from docflow.session import new_run_dir
from docflow.sources.tables import table_path
from docflow.streaming.layers import listing_stream

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Reserving disk ahead of need takes 4 MB for each part of the state, however little it holds.
RESERVE = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
ROW = "struct<id:long,file:string,at:long>"
FILES_PER_BATCH = 1000
# The bitmap of digests with several rows has this many words of 64 bits.
BITMAP_WORDS = 1 << 18


def short_digest(body: bytes) -> int:
    return xxhash.xxh64_intdigest(body) - (1 << 63)


def with_digests(docs: DataFrame, digest=short_digest, bodies: bool = False) -> DataFrame:
    """``row`` (id and place), ``digest``, ``sha256`` and, if asked for, the lower-cased ``body``."""
    def run(batches):
        for batch in batches:
            texts = [(t or b"").lower() for t in batch.column(3).cast(pa.binary()).to_pylist()]
            columns = [pa.StructArray.from_arrays(batch.columns[:3], ["id", "file", "at"]), pa.array([digest(t) for t in texts], pa.int64()),
                       pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()), pa.array(texts, pa.binary())]
            yield pa.record_batch(columns[:3 + bodies], names=["row", "digest", "sha256", "body"][:3 + bodies])
    placed = docs.select(F.col("doc_id").cast("long"), "_metadata.file_path", "_metadata.row_index", F.col("text").cast("string"))
    return placed.mapInArrow(run, f"row {ROW}, digest long, sha256 string" + ", body binary" * bodies)


def remember(stream: DataFrame, folder: str, digest=short_digest) -> DataFrame:
    """Take in the rows of ``stream`` that ``folder`` has not seen yet: ``digest, keep, n`` of every
    digest so far, ``keep`` being the row to keep and ``n`` the number of rows."""
    spark = stream.sparkSession
    seen = with_digests(stream, digest).groupBy("digest").agg(F.count("*").alias("n"), F.max("row").alias("keep"))

    def save(changed: DataFrame, number: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    before = {name: spark.conf.get(name, None) for name in (PROVIDER, RESERVE)}
    spark.conf.set(PROVIDER, DISK_STATE)
    spark.conf.set(RESERVE, "false")
    try:
        (seen.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{folder}/state")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    changes = spark.read.schema(f"digest long, n long, keep {ROW}").parquet(f"{folder}/changes")
    return changes.groupBy("digest").agg(F.max(F.struct("n", "keep")).alias("last")).select("digest", "last.keep", "last.n")


def _bit(digest: Column) -> tuple[Column, Column]:
    """The word of the bitmap that a digest falls into, and its bit there."""
    place = F.pmod(digest, F.lit(64)).cast("int")
    return F.pmod(F.shiftright(digest, 6), F.lit(BITMAP_WORDS)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), place)


def compared_texts(docs: DataFrame, several: DataFrame, digest=short_digest) -> DataFrame:
    """``digest, sha256, keep, n`` of every distinct text whose digest is in ``several``, and of some others."""
    word, bit = _bit(F.col("digest"))
    bitmap = several.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    picked = with_digests(docs, digest, bodies=True).withColumn("word", word).join(F.broadcast(bitmap), "word").filter(F.col("bits").bitwiseAND(bit) != 0)
    return picked.groupBy("digest", "sha256", "body").agg(F.count("*").alias("n"), F.max("row").alias("keep")).drop("body")


def exact_duplicates(spark: SparkSession, location: str, folder: str | None = None, files_per_batch: int = FILES_PER_BATCH, digest=short_digest) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256``, one row per row of the Parquet table at
    ``location``, of which ``doc_id`` and ``text`` are read. ``folder`` holds what the stream
    remembers and defaults to a new one. An empty table gives no rows."""
    folder = folder or new_run_dir(spark, "exact-duplicates")
    docs = spark.read.parquet(location)
    schema = docs.select("doc_id", "text").schema
    several = remember(listing_stream(spark, location, schema, files_per_batch), folder, digest).filter("n > 1").select("digest")
    groups = stored(compared_texts(docs, several, digest).filter("n > 1"), "groups")
    found = with_digests(docs, digest).join(dealt_out(groups), ["digest", "sha256"], "left")
    alone = F.col("keep").isNull()
    return found.select(
        F.col("row.id").alias("doc_id"), F.when(alone, F.col("row.id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (alone | F.col("row").eqNullSafe(F.col("keep"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents in ``folder``."""
    return exact_duplicates(spark, table_path(folder, "documents"))
