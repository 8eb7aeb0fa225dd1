"""Folders of files: list them, read flat files, and write one named file per row.

Writing runs on the executors through ``mapInPandas``: each task writes its rows'
payloads with a ``pyarrow`` file system (local disk, HDFS or an object store,
chosen by the folder's URI), first under a temporary name and then moved into
place, so a retried or lost task never leaves a partial file behind. Each task has a
hidden folder of its own for that: tasks creating files in one folder wait for each other.
The write is idempotent per name, which is what makes task retries and job restarts safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions import names

FLAT_FILES_SCHEMA = "path string, modification_time timestamp, length bigint, payload string"
WRITE_STATUS_SCHEMA = "output_file_name string, path string, n_bytes bigint, written boolean, error string"
ERROR_MESSAGE_LIMIT = 500


def resolved(location: str) -> str:
    """``location`` as Spark resolves it: a path without a scheme lies in the cluster's default
    file system, not on the disk of whichever machine opens it."""
    spark = SparkSession.getActiveSession()
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _filesystem(folder: str):
    """The file system of a resolved location, and the path in it."""
    import pyarrow.fs as pafs

    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


def _file_writer(folder: str):
    """A ``mapInPandas`` function writing ``payload`` to ``folder/output_file_name``."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = _filesystem(folder)
        root = root.rstrip("/")
        own = f"{root}/.writing-{uuid.uuid4().hex}"
        fs.create_dir(own, recursive=True)
        try:
            for batch in batches:
                out = []
                for name, path, payload in zip(batch["output_file_name"], batch["path"], batch["payload"]):
                    data = ("" if payload is None else payload).encode("utf-8")
                    try:
                        if not name or "/" in name:
                            raise ValueError(f"invalid output file name: {name!r}")
                        with fs.open_output_stream(f"{own}/file") as stream:
                            stream.write(data)
                        fs.move(f"{own}/file", f"{root}/{name}")
                        out.append((name, path, len(data), True, None))
                    except Exception as exc:
                        out.append((name, path, len(data), False, f"{type(exc).__name__}: {exc}"[:ERROR_MESSAGE_LIMIT]))
                yield pd.DataFrame(out, columns=["output_file_name", "path", "n_bytes", "written", "error"])
        finally:
            fs.delete_dir(own)

    return write


def write_payloads(rows: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's ``payload`` to ``folder/<output_file_name>``; one status
    row per input row. Names must be unique (see :func:`write_named_files`)."""
    return rows.select("output_file_name", "path", "payload").mapInPandas(_file_writer(resolved(folder)), WRITE_STATUS_SCHEMA)


def one_row_per_name(rows: DataFrame) -> DataFrame:
    """One row per ``output_file_name``: the row with the greatest ``path``.

    A hash aggregation on the name with a partial ``max_by`` on each map side, so a
    name shared by many rows is reduced before the shuffle."""
    best = F.max_by(F.struct("path", "payload"), F.col("path"))
    return rows.groupBy("output_file_name").agg(best.alias("w")).select("output_file_name", "w.path", "w.payload")


def write_named_files(rows: DataFrame, folder: str) -> DataFrame:
    """Write one file per distinct name (the greatest path wins); lazy status rows
    ``output_file_name, path, n_bytes, written``."""
    return write_payloads(one_row_per_name(rows), folder).drop("error")


def exists(location: str) -> bool:
    """True when a file or folder is at ``location``."""
    import pyarrow.fs as pafs

    fs, path = _filesystem(resolved(location))
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file directly in ``folder``: path, name, length, modification_time.

    File contents are not read: the binary-file source only loads ``content`` when it
    is selected."""
    listed = spark.read.format("binaryFile").load(folder).select(
        "path", "length", F.col("modificationTime").alias("modification_time"))
    listed = listed.unionByName(_empty_files(spark, folder))
    return listed.select("path", names.base_name("path").alias("name"), "length", "modification_time")


def _empty_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Zero-byte files directly in ``folder`` (Spark's file scan skips them), from the
    file system's metadata listing: path, length, modification_time."""
    import fnmatch

    import pyarrow.fs as pafs

    folder = resolved(folder)
    fs, root = _filesystem(folder)
    prefix = folder[: len(folder) - len(root)] if folder.endswith(root) else ""
    rows = []
    for info in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True)):
        hidden = info.base_name.startswith((".", "_"))
        if info.type == pafs.FileType.File and info.size == 0 and not hidden:
            if glob is None or fnmatch.fnmatchcase(info.base_name, glob):
                rows.append((prefix + info.path, 0, info.mtime))
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp")


def read_flat_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The flat files of ``folder`` as ``export_files`` rows: path, modification_time,
    length and payload (each file's whole text). A folder not there yet has none."""
    if not exists(folder):
        return spark.createDataFrame([], FLAT_FILES_SCHEMA)
    text = spark.read.format("text").option("wholetext", "true").load(folder)
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").alias("payload"),
    )


DECODED_SCHEMA = "path string, modification_time timestamp, length bigint, parsed_content string, decode_error string"


def read_documents(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The files of a document folder as binary rows: path, modification_time, length,
    content. ``glob`` restricts the names (``pathGlobFilter``); empty files are kept."""
    reader = spark.read.format("binaryFile")
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    found = reader.load(folder).select(
        "path", F.col("modificationTime").alias("modification_time"), "length", "content")
    empty = _empty_files(spark, folder, glob).select(
        "path", "modification_time", "length", F.lit(b"").cast("binary").alias("content"))
    return found.unionByName(empty)


def decode_documents(binary: DataFrame, decoder, error_limit: int = ERROR_MESSAGE_LIMIT) -> DataFrame:
    """Run ``decoder(bytes) -> str`` (the layout decoder's JSON text) once per document,
    on the executors, keeping a decoder error per document instead of failing the job.

    Returns rows shaped like ``timesheet_docs``. Store the result (it is what the
    later steps parse) so a second action does not call the decoder again."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, errors = [], []
            for content in batch["content"]:
                try:
                    texts.append(decoder(bytes(content) if content is not None else b""))
                    errors.append(None)
                except Exception as exc:
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}"[:error_limit])
            yield pd.DataFrame({
                "path": batch["path"], "modification_time": batch["modification_time"], "length": batch["length"],
                "parsed_content": texts, "decode_error": errors,
            })

    return binary.select("path", "modification_time", "length", "content").mapInPandas(decode, DECODED_SCHEMA)


GENERATION_PREFIX = "gen="


def new_generation(location: str) -> str:
    """A new, time-ordered generation folder under ``location`` (not created yet)."""
    from datetime import datetime, timezone

    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{location.rstrip('/')}/{GENERATION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def generations(location: str) -> list[str]:
    """The complete generations under ``location`` (those holding ``_SUCCESS``), newest first.

    What belongs together is written as one generation, so readers see all of it or nothing,
    and earlier generations are left in place."""
    import pyarrow.fs as pafs

    fs, root = _filesystem(resolved(location))
    names_found = sorted(
        (i.base_name for i in fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
         if i.type == pafs.FileType.Directory and i.base_name.startswith(GENERATION_PREFIX)),
        reverse=True,
    )
    complete = fs.get_file_info([f"{root.rstrip('/')}/{name}/_SUCCESS" for name in names_found])
    return [f"{location.rstrip('/')}/{name}" for name, mark in zip(names_found, complete) if mark.type == pafs.FileType.File]


def latest_generation(location: str) -> str | None:
    """The newest complete generation under ``location``, or None."""
    return next(iter(generations(location)), None)
