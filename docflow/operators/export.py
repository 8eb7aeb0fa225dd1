"""Records → flat files: formats, file names, payloads, and export status reports.

An export batch is a set of records (``path``, ``filename``, ``fields``). Its field
list, the distinct field names of the whole batch, is the only thing brought to the
driver, with the first four paths in path order that decide the leading formats.
Everything else is a projection per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions import names, render

DEFAULT_RUN_DATE = "2030-01-01"
# Formats of the first records of a batch in path order; all later records are CSV.
LEADING_FORMATS = ("json", "json", "xml", "xml")
DEFAULT_FORMAT = "csv"


def batch_columns(records: DataFrame) -> tuple[list[str], list[str]]:
    """The batch's fields in code-point order and the XML tags of 'filename' followed
    by those fields (legal and unique). Only the field names reach the driver."""
    written = F.when(F.col("field") == render.RESERVED_FIELD, F.lit(f"{render.RESERVED_FIELD}_2")).otherwise(F.col("field"))
    rows = (
        records.select(F.explode(F.filter(F.map_keys("fields"), lambda k: k.isNotNull())).alias("field"))
        .distinct()
        .select("field", names.legal_xml_tag(written).alias("tag"))
        .orderBy("field")
        .collect()
    )
    fields = [r["field"] for r in rows]
    tags = render.unique_tags([render.RESERVED_FIELD] + [r["tag"] for r in rows])
    return fields, tags


def assign_formats(records: DataFrame) -> DataFrame:
    """``output_file_format`` per record: json for the first two paths, xml for the
    next two, csv for the rest.

    The leading paths are a top-k of four (a bounded partial sort per partition), the
    only rows brought to the driver; every record then gets its format in a projection."""
    leading = [r["path"] for r in records.select("path").orderBy("path").limit(len(LEADING_FORMATS)).collect()]
    fmt = F.lit(DEFAULT_FORMAT)
    for path, leading_fmt in reversed(list(zip(leading, LEADING_FORMATS))):
        fmt = F.when(F.col("path") == F.lit(path), F.lit(leading_fmt)).otherwise(fmt)
    return records.withColumn("output_file_format", fmt)


def with_period_key(records: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return records.withColumn("period_key", names.writer_period_key("filename", run_date))


def period_output_names(formatted: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Period-only names 'timesheets_<period key>.<format>'; records of one week and
    format share a name."""
    keyed = with_period_key(formatted, run_date)
    return keyed.select("path", names.output_file_name("period_key", "output_file_format").alias("output_file_name"))


def with_output_names(formatted: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Collision-free names 'timesheets_<period key>_<md5 of filename>.<format>'."""
    keyed = with_period_key(formatted, run_date)
    return keyed.withColumn(
        "output_file_name", names.source_output_file_name("period_key", "filename", "output_file_format")
    ).drop("period_key")


def _apart(payload) -> Column:
    """``payload(filename, fields)`` as a lambda, which is not compiled with the other expressions of its
    projection: all formats together are too long to be compiled, and every record would be slow."""
    return F.get(F.transform(F.array(F.struct("filename", "fields")), lambda r: payload(r["filename"], r["fields"])), 0)


def render_payloads(formatted: DataFrame, fields: list[str], tags: list[str]) -> DataFrame:
    """Add ``payload``, the record rendered in its ``output_file_format``. Made for batches that are
    mostly CSV, the format of all records but the leading ones."""
    fmt = F.col("output_file_format")
    payload = (
        F.when(fmt == "json", _apart(lambda filename, values: render.json_payload(filename, values, fields)))
        .when(fmt == "xml", _apart(lambda filename, values: render.xml_payload(filename, values, fields, tags)))
        .otherwise(render.csv_payload("fields", fields))
    )
    return formatted.withColumn("payload", payload)


def render_as(records: DataFrame, fmt: str, fields: list[str] | None = None, tags: list[str] | None = None) -> DataFrame:
    """Every record rendered in one format: ``path, payload``."""
    if fields is None:
        fields, tags = batch_columns(records)
    if fmt == "json":
        payload = render.json_payload("filename", "fields", fields)
    elif fmt == "xml":
        payload = render.xml_payload("filename", "fields", fields, tags)
    else:
        payload = render.csv_payload("fields", fields)
    return records.select("path", payload.alias("payload"))


def export_rows(records: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Records with format, collision-free output name and payload, ready to write."""
    fields, tags = batch_columns(records)
    named = with_output_names(assign_formats(records), run_date)
    return render_payloads(named, fields, tags).select(
        "path", "filename", "output_file_name", "output_file_format", "payload")


def split_export_failures(status: DataFrame) -> DataFrame:
    """``ok`` or ``failed`` per record, with the first 500 characters of the error."""
    ok = F.coalesce(F.col("written"), F.lit(False))
    return status.select(
        "path",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        F.when(~ok, F.substring(F.coalesce(F.col("error"), F.lit("not written")), 1, 500)).alias("message"),
    )


def run_report(outcomes: DataFrame, appended: DataFrame, outputs: DataFrame) -> DataFrame:
    """What became of a run's sources (``pdf_source_file_name, export_status``) beside the ledger rows
    that the same run appended: sources per status and format, and how many have their file in ``outputs``."""
    rows = appended.select("pdf_source_file_name", "is_processed", "output_file_format", "output_file_name")
    present = outputs.select(names.base_name("path").alias("output_file_name")).distinct().withColumn("there", F.lit(1))
    joined = outcomes.select("pdf_source_file_name", "export_status").join(rows, "pdf_source_file_name", "left").join(present, "output_file_name", "left")
    return joined.groupBy("export_status", "is_processed", "output_file_format").agg(
        F.count(F.lit(1)).alias("n_sources"), F.count("there").alias("n_with_file"))


def export_summary(status: DataFrame) -> DataFrame:
    """One row: files written per format, failures and the total."""
    ok = F.coalesce(F.col("written"), F.lit(False))
    fmt = F.col("output_file_format")
    return status.agg(
        F.count_if(ok & (fmt == "json")).alias("n_json"),
        F.count_if(ok & (fmt == "xml")).alias("n_xml"),
        F.count_if(ok & (fmt == "csv")).alias("n_csv"),
        F.count_if(~ok).alias("n_failed"),
        F.count(F.lit(1)).alias("n_total"),
    )
