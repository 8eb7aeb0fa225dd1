"""Period keys, output names and formats as tables, one row per file name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions import names
from docflow.operators import documents

DEFAULT_RUN_DATE = "2030-01-01"


def month_day_keys(docs: DataFrame) -> DataFrame:
    """The two month-and-day tokens of each document name and their YYYYMMDD keys."""
    named = docs.select("path", names.base_name("path").alias("name"))
    p = names.month_range_parts("name")
    return (
        named.select("path", p["start_token"].alias("start_token"), p["end_token"].alias("end_token"), p["year"].alias("year"))
        .filter(F.col("year") != "")
        .withColumn("start_key", names.month_day_key("start_token", "year"))
        .withColumn("end_key", names.month_day_key("end_token", "year"))
    )


def writer_period_keys(docs: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The exporter's period key of every '.pdf' source, with the run-date fallback."""
    src = documents.pdf_sources(docs).withColumnRenamed("name", "filename")
    key = names.month_range_key("filename")
    return src.select(
        "path", "filename",
        F.coalesce(key, F.lit(names_fallback(run_date))).alias("period_key"),
        key.isNotNull().alias("has_period"),
    )


def names_fallback(run_date: str) -> str:
    d = run_date.replace("-", "")
    return f"{d}_to_{d}"


def match_keys(docs: DataFrame, outputs: DataFrame) -> DataFrame:
    """The reconciler's key of every '.pdf' source name and every output name."""
    src = documents.pdf_sources(docs).select(F.lit("source").alias("folder"), "name")
    out = outputs.select(F.lit("output").alias("folder"), names.base_name("path").alias("name"))
    return src.unionByName(out).withColumn("match_key", names.match_key("name"))


def classify_output_formats(outputs: DataFrame) -> DataFrame:
    """Each output file's format by suffix: json, xml, csv, txt or NULL."""
    named = outputs.select("path", names.base_name("path").alias("name"))
    return named.withColumn("format", names.classify_format("name"))


def year_corrected_periods(docs: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Start and end dates of each dated '.pdf' source's period, with the New Year fix."""
    keyed = writer_period_keys(docs, run_date).filter("has_period")
    dated = names.with_period_dates(keyed, "period_key")
    return dated.select("path", "period_key", *names.PERIOD_COLUMNS)


def period_collisions(docs: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Period keys claimed by several sources, whose period-only files would collide."""
    return (
        writer_period_keys(docs, run_date)
        .groupBy("period_key")
        .agg(F.count(F.lit(1)).alias("n_sources"), F.array_sort(F.collect_set("filename")).alias("sources"))
        .filter(F.col("n_sources") >= 2)
    )


def period_collision_sources(docs: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Long form of :func:`period_collisions`: one row per source whose period key is
    held by two or more sources, with the key's source count.

    Counting is a partial aggregation per key and the count is joined back, so no row
    holds a whole week's sources however many share one key."""
    keyed = writer_period_keys(docs, run_date).select("period_key", "filename")
    shared = keyed.groupBy("period_key").agg(F.count(F.lit(1)).alias("n_sources")).filter(F.col("n_sources") >= 2)
    return keyed.join(shared, "period_key").select("period_key", "filename", "n_sources")


def xml_tags(fields: DataFrame) -> DataFrame:
    """Every field (plus 'filename') with its basic XML tag and the legal tag written to files."""
    all_fields = fields.select("field").unionByName(fields.sparkSession.range(1).select(F.lit("filename").alias("field"))).distinct()
    return all_fields.select(
        "field",
        names.basic_xml_tag("field").alias("reference_tag"),
        names.legal_xml_tag("field").alias("tag"),
    )


# Independent SQL (DuckDB, tables registered as views under their names).
CLASSIFY_OUTPUT_FORMATS_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name,
       CASE WHEN ends_with(path, '.xml') THEN 'xml' WHEN ends_with(path, '.json') THEN 'json'
            WHEN ends_with(path, '.txt') THEN 'txt' WHEN ends_with(path, '.csv') THEN 'csv' END AS format
FROM export_files
"""
