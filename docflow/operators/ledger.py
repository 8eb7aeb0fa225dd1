"""The processing ledger and the reconciliation of sources against output files.

The ledger is an append-only Parquet table with a fixed schema: one row per source
looked at in a run. Its current state is the latest row per source name. Matching
sources to outputs is a set-based equi-join on a key (the period key, or the MD5 of
the source name inside an output name); rows without a key bypass the join, so they
can never pile up in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from docflow.functions import names
from docflow.operators import documents
from docflow.sources.tables import read_if_exists

LEDGER_SCHEMA = StructType([
    StructField("pdf_source_file_name", StringType(), False),
    StructField("is_processed", StringType(), False),
    StructField("output_file_name", StringType(), True),
    StructField("output_file_format", StringType(), True),
    StructField("processing_timestamp", TimestampType(), False),
    StructField("error_message", StringType(), True),
])
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA]
REQUIRED_COLUMNS = [f.name for f in LEDGER_SCHEMA if not f.nullable]
NO_MATCH_MESSAGE = "No matching output file found (PDF date: "
ERROR_MESSAGE_LIMIT = 500
DEFAULT_RUN_TS = "2030-01-01 00:00:00"


class LedgerSchemaError(ValueError):
    """The ledger table's columns or types differ from the fixed schema."""


def check_schema(df: DataFrame) -> DataFrame:
    """Fail, naming the column, when ``df`` lacks a ledger column, has an extra one or a
    different type. Returns the columns in schema order."""
    actual = {f.name: f.dataType for f in df.schema}
    for f in LEDGER_SCHEMA:
        if f.name not in actual:
            raise LedgerSchemaError(f"ledger column {f.name} is missing")
        if actual[f.name] != f.dataType:
            raise LedgerSchemaError(
                f"ledger column {f.name} has type {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    extra = [c for c in actual if c not in LEDGER_COLUMNS]
    if extra:
        raise LedgerSchemaError(f"ledger column {extra[0]} is not in the ledger schema")
    return df.select(*LEDGER_COLUMNS)


def refuse_nulls(df: DataFrame) -> DataFrame:
    """Rows pass unchanged; a NULL in a required column fails the job that reads them."""
    complete = F.lit(True)
    for c in reversed(REQUIRED_COLUMNS):
        complete = F.when(F.col(c).isNull(), F.raise_error(F.lit(f"ledger column {c} holds NULL")).cast("boolean")).otherwise(complete)
    # A filter is evaluated even where no column is read, as in a count.
    return df.filter(complete)


def _read_existing(spark: SparkSession, location: str) -> DataFrame | None:
    return read_if_exists(spark, location)


def ensure_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Create the ledger empty when missing; validate an existing one, never alter it."""
    df = _read_existing(spark, location)
    if df is None:
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(location)
        df = spark.read.parquet(location)
    return check_schema(df)


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Every ledger row, schema validated; NULLs in required columns fail the read."""
    df = _read_existing(spark, location)
    if df is None:
        raise LedgerSchemaError(f"no ledger table at {location}")
    return refuse_nulls(check_schema(df))


def append_ledger(rows: DataFrame, location: str) -> None:
    """Append a run's rows in one write job. A NULL name, status or timestamp fails the
    job before its commit, so the ledger keeps its earlier rows only."""
    refuse_nulls(check_schema(rows)).write.mode("append").parquet(location)


def current_state(ledger: DataFrame) -> DataFrame:
    """The latest row per source name: greatest timestamp, then 'Y' before 'N', then the
    greatest output name and message (NULL lowest); ``n_rows`` counts all its rows."""
    order = F.struct(
        F.col("processing_timestamp"), (F.col("is_processed") == "Y"), F.col("output_file_name"),
        F.col("error_message"), F.col("output_file_format"),
    )
    return (
        ledger.groupBy("pdf_source_file_name")
        .agg(F.max_by(F.struct(*LEDGER_COLUMNS[1:]), order).alias("r"), F.count(F.lit(1)).alias("n_rows"))
        .select("pdf_source_file_name", *[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS[1:]], "n_rows")
    )


def state_counts(ledger: DataFrame) -> DataFrame:
    """Sources per current status and output format; repeated rows never count a source twice."""
    return current_state(ledger).groupBy("is_processed", "output_file_format").agg(F.count(F.lit(1)).alias("n"))


def state_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """:func:`state_counts` of two moments side by side, 0 where a state has no source."""
    none = F.lit(0).cast("bigint")
    keys = ["is_processed", "output_file_format"]
    both = before.select(*keys, F.col("n").alias("b"), none.alias("a")).unionByName(after.select(*keys, none.alias("b"), F.col("n").alias("a")))
    return both.groupBy(*keys).agg(F.sum("b").alias("n_before"), F.sum("a").alias("n_after"))


def processing_backlog(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per week: sources that arrived, were processed for the first time, and were pending at its end.

    Only one row per week of the calendar is left when weeks are put in order."""
    done = ledger.filter(F.col("is_processed") == "Y").groupBy(F.col("pdf_source_file_name").alias("name")).agg(F.min("processing_timestamp").alias("first"))
    sources = docs.select(names.base_name("path").alias("name"), "modification_time").filter(names.has_suffix("name")).join(done, "name", "left")

    def week(moment: Column) -> Column:
        return F.trunc(moment.cast("date"), "week")
    finished = F.when(F.col("first").isNotNull(), F.greatest("first", "modification_time"))
    events = sources.select(F.inline(F.array(
        F.struct(week(F.col("modification_time")).alias("week_start"), F.lit(1).alias("a"), F.lit(0).alias("p")),
        F.struct(week(finished).alias("week_start"), F.lit(0).alias("a"), F.lit(1).alias("p"))))).filter("week_start is not null")
    counts = events.groupBy("week_start").agg(F.sum("a").alias("n_arrived"), F.sum("p").alias("n_processed"))
    weeks = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).filter("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    filled = weeks.join(counts, "week_start", "left").fillna(0, ["n_arrived", "n_processed"])
    upto = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("week_start", "n_arrived", "n_processed", F.sum(F.col("n_arrived") - F.col("n_processed")).over(upto).alias("n_pending"))


def output_usage(outputs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every output file with the number of sources whose current 'Y' row names it."""
    used = current_state(ledger).filter(F.col("is_processed") == "Y").groupBy("output_file_name").agg(F.count(F.lit(1)).alias("n"))
    named = outputs.select(names.base_name("path").alias("output_file_name"), names.classify_format("path").alias("output_file_format"))
    return named.join(used, "output_file_name", "left").select(
        "output_file_name", "output_file_format", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_sources"))


def audit_trail(docs: DataFrame, ledger: DataFrame, outputs: DataFrame, layers: DataFrame) -> DataFrame:
    """One row per source that the folder or the ledger knows: its status, the file written for it,
    and the layer table (``layers``: ``source_file, layer``) that took the file in.

    A trail is broken when a processed source has no file, or a file's source isn't processed."""
    present = documents.pdf_sources(docs).select(F.col("name").alias("source_name")).distinct().withColumn("here", F.lit(True))
    states = current_state(ledger).select(F.col("pdf_source_file_name").alias("source_name"), F.col("is_processed").alias("ledger_status"))
    known = present.join(states, "source_name", "full").withColumn("h", F.md5("source_name"))
    placed = layers.select(names.base_name("source_file").alias("output_file_name"), "layer")
    traced = known.join(outputs_by_source(outputs).select("h", "output_file_name"), "h", "left").join(placed, "output_file_name", "left")
    processed, written = F.coalesce(F.col("ledger_status") == "Y", F.lit(False)), F.col("output_file_name").isNotNull()
    return traced.select("source_name", F.coalesce("here", F.lit(False)).alias("in_folder"), "ledger_status", "output_file_name", "layer",
                         (processed != written).alias("broken"))


def status_counts(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("is_processed").count().orderBy("is_processed")


def status_by_format(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("is_processed", "output_file_format").count().orderBy(
        F.col("is_processed").asc_nulls_first(), F.col("output_file_format").asc_nulls_first())


def failed_documents(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("is_processed") == "N").select("pdf_source_file_name", "error_message", "processing_timestamp")


def first_processed(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest successful rows (a top-k: partial sort per partition, then merge)."""
    order = [F.col("processing_timestamp"), F.col("pdf_source_file_name"), F.col("output_file_name").asc_nulls_first(),
             F.col("output_file_format").asc_nulls_first(), F.col("error_message").asc_nulls_first()]
    top = ledger.filter(F.col("is_processed") == "Y").orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "pdf_source_file_name", "output_file_name", "output_file_format", "processing_timestamp",
    )


def duplicate_appends(ledger: DataFrame) -> DataFrame:
    """Groups of rows identical in all six columns (NULLs equal), with their size."""
    return ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)


def ledger_report(ledger: DataFrame) -> DataFrame:
    """One row over the current state: sources, processed, pending, processed per format."""
    cur = current_state(ledger)
    y = F.col("is_processed") == "Y"
    return cur.agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.count_if(y).alias("n_processed"),
        F.count_if(F.col("is_processed") == "N").alias("n_pending"),
        F.count_if(y & (F.col("output_file_format") == "json")).alias("n_json"),
        F.count_if(y & (F.col("output_file_format") == "xml")).alias("n_xml"),
        F.count_if(y & (F.col("output_file_format") == "csv")).alias("n_csv"),
    )


def pending_documents(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """'.pdf' sources with no 'Y' row, and how many 'N' rows each has."""
    stats = ledger.groupBy(F.col("pdf_source_file_name").alias("name")).agg(
        F.max((F.col("is_processed") == "Y").cast("int")).alias("has_y"),
        F.count_if(F.col("is_processed") == "N").alias("n_failures"),
    )
    return (
        documents.pdf_sources(docs).join(stats, "name", "left")
        .filter(F.coalesce(F.col("has_y"), F.lit(0)) == 0)
        .select("path", "name", F.coalesce(F.col("n_failures"), F.lit(0)).cast("bigint").alias("n_failures"))
    )


def output_names(outputs: DataFrame) -> DataFrame:
    return outputs.select("path", names.base_name("path").alias("name"))


def missing_output_files(ledger: DataFrame, outputs: DataFrame) -> DataFrame:
    """Sources whose current row is 'Y' but whose output file is gone."""
    cur = current_state(ledger).filter(F.col("is_processed") == "Y")
    present = output_names(outputs).select(F.col("name").alias("output_file_name"))
    return cur.join(present, "output_file_name", "left_anti").select(
        "pdf_source_file_name", "output_file_name", "processing_timestamp")


def ledger_missing_sources(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Ledger sources whose name is in no document path any more."""
    present = docs.select(names.base_name("path").alias("pdf_source_file_name"))
    return current_state(ledger).join(present, "pdf_source_file_name", "left_anti").select(
        "pdf_source_file_name", "is_processed", "processing_timestamp")


def list_files(docs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Both folders, one level deep, every file including empty ones."""
    def part(df, folder):
        return df.select(F.lit(folder).alias("folder"), "path", names.base_name("path").alias("name"), "length")
    return part(docs, "source").unionByName(part(outputs, "output"))


def _join_keyed(left: DataFrame, right: DataFrame, key: str, how: str, fill: dict) -> DataFrame:
    """``left`` joined to ``right`` on ``key``; left rows whose key is NULL skip the
    shuffle and come back with ``fill`` values, as an outer or anti join would give them."""
    keyed = left.filter(F.col(key).isNotNull()).join(right, key, how)
    unkeyed = left.filter(F.col(key).isNull())
    for c, v in fill.items():
        unkeyed = unkeyed.withColumn(c, v)
    return keyed.unionByName(unkeyed.select(*keyed.columns))


def flat_outputs(outputs: DataFrame) -> DataFrame:
    """Output files the reconciler reads: names ending in .json, .xml or .csv."""
    named = output_names(outputs).withColumn("format", names.classify_format("name"))
    return named.filter(F.col("format").isin(*names.OUTPUT_FORMATS))


def best_output_per_period(outputs: DataFrame) -> DataFrame:
    """One output per period key: csv over xml over json, then the greatest name."""
    keyed = flat_outputs(outputs).withColumn("match_key", names.match_key("name")).filter(F.col("match_key").isNotNull())
    return keyed.groupBy("match_key").agg(
        F.max_by(F.struct(F.col("name").alias("n"), F.col("format").alias("f")),
                 F.struct(names.format_priority("format"), F.col("name"))).alias("best"),
        F.count(F.lit(1)).alias("n_candidates"),
    ).select("match_key", F.col("best.n").alias("output_file_name"), F.col("best.f").alias("output_file_format"), "n_candidates")


def reconcile_by_period(docs: DataFrame, outputs: DataFrame, best: DataFrame | None = None) -> DataFrame:
    """Every '.pdf' source left-joined to the output of its period; a NULL key never matches."""
    if best is None:
        best = best_output_per_period(outputs)
    src = documents.pdf_sources(docs).select("name", names.match_key("name").alias("match_key"))
    right = best.select("match_key", "output_file_name", "output_file_format")
    return _join_keyed(src, right, "match_key", "left", {
        "output_file_name": F.lit(None).cast("string"), "output_file_format": F.lit(None).cast("string")})


def outputs_by_source(outputs: DataFrame) -> DataFrame:
    """Output files grouped by the source-name MD5 in their names: the preferred file
    (csv, xml, json, then greatest name) and the number of files."""
    hashed = flat_outputs(outputs).withColumn("h", names.source_hash_of_output("name")).filter(F.col("h").isNotNull())
    return hashed.groupBy("h").agg(
        F.max_by(F.struct(F.col("name").alias("n"), F.col("format").alias("f")),
                 F.struct(names.format_priority("format"), F.col("name"))).alias("best"),
        F.count(F.lit(1)).alias("n_matches"),
    ).select("h", F.col("best.n").alias("output_file_name"), F.col("best.f").alias("output_file_format"), "n_matches")


def reconcile_by_source(docs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every '.pdf' source matched to the file written for it (MD5 of its name)."""
    src = documents.pdf_sources(docs).select("name", F.md5("name").alias("h"))
    return (
        src.join(outputs_by_source(outputs), "h", "left")
        .select("name", "output_file_name", "output_file_format",
                F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"))
    )


def match_summary(best: DataFrame, reconciled: DataFrame) -> DataFrame:
    periods = best.agg(F.count(F.lit(1)).alias("n_output_periods"))
    matched = reconciled.agg(
        F.count_if(F.col("output_file_name").isNotNull()).alias("n_matched"),
        F.count_if(F.col("output_file_name").isNull()).alias("n_unmatched"),
        F.count(F.lit(1)).alias("n_sources"),
    )
    return _one_row(periods, matched)


def _one_row(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side of two one-row summaries (a join on a constant key of one row each)."""
    return a.withColumn("_k", F.lit(1)).join(b.withColumn("_k", F.lit(1)), "_k").drop("_k")


def no_match_message(key: Column) -> Column:
    return F.concat(F.lit(NO_MATCH_MESSAGE), F.coalesce(key, F.lit("unknown")), F.lit(")"))


def run_timestamp(run_ts: str) -> Column:
    return F.to_timestamp(F.lit(run_ts))


def period_ledger_rows(reconciled: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows of a reconciliation by period: 'Y' with the file, or 'N' with the reason."""
    matched = F.col("output_file_name").isNotNull()
    return reconciled.select(
        F.col("name").alias("pdf_source_file_name"),
        F.when(matched, "Y").otherwise("N").alias("is_processed"),
        "output_file_name", "output_file_format",
        run_timestamp(run_ts).alias("processing_timestamp"),
        F.when(~matched, no_match_message(F.col("match_key"))).alias("error_message"),
    )


def source_ledger_rows(docs: DataFrame, matches: DataFrame, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Ledger rows of a reconciliation by source; unmatched sources carry the decoder's
    error when there is one, else the no-match message with their period key."""
    src = docs.select(names.base_name("path").alias("name"), "decode_error").filter(names.has_suffix("name", (".pdf",)))
    joined = src.join(matches.select("name", "output_file_name", "output_file_format"), "name", "left")
    matched = F.col("output_file_name").isNotNull()
    reason = F.coalesce(F.substring("decode_error", 1, ERROR_MESSAGE_LIMIT), no_match_message(names.match_key("name")))
    return joined.select(
        F.col("name").alias("pdf_source_file_name"),
        F.when(matched, "Y").otherwise("N").alias("is_processed"),
        "output_file_name", "output_file_format",
        run_timestamp(run_ts).alias("processing_timestamp"),
        F.when(~matched, reason).alias("error_message"),
    )


def output_counts(outputs: DataFrame) -> DataFrame:
    """Files present per format (NULL format as 'other') plus a 'total' row."""
    fmt = F.coalesce(names.classify_format(names.base_name("path")), F.lit("other"))
    return (
        outputs.select(fmt.alias("format"))
        .rollup("format").agg(F.count(F.lit(1)).alias("n"), F.grouping("format").alias("g"))
        .select(F.when(F.col("g") == 1, "total").otherwise(F.col("format")).alias("format"), "n")
    )


def orphan_outputs(docs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Flat files written for no '.pdf' source now in the document folder."""
    outs = flat_outputs(outputs).withColumn("h", names.source_hash_of_output("name"))
    src = documents.pdf_sources(docs).select(F.md5("name").alias("h")).distinct()
    orphans = _join_keyed(outs, src, "h", "left_anti", {})
    return orphans.select("path", "name", names.match_key("name").alias("match_key"), "format")


# Independent SQL (DuckDB, tables registered as views under their names) stating what
# the ledger reports return; the tests compare each report with it.

_CURRENT_STATE_CTE = """
WITH ranked AS (
  SELECT *,
    count(*) OVER (PARTITION BY pdf_source_file_name) AS n_rows,
    row_number() OVER (PARTITION BY pdf_source_file_name
      ORDER BY processing_timestamp DESC, (is_processed = 'Y') DESC,
               output_file_name DESC NULLS LAST, error_message DESC NULLS LAST,
               output_file_format DESC NULLS LAST) AS rn
  FROM processing_ledger),
current_state AS (
  SELECT pdf_source_file_name, is_processed, output_file_name, output_file_format,
         processing_timestamp, error_message, n_rows
  FROM ranked WHERE rn = 1)
"""

CURRENT_STATE_SQL = _CURRENT_STATE_CTE + "SELECT * FROM current_state"

LEDGER_REPORT_SQL = _CURRENT_STATE_CTE + """
SELECT count(*) AS n_sources,
       count(*) FILTER (WHERE is_processed = 'Y') AS n_processed,
       count(*) FILTER (WHERE is_processed = 'N') AS n_pending,
       count(*) FILTER (WHERE is_processed = 'Y' AND output_file_format = 'json') AS n_json,
       count(*) FILTER (WHERE is_processed = 'Y' AND output_file_format = 'xml') AS n_xml,
       count(*) FILTER (WHERE is_processed = 'Y' AND output_file_format = 'csv') AS n_csv
FROM current_state
"""

STATUS_COUNTS_SQL = """
SELECT is_processed, count(*) AS count FROM processing_ledger
GROUP BY is_processed ORDER BY is_processed
"""

STATUS_BY_FORMAT_SQL = """
SELECT is_processed, output_file_format, count(*) AS count FROM processing_ledger
GROUP BY is_processed, output_file_format
ORDER BY is_processed NULLS FIRST, output_file_format NULLS FIRST
"""

FAILED_DOCUMENTS_SQL = """
SELECT pdf_source_file_name, error_message, processing_timestamp
FROM processing_ledger WHERE is_processed = 'N'
"""

FIRST_PROCESSED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY processing_timestamp, pdf_source_file_name,
         output_file_name NULLS FIRST, output_file_format NULLS FIRST, error_message NULLS FIRST) AS INTEGER) AS rank,
       pdf_source_file_name, output_file_name, output_file_format, processing_timestamp
FROM processing_ledger WHERE is_processed = 'Y'
ORDER BY rank LIMIT 10
"""

DUPLICATE_APPENDS_SQL = """
SELECT pdf_source_file_name, is_processed, output_file_name, output_file_format,
       processing_timestamp, error_message, count(*) AS n_copies
FROM processing_ledger
GROUP BY pdf_source_file_name, is_processed, output_file_name, output_file_format,
         processing_timestamp, error_message
HAVING count(*) >= 2
"""

PENDING_DOCUMENTS_SQL = """
WITH src AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM timesheet_docs)
SELECT s.path, s.name,
       (SELECT count(*) FROM processing_ledger l
        WHERE l.pdf_source_file_name = s.name AND l.is_processed = 'N') AS n_failures
FROM src s
WHERE ends_with(s.name, '.pdf')
  AND NOT EXISTS (SELECT 1 FROM processing_ledger l
                  WHERE l.pdf_source_file_name = s.name AND l.is_processed = 'Y')
"""

MISSING_OUTPUT_FILES_SQL = _CURRENT_STATE_CTE + """
SELECT pdf_source_file_name, output_file_name, processing_timestamp
FROM current_state c
WHERE is_processed = 'Y'
  AND NOT EXISTS (SELECT 1 FROM export_files e
                  WHERE regexp_extract(e.path, '([^/]*)$', 1) = c.output_file_name)
"""

LEDGER_MISSING_SOURCES_SQL = _CURRENT_STATE_CTE + """
SELECT pdf_source_file_name, is_processed, processing_timestamp
FROM current_state c
WHERE NOT EXISTS (SELECT 1 FROM timesheet_docs d
                  WHERE regexp_extract(d.path, '([^/]*)$', 1) = c.pdf_source_file_name)
"""

LIST_FILES_SQL = """
SELECT 'source' AS folder, path, regexp_extract(path, '([^/]*)$', 1) AS name, length FROM timesheet_docs
UNION ALL
SELECT 'output' AS folder, path, regexp_extract(path, '([^/]*)$', 1) AS name, length FROM export_files
"""

OUTPUT_COUNTS_SQL = """
WITH f AS (
  SELECT CASE WHEN ends_with(path, '.xml') THEN 'xml' WHEN ends_with(path, '.json') THEN 'json'
              WHEN ends_with(path, '.txt') THEN 'txt' WHEN ends_with(path, '.csv') THEN 'csv'
              ELSE 'other' END AS format
  FROM export_files)
SELECT format, count(*) AS n FROM f GROUP BY format
UNION ALL
SELECT 'total' AS format, count(*) AS n FROM export_files
"""

RECONCILE_BY_SOURCE_SQL = """
WITH src AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM timesheet_docs
  WHERE ends_with(regexp_extract(path, '([^/]*)$', 1), '.pdf')),
outs AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS output_file_name,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                        '^timesheets_[0-9]{8}_to_[0-9]{8}_([0-9a-f]{32})\\.(json|xml|csv)$', 1) AS h,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1),
                        '^timesheets_[0-9]{8}_to_[0-9]{8}_([0-9a-f]{32})\\.(json|xml|csv)$', 2) AS output_file_format
  FROM export_files),
ranked AS (
  SELECT s.name, o.output_file_name, o.output_file_format,
         count(o.output_file_name) OVER (PARTITION BY s.name) AS n_matches,
         row_number() OVER (PARTITION BY s.name ORDER BY
           CASE o.output_file_format WHEN 'csv' THEN 3 WHEN 'xml' THEN 2 WHEN 'json' THEN 1 ELSE 0 END DESC,
           o.output_file_name DESC) AS rn
  FROM src s LEFT JOIN outs o ON o.h <> '' AND o.h = md5(s.name))
SELECT name, output_file_name, output_file_format, n_matches FROM ranked WHERE rn = 1
"""
