"""Runs that write: exports, ledger appends, and the Bronze, Silver and Gold tables.

Each run takes explicit locations. Work that several later actions need (the
parsed documents of an export, the checked rows of a Silver load) is stored once as
a Parquet table in the run's work folder, so it is computed once and a lost
executor never re-runs it. Files are written before the ledger row that records
them, and a source whose file already exists is recognised by the MD5 of its name
inside the file name, so a run that stops half-way can simply be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docflow.functions import frames, names
from docflow.operators import documents, export, ledger, medallion, records
from docflow.sources import files, pdf, versions
from docflow.sources.tables import read_if_exists, store

DEFAULT_RUN_TS = ledger.DEFAULT_RUN_TS
DEFAULT_RUN_DATE = export.DEFAULT_RUN_DATE
NO_PAIRS_MESSAGE = "no field/value pairs found in the document"
NOT_WRITTEN_MESSAGE = "output file was not written"


# Exports.

def export_flat_files(records_df: DataFrame, out_dir: str, work_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Write every record as one flat file in ``out_dir``, in parallel on the executors.

    Returns the stored status rows ``path, output_file_name, output_file_format,
    written, error``; reading them again writes nothing."""
    rows = export.export_rows(records_df, run_date)
    status = files.write_payloads(rows, out_dir).select(
        "path", "output_file_name",
        names.classify_format("output_file_name").alias("output_file_format"),
        "written",
        F.when(~F.col("written"), F.substring("error", 1, 500)).alias("error"),
    )
    return store(status, f"{work_dir}/export_status")


def stored_pairs(docs: DataFrame, work_dir: str) -> DataFrame:
    """Parse every document once and store its pairs: ``path, filename, ok,
    decode_error, parse_error, elements, pairs``."""
    paired = documents.document_pairs(docs).select(
        "path", "filename", "ok", "decode_error", documents.parse_error().alias("parse_error"), "elements", "pairs")
    return store(paired, f"{work_dir}/pairs")


def stored_records(docs: DataFrame, work_dir: str) -> DataFrame:
    """Parse every document once and store only what an export needs of it: ``path, filename,
    decode_error, parse_error, fields, n_pairs``; ``fields`` is NULL where there is no record."""
    return store(records.read_records(docs), f"{work_dir}/records")


# Ledger runs.

def stage_and_append(rows: DataFrame, ledger_location: str, work_dir: str) -> DataFrame:
    """Store a run's ledger rows once, then append exactly those rows in one write."""
    staged = store(ledger.check_schema(rows), f"{work_dir}/ledger_batch")
    ledger.append_ledger(staged, ledger_location)
    return staged


def reconcile_ledger_run(docs: DataFrame, outputs: DataFrame, ledger_location: str, work_dir: str,
                         run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Match every PDF source to the output of its period and append one ledger row
    per source; returns the appended rows."""
    spark = docs.sparkSession
    ledger.ensure_ledger(spark, ledger_location)
    rows = ledger.period_ledger_rows(ledger.reconcile_by_period(docs, outputs), run_ts)
    return stage_and_append(rows, ledger_location, work_dir)


def run_pending(docs: DataFrame, outputs: DataFrame, ledger_location: str, out_dir: str, work_dir: str,
                run_ts: str = DEFAULT_RUN_TS, run_date: str = DEFAULT_RUN_DATE) -> tuple[DataFrame, DataFrame]:
    """Process the PDF sources without a 'Y' ledger row, end to end. Returns what became of each
    (``path, export_status`` and its ledger row) and the ledger rows as appended.

    A pending source whose file is already in the output folder (``outputs``) is
    marked 'Y' without rewriting it; the others are extracted and exported (formats
    assigned among them), and marked 'Y' when written, else 'N' with the reason.
    Files are written before the single ledger append. Each attempt stores its steps in a
    folder of its own, so a stopped run can be started again with the same locations."""
    spark = docs.sparkSession
    work_dir = f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"
    current = ledger.ensure_ledger(spark, ledger_location)
    # What to export is settled by names alone; the documents themselves are joined once.
    pending = store(ledger.pending_documents(docs, current).select("path", "name"), f"{work_dir}/pending")
    found = ledger.reconcile_by_source(pending.select("path"), outputs)
    matched = store(pending.join(found.filter(F.col("output_file_name").isNotNull()), "name"), f"{work_dir}/matched")
    todo = docs.join(pending.join(matched, "path", "left_anti").select("path"), "path", "left_semi")
    read = stored_records(todo, work_dir)
    status = export_flat_files(records.found_records(read), out_dir, f"{work_dir}/export", run_date)
    reason = F.coalesce(
        F.col("decode_error"),
        F.col("parse_error"),
        F.when(F.col("written").isNull(), F.lit(NO_PAIRS_MESSAGE)),
        F.col("error"),
        F.lit(NOT_WRITTEN_MESSAGE),
    )
    ts = ledger.run_timestamp(run_ts)
    written = F.coalesce(F.col("written"), F.lit(False))
    exported = read.join(status, "path", "left").select(
        "path", F.when(written, "written").when(F.col("written").isNull(), "no_record").otherwise("failed").alias("export_status"),
        F.col("filename").alias("pdf_source_file_name"),
        F.when(written, "Y").otherwise("N").alias("is_processed"),
        F.when(written, F.col("output_file_name")).alias("output_file_name"),
        F.when(written, F.col("output_file_format")).alias("output_file_format"),
        ts.alias("processing_timestamp"),
        F.when(~written, F.substring(reason, 1, ledger.ERROR_MESSAGE_LIMIT)).alias("error_message"),
    )
    already = matched.select(
        "path", F.lit("existing").alias("export_status"),
        F.col("name").alias("pdf_source_file_name"), F.lit("Y").alias("is_processed"), "output_file_name",
        "output_file_format", ts.alias("processing_timestamp"), F.lit(None).cast("string").alias("error_message"),
    )
    outcomes = store(already.unionByName(exported), f"{work_dir}/outcomes")
    return outcomes, stage_and_append(outcomes.select(*ledger.LEDGER_COLUMNS), ledger_location, work_dir)


def incremental_run(docs: DataFrame, outputs: DataFrame, ledger_location: str, out_dir: str, work_dir: str,
                    run_ts: str = DEFAULT_RUN_TS, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """:func:`run_pending`, returning the ledger rows it appended."""
    return run_pending(docs, outputs, ledger_location, out_dir, work_dir, run_ts, run_date)[1]


def outputs_after(outputs: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The output files there were before a run, and those it wrote."""
    written = outcomes.filter(F.col("export_status") == "written").select(F.col("output_file_name").alias("path"))
    return outputs.select("path").unionByName(written)


def full_refresh_run(docs: DataFrame, out_dir: str, ledger_location: str, work_dir: str,
                     run_ts: str = DEFAULT_RUN_TS, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rebuild a new generation: export every record into ``out_dir`` and reconcile
    every source against it into a new ledger at ``ledger_location``.

    Both locations must be new; earlier generations are never deleted here, so a
    failed rebuild leaves the current one intact. Returns the new ledger rows."""
    for location in (out_dir, ledger_location):
        if files.exists(location):
            raise FileExistsError(f"full refresh needs a new location, {location} is in use")
    recs = records.found_records(stored_records(docs, work_dir))
    status = export_flat_files(recs, out_dir, f"{work_dir}/export", run_date)
    return reconcile_ledger_run(docs, written_files(status, out_dir), ledger_location, work_dir, run_ts)


def written_files(status: DataFrame, out_dir: str) -> DataFrame:
    """``path`` of every file an export wrote, from its status rows: the folder need not be listed."""
    return status.filter("written").select(F.concat(F.lit(out_dir.rstrip("/") + "/"), "output_file_name").alias("path"))


def refresh_published(docs: DataFrame, catalog: str, folder: str, run_ts: str = DEFAULT_RUN_TS, run_date: str = DEFAULT_RUN_DATE) -> None:
    """Rebuild all output files and the ledger under ``folder``, then make both current in ``catalog``
    at once (tables ``outputs``, a list of files, and ``ledger``). Until then, or if the rebuild fails,
    readers of the catalog find the earlier pair."""
    spark = docs.sparkSession
    new = f"{folder.rstrip('/')}/refresh-{uuid.uuid4().hex[:12]}"
    full_refresh_run(docs, f"{new}/outputs", f"{new}/ledger", f"{new}/work", run_ts, run_date)
    store(written_files(spark.read.parquet(f"{new}/work/export/export_status"), f"{new}/outputs"), f"{new}/files")
    versions.publish(spark, catalog, outputs=f"{new}/files", ledger=f"{new}/ledger")


def restore_outputs(docs: DataFrame, outputs: DataFrame, history: DataFrame, out_dir: str, work_dir: str) -> DataFrame:
    """Write output files again that the ledger ``history`` names but that are lost from ``outputs`` or
    cannot be read, under their old names, from the documents they came from.

    ``outputs`` has ``path, modification_time, payload``. Nothing else in ``out_dir`` is touched. Returns
    one stored row per source with a problem: ``pdf_source_file_name, output_file_name, problem, outcome``."""
    work_dir = f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"
    fmt = names.classify_format("output_file_name")
    expected = ledger.current_state(history).filter((F.col("is_processed") == "Y") & fmt.isin(*names.OUTPUT_FORMATS))
    read = medallion.payload_fields(medallion.bronze_rows(outputs)).select(names.base_name("source_file").alias("output_file_name"), "ok")
    problem = F.when(F.col("ok").isNull(), "lost").when(~F.col("ok"), "damaged")
    broken = expected.select("pdf_source_file_name", "output_file_name").join(store(read, f"{work_dir}/read"), "output_file_name", "left")
    broken = store(broken.withColumn("problem", problem).filter("problem is not null").drop("ok"), f"{work_dir}/broken")

    recs = records.extract_records(stored_pairs(docs, work_dir))
    fields, tags = export.batch_columns(recs)
    wanted = recs.select("filename", "fields").join(broken.select(F.col("pdf_source_file_name").alias("filename"), "output_file_name"), "filename")
    rendered = export.render_payloads(wanted.withColumn("output_file_format", fmt), fields, tags)
    # Of several sources that name one file, the greatest name wins.
    rows = rendered.select("output_file_name", F.col("filename").alias("path"), "payload")
    written = store(files.write_named_files(rows, out_dir), f"{work_dir}/written").filter("written").select("output_file_name", F.lit(True).alias("new"))

    present = docs.select(names.base_name("path").alias("pdf_source_file_name")).distinct().withColumn("here", F.lit(True))
    found = wanted.select(F.col("filename").alias("pdf_source_file_name")).distinct().withColumn("known", F.lit(True))
    outcome = (F.when(F.col("here").isNull(), "source_gone").when(F.col("known").isNull(), "no_record")
               .when(F.col("new").isNull(), "not_written").otherwise("restored"))
    judged = broken.join(present, "pdf_source_file_name", "left").join(found, "pdf_source_file_name", "left").join(written, "output_file_name", "left")
    return store(judged.select("pdf_source_file_name", "output_file_name", "problem", outcome.alias("outcome")), f"{work_dir}/result")


# Bronze, Silver and Gold tables.

@dataclass(frozen=True)
class LayerTables:
    """Locations of the layer tables under one root folder."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def errors(self) -> str:
        return f"{self.root}/silver_errors"

    @property
    def repairs(self) -> str:
        """Rows repaired later: each generation adds them to Silver and takes them out of the error table."""
        return f"{self.root}/silver_repairs"

    @property
    def gold_monthly(self) -> str:
        return f"{self.root}/gold_monthly"

    @property
    def gold_yearly(self) -> str:
        return f"{self.root}/gold_yearly"


def append_bronze(batch: DataFrame, bronze_location: str) -> int:
    """Append the Bronze rows of ``batch`` (export-file rows) whose file is not yet in
    Bronze; returns how many were new. Replaying a batch appends nothing."""
    spark = batch.sparkSession
    known = read_if_exists(spark, bronze_location)
    new = medallion.new_bronze_rows(batch, known)
    if known is not None and new.select("source_file").isEmpty():
        return 0
    written = Observation()
    new.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(bronze_location)
    return written.get["n"]


def bronze_load(outputs: DataFrame, tables: LayerTables) -> DataFrame:
    append_bronze(outputs, tables.bronze)
    return outputs.sparkSession.read.parquet(tables.bronze)


def append_silver(bronze_rows: DataFrame, tables: LayerTables, work_dir: str) -> int:
    """Check the Bronze rows not yet in Silver or its error table and append each to
    exactly one of them; returns how many rows were new. Each attempt stores its rows in a
    folder of its own, so a stopped run or a replayed batch can use the same ``work_dir``."""
    spark = bronze_rows.sparkSession
    todo = bronze_rows
    for location in (tables.silver, tables.errors):
        todo = frames.without_known(todo, read_if_exists(spark, location), "source_file")
    checked = store(medallion.checked_rows(todo), f"{work_dir}/checked-{uuid.uuid4().hex[:12]}")
    counts = {r["layer"]: r["count"] for r in checked.groupBy("layer").count().collect()}
    silver = checked.filter(F.col("layer") == "silver").select(*medallion.SILVER_COLUMNS)
    errors = checked.filter(F.col("layer") == "error").select(*medallion.SILVER_COLUMNS, "fields", "failed_rules")
    for rows, layer, location in ((silver, "silver", tables.silver), (errors, "error", tables.errors)):
        if layer in counts or read_if_exists(spark, location) is None:
            rows.write.mode("append").parquet(location)
    return sum(counts.values())


def _repaired(spark: SparkSession, tables: LayerTables) -> DataFrame | None:
    parts = files.generations(tables.repairs)
    return spark.read.parquet(*parts) if parts else None


def read_silver(spark: SparkSession, tables: LayerTables) -> DataFrame:
    """The Silver table with the rows repaired so far."""
    loaded, repaired = spark.read.parquet(tables.silver), _repaired(spark, tables)
    return loaded if repaired is None else loaded.unionByName(repaired)


def read_errors(spark: SparkSession, tables: LayerTables) -> DataFrame:
    """The error table without the rows repaired so far."""
    return frames.without_known(spark.read.parquet(tables.errors), _repaired(spark, tables), "source_file")


def silver_load(spark: SparkSession, tables: LayerTables, work_dir: str) -> DataFrame:
    append_silver(spark.read.parquet(tables.bronze), tables, work_dir)
    return read_silver(spark, tables)


def replay_quarantine(docs: DataFrame, tables: LayerTables, work_dir: str) -> DataFrame:
    """Read the files in the error table again from the source documents they were written for.

    Rows that now pass every expectation move to Silver. They are written once, as a generation of
    repairs that readers of both tables take into account, so no reader finds a row in both tables
    or in neither. Returns one stored row per file whose source is still there."""
    spark = docs.sparkSession
    work_dir = f"{work_dir}/attempt-{uuid.uuid4().hex[:12]}"
    sources = documents.pdf_sources(docs).groupBy("name").agg(F.min("path").alias("path")).withColumn("h", F.md5("name"))
    broken = read_errors(spark, tables).select("source_file", names.source_hash_of_output(names.base_name("source_file")).alias("h"))
    matched = store(broken.filter(F.col("h").isNotNull()).join(sources, "h").drop("h"), f"{work_dir}/matched")
    found = stored_pairs(docs.join(matched.select("path"), "path", "left_semi"), work_dir)
    recs = store(records.extract_records(found).select("path", "fields"), f"{work_dir}/records")
    checked = medallion.repaired_rows(matched.join(recs, "path", "left").select("source_file", "fields"))
    result = store(checked.join(matched.select("source_file", F.col("name").alias("pdf_source_file_name")), "source_file"), f"{work_dir}/result")
    repaired = medallion.fill_missing(result.filter(F.col("outcome") == "repaired"))
    if not repaired.isEmpty():
        repaired.write.parquet(files.new_generation(tables.repairs))
    ok = F.col("outcome") == "repaired"
    return result.select(
        "source_file", "pdf_source_file_name", "outcome", "failed_rules",
        F.when(ok, F.coalesce("worker", F.lit(medallion.MISSING_TEXT))).alias("worker"),
        F.when(ok, F.coalesce("hours", F.lit(medallion.MISSING_HOURS).cast(medallion.HOURS_TYPE))).alias("hours"))


def read_gold(spark: SparkSession, location: str) -> DataFrame:
    """A Gold table as it is now. Each generation holds the periods that were rewritten when it was
    made; a period counts as its newest generation has it."""
    parts = files.generations(location)
    if not parts:
        raise FileNotFoundError(f"no Gold table at {location}")
    if len(parts) == 1:
        return spark.read.parquet(*parts)
    rows = spark.read.option("basePath", location).parquet(*parts)
    period = next(c for c in ("month", "year") if c in rows.columns)
    newest = rows.groupBy(period).agg(F.max("gen").alias("gen"))
    return rows.join(newest, [period, "gen"]).select(*[c for c in rows.columns if c != "gen"])


def update_gold(spark: SparkSession, tables: LayerTables) -> DataFrame:
    """Bring both Gold tables up to date, rewriting only the months and years whose number of
    timesheets differs from Silver's. Silver only ever grows, so this finds late files and repaired
    rows alike, also those that an earlier, stopped run left behind.

    Returns one row per period written: ``grain, period, n_new, n_timesheets, total_hours``."""
    silver = read_silver(spark, tables)
    report = spark.createDataFrame([], "grain string, period date, n_new bigint, n_timesheets bigint, total_hours double")
    for grain, location, totals in (("month", tables.gold_monthly, medallion.gold_monthly), ("year", tables.gold_yearly, medallion.gold_yearly)):
        counts = silver.groupBy(medallion.period_of(grain)).agg(F.count(F.lit(1)).alias("n"))
        first = files.latest_generation(location) is None
        if first:
            counts = counts.withColumn("seen", F.lit(0).cast("bigint"))
        else:
            counts = counts.join(read_gold(spark, location).groupBy(grain).agg(F.sum("n_timesheets").alias("seen")), grain, "left").fillna(0, ["seen"])
        # Only periods of the calendar reach the driver.
        new = {r[grain]: r["n"] - r["seen"] for r in counts.filter("n <> seen").collect()}
        if not new and not first:
            continue
        part = files.new_generation(location)
        totals(medallion.in_periods(silver, grain, list(new))).write.parquet(part)
        written = spark.createDataFrame(list(new.items()), f"{grain} {'date' if grain == 'month' else 'int'}, n_new bigint")
        start = F.col(grain) if grain == "month" else F.make_date(F.col(grain), F.lit(1), F.lit(1))
        sums = spark.read.parquet(part).groupBy(grain).agg(
            F.sum("n_timesheets").alias("n_timesheets"), F.sum(F.col("total_hours").cast("decimal(19,2)")).cast("double").alias("total_hours"))
        report = report.unionByName(written.join(sums, grain).select(F.lit(grain).alias("grain"), start.alias("period"), "n_new", "n_timesheets", "total_hours"))
    return report


def load_layers(outputs: DataFrame, tables: LayerTables, work_dir: str) -> DataFrame:
    """Bronze, Silver and Gold in order; a run that finds no new file changes nothing.
    Returns the periods it wrote in Gold."""
    spark = outputs.sparkSession
    append_bronze(outputs, tables.bronze)
    append_silver(spark.read.parquet(tables.bronze), tables, work_dir)
    return update_gold(spark, tables)


def medallion_refresh(outputs: DataFrame, tables: LayerTables, work_dir: str) -> DataFrame:
    """:func:`load_layers`, returning the Gold monthly table."""
    load_layers(outputs, tables, work_dir)
    return read_gold(outputs.sparkSession, tables.gold_monthly)


# From uploaded PDF files to the dashboard.

def decode_pdfs(uploads: DataFrame, work_dir: str) -> DataFrame:
    """Decode every uploaded file once and store the documents."""
    pages = pdf.read_pages(frames.spread(uploads))
    return store(documents.decoded_pdfs(pages), f"{work_dir}/documents-{uuid.uuid4().hex[:12]}")


def pdf_to_gold_run(uploads: DataFrame, out_dir: str, ledger_location: str, tables: LayerTables, work_dir: str,
                    run_ts: str = DEFAULT_RUN_TS, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Take uploaded PDF files (``path, modification_time, length, content``) all the way: decode
    them, export their records as flat files, record every source in the ledger, and load the
    files through Bronze, Silver and Gold. Returns the hours per worker and week.

    Only sources that the ledger does not call processed are decoded, so a later run with the
    same locations takes in what is new and tries again what failed."""
    spark = uploads.sparkSession
    pending = ledger.pending_documents(uploads, ledger.ensure_ledger(spark, ledger_location))
    docs = decode_pdfs(uploads.join(pending.select("path"), "path", "left_semi"), work_dir)
    earlier = files.read_flat_folder(spark, out_dir).select("path")
    incremental_run(docs, earlier, ledger_location, out_dir, work_dir, run_ts, run_date)
    medallion_refresh(files.read_flat_folder(spark, out_dir), tables, work_dir)
    return medallion.weekly_hours(read_silver(spark, tables))
