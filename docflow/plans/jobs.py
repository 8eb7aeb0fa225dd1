"""Whole jobs over a folder of input tables: each takes ``(spark, base_dir)``.

``base_dir`` holds ``timesheet_docs``, ``export_files``, ``processing_ledger`` and
``pages`` as Parquet. Read-only jobs return a lazy DataFrame; jobs that write
(exports, ledger appends, layer tables) run :mod:`docflow.plans.runs` under a fresh
folder of the shared work folder and return the rows they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions import frames, names
from docflow.operators import documents, export, ledger, medallion, naming, records, tables
from docflow.plans import runs
from docflow.session import new_run_dir
from docflow.sources import files, versions
from docflow.sources import tables as src
from docflow.sources.tables import store
from docflow.streaming import layers

EXPORT_FILES_SCHEMA = "path string, modification_time timestamp, length bigint, payload string"


def _paired(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.document_pairs(src.timesheet_docs(spark, base_dir))


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.with_parsed(src.timesheet_docs(spark, base_dir))


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.check_schema(src.processing_ledger(spark, base_dir))


# Documents and elements.

def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.scan_documents(src.timesheet_docs(spark, base_dir))


def pdf_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.pdf_sources(src.timesheet_docs(spark, base_dir))


def source_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.source_file_names(src.timesheet_docs(spark, base_dir))


def parse_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every document once into a stored table (elements and parse error kept),
    and report from it."""
    run = new_run_dir(spark, "parse")
    parsed = documents.with_parsed(src.timesheet_docs(spark, base_dir)).select(
        "path", "ok", documents.parse_error().alias("parse_error"), "elements")
    stored = store(parsed, f"{run}/parsed")
    return stored.select("path", "ok", "parse_error", F.size("elements").cast("int").alias("n_elements"))


def explode_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.explode_elements(_parsed(spark, base_dir)).drop("has_content")


def project_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.project_elements(_parsed(spark, base_dir))


def table_elements(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.table_elements(_parsed(spark, base_dir))


def decode_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return documents.decode_failures(src.timesheet_docs(spark, base_dir))


def decode_pdf_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout elements and HTML tables of every uploaded PDF file, or why it has none."""
    return runs.decode_pdfs(src.timesheet_pdfs(spark, base_dir), new_run_dir(spark, "decode"))


# Table rules.

def table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.table_rows(_parsed(spark, base_dir))


def clean_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.clean_cells(_parsed(spark, base_dir))


def carried_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.carried_headers(_parsed(spark, base_dir))


def mixed_row_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.mixed_row_pairs(_paired(spark, base_dir))


def two_cell_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.two_cell_pairs(_paired(spark, base_dir))


def header_position_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.header_position_pairs(_paired(spark, base_dir))


def extract_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.extract_pairs(_paired(spark, base_dir))


def html_page_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.html_page_pairs(src.pages(spark, base_dir))


# Records and fields.

def long_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.long_pairs(_paired(spark, base_dir))


def extract_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse once and store every document's pairs (parse errors kept per source), store
    the inventory of field names found, and build the records from the stored pairs."""
    run = new_run_dir(spark, "extract")
    paired = runs.stored_pairs(src.timesheet_docs(spark, base_dir), run)
    store(records.distinct_fields(paired), f"{run}/fields")
    return records.extract_records(paired)


def record_field_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.record_field_maps(_paired(spark, base_dir))


def distinct_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.distinct_fields(_paired(spark, base_dir))


def field_name_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.field_name_clashes(_paired(spark, base_dir))


def documents_without_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.documents_without_pairs(_paired(spark, base_dir))


def pivot_all_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return records.pivot_all_fields(_records(spark, base_dir))


def stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts from documents parsed once and stored (two passes read the stored pairs)."""
    paired = runs.stored_pairs(src.timesheet_docs(spark, base_dir), new_run_dir(spark, "stage-counts"))
    return records.stage_counts(paired, src.processing_ledger(spark, base_dir), src.export_files(spark, base_dir))


# Names and periods.

def month_day_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.month_day_keys(src.timesheet_docs(spark, base_dir))


def writer_period_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.writer_period_keys(src.timesheet_docs(spark, base_dir))


def match_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.match_keys(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir))


def classify_output_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.classify_output_formats(src.export_files(spark, base_dir))


def year_corrected_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.year_corrected_periods(src.timesheet_docs(spark, base_dir))


def period_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.period_collisions(src.timesheet_docs(spark, base_dir))


def period_collision_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.period_collision_sources(src.timesheet_docs(spark, base_dir))


def xml_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return naming.xml_tags(records.distinct_fields(_paired(spark, base_dir)))


# Ledger reports and reconciliation.

def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.read_ledger(spark, src.table_path(base_dir, "processing_ledger"))


def ensure_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.ensure_ledger(spark, src.table_path(base_dir, "processing_ledger"))


def ledger_current_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.current_state(_ledger(spark, base_dir))


def status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.status_counts(_ledger(spark, base_dir))


def status_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.status_by_format(_ledger(spark, base_dir))


def failed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.failed_documents(_ledger(spark, base_dir))


def first_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.first_processed(_ledger(spark, base_dir))


def ledger_duplicate_appends(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.duplicate_appends(_ledger(spark, base_dir))


def ledger_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.ledger_report(_ledger(spark, base_dir))


def pending_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.pending_documents(src.timesheet_docs(spark, base_dir), _ledger(spark, base_dir))


def missing_output_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.missing_output_files(_ledger(spark, base_dir), src.export_files(spark, base_dir))


def ledger_missing_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.ledger_missing_sources(_ledger(spark, base_dir), src.timesheet_docs(spark, base_dir))


def list_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.list_files(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir))


def best_output_per_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.best_output_per_period(src.export_files(spark, base_dir))


def reconcile_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.reconcile_by_period(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir))


def reconcile_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.reconcile_by_source(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir))


def match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = src.export_files(spark, base_dir)
    best = ledger.best_output_per_period(outputs)
    return ledger.match_summary(best, ledger.reconcile_by_period(src.timesheet_docs(spark, base_dir), outputs, best))


def ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = src.timesheet_docs(spark, base_dir)
    return ledger.source_ledger_rows(docs, ledger.reconcile_by_source(docs, src.export_files(spark, base_dir)))


def output_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.output_counts(src.export_files(spark, base_dir))


def orphan_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return ledger.orphan_outputs(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir))


# Bronze, Silver and Gold computed straight from the output folder listing.

def _bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.bronze_rows(src.export_files(spark, base_dir))


def _checked(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.checked_rows(_bronze(spark, base_dir))


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.silver_of(_checked(spark, base_dir))


def bronze_payload_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.payload_fields(_bronze(spark, base_dir))


def csv_header_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.csv_header_variants(_bronze(spark, base_dir))


def silver_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = medallion.standardize(medallion.payload_fields(_bronze(spark, base_dir)))
    return typed.select(*medallion.SILVER_COLUMNS, "fields")


def silver_expectations(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = medallion.standardize(medallion.payload_fields(_bronze(spark, base_dir)))
    return medallion.expectations(typed).select("source_file", "failed_rules")


def silver_fill_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = medallion.expectations(medallion.standardize(medallion.payload_fields(_bronze(spark, base_dir))))
    return medallion.fill_missing(frames.keep_rows(typed, F.size("failed_rules") == 0))


def silver_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load Silver and return its error table as written."""
    tables_, work = _layers(spark, "quarantine")
    runs.bronze_load(src.export_files(spark, base_dir), tables_)
    runs.silver_load(spark, tables_, work)
    return spark.read.parquet(tables_.errors)


def expectation_failure_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.expectation_failure_counts(medallion.errors_of(_checked(spark, base_dir)))


def weekly_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.weekly_hours(_silver(spark, base_dir))


def weekly_hours_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.weekly_hours_quantiles(_silver(spark, base_dir))


def worker_week_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.worker_week_duplicates(_silver(spark, base_dir))


def worker_week_duplicate_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the stored Silver table: a join over freshly typed rows would let the
    optimizer copy the typing into the join's inferred null filters."""
    tables_, work = _layers(spark, "silver")
    runs.bronze_load(src.export_files(spark, base_dir), tables_)
    return medallion.worker_week_duplicate_sources(runs.silver_load(spark, tables_, work))


def monthly_hours_from_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion.monthly_hours_from_records(records.extract_records(_paired(spark, base_dir)))


# Exports and ledger runs. Each writes under a fresh folder of the shared work
# folder (``spark.checkpoint.dir``), never into the input tables.

def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records parsed once and stored: the export steps read them twice (the batch's
    field list, then the rendering), and the parse is the costly part."""
    run = new_run_dir(spark, "records")
    return records.found_records(runs.stored_records(src.timesheet_docs(spark, base_dir), run))


def assign_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.assign_formats(_records(spark, base_dir)).select("path", "output_file_format")


def output_file_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.period_output_names(export.assign_formats(_records(spark, base_dir)))


def render_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.render_as(_records(spark, base_dir), "json")


def render_xml(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.render_as(_records(spark, base_dir), "xml")


def render_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.render_as(_records(spark, base_dir), "csv")


def _export(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "export")
    return runs.export_flat_files(_records(spark, base_dir), f"{run}/outputs", f"{run}/work")


def export_flat_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return _export(spark, base_dir)


def split_export_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.split_export_failures(_export(spark, base_dir))


def export_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return export.export_summary(_export(spark, base_dir))


def write_named_files(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "named-files")
    rows = export.export_rows(_records(spark, base_dir)).select("path", "output_file_name", "payload")
    return store(files.write_named_files(rows, f"{run}/outputs"), f"{run}/status")


def _ledger_copy(spark: SparkSession, base_dir: str, run: str) -> str:
    """A copy of the given ledger in the run folder, so appends never touch the input."""
    location = f"{run}/ledger"
    store(_ledger(spark, base_dir), location)
    return location


def reconcile_ledger_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "reconcile")
    location = _ledger_copy(spark, base_dir, run)
    return runs.reconcile_ledger_run(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir),
                                     location, f"{run}/work")


def append_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "append")
    location = _ledger_copy(spark, base_dir, run)
    runs.reconcile_ledger_run(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir), location, f"{run}/work")
    return ledger.read_ledger(spark, location)


def incremental_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "incremental")
    location = _ledger_copy(spark, base_dir, run)
    return runs.incremental_run(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir).select("path"),
                                location, f"{run}/outputs", f"{run}/work")


def full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "full-refresh")
    return runs.full_refresh_run(src.timesheet_docs(spark, base_dir), f"{run}/outputs", f"{run}/ledger", f"{run}/work")


# Bronze, Silver and Gold as tables.

def _layers(spark: SparkSession, name: str) -> tuple[runs.LayerTables, str]:
    run = new_run_dir(spark, name)
    return runs.LayerTables(f"{run}/tables"), f"{run}/work"


def bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, _ = _layers(spark, "bronze")
    return runs.bronze_load(src.export_files(spark, base_dir), tables_)


def silver_load(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, work = _layers(spark, "silver")
    runs.bronze_load(src.export_files(spark, base_dir), tables_)
    return runs.silver_load(spark, tables_, work)


def medallion_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, work = _layers(spark, "medallion")
    return runs.medallion_refresh(src.export_files(spark, base_dir), tables_, work)


def gold_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return medallion_refresh(spark, base_dir)


def gold_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, work = _layers(spark, "medallion")
    runs.medallion_refresh(src.export_files(spark, base_dir), tables_, work)
    return runs.read_gold(spark, tables_.gold_yearly)


def bronze_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, work = _layers(spark, "bronze-stream")
    listing = layers.listing_stream(spark, src.table_path(base_dir, "export_files"), EXPORT_FILES_SCHEMA)
    layers.run_bronze_stream(listing, tables_, f"{work}/checkpoint-bronze")
    return spark.read.parquet(tables_.bronze)


def silver_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    tables_, work = _layers(spark, "silver-stream")
    listing = layers.listing_stream(spark, src.table_path(base_dir, "export_files"), EXPORT_FILES_SCHEMA)
    layers.run_bronze_stream(listing, tables_, f"{work}/checkpoint-bronze")
    layers.run_silver_stream(spark, tables_, f"{work}/checkpoint-silver", f"{work}/silver")
    return spark.read.parquet(tables_.silver)


def pdf_to_gold_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly hours from the uploaded PDF files, every layer starting empty."""
    run = new_run_dir(spark, "pdf-to-gold")
    return runs.pdf_to_gold_run(src.timesheet_pdfs(spark, base_dir), f"{run}/outputs", f"{run}/ledger",
                                runs.LayerTables(f"{run}/tables"), f"{run}/work")


def refreshed_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """What readers find after a full refresh of a published output folder and ledger."""
    run = new_run_dir(spark, "refresh")
    store(src.export_files(spark, base_dir).select("path"), f"{run}/files")
    versions.publish(spark, f"{run}/catalog", outputs=f"{run}/files", ledger=_ledger_copy(spark, base_dir, run))
    runs.refresh_published(src.timesheet_docs(spark, base_dir), f"{run}/catalog", run)
    return ledger.output_usage(*versions.read_current(spark, f"{run}/catalog", "outputs", "ledger"))


def quarantine_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the flat files, then repair the error table from the source documents."""
    tables_, work = _layers(spark, "replay")
    runs.bronze_load(src.export_files(spark, base_dir), tables_)
    runs.silver_load(spark, tables_, work)
    return runs.replay_quarantine(src.timesheet_docs(spark, base_dir), tables_, work)


def ledger_report_after_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sources per status and format in the ledger before and after an incremental run."""
    run = new_run_dir(spark, "ledger-report")
    location = _ledger_copy(spark, base_dir, run)
    before = store(ledger.state_counts(ledger.read_ledger(spark, location)), f"{run}/before")
    runs.incremental_run(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir).select("path"),
                         location, f"{run}/outputs", f"{run}/work")
    return ledger.state_changes(before, ledger.state_counts(ledger.read_ledger(spark, location)))


def export_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of every pending source of an incremental run."""
    run = new_run_dir(spark, "export-report")
    outputs = src.export_files(spark, base_dir).select("path")
    outcomes, appended = runs.run_pending(src.timesheet_docs(spark, base_dir), outputs, _ledger_copy(spark, base_dir, run),
                                          f"{run}/outputs", f"{run}/work")
    return export.run_report(outcomes, appended, runs.outputs_after(outputs, outcomes))


def timesheet_audit_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every source from the folder or the ledger to the layer table that holds its hours."""
    tables_, work = _layers(spark, "audit")
    outputs = src.export_files(spark, base_dir)
    runs.bronze_load(outputs, tables_)
    silver = runs.silver_load(spark, tables_, work).select("source_file", F.lit("silver").alias("layer"))
    errors = runs.read_errors(spark, tables_).select("source_file", F.lit("error").alias("layer"))
    return ledger.audit_trail(src.timesheet_docs(spark, base_dir), _ledger(spark, base_dir), outputs, silver.unionByName(errors))


def missing_timesheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weeks without a timesheet between a worker's first and last."""
    return medallion.missing_weeks(silver_load(spark, base_dir))


def gold_restatements(spark: SparkSession, base_dir: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Closed months that late timesheets have changed since ``as_of``."""
    tables_, work = _layers(spark, "restatements")
    bronze = runs.bronze_load(src.export_files(spark, base_dir), tables_)
    return medallion.restatements(runs.silver_load(spark, tables_, work), bronze, as_of)


def gold_late_files(spark: SparkSession, base_dir: str, until: str = "2026-07-01 00:00:00") -> DataFrame:
    """Fill all layers with the files of before ``until``, then take in the others: the months and
    years that the second run wrote."""
    tables_, work = _layers(spark, "late-files")
    outputs = src.export_files(spark, base_dir)
    runs.load_layers(outputs.filter(F.col("modification_time") < F.to_timestamp(F.lit(until))), tables_, work)
    return runs.load_layers(outputs, tables_, work)


def staffing_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who supplies which work where, per month, with subtotals."""
    return medallion.staffing_hours(silver_load(spark, base_dir))


def processing_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals, first processing and backlog of source documents per week."""
    return ledger.processing_backlog(src.timesheet_docs(spark, base_dir), _ledger(spark, base_dir))


def output_content_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields in which a flat file differs from the document it was written for."""
    run = new_run_dir(spark, "content-audit")
    docs = src.timesheet_docs(spark, base_dir)
    read = store(frames.keep_rows(medallion.payload_fields(_bronze(spark, base_dir)), F.col("ok")), f"{run}/files")
    sources = documents.pdf_sources(docs).select("path", F.md5("name").alias("h"))
    matched = read.withColumn("h", names.source_hash_of_output(names.base_name("source_file"))).filter("h is not null").join(sources, "h")
    found = store(medallion.document_fields(runs.stored_pairs(docs, run)), f"{run}/documents")
    return medallion.content_differences(matched.join(found, "path"))


def restore_output_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost and damaged output files, and whether their source could restore them."""
    run = new_run_dir(spark, "restore")
    return runs.restore_outputs(src.timesheet_docs(spark, base_dir), src.export_files(spark, base_dir), _ledger(spark, base_dir),
                                f"{run}/outputs", f"{run}/work")
