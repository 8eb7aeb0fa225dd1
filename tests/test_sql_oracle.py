"""Each report compared with independent DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from docflow.operators import documents as D
from docflow.operators import ledger as L
from docflow.operators import naming as N
from docflow.plans import jobs
from tests.conftest import rows_of

TABLES = ("timesheet_docs", "export_files", "processing_ledger")

CASES = [
    (jobs.ledger_current_state, L.CURRENT_STATE_SQL),
    (jobs.ledger_report, L.LEDGER_REPORT_SQL),
    (jobs.status_counts, L.STATUS_COUNTS_SQL),
    (jobs.status_by_format, L.STATUS_BY_FORMAT_SQL),
    (jobs.failed_documents, L.FAILED_DOCUMENTS_SQL),
    (jobs.first_processed, L.FIRST_PROCESSED_SQL),
    (jobs.ledger_duplicate_appends, L.DUPLICATE_APPENDS_SQL),
    (jobs.pending_documents, L.PENDING_DOCUMENTS_SQL),
    (jobs.missing_output_files, L.MISSING_OUTPUT_FILES_SQL),
    (jobs.ledger_missing_sources, L.LEDGER_MISSING_SOURCES_SQL),
    (jobs.list_files, L.LIST_FILES_SQL),
    (jobs.output_counts, L.OUTPUT_COUNTS_SQL),
    (jobs.reconcile_by_source, L.RECONCILE_BY_SOURCE_SQL),
    (jobs.pdf_sources, D.PDF_SOURCES_SQL),
    (jobs.source_file_names, D.SOURCE_FILE_NAMES_SQL),
    (jobs.decode_failures, D.DECODE_FAILURES_SQL),
    (jobs.classify_output_formats, N.CLASSIFY_OUTPUT_FORMATS_SQL),
]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    got = job(spark, folder)
    expected = _duck(folder).execute(sql).df()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got.toPandas()) == rows_of(expected)
