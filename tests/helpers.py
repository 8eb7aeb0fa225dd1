"""Small hand-built inputs shaped like the engine's tables."""

from __future__ import annotations

import json
from datetime import datetime

from docflow.operators.ledger import LEDGER_SCHEMA

DOCS_SCHEMA = "path string, modification_time timestamp, length bigint, parsed_content string, decode_error string"
EXPORTS_SCHEMA = "path string, modification_time timestamp, length bigint, payload string"
WHEN = datetime(2025, 3, 24, 9, 30)


def decoder_text(*elements) -> str:
    """Decoder JSON text with the given (type, content) elements."""
    return json.dumps({"document": {"elements": [{"type": t, "content": c} for t, c in elements]}})


def docs_frame(spark, rows):
    """rows: (name, parsed_content[, decode_error]) → a timesheet_docs frame."""
    full = []
    for r in rows:
        name, content = r[0], r[1]
        err = r[2] if len(r) > 2 else None
        full.append((f"/data/timesheets/inbox/{name}", WHEN, len(content or ""), content, err))
    return spark.createDataFrame(full, DOCS_SCHEMA)


def exports_frame(spark, rows):
    """rows: (name, payload) → an export_files frame."""
    return spark.createDataFrame(
        [(f"/data/timesheets/exports/{n}", WHEN, len(p.encode()), p) for n, p in rows], EXPORTS_SCHEMA)


def ledger_frame(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)
