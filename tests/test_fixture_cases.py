"""Worked examples of the table rules, period keys, rendering and reconciliation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docflow.functions import html, names
from docflow.operators import ledger
from tests.helpers import docs_frame, exports_frame


def _markup(*rows, table=True, upper=False):
    def cell(c):
        kind, text = c.split(":", 1)
        tag = "th" if kind == "h" else "td"
        return f"<{tag}>{text}</{tag}>"
    body = "".join("<tr>" + "".join(cell(c) for c in r) + "</tr>" for r in rows)
    out = f"<table>{body}</table>" if table else body
    return out.upper() if upper else out


TABLE_CASES = [
    (_markup(["h:Site", "d:North"]), [("Site", "North")]),
    (_markup(["h:A", "d:", "h:B", "d:2"]), [("A", "2")]),
    (_markup(["h:", "h:B", "d:1", "d:2"]), [("B", "2")]),
    (_markup(["h:A", "h:B", "d:"], ["d:1", "d:2", "d:3"]), [("A", "1"), ("B", "2")]),
    (_markup(["h:A", "h:B", "h:C"], ["d:1", "d:", "d:3"]), [("A", "1"), ("C", "3")]),
    (_markup(["d:Submit Date", "d:06/26/2026 04:32 PM"]), [("Submit Date", "06/26/2026 04:32 PM")]),
    (_markup(["h:A", "h:B"], ["d:1", "d:2"]), [("1", "2")]),
    (_markup(["h:", "h:Mon", "h:Tue"], ["d:Hours", "d:8", "d:7"]), [("Mon", "Hours"), ("Tue", "8")]),
    (_markup(["h:A", "h:B", "h:C"], ["d:1", "d:2", "d:3"], ["d:4", "d:5", "d:6"]),
     [("A", "1"), ("B", "2"), ("C", "3"), ("A", "4"), ("B", "5"), ("C", "6")]),
    (_markup(["h:A", "h:B", "h:C"], ["h:K", "d:v"], ["d:1", "d:2", "d:3"]), [("K", "v"), ("A", "1"), ("B", "2"), ("C", "3")]),
    (_markup(["h:A", "h:B", "h:C"], ["h:"], ["d:1", "d:2", "d:3"]), []),
    (_markup(["d:1", "d:2", "d:3"]), []),
    (_markup(["h:A", "h:B"], ["d:1"], ["d:1", "d:"]), []),
    (_markup(["h:A", "d:\n <b>x</b><br>y &amp; z\t"]), [("A", "xy &amp; z")]),
    (_markup(["h:A", "h:B", "h:C"]) + _markup(["d:1", "d:2", "d:3"]), [("A", "1"), ("B", "2"), ("C", "3")]),
    (_markup(["h:A", "d:1"], upper=True), []),
    (_markup(["d:A", "d:1"], table=False), []),
    (None, []),
    ("", []),
]


@pytest.mark.parametrize("markup, expected", TABLE_CASES, ids=[str(i + 1) for i in range(len(TABLE_CASES))])
def test_table_rule_cases(spark, markup, expected):
    df = spark.createDataFrame([(markup,)], "m string")
    got = [(p["field"], p["value"]) for p in df.select(html.table_pairs("m").alias("p")).collect()[0]["p"]]
    assert got == expected


NAME_CASES = [
    ("March17th_March23rd_2025.pdf", "20250317_to_20250323", "20250317_to_20250323"),
    ("June22nd_June28th_2026.pdf", "20260622_to_20260628", "20260622_to_20260628"),
    ("w7_MAR3_mar9TH_2025.pdf", "20250303_to_20250309", "20250303_to_20250309"),
    ("Dec29th_Jan4th_2026.pdf", "20261229_to_20260104", "20261229_to_20260104"),
    ("Feb30th_Mar5th_2025.pdf", "20250230_to_20250305", "20250230_to_20250305"),
    ("Sept1st_Sept7th_2025.pdf", "20300101_to_20300101", None),
    ("SheetMarch17th_March23rd_2025.pdf", "20300101_to_20300101", None),
    ("Foo1_Bar2_2024_May5th_May11th_2025.pdf", "20300101_to_20300101", None),
    ("20250317_to_20250323.pdf", "20300101_to_20300101", "20250317_to_20250323"),
    ("scan.pdf", "20300101_to_20300101", None),
]


def test_period_keys(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAME_CASES], "name string")
    got = df.select("name", names.writer_period_key("name", "2030-01-01").alias("w"), names.match_key("name").alias("m")).collect()
    assert [(r.name, r.w, r.m) for r in got] == NAME_CASES


def test_reconciliation_by_period(spark):
    docs = docs_frame(spark, [(n, "{}") for n in (
        "March17th_March23rd_2025.pdf", "w7_March17th_March23rd_2025.pdf", "June22nd_June28th_2026.pdf",
        "20260622_to_20260628.pdf", "May5th_May11th_2025.pdf", "scan.pdf", "UP.PDF", "notes.txt")])
    outputs = exports_frame(spark, [(n, "") for n in (
        "timesheets_20250317_to_20250323.json", "timesheets_20250317_to_20250323.csv",
        "timesheets_20260622_to_20260628.xml", "timesheets_20250505_to_20250511.txt",
        "timesheets_20300101_to_20300101.csv")])
    rows = ledger.period_ledger_rows(ledger.reconcile_by_period(docs, outputs))
    got = {r.pdf_source_file_name: (r.is_processed, r.output_file_name or r.error_message) for r in rows.collect()}
    assert got == {
        "March17th_March23rd_2025.pdf": ("Y", "timesheets_20250317_to_20250323.csv"),
        "w7_March17th_March23rd_2025.pdf": ("Y", "timesheets_20250317_to_20250323.csv"),
        "June22nd_June28th_2026.pdf": ("Y", "timesheets_20260622_to_20260628.xml"),
        "20260622_to_20260628.pdf": ("Y", "timesheets_20260622_to_20260628.xml"),
        "May5th_May11th_2025.pdf": ("N", "No matching output file found (PDF date: 20250505_to_20250511)"),
        "scan.pdf": ("N", "No matching output file found (PDF date: unknown)"),
    }
    assert rows.filter(F.col("processing_timestamp").isNull()).count() == 0
