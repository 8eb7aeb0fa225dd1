"""PDF files made up for these tests: page tree, text operators, tables, and damaged files."""

from __future__ import annotations

import calendar
import json
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from docflow.functions.pdf import document_json
from docflow.operators.documents import decoded_pdfs, document_pairs
from docflow.plans import runs
from docflow.session import new_run_dir
from docflow.sources.pdf import UnreadablePdf, page_contents, read_pages
from docflow.sources.tables import timesheet_pdfs


def make_pdf(*contents: bytes, packed=True, nested=False, trailer=b"") -> bytes:
    """A file whose pages stand in reverse order, to be read by the page tree."""
    first = 10
    kids = b" ".join(b"%d 0 R" % (first + 2 * i) for i in range(len(contents)))
    objects = {1: b"<< /Type /Catalog /Pages 2 0 R >>", 2: b"<< /Type /Pages /Kids [%s] >>" % (b"3 0 R" if nested else kids)}
    if nested:
        objects[3] = b"<< /Type /Pages /Kids [%s] >>" % kids
    for i, content in reversed(list(enumerate(contents))):
        body = zlib.compress(content) if packed else content
        objects[first + 2 * i] = b"<< /Type /Page /Contents %d 0 R >>" % (first + 2 * i + 1)
        objects[first + 2 * i + 1] = b"<< /Length %d%s >>\nstream\n%s\nendstream" % (len(body), b" /Filter /FlateDecode" * packed, body)
    out, table = b"%PDF-1.7\n", b""
    for number, body in objects.items():
        table += b"%d 1\n%010d 00000 n \n" % (number, len(out))
        out += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    return out + b"xref\n0 1\n0000000000 65535 f \n%strailer\n<< /Size 99 /Root 1 0 R%s >>\nstartxref\n%d\n%%%%EOF\n" % (table, trailer, len(out))


@pytest.mark.parametrize("options", [{}, {"packed": False}, {"nested": True}])
def test_pages_come_in_the_order_of_the_page_tree(options):
    assert page_contents(make_pdf(b"one", b"two (endobj)", b"three", **options)) == [b"one", b"two (endobj)", b"three"]


@pytest.mark.parametrize("data, reason", [
    (b"", "empty"), (b"<html></html>", "not a PDF"), (make_pdf(b"one")[:-60], "cut short"), (make_pdf(b"one", trailer=b" /Encrypt 9 0 R"), "encrypted"),
    (make_pdf(b"one").replace(b"/FlateDecode", b"/DCTDecode  "), "filter DCTDecode"), (make_pdf(b"one").replace(b"10 0 obj", b"77 0 obj"), "object 10 is missing"),
    (make_pdf(b"one").replace(b"x\x9c", b"xx"), "damaged"), (make_pdf(b"one").replace(b"[10 0 R]", b"[ 2 0 R]"), "circle")])
def test_unreadable_files_say_why(data, reason):
    with pytest.raises(UnreadablePdf, match=reason):
        page_contents(data)


CONTENT = rb"""/Artifact BMC BT (Page \(1\)) Tj ET EMC BT (COPY) Tj ET
/P <</MCID 1>> BDC BT 1 0 0 1 60 500 Tm (a note that) Tj T* (goes on) Tj ET EMC
/Table BMC
/TR BMC /TH BMC BT (Wor) Tj ET EMC /TD BMC BT [(W0) -14 (1)] TJ ET EMC EMC BT (COPY) Tj ET
/TR BMC /TH BMC BT <53697465> Tj ET EMC /TD BMC /Span BMC BT (Entrep\364t \(n\\a\) \200 < 5 & EMC) Tj ET EMC EMC EMC
/TR BMC /TD BMC BT (Total Hours) Tj ET EMC /TD BMC BT (7\
.5) Tj ET EMC EMC /TR BMC /TD BMC EMC /TD BMC BT (x) Tj ET EMC EMC
EMC"""


def test_content_becomes_elements_and_pairs(spark):
    docs = spark.createDataFrame([("/in/a.pdf", [CONTENT.decode("latin-1"), "/Figure BMC q 1 0 0 1 0 0 cm Q EMC"])], "path string, pages array<string>")
    decoded = docs.select("path", F.lit(None).cast("string").alias("decode_error"), document_json(F.col("pages")).alias("parsed_content"))
    elements = json.loads(decoded.first()["parsed_content"])["document"]["elements"]
    assert [(e["type"], e["content"]) for e in elements if e["type"] != "table"] == [("page_header", "Page (1)"), ("text", "a note that goes on"), ("figure", "")]
    pairs = {(p["field"], p["value"]) for p in document_pairs(decoded).first()["pairs"]}
    assert pairs == {("Wor", "W01"), ("Site", "Entrepôt (n\\a) € &lt; 5 &amp; EMC"), ("Total Hours", "7.5")}


def test_one_bad_file_costs_one_row(spark):
    rows = [("/in/a.pdf", make_pdf(CONTENT)), ("/in/b.pdf", b""), ("/in/c.pdf", make_pdf(b"x")[:90])]
    files = spark.createDataFrame([(p, None, len(c), c) for p, c in rows], "path string, modification_time timestamp, length long, content binary")
    found = {r["path"]: (r["parsed_content"] is not None, r["decode_error"]) for r in decoded_pdfs(read_pages(files)).collect()}
    assert found["/in/a.pdf"] == (True, None)
    assert all(not found[p][0] and found[p][1] for p in ("/in/b.pdf", "/in/c.pdf"))


def plain_hours(uploads):
    """Hours per worker and week of readable files, by a few patterns over their pages."""
    months = {name.lower(): i for names in (calendar.month_name, calendar.month_abbr) for i, name in enumerate(names) if i}
    totals = defaultdict(lambda: [0, 0.0])
    for path, content in uploads:
        name = re.search(r"([a-z]+)(\d{1,2})(?:st|nd|rd|th)?_([a-z]+)(\d{1,2})(?:st|nd|rd|th)?_(\d{4})", path.rsplit("/", 1)[1], re.I)
        try:
            text = b"\n".join(page_contents(content)).decode("latin-1")
        except UnreadablePdf:
            continue
        text = re.sub(r"<([0-9a-f]+)>", lambda m: f"({bytes.fromhex(m[1]).decode('latin-1')})", text)
        cells = [" ".join("".join(re.findall(r"\(((?:[^()\\]|\\.)*)\)", line)) for line in c.split("T*")).strip() for c in re.findall(r"/T[HD] BMC(.*?)EMC", text, re.S)]
        after = dict(zip(reversed(cells), [None, *reversed(cells[1:])]))
        hours = (after.get("Total Hours") or "0").strip()
        known = re.fullmatch(r"[+-]?\d+(\.\d+)?", hours) and 0 <= float(hours) <= 168
        if not name or "Worker" not in after or not known or not {name[1].lower(), name[3].lower()} <= months.keys():
            continue
        start, end = (f"{name[5]}{months[name[i].lower()]:02}{int(name[i + 1]):02}" for i in (1, 3))
        start = start if start < end else f"{int(start[:4]) - 1}{start[4:]}"
        totals[after["Worker"], start, end][0] += 1
        totals[after["Worker"], start, end][1] += float(hours)
    return totals


def test_uploads_reach_every_layer(spark, data_root):
    uploads = timesheet_pdfs(spark, f"{data_root}/sf0.01")
    root = new_run_dir(spark, "pdf-test")
    tables = runs.LayerTables(f"{root}/tables")
    places = (f"{root}/outputs", f"{root}/ledger", tables, f"{root}/work")
    hours = {(r["worker"], r["period_start"].strftime("%Y%m%d"), r["period_end"].strftime("%Y%m%d")): (r["n_timesheets"], r["total_hours"])
             for r in runs.pdf_to_gold_run(uploads, *places).collect()}
    names = [r["path"].rsplit("/", 1)[1] for r in uploads.select("path").collect()]
    ledger = spark.read.parquet(f"{root}/ledger").collect()
    assert sorted(r["pdf_source_file_name"] for r in ledger) == sorted(n for n in names if n.endswith(".pdf"))
    assert all(r["output_file_name"] if r["is_processed"] == "Y" else r["error_message"] for r in ledger)
    n_bronze = spark.read.parquet(tables.bronze).count()
    n_silver, n_errors = spark.read.parquet(tables.silver).count(), spark.read.parquet(tables.errors).count()
    assert n_bronze == n_silver + n_errors == sum(r["is_processed"] == "Y" for r in ledger)
    assert runs.read_gold(spark, tables.gold_monthly).agg(F.sum("n_timesheets")).first()[0] == n_silver
    plain = plain_hours([(r["path"], r["content"]) for r in uploads.collect() if r["path"].endswith(".pdf")])
    assert hours == {k: tuple(v) for k, v in plain.items()}
    again = runs.pdf_to_gold_run(uploads, *places).count()
    assert again == len(hours) and spark.read.parquet(tables.bronze).count() == n_bronze
