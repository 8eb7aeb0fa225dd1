"""Runs that write: exports, ledger appends, restarts and the layer tables."""

from __future__ import annotations

import csv
import io
import json
import os
import uuid
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from docflow.operators import documents, export, ledger, records
from docflow.plans import runs
from docflow.session import new_run_dir
from docflow.sources import files
from docflow.streaming import layers
from tests.helpers import decoder_text, docs_frame, exports_frame, ledger_frame, WHEN


def _table(*pairs):
    return "<table>" + "".join(f"<tr><td>{k}</td><td>{v}</td></tr>" for k, v in pairs) + "</table>"


def _docs(spark):
    return docs_frame(spark, [
        ("1_March17th_March23rd_2025.pdf", decoder_text(("table", _table(("Worker", "W1"), ("Total Hours", "40"))))),
        ("2_March17th_March23rd_2025.pdf", decoder_text(("table", _table(("Worker", "W2"), ("filename", "x"))))),
        ("3_Jan5th_Jan11th_2025.pdf", decoder_text(("table", _table(("Cost #", "a&b<c>"), ("Site", 'say "hi", 007'))))),
        ("4_Feb2nd_Feb8th_2025.pdf", decoder_text(("table", _table(("Worker", "é\nline"))))),
        ("5_scan.pdf", decoder_text(("table", _table(("Worker", "W5"))))),
        ("6_bad.pdf", None, "could not decode"),
        ("7_notes.txt", decoder_text(("table", _table(("Worker", "W7"))))),
    ])


@pytest.fixture()
def run_dir(spark):
    return new_run_dir(spark, f"test-{uuid.uuid4().hex[:6]}")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_export_round_trip(spark, run_dir):
    recs = records.extract_records(documents.document_pairs(_docs(spark)))
    status = runs.export_flat_files(recs, f"{run_dir}/out", f"{run_dir}/work")
    rows = {r.path.rsplit("/", 1)[1]: r for r in status.collect()}
    assert len(rows) == 5 and all(r.written for r in rows.values())
    assert [rows[n].output_file_format for n in sorted(rows)] == ["json", "json", "xml", "xml", "csv"]
    assert rows["5_scan.pdf"].output_file_name.startswith("timesheets_20300101_to_20300101_")
    fields = sorted(["Worker", "Total Hours", "filename", "Cost #", "Site"])
    out = _local(f"{run_dir}/out")
    one = json.load(open(f"{out}/{rows['1_March17th_March23rd_2025.pdf'].output_file_name}", encoding="utf-8"))
    assert list(one) == ["filename"] + [("filename_2" if f == "filename" else f) for f in fields]
    assert one["filename"] == "1_March17th_March23rd_2025.pdf" and one["Worker"] == "W1" and one["Site"] == ""
    root = ET.parse(f"{out}/{rows['3_Jan5th_Jan11th_2025.pdf'].output_file_name}").getroot()
    assert root.tag == "timesheet"
    # The cell rule strips "<c>" as a tag; the bare "&" must survive XML escaping.
    assert {c.tag: (c.text or "") for c in root}["Cost__"] == "a&b"
    text = open(f"{out}/{rows['5_scan.pdf'].output_file_name}", encoding="utf-8", newline="").read()
    header, values = list(csv.reader(io.StringIO(text)))
    assert header == [("filename_2" if f == "filename" else f) for f in fields]
    assert dict(zip(header, values))["Worker"] == "W5"
    # Reading the status again writes nothing: the stored table is returned.
    assert status.count() == 5


def test_write_named_files_keeps_greatest_path(spark, run_dir):
    rows = spark.createDataFrame([("a", "n.csv", "first"), ("b", "n.csv", "second"), ("c", "m.csv", "x")],
                                 "path string, output_file_name string, payload string")
    from docflow.sources import files
    got = {r.output_file_name: (r.path, r.n_bytes, r.written) for r in files.write_named_files(rows, f"{run_dir}/o").collect()}
    assert got == {"n.csv": ("b", 6, True), "m.csv": ("c", 1, True)}
    out = _local(f"{run_dir}/o")
    assert open(f"{out}/n.csv").read() == "second"
    assert sorted(os.listdir(out)) == ["m.csv", "n.csv"]


def test_failed_write_leaves_nothing_in_the_folder(spark, run_dir):
    """A folder in the place of one file: its move fails, the others are written."""
    out = _local(f"{run_dir}/o")
    os.makedirs(f"{out}/n.csv/inner")
    rows = spark.createDataFrame([("a", "n.csv", "x"), ("b", "m.csv", "y"), ("c", "l.csv", None)], "path string, output_file_name string, payload string")
    assert {r.output_file_name: r.written for r in files.write_named_files(rows, f"{run_dir}/o").collect()} == {"n.csv": False, "m.csv": True, "l.csv": True}
    assert sorted(os.listdir(out)) == ["l.csv", "m.csv", "n.csv"] and os.listdir(f"{out}/n.csv") == ["inner"]
    assert open(f"{out}/m.csv").read() == "y" and open(f"{out}/l.csv").read() == ""


def test_incremental_run_is_restartable(spark, run_dir):
    docs = _docs(spark)
    location = f"{run_dir}/ledger"
    ledger_frame(spark, [("1_March17th_March23rd_2025.pdf", "Y", "f.json", "json", WHEN, None),
                         ("3_Jan5th_Jan11th_2025.pdf", "N", None, None, WHEN, "earlier failure")]).write.parquet(location)
    no_outputs = spark.createDataFrame([], "path string")
    # A crash after writing files but before the ledger append: export only.
    paired = runs.stored_pairs(docs, f"{run_dir}/crashed")
    pending = records.extract_records(paired).filter(~F.col("filename").startswith("1_"))
    runs.export_flat_files(pending, f"{run_dir}/out", f"{run_dir}/crashed")
    from docflow.sources import files
    listing = files.list_folder(spark, f"{run_dir}/out").select("path")
    before = {p.name: p.stat().st_mtime_ns for p in os.scandir(_local(f"{run_dir}/out"))}
    appended = runs.incremental_run(docs, listing, location, f"{run_dir}/out", f"{run_dir}/w1")
    got = {r.pdf_source_file_name: (r.is_processed, r.error_message) for r in appended.collect()}
    assert set(got) == {"2_March17th_March23rd_2025.pdf", "3_Jan5th_Jan11th_2025.pdf", "4_Feb2nd_Feb8th_2025.pdf",
                        "5_scan.pdf", "6_bad.pdf"}
    assert got["6_bad.pdf"] == ("N", "could not decode")
    assert all(v == ("Y", None) for k, v in got.items() if k != "6_bad.pdf")
    after = {p.name: p.stat().st_mtime_ns for p in os.scandir(_local(f"{run_dir}/out"))}
    assert after == before  # nothing exported twice
    again = runs.incremental_run(docs, listing, location, f"{run_dir}/out", f"{run_dir}/w2")
    assert [r.pdf_source_file_name for r in again.collect()] == ["6_bad.pdf"]
    assert ledger.read_ledger(spark, location).count() == 2 + 5 + 1


def test_an_export_stores_records_without_their_layout(spark, run_dir):
    """What an export reads again and again holds no markup, and the same records as the pairs give."""
    docs = _docs(spark)
    read = runs.stored_records(docs, run_dir)
    assert read.columns == ["path", "filename", "decode_error", "parse_error", "fields", "n_pairs"]
    assert read.count() == docs.count()
    expected = records.extract_records(runs.stored_pairs(docs, run_dir)).orderBy("path").collect()
    assert expected and records.found_records(read).orderBy("path").collect() == expected


def test_mixed_formats_render_as_each_format_alone(spark):
    """The rare formats are kept out of the code compiled for all records, and their text stays the same."""
    recs = spark.createDataFrame([(f"/d/{i}.pdf", f"{i}.pdf", {"Site": 'R&D "1" <2>', f"Field {i}": "x"}) for i in range(6)],
                                 "path string, filename string, fields map<string,string>")
    rows = export.export_rows(recs)
    assert "lambdafunction" in rows._jdf.queryExecution().optimizedPlan().toString()
    alone = {fmt: {r.path: r.payload for r in export.render_as(recs, fmt).collect()} for fmt in ("json", "xml", "csv")}
    got = rows.orderBy("path").collect()
    assert [r.output_file_format for r in got] == ["json", "json", "xml", "xml", "csv", "csv"]
    assert all(r.payload == alone[r.output_file_format][r.path] for r in got)


def test_ledger_schema_is_enforced(spark, run_dir):
    location = f"{run_dir}/ledger"
    assert ledger.ensure_ledger(spark, location).count() == 0
    assert ledger.ensure_ledger(spark, location).count() == 0
    bad = f"{run_dir}/bad"
    spark.createDataFrame([("a", "Y")], "pdf_source_file_name string, is_processed string").write.parquet(bad)
    with pytest.raises(ledger.LedgerSchemaError, match="output_file_name"):
        ledger.read_ledger(spark, bad)
    nulls = ledger_frame(spark, [("a", "Y", None, None, WHEN, None)]).withColumn("is_processed", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        ledger.append_ledger(nulls, location)
    assert ledger.read_ledger(spark, location).count() == 0


def test_reconcile_run_and_full_refresh(spark, run_dir):
    docs = _docs(spark)
    outputs = exports_frame(spark, [("timesheets_20250317_to_20250323.csv", ""), ("timesheets_20250317_to_20250323.json", ""),
                                    ("notes_20250105_to_20250111.txt", "")])
    rows = runs.reconcile_ledger_run(docs, outputs, f"{run_dir}/ledger", f"{run_dir}/w")
    got = {r.pdf_source_file_name: (r.is_processed, r.output_file_name, r.error_message) for r in rows.collect()}
    assert got["1_March17th_March23rd_2025.pdf"] == ("Y", "timesheets_20250317_to_20250323.csv", None)
    assert got["5_scan.pdf"] == ("N", None, "No matching output file found (PDF date: unknown)")
    assert got["3_Jan5th_Jan11th_2025.pdf"][2] == "No matching output file found (PDF date: 20250105_to_20250111)"
    fresh = runs.full_refresh_run(docs, f"{run_dir}/gen2/out", f"{run_dir}/gen2/ledger", f"{run_dir}/gen2/w")
    states = {r.pdf_source_file_name: r.is_processed for r in fresh.collect()}
    assert states["6_bad.pdf"] == "N" and states["1_March17th_March23rd_2025.pdf"] == "Y"
    with pytest.raises(FileExistsError):
        runs.full_refresh_run(docs, f"{run_dir}/gen2/out", f"{run_dir}/gen3/ledger", f"{run_dir}/gen3/w")


def _flat(i, worker, hours, week="20250317_to_20250323"):
    return (f"timesheets_{week}_{i:032x}.json", '{"Worker": "%s", "Total Hours": "%s"}' % (worker, hours))


def test_medallion_runs_are_incremental_and_idempotent(spark, run_dir):
    first = exports_frame(spark, [_flat(1, "W1", "8"), _flat(2, "W1", "n/a"), _flat(3, "W2", "")])
    both = exports_frame(spark, [_flat(1, "W1", "8"), _flat(2, "W1", "n/a"), _flat(3, "W2", ""),
                                 _flat(4, "W1", "2", "20240101_to_20240107")])
    split = runs.LayerTables(f"{run_dir}/split")
    runs.medallion_refresh(first, split, f"{run_dir}/w1")
    gold = runs.medallion_refresh(both, split, f"{run_dir}/w2")
    once = runs.LayerTables(f"{run_dir}/once")
    gold_once = runs.medallion_refresh(both, once, f"{run_dir}/w3")
    assert sorted(map(tuple, gold.collect())) == sorted(map(tuple, gold_once.collect()))
    files_before = sorted(os.listdir(_local(split.gold_monthly)))
    runs.medallion_refresh(both, split, f"{run_dir}/w4")
    assert sorted(os.listdir(_local(split.gold_monthly))) == files_before
    assert spark.read.parquet(split.bronze).count() == 4
    assert spark.read.parquet(split.silver).count() + spark.read.parquet(split.errors).count() == 4


def test_streams_load_each_file_once(spark, run_dir):
    landing = f"{run_dir}/landing"
    exports_frame(spark, [_flat(1, "W1", "8"), _flat(2, "W2", "9")]).write.parquet(landing)
    tables = runs.LayerTables(f"{run_dir}/t")
    schema = "path string, modification_time timestamp, length bigint, payload string"
    layers.run_bronze_stream(layers.listing_stream(spark, landing, schema), tables, f"{run_dir}/cp-b")
    exports_frame(spark, [_flat(3, "W3", "7", "20200106_to_20200112")]).write.mode("append").parquet(landing)
    layers.run_bronze_stream(layers.listing_stream(spark, landing, schema), tables, f"{run_dir}/cp-b")
    layers.run_silver_stream(spark, tables, f"{run_dir}/cp-s", f"{run_dir}/ws")
    layers.run_silver_stream(spark, tables, f"{run_dir}/cp-s", f"{run_dir}/ws2")
    assert spark.read.parquet(tables.bronze).count() == 3
    assert sorted(r.worker for r in spark.read.parquet(tables.silver).collect()) == ["W1", "W2", "W3"]


def test_stream_takes_all_arrived_listing_files_in_one_batch(spark, run_dir):
    landing = f"{run_dir}/landing"
    for i in range(4):
        exports_frame(spark, [_flat(i, f"W{i}", "8")]).coalesce(1).write.mode("append").parquet(landing)
    tables = runs.LayerTables(f"{run_dir}/t")
    schema = "path string, modification_time timestamp, length bigint, payload string"
    layers.run_bronze_stream(layers.listing_stream(spark, landing, schema), tables, f"{run_dir}/cp-b")
    layers.run_silver_stream(spark, tables, f"{run_dir}/cp-s", f"{run_dir}/ws")
    for checkpoint in ("cp-b", "cp-s"):
        assert [n for n in os.listdir(_local(f"{run_dir}/{checkpoint}/commits")) if n.isdigit()] == ["0"]
    assert sorted(r.worker for r in spark.read.parquet(tables.silver).collect()) == ["W0", "W1", "W2", "W3"]


def test_restarted_bronze_stream_takes_new_files_in_one_batch(spark, run_dir):
    landing, tables = f"{run_dir}/landing", runs.LayerTables(f"{run_dir}/t")
    schema = "path string, modification_time timestamp, length bigint, payload string"
    for first in (0, 3):
        # The second run finds three more files, one of them listed before.
        for i in range(first, first + 3):
            exports_frame(spark, [_flat(max(i - first // 3, 0), "W", "8")]).coalesce(1).write.mode("append").parquet(landing)
        layers.run_bronze_stream(layers.listing_stream(spark, landing, schema), tables, f"{run_dir}/cp")
    assert sorted(n for n in os.listdir(_local(f"{run_dir}/cp/commits")) if n.isdigit()) == ["0", "1"]
    assert spark.read.parquet(tables.bronze).count() == 5


def test_flat_file_folder_streams_into_bronze(spark, run_dir):
    local = _local(f"{run_dir}/landing-files")
    os.makedirs(local)
    for i, (name, payload) in enumerate([_flat(1, "W1", "8"), _flat(2, "W2", "9"), ("note.txt", "skip me")]):
        with open(os.path.join(local, name), "w", encoding="utf-8") as f:
            f.write(payload)
    tables = runs.LayerTables(f"{run_dir}/t2")
    layers.run_bronze_stream(layers.flat_file_stream(spark, f"{run_dir}/landing-files"), tables, f"{run_dir}/cp")
    with open(os.path.join(local, _flat(3, "W3", "7")[0]), "w", encoding="utf-8") as f:
        f.write(_flat(3, "W3", "7")[1])
    layers.run_bronze_stream(layers.flat_file_stream(spark, f"{run_dir}/landing-files"), tables, f"{run_dir}/cp")
    bronze = spark.read.parquet(tables.bronze)
    assert bronze.count() == 3
    assert sorted(r.format for r in bronze.collect()) == ["json", "json", "json"]
    assert bronze.filter(F.col("payload").contains('"Worker": "W3"')).count() == 1


def test_folders_resolve_as_spark_resolves_them(spark, tmp_path):
    rows = spark.createDataFrame([("a.csv", "/in/a.pdf", "x"), ("b.csv", "/in/b.pdf", "")], "output_file_name string, path string, payload string")
    folder = f"file:{tmp_path}/out"
    assert not files.exists(folder)
    assert all(r["written"] for r in files.write_named_files(rows, folder).collect())
    for form in (folder, f"file://{tmp_path}/out", f"{tmp_path}/out"):
        assert files.exists(form)
        assert {r["path"] for r in files.list_folder(spark, form).collect()} == {f"file:{tmp_path}/out/a.csv", f"file:{tmp_path}/out/b.csv"}
