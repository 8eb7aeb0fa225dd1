"""Inputs that once broke a job: very wide files, cut JSON, replayed batches, nulls in a ledger."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docflow.functions import payloads
from docflow.operators import documents, ledger, medallion
from docflow.plans import runs
from tests.helpers import WHEN, docs_frame, exports_frame


def _fields(spark, name, payload):
    bronze = medallion.bronze_rows(exports_frame(spark, [(name, payload)]))
    return medallion.payload_fields(bronze).first()


def test_wide_and_quote_heavy_files_are_read(spark):
    # Made-up files, far wider than any real one.
    csv = ",".join(f'"c{i}"' for i in range(5000)) + "\n" + ",".join(f'"{i}"' for i in range(5000))
    row = _fields(spark, "a.csv", csv)
    assert row.ok and len(row.fields) == 5000 and row.fields["c4999"] == "4999"
    xml = "<timesheet>" + "".join(f"<c{i}>{i}</c{i}>" for i in range(5000)) + "</timesheet>"
    assert len(_fields(spark, "a.xml", xml).fields) == 5000
    quotes = _fields(spark, "b.csv", '"note"\n"' + '""x' * 20000 + '"')
    assert quotes.fields["note"] == '"x' * 20000


@pytest.mark.parametrize("text, valid", [
    ('{"document": {}}', True), (' {"document": {}} \n', True), ("[1, 2]", True), ("7", True),
    ('{"document": {}} cut', False), ('{"document": {', False), ("{} {}", False), ("1, 2", False), ("1],[2", False), ("", False)])
def test_text_after_a_json_value_makes_it_invalid(spark, text, valid):
    assert spark.createDataFrame([(text,)], "t string").select(payloads.parse_json("t").isNotNull()).first()[0] is valid
    assert documents.with_parsed(docs_frame(spark, [("a.pdf", text)])).first().ok is valid


def test_a_silver_batch_can_be_replayed_with_the_same_folders(spark, tmp_path):
    tables = runs.LayerTables(str(tmp_path / "tables"))
    files = exports_frame(spark, [("timesheets_20250317_to_20250323_a.json", '{"Total Hours": "8", "Worker": "W1"}'), ("bad.json", "{")])
    assert runs.append_bronze(files, tables.bronze) == 2
    assert runs.append_bronze(files, tables.bronze) == 0
    bronze = spark.read.parquet(tables.bronze)
    assert runs.append_silver(bronze, tables, str(tmp_path / "work")) == 2
    assert runs.append_silver(bronze, tables, str(tmp_path / "work")) == 0
    assert spark.read.parquet(tables.silver).count() == 1
    assert spark.read.parquet(tables.errors).select(F.explode("failed_rules")).first()[0] == "payload_parse"


def test_a_null_in_the_ledger_fails_even_a_count(spark, tmp_path):
    row = ("a.pdf", None, None, None, WHEN, None)
    spark.createDataFrame([row], ",".join(f"{f.name} {f.dataType.simpleString()}" for f in ledger.LEDGER_SCHEMA)).write.parquet(str(tmp_path / "ledger"))
    with pytest.raises(PySparkException, match="holds NULL"):
        ledger.read_ledger(spark, str(tmp_path / "ledger")).count()
