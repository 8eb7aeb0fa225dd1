"""Period keys, output names, formats and XML tags from file names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from docflow.functions import names
from docflow.operators import naming
from tests.helpers import decoder_text, docs_frame


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).collect()[0][0]


def test_month_day_keys(spark):
    docs = docs_frame(spark, [
        ("1_mar9TH_mar15th_2025.pdf", "{}"),
        ("2_Feb30th_March1st_2025.pdf", "{}"),
        ("3_Sept1st_Sept7th_2025.pdf", "{}"),
        ("4_SheetMarch17th_March23rd_2025.pdf", "{}"),
        ("5_scan.pdf", "{}"),
    ])
    got = {r.path.rsplit("/", 1)[1][0]: (r.start_key, r.end_key) for r in naming.month_day_keys(docs).collect()}
    assert got == {"1": ("20250309", "20250315"), "2": ("20250230", "20250301"), "3": (None, None),
                   "4": (None, "20250323")}


def test_writer_and_match_keys(spark):
    assert _one(spark, lambda c: names.writer_period_key(c, "2030-01-01"), "9_Dec29th_Jan4th_2026.pdf") == "20261229_to_20260104"
    assert _one(spark, lambda c: names.writer_period_key(c, "2030-01-01"), "9_20250317_to_20250323.pdf") == "20300101_to_20300101"
    assert _one(spark, names.match_key, "x_20250317_to_20250323_March1st_March7th_2025.pdf") == "20250317_to_20250323"
    assert _one(spark, names.match_key, "x_March1st_March7th_2025.pdf") == "20250301_to_20250307"
    assert _one(spark, names.match_key, "x_scan.pdf") is None


def test_year_correction_and_validity(spark):
    df = spark.createDataFrame([("20261229_to_20260104",), ("20240229_to_20240105",), ("20250230_to_20250301",),
                                ("20300101_to_20300101",)], "k string")
    got = [tuple(r) for r in names.with_period_dates(df, "k").select(*names.PERIOD_COLUMNS).collect()]
    assert got[0] == (date(2026, 12, 29), date(2026, 1, 4), True, date(2025, 12, 29), date(2026, 1, 4), True)
    assert got[1][3] == date(2023, 2, 28) and got[1][5] is True
    assert got[2][0] is None and got[2][5] is False
    assert got[3][5] is False


def test_formats_and_tags(spark):
    assert _one(spark, names.classify_format, "a.json") == "json"
    assert _one(spark, names.classify_format, "a.JSON") is None
    assert _one(spark, names.basic_xml_tag, "Hours (ST/OT)") == "Hours_ST_OT"
    assert _one(spark, names.basic_xml_tag, "Cost #") == "Cost_#"
    assert _one(spark, names.legal_xml_tag, "Cost #") == "Cost__"
    assert _one(spark, names.legal_xml_tag, "1st day") == "_1st_day"


def test_record_names_keep_spaces_and_percent(spark):
    docs = docs_frame(spark, [("a b 100%.pdf", decoder_text()), ("UP.PDF", decoder_text()), ("n.txt", decoder_text())])
    got = sorted(r.filename for r in docs.select(names.record_name("path").alias("filename")).collect())
    assert got == ["", "", "a b 100%.pdf"]


def test_base_name_is_what_follows_the_last_slash(spark):
    paths = ["/in/a b%20.pdf", "a.pdf", "/in/", "", "/in/a\n", "/in/a\n.pdf", "/in\n/é.pdf", None]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select("path", names.base_name("path").alias("name")).collect()
    assert [r["name"] for r in rows] == [p if p is None else p.rsplit("/", 1)[-1] for p in paths]
