"""Reading flat-file payloads, typing them and checking the expectations."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from docflow.functions.payloads import json_entries
from docflow.operators import documents, medallion
from tests.helpers import exports_frame

KEY = "timesheets_20250317_to_20250323_"


def _checked(spark, rows):
    return {r.source_file.rsplit("/", 1)[1]: r for r in medallion.checked_rows(medallion.bronze_rows(exports_frame(spark, rows))).collect()}


def test_payload_formats(spark):
    rows = [
        (KEY + "a.json", '﻿{\n  "filename": "a.pdf",\n  "Worker": " W1 ",\n  "Total Hours": "40.5", "n": 3\n}'),
        (KEY + "b.xml", '<?xml version="1.0"?>\n<timesheet>\n  <Worker>A &amp; B & C</Worker>\n  <Total_Hours>8</Total_Hours>\n</timesheet>'),
        (KEY + "c.csv", '"Total Hours","Worker"\r\n"7","W ""3"""\r\n'),
        (KEY + "d.json", '{"Worker": "W'),
        (KEY + "e.csv", ""),
        (KEY + "f.txt", "note"),
    ]
    fields = {r.source_file.rsplit("/", 1)[1]: (r.ok, r.fields) for r in
              medallion.payload_fields(medallion.bronze_rows(exports_frame(spark, rows))).collect()}
    assert KEY + "f.txt" not in fields
    assert fields[KEY + "a.json"] == (True, {"filename": "a.pdf", "worker": " W1 ", "total_hours": "40.5", "n": "3"})
    assert fields[KEY + "b.xml"] == (True, {"worker": "A & B & C", "total_hours": "8"})
    assert fields[KEY + "c.csv"] == (True, {"total_hours": "7", "worker": 'W "3"'})
    assert fields[KEY + "d.json"] == (False, None)
    assert fields[KEY + "e.csv"] == (False, None)


def test_standardize_and_expectations(spark):
    def js(hours, submit="03/23/2025 04:32 PM"):
        return '{"Worker": "W1", "Total Hours": "%s", "Submit Date": "%s"}' % (hours, submit)

    got = _checked(spark, [
        (KEY + "ok.json", js("40.555")),
        (KEY + "missing.json", js("", "")),
        (KEY + "comma.json", js("40,5")),
        (KEY + "big.json", js("200")),
        (KEY + "neg.json", js("-1")),
        ("timesheets_20251229_to_20250104_x.json", js("8")),
        ("timesheets_20300101_to_20300101_x.json", js("8")),
        (KEY + "broken.json", "{"),
    ])
    ok = got[KEY + "ok.json"]
    assert (ok.layer, ok.hours, ok.submitted_at) == ("silver", Decimal("40.56"), datetime(2025, 3, 23, 16, 32))
    assert (ok.period_start, ok.period_end) == (date(2025, 3, 17), date(2025, 3, 23))
    miss = got[KEY + "missing.json"]
    assert (miss.layer, miss.hours, miss.site, miss.submitted_at) == ("silver", Decimal("-1.00"), "-1", None)
    for name in ("comma.json", "big.json", "neg.json"):
        assert list(got[KEY + name].failed_rules) == ["hours_valid"]
    wrapped = got["timesheets_20251229_to_20250104_x.json"]
    assert wrapped.layer == "silver" and wrapped.period_start == date(2024, 12, 29)
    assert list(got["timesheets_20300101_to_20300101_x.json"].failed_rules) == ["period_valid"]
    broken = got[KEY + "broken.json"]
    assert list(broken.failed_rules) == ["payload_parse"] and broken.fields is None


def test_gold_counts_unknown_hours_but_adds_nothing(spark):
    rows = [(KEY + f"{i}.json", '{"Worker": "W1", "Total Hours": "%s"}' % h) for i, h in enumerate(["8.25", "", "1.75"])]
    silver = medallion.silver_of(medallion.checked_rows(medallion.bronze_rows(exports_frame(spark, rows))))
    got = [tuple(r) for r in medallion.gold_monthly(silver).collect()]
    assert got == [("W1", date(2025, 3, 1), 3, 10.0)]
    q = medallion.weekly_hours_quantiles(silver).collect()[0]
    assert (q.n_timesheets, q.p50_hours, q.p90_hours) == (2, 1.75, 8.25)


EXACT_CASES = [
    ('{"a":1,"a":2}', {"a": "1"}), ('{"a":1},0] anything', None), ('{"Site":"first","site":"second"}', {"site": "first"}), ('{"b":"1","a":null,"B":[1,{"c":"d"}]}', {"b": "1", "a": "null"}),
    ('{"a":1} {"a":2}', None), ("{'a':1}", None), ("[1]", None), ('"text"', None), ("", None), ("{}", {}), ('{"a":[1,{"b":2}],"b":true}', {"a": '[1,{"b":2}]', "b": "true"})]


def test_json_files_keep_order_and_repeated_keys(spark):
    rows = spark.createDataFrame([(str(i), "json", text) for i, (text, _) in enumerate(EXACT_CASES)], "source_file string, format string, payload string")
    found = {int(r["source_file"]): r["fields"] for r in medallion.payload_fields(rows).collect()}
    assert found == {i: fields for i, (_, fields) in enumerate(EXACT_CASES)}


def test_documents_are_valid_as_the_standard_has_it(spark):
    table = '<table><tr><td>Worker</td><td>%s</td></tr></table>'
    texts = {
        '{"document":{"elements":[{"type":"table","content":"%s"}]},"v":1,"v":2}' % (table % "W1"): (True, "W1"),
        '{"document":{"elements":[{"type":"table","content":"%s"}]}},0] more' % (table % "W1"): (False, None),
        '{"document":{"elements":[{"type":"table","content":5,"x":1,"x":2}]}}': (True, None)}
    docs = spark.createDataFrame([(f"/in/{i}.pdf", t, None) for i, t in enumerate(texts)], "path string, parsed_content string, decode_error string")
    found = {r["path"]: (r["ok"], r["pairs"][0]["value"] if r["pairs"] else None) for r in documents.document_pairs(docs).collect()}
    assert found == {f"/in/{i}.pdf": expected for i, expected in enumerate(texts.values())}


def test_strings_of_any_length_are_read(spark):
    n = 21 << 20
    text = F.concat(F.lit('{"document":{"elements":[{"type":"text","content":"'), F.repeat(F.lit("x"), F.lit(n)), F.lit('"}]}}'))
    docs = spark.range(1).select(F.lit("/in/a.pdf").alias("path"), text.alias("parsed_content"), F.lit(None).cast("string").alias("decode_error"))
    assert documents.with_parsed(docs).select("ok", F.length(F.col("elements")[0]["content"])).first()[:] == (True, n)
    file = spark.range(1).select(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), F.lit(n)), F.lit('"}')).alias("text"))
    assert file.select(F.length(json_entries(F.col("text"))[0]["v"])).first()[0] == n
