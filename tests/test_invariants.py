"""Whole-table properties at sf0.01, checked against brute-force computations."""

from __future__ import annotations

import csv
import io
import json
import math
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from docflow.operators import export, records
from docflow.plans import jobs


@pytest.fixture(scope="module")
def paired(spark, sf001):
    return jobs._paired(spark, sf001).cache()


def test_every_pdf_source_has_a_record_or_a_stage(spark, sf001, paired):
    recs = {r.path for r in records.extract_records(paired).select("path").collect()}
    missing = {r.path for r in records.documents_without_pairs(paired).select("path").collect()}
    sources = {r.path for r in jobs.pdf_sources(spark, sf001).collect()}
    assert recs.isdisjoint(missing) and recs | missing == sources


def test_long_pairs_and_inventory_agree(spark, sf001, paired):
    long_rows = records.long_pairs(paired).filter(F.col("filename") != "").toPandas()
    inventory = records.distinct_fields(paired).toPandas().set_index("field")
    counts = long_rows.groupby("field").agg(n_pairs=("value", "size"), n_documents=("path", "nunique"))
    assert list(inventory.index) == sorted(inventory.index, key=lambda s: s.encode("utf-8"))
    assert counts.sort_index().equals(inventory[["n_pairs", "n_documents"]].sort_index()[["n_pairs", "n_documents"]])


def test_renders_round_trip(spark, paired):
    recs = records.extract_records(paired)
    fields, tags = export.batch_columns(recs)
    by_path = {r.path: (r.filename, dict(r.fields)) for r in recs.collect()}
    shown = 0
    for fmt in ("json", "xml", "csv"):
        for r in export.render_as(recs, fmt, fields, tags).collect():
            filename, values = by_path[r.path]
            expected = [values.get(f) or "" for f in fields]
            if fmt == "json":
                obj = json.loads(r.payload)
                assert list(obj.values()) == [filename] + expected
            elif fmt == "xml":
                root = ET.fromstring(r.payload.encode("utf-8"))
                assert [c.text or "" for c in root] == [filename] + expected
            else:
                header, line = list(csv.reader(io.StringIO(r.payload, newline="")))
                assert line == expected and len(header) == len(fields)
            shown += 1
    assert shown == 3 * len(by_path)


def test_silver_and_errors_split_bronze(spark, sf001):
    bronze = jobs._bronze(spark, sf001).select("source_file").toPandas()
    checked = jobs._checked(spark, sf001).select("source_file", "layer").toPandas()
    assert sorted(checked.source_file) == sorted(bronze.source_file)
    assert set(checked.layer) <= {"silver", "error"}


def test_gold_years_sum_months(spark, sf001):
    silver = jobs._silver(spark, sf001)
    from docflow.operators import medallion
    monthly = medallion.gold_monthly(silver).groupBy("worker", F.year("month").cast("int").alias("year")).agg(
        F.sum("n_timesheets").alias("n"), F.sum("total_hours").alias("h"))
    yearly = medallion.gold_yearly(silver)
    m = {(r.worker, r.year): (r.n, round(r.h, 6)) for r in monthly.collect()}
    y = {(r.worker, r.year): (r.n_timesheets, round(r.total_hours, 6)) for r in yearly.collect()}
    assert m == y


def test_quantiles_within_rank_error(spark, sf001):
    from docflow.operators import medallion
    silver = jobs._silver(spark, sf001)
    hours = silver.filter(F.col("hours") != -1).select("period_start", F.col("hours").cast("double").alias("h")).toPandas()
    got = {r.period_start: r for r in medallion.weekly_hours_quantiles(silver).collect()}
    assert set(got) == set(hours.period_start)
    for week, grp in hours.groupby("period_start"):
        values = sorted(grp.h)
        n = len(values)
        row = got[week]
        assert row.n_timesheets == n
        for q, v in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_collision_long_form_matches_arrays(spark, sf001):
    arrays = {(r.period_key, s): r.n_sources for r in jobs.period_collisions(spark, sf001).collect() for s in r.sources}
    long_rows = jobs.period_collision_sources(spark, sf001).collect()
    long_form = {(r.period_key, r.filename): r.n_sources for r in long_rows}
    assert long_form == arrays and len(long_rows) == len(long_form)


def test_worker_week_long_form_matches_arrays(spark, sf001):
    arrays = {(r.worker, r.period_start, s): r.n_timesheets
              for r in jobs.worker_week_duplicates(spark, sf001).collect() for s in r.sources}
    long_rows = jobs.worker_week_duplicate_sources(spark, sf001).collect()
    assert {(r.worker, r.period_start, r.source_file): r.n_timesheets for r in long_rows} == arrays
    assert len(long_rows) == len(arrays)
