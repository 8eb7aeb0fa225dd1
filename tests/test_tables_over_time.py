"""Tables that change from run to run, on small made-up rows and on the test tables."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from docflow.operators import ledger, medallion
from docflow.plans import jobs, runs
from docflow.session import new_run_dir
from docflow.sources import tables as src
from docflow.sources import files, versions
from docflow.sources.tables import store

EXPORT = "path string, modification_time timestamp, length bigint, payload string"


def output_name(source: str, week="20250317_to_20250323", fmt="json") -> str:
    return f"timesheets_{week}_{hashlib.md5(source.encode()).hexdigest()}.{fmt}"


def flat_files(spark, rows, when="2025-04-01 00:00:00"):
    made = [("/out/" + name, datetime.fromisoformat(when), len(text), text) for name, text in rows]
    return spark.createDataFrame(made, EXPORT)


def as_set(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_late_files_rewrite_only_their_periods(spark, sf001):
    outputs = src.export_files(spark, sf001)
    root = new_run_dir(spark, "late")
    split, once = runs.LayerTables(f"{root}/split"), runs.LayerTables(f"{root}/once")
    early = F.pmod(F.xxhash64("path"), F.lit(50)) > 0
    runs.load_layers(outputs.filter(early), split, f"{root}/work")
    known = {r["source_file"] for r in spark.read.parquet(split.silver).collect()}
    written = runs.load_layers(outputs, split, f"{root}/work").collect()
    runs.load_layers(outputs, once, f"{root}/work")
    assert as_set(runs.read_gold(spark, split.gold_monthly)) == as_set(runs.read_gold(spark, once.gold_monthly))
    assert as_set(runs.read_gold(spark, split.gold_yearly)) == as_set(runs.read_gold(spark, once.gold_yearly))
    new = [r["period_start"] for r in spark.read.parquet(split.silver).collect() if r["source_file"] not in known]
    expected = Counter(("month", d.replace(day=1)) for d in new) + Counter(("year", date(d.year, 1, 1)) for d in new)
    assert {(r["grain"], r["period"]): r["n_new"] for r in written} == dict(expected)
    assert runs.load_layers(outputs, split, f"{root}/work").collect() == []


def test_repaired_rows_move_once(spark, odd, sf001):
    for folder in (odd, sf001):
        root = new_run_dir(spark, "repair")
        tables = runs.LayerTables(f"{root}/tables")
        runs.load_layers(src.export_files(spark, folder), tables, f"{root}/work")
        before = [runs.read_silver(spark, tables).count(), runs.read_errors(spark, tables).count()]
        outcomes = runs.replay_quarantine(src.timesheet_docs(spark, folder), tables, f"{root}/work").collect()
        n = sum(r["outcome"] == "repaired" for r in outcomes)
        assert [runs.read_silver(spark, tables).count(), runs.read_errors(spark, tables).count()] == [before[0] + n, before[1] - n]
        again = runs.replay_quarantine(src.timesheet_docs(spark, folder), tables, f"{root}/work").collect()
        assert sorted(r["source_file"] for r in again) == sorted(r["source_file"] for r in outcomes if r["outcome"] != "repaired")
        assert sum(r["n_new"] for r in runs.update_gold(spark, tables).collect() if r["grain"] == "month") == n


def test_a_stopped_replay_moves_nothing(spark, sf001, monkeypatch):
    root = new_run_dir(spark, "repair")
    tables = runs.LayerTables(f"{root}/tables")
    runs.load_layers(src.export_files(spark, sf001), tables, f"{root}/work")
    before = runs.read_silver(spark, tables).count(), runs.read_errors(spark, tables).count()
    monkeypatch.setattr(runs.medallion, "fill_missing", lambda df: df.select(F.raise_error(F.lit("stopped")).alias("source_file")))
    with pytest.raises(Exception, match="stopped"):
        runs.replay_quarantine(src.timesheet_docs(spark, sf001), tables, f"{root}/work")
    assert (runs.read_silver(spark, tables).count(), runs.read_errors(spark, tables).count()) == before


def test_readers_change_over_to_files_and_ledger_together(spark, sf0001, monkeypatch):
    root = new_run_dir(spark, "refresh")
    docs, catalog = src.timesheet_docs(spark, sf0001), f"{root}/catalog"
    store(src.export_files(spark, sf0001).select("path"), f"{root}/files")
    store(src.processing_ledger(spark, sf0001), f"{root}/ledger")
    versions.publish(spark, catalog, outputs=f"{root}/files", ledger=f"{root}/ledger")
    earlier = [as_set(df) for df in versions.read_current(spark, catalog, "outputs", "ledger")]

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr(runs.ledger, "append_ledger", stop)
        with pytest.raises(RuntimeError):
            runs.refresh_published(docs, catalog, root)
    assert [as_set(df) for df in versions.read_current(spark, catalog, "outputs", "ledger")] == earlier
    runs.refresh_published(docs, catalog, root)
    outputs, rows = versions.read_current(spark, catalog, "outputs", "ledger")
    names = {r["path"].rsplit("/", 1)[1] for r in outputs.collect()}
    assert len(names) == outputs.count() == jobs.extract_records(spark, sf0001).count()
    assert {r["output_file_name"] for r in rows.collect() if r["is_processed"] == "Y"} <= names
    used = Counter(r["output_file_name"] for r in rows.collect() if r["is_processed"] == "Y")
    assert {r["output_file_name"]: r["n_sources"] for r in ledger.output_usage(outputs, rows).collect()} == {n: used[n] for n in names}


def test_reports_of_a_run_add_up(spark, sf001):
    before = jobs.ledger_current_state(spark, sf001).groupBy("is_processed", "output_file_format").count().collect()
    report = jobs.ledger_report_after_run(spark, sf001).collect()
    assert {(r[0], r[1]): r[2] for r in before} == {(r[0], r[1]): r["n_before"] for r in report if r["n_before"]}
    pending = jobs.pending_documents(spark, sf001).count()
    status = jobs.export_status_report(spark, sf001).collect()
    assert sum(r["n_sources"] for r in status) == pending
    for r in status:
        done = r["export_status"] in ("existing", "written")
        assert (r["is_processed"], r["n_with_file"]) == (("Y", r["n_sources"]) if done else ("N", 0))
    new = sum(r["n_after"] - r["n_before"] for r in report if r["is_processed"] == "Y")
    assert new == sum(r["n_sources"] for r in status if r["is_processed"] == "Y")


def test_broken_trails_are_flagged(spark):
    docs = spark.createDataFrame([(f"/in/{n}",) for n in ("a.pdf", "b.pdf", "c.pdf", "d.pdf", "e.pdf", "note.txt")], "path string")
    states = [("a.pdf", "Y"), ("b.pdf", "Y"), ("c.pdf", "N"), ("gone.pdf", "Y"), ("gone too.pdf", "N")]
    history = spark.createDataFrame([(n, s, None, None, datetime(2025, 1, 1), None) for n, s in states], ledger.LEDGER_SCHEMA)
    outputs = [output_name(n) for n in ("a.pdf", "c.pdf", "d.pdf", "gone.pdf", "nobody.pdf")]
    files = spark.createDataFrame([("/out/" + n,) for n in outputs], "path string")
    layers = spark.createDataFrame([("/out/" + n, "error" if i == 1 else "silver") for i, n in enumerate(outputs)], "source_file string, layer string")
    found = {r["source_name"]: tuple(r)[1:3] + (r["output_file_name"] is not None, r["layer"], r["broken"]) for r in ledger.audit_trail(docs, history, files, layers).collect()}
    assert found == {
        "a.pdf": (True, "Y", True, "silver", False), "b.pdf": (True, "Y", False, None, True), "c.pdf": (True, "N", True, "error", True),
        "d.pdf": (True, None, True, "silver", True), "e.pdf": (True, None, False, None, False),
        "gone.pdf": (False, "Y", True, "silver", False), "gone too.pdf": (False, "N", False, None, False)}


def test_missing_weeks_fill_every_gap(spark, sf001):
    silver = store(jobs.silver_load(spark, sf001), f"{new_run_dir(spark, 'gaps')}/silver")
    weeks = defaultdict(set)
    for r in silver.collect():
        weeks[r["worker"]].add(r["period_start"] - timedelta(days=r["period_start"].weekday()))
    expected = set()
    for worker, own in weeks.items():
        if worker == "-1":
            continue
        own = sorted(own)
        expected |= {(worker, a + timedelta(7), b - timedelta(1), (b - a).days // 7 - 1) for a, b in zip(own, own[1:]) if b - a > timedelta(7)}
    assert {tuple(r) for r in medallion.missing_weeks(silver).collect()} == expected and expected


def test_restatements_match_two_separate_totals(spark, sf001):
    as_of = datetime(2025, 1, 1)
    outputs = src.export_files(spark, sf001)

    def gold(files):
        root = new_run_dir(spark, "gold")
        return {(r["worker"], r["month"]): (r["n_timesheets"], r["total_hours"]) for r in runs.medallion_refresh(files, runs.LayerTables(root + "/t"), root + "/w").collect()}
    then, now = gold(outputs.filter(F.col("modification_time") <= F.lit("2025-01-01 00:00:00").cast("timestamp"))), gold(outputs)
    expected = {k: then.get(k, (0, 0.0)) + now.get(k, (0, 0.0)) for k in then.keys() | now.keys() if k[1] < as_of.date() and then.get(k) != now.get(k)}
    found = {(r["worker"], r["month"]): tuple(r)[2:] for r in jobs.gold_restatements(spark, sf001).collect()}
    assert found == expected and expected
    assert jobs.gold_restatements(spark, sf001, "2100-01-01 00:00:00").collect() == []


def test_staffing_levels_add_up(spark, sf001):
    silver = jobs.silver_load(spark, sf001).collect()
    plain = defaultdict(lambda: [0, 0, set()])
    for r in silver:
        month, names = r["period_start"].replace(day=1), (r["buyer"], r["supplier"], r["site"])
        for n, level in enumerate(("month", "buyer", "supplier", "site")):
            group = plain[(month, level, *names[:n], *[None] * (3 - n))]
            group[0] += 1
            group[1] += r["hours"] if r["hours"] != -1 else 0
            group[2] |= {r["worker"]} - {"-1"}
    found = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.staffing_hours(spark, sf001).collect()}
    assert found == {k: (n, float(hours), len(workers)) for k, (n, hours, workers) in plain.items()}


def test_backlog_ends_with_the_pending_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = jobs.processing_backlog(spark, folder).orderBy("week_start").collect()
        pending = 0
        for i, r in enumerate(rows):
            pending += r["n_arrived"] - r["n_processed"]
            assert r["n_pending"] == pending and r["week_start"] == rows[0]["week_start"] + timedelta(7 * i)
        assert rows[0]["week_start"].weekday() == 0
        assert sum(r["n_arrived"] for r in rows) == jobs.pdf_sources(spark, folder).count()
        assert pending == jobs.pending_documents(spark, folder).count()


def test_content_differences_are_found_field_by_field(spark):
    rows = [("/out/a", {"worker": " W1 ", "site": "A &amp; B", "hours": "8", "note": "", "filename": "x"}, {"worker": "W1", "site": "A & B", "hours": "9", "buyer": "B1"}),
            ("/out/b", {"worker": "w", "note": ""}, None)]
    found = medallion.content_differences(spark.createDataFrame(rows, "source_file string, fields map<string,string>, source_fields map<string,string>"))
    assert {tuple(r) for r in found.collect()} == {("/out/a", "hours", "8", "9"), ("/out/a", "buyer", None, "B1"), ("/out/b", "worker", "w", None)}


def test_content_audit_covers_files_of_known_sources(spark, sf001):
    audit = jobs.output_content_audit(spark, sf001)
    known = {hashlib.md5(r["name"].encode()).hexdigest() for r in jobs.pdf_sources(spark, sf001).collect()}
    rows = audit.collect()
    assert rows and all(r["source_file"].split("_")[-1].split(".")[0] in known and r["file_value"] != r["source_value"] for r in rows)


def test_restored_files_are_whole_again(spark, sf001):
    root = new_run_dir(spark, "restore")
    docs, outputs, history = (read(spark, sf001) for read in (src.timesheet_docs, src.export_files, src.processing_ledger))
    first = runs.restore_outputs(docs, outputs, history, f"{root}/out", f"{root}/work").collect()
    restored = {r["output_file_name"] for r in first if r["outcome"] == "restored"}
    new = files.read_flat_folder(spark, f"{root}/out")
    assert restored == {r["path"].rsplit("/", 1)[1] for r in new.collect()} and restored
    assert {r["outcome"] for r in first} <= {"restored", "no_record", "source_gone"}
    lost = {r["output_file_name"] for r in first if r["problem"] == "lost"}
    assert lost == {r["output_file_name"] for r in jobs.missing_output_files(spark, sf001).collect()}
    kept = outputs.filter(~F.element_at(F.split("path", "/"), -1).isin(*restored)).unionByName(new)
    again = runs.restore_outputs(docs, kept, history, f"{root}/out", f"{root}/work").collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r) for r in first if r["outcome"] != "restored")
