"""Exact duplicates against a plain grouping of the texts, on small made-up rows."""

from __future__ import annotations

import hashlib
import uuid
import zipfile
from collections import defaultdict
from pathlib import Path

from docflow.llm.exact_duplicates import RESERVE, exact_duplicates, remember
from docflow.session import new_run_dir
from docflow.streaming.layers import listing_stream

SCHEMA = "doc_id long, text string, n long, row string, digest string, keep string"
TEXTS = ["Some Text", "some text", "SOME TEXT ", None, "", "É", "é", "x" * 300_000, "X" * 300_000, "some text", "a\x00b", "other"]


def written(spark, rows, files=1):
    location = f"{new_run_dir(spark, 'copies')}/{uuid.uuid4().hex}"
    full = [(i, t, 1, "r", "d", "k") for i, t in rows]
    spark.createDataFrame(full, SCHEMA).repartition(files).write.parquet(location)
    return location


def lowered(text):
    return (text or "").encode().lower()


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    return {i: (max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]), hashlib.sha256(lowered(t)).hexdigest()) for i, t in rows}


def found(df):
    return {r["doc_id"]: tuple(r)[1:] for r in df.collect()}


def test_groups_match_a_plain_grouping_over_several_batches(spark):
    rows = list(enumerate(TEXTS * 3))
    assert found(exact_duplicates(spark, written(spark, rows, files=5), files_per_batch=2)) == expected(rows)


def test_texts_that_share_a_digest_are_told_apart(spark):
    rows = list(enumerate(TEXTS))
    assert found(exact_duplicates(spark, written(spark, rows), digest=lambda body: len(body) % 2)) == expected(rows)


def test_later_rows_meet_what_an_earlier_run_remembers(spark):
    folder = new_run_dir(spark, "memory")
    location = written(spark, [(1, "one"), (2, "two")])
    assert all(r["kept"] for r in exact_duplicates(spark, location, folder).collect())
    spark.createDataFrame([(3, "ONE", 1, "r", "d", "k")], SCHEMA).write.mode("append").parquet(location)
    again = found(exact_duplicates(spark, location, folder))
    assert {i: r[:3] for i, r in again.items()} == {1: (3, 2, False), 2: (2, 1, True), 3: (3, 2, True)}


def test_one_row_stays_whatever_the_ids(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (4, "c"), (4, "c"), (4, "C"), (None, "c")]
    result = exact_duplicates(spark, written(spark, rows)).collect()
    assert len(result) == 7 and sum(r["kept"] for r in result) == 3
    assert {(r["keep_id"], r["group_size"]) for r in result} == {(None, 2), (None, 1), (4, 4)}


def test_empty_table(spark):
    assert exact_duplicates(spark, written(spark, [])).collect() == []


def test_state_reserves_no_disk_ahead_of_need(spark):
    folder, before = new_run_dir(spark, "memory"), spark.conf.get(RESERVE, None)
    stream = listing_stream(spark, written(spark, [(1, "one"), (2, "ONE")]), "doc_id long, text string")
    assert [r["n"] for r in remember(stream, folder).collect()] == [2]
    assert spark.conf.get(RESERVE, None) == before
    saved = [zipfile.ZipFile(p) for p in Path(folder.removeprefix("file:")).glob("state/state/0/*/*.zip")]
    options = [z.read(n).decode() for z in saved for n in z.namelist() if n.startswith("OPTIONS")]
    assert options and all("allow_fallocate=false" in text for text in options)
