"""The four table rules, cell cleaning and header memory, on hand-built markup."""

from __future__ import annotations

from pyspark.sql import functions as F

from docflow.functions import html
from docflow.operators import documents, records, tables
from docflow.sources import tables as tables_
from tests.helpers import decoder_text, docs_frame


def _pairs(spark, markup):
    df = spark.createDataFrame([(markup,)], "m string")
    out = df.select(html.table_pairs("m").alias("p")).collect()[0]["p"]
    return [(p["field"], p["value"], p["rule"]) for p in out]


def test_clean_cell_removes_tags_and_outer_space(spark):
    df = spark.createDataFrame([("\n <b>x</b><br>y &amp; z\t",), (" a  b\u001f",)], "c string")
    got = [r[0] for r in df.select(html.clean_cell("c")).collect()]
    assert got == ["xy &amp; z", "a  b"]


def test_mixed_row_skips_empty_header_and_empty_values(spark):
    markup = "<table><tr><th>A</th><th></th><th>B</th><td></td><td>2</td></tr></table>"
    assert _pairs(spark, markup) == [("A", "2", 1)]


def test_two_cell_row_and_short_rows(spark):
    markup = ("<table><tr><td>Worker</td><td> W1 </td></tr>"
              "<tr><td>Empty</td><td></td></tr><tr><td>lonely</td></tr></table>")
    assert _pairs(spark, markup) == [("Worker", "W1", 3)]


def test_remembered_headers_pair_by_position(spark):
    markup = ("<table><tr><th>Mon</th><th></th><th>Tue</th><td> </td></tr>"
              "<tr><td>8</td><td></td><td>7</td><td>surplus</td></tr>"
              "<tr><td>a</td><td>b</td></tr></table>")
    # Blank headers are dropped, so values shift left: Mon=8, Tue='' (skipped).
    assert _pairs(spark, markup) == [("Mon", "8", 4), ("a", "b", 3)]


def test_headers_carry_across_tables_of_one_element_only(spark):
    first = "<table><tr><th>X</th><th>Y</th></tr></table><table><tr><td>1</td><td>2</td><td>3</td></tr></table>"
    second = "<table><tr><td>1</td><td>2</td><td>3</td></tr></table>"
    docs = docs_frame(spark, [("a_scan.pdf", decoder_text(("table", first), ("table", second)))])
    paired = documents.document_pairs(docs)
    got = [(r.element_pos, r.field, r.value) for r in tables.extract_pairs(paired).collect()]
    assert got == [(0, "X", "1"), (0, "Y", "2")]
    heads = tables.carried_headers(documents.with_parsed(docs)).orderBy("element_pos", "row_pos").collect()
    assert [(r.element_pos, r.row_pos, list(r.headers)) for r in heads] == [
        (0, 0, []), (0, 1, ["X", "Y"]), (1, 0, [])]


def test_upper_case_tags_and_attributes(spark):
    assert _pairs(spark, "<TABLE><TR><TD>a</TD><TD>b</TD></TR></TABLE>") == []
    assert _pairs(spark, '<table class="t"><tr id="1"><td align="l">a</td><td>b\nc</td></tr></table>') == [("a", "b\nc", 3)]


def test_records_keep_first_value_and_count_all_pairs(spark):
    t1 = "<table><tr><td>Site</td><td>North</td></tr><tr><td>site</td><td>n</td></tr></table>"
    t2 = "<table><tr><td>Site</td><td>South</td></tr></table>"
    docs = docs_frame(spark, [
        ("1_March17th_March23rd_2025.pdf", decoder_text(("text", "hello"), ("table", t1), ("table", t2))),
        ("2_upper.PDF", decoder_text(("table", t1))),
        ("3_none.pdf", decoder_text(("text", "no tables"))),
        ("4_bad.pdf", "{\"document\": {\"elements\": [", "decoder gave up"),
        ("5_empty.pdf", decoder_text()),
        ("6_notable.pdf", decoder_text(("table", "<p>no table</p>"))),
    ])
    paired = documents.document_pairs(docs)
    recs = {r.filename: (dict(r.fields), r.n_pairs) for r in records.extract_records(paired).collect()}
    assert recs == {"1_March17th_March23rd_2025.pdf": ({"Site": "North", "site": "n"}, 3)}
    recs_df = records.extract_records(paired)
    assert dict(records.record_for(recs_df, "1_March17th_March23rd_2025.pdf").fields)["Site"] == "North"
    import pytest
    with pytest.raises(LookupError):
        records.record_for(recs_df, "3_none.pdf")
    stages = {r.filename: r.stage for r in records.documents_without_pairs(paired).collect()}
    assert stages == {"3_none.pdf": "no_tables", "4_bad.pdf": "unparsed", "5_empty.pdf": "no_elements",
                      "6_notable.pdf": "no_pairs"}
    maps = {r.filename: r.n_fields for r in records.record_field_maps(paired).collect()}
    assert maps == {"1_March17th_March23rd_2025.pdf": 2, "": 2}


def test_parse_documents_keeps_errors(spark):
    docs = docs_frame(spark, [
        ("a.pdf", decoder_text(("title", "T"), ("table", None))),
        ("b.pdf", "not json"),
        ("c.pdf", None, "timeout"),
        ("d.pdf", None),
        ("e.pdf", '{"document": {"elements": {"type": "table"}}}'),
    ])
    got = {r.path.rsplit("/", 1)[1]: (r.ok, r.parse_error, r.n_elements)
           for r in documents.parse_documents(docs).collect()}
    assert got["a.pdf"] == (True, None, 2)
    assert got["b.pdf"][0] is False and got["b.pdf"][1]
    assert got["c.pdf"] == (False, "timeout", 0)
    assert got["d.pdf"] == (False, "empty decoder output", 0)
    assert got["e.pdf"] == (True, None, 0)
    elements = documents.explode_elements(documents.with_parsed(docs)).filter(F.col("path").endswith("a.pdf"))
    assert [(r.element_type, r.content, r.has_content) for r in elements.orderBy("element_pos").collect()] == [
        ("title", "T", True), ("table", None, False)]


def test_html_pages_read_as_one_element(spark):
    pages = spark.createDataFrame(
        [(1, "<html><table><tr><th>A</th><th>B</th></tr><tr><td>1</td><td>2</td><td>3</td></tr></table></html>"),
         (2, None), (3, "<p>nothing</p>")], "page_id bigint, html string")
    got = [(r.page_id, r.pair_pos, r.field, r.value) for r in tables.html_page_pairs(pages).collect()]
    assert got == [(1, 0, "A", "1"), (1, 1, "B", "2")]


def test_cells_lose_every_kind_of_outer_white_space(spark):
    """Trimming removes exactly the characters that the expression for white space matches."""
    chars = [chr(i) for i in range(1, 0x3100)]
    df = spark.createDataFrame([(f"{c}a{c}b{c}",) for c in chars if c != "<"], "c string")
    assert df.filter(html.clean_cell("c") != F.regexp_replace("c", html.EDGE_SPACE_PATTERN, "")).count() == 0
    assert df.filter(F.length(html.clean_cell("c")) == 3).count() == len(html.EDGE_SPACE)


def test_records_read_in_one_go_equal_those_of_the_single_steps(spark, sf001):
    # Made-up markup: unclosed rows, blank headers, nested tags, a repeated field, no table at all.
    rows = ["<tr><th>A</th><th></th><th>B</th><td>1</td><td>2</td><td>3</td></tr>", "<tr><th> M </th><th> </th><th><b>T</b></th></tr>",
            "<tr><td>8</td><td></td><td>7</td></tr>", "<tr class='x'>\n<td>9</td><td>8</td></tr>", "<tr><td>A</td><td>again</td></tr>",
            "<tr><th></th><td></td></tr>", "<tr><td>1</td><td>2</td><td>3</td></tr>", "<tr <td>a</td></tr><td>b</td></tr>",
            "<tr><td>\U0001f600</td><td>￮</td></tr>", "<tr><td>open</td><td>row"]
    texts = [decoder_text(("table", "<table>" + "".join(rows[i:i + n])), ("text", "<table>" + rows[4]), ("table", rows[4]), ("table", None))
             for i in range(len(rows)) for n in range(1, len(rows) - i + 1)]
    made = docs_frame(spark, [(f"{i}.pdf", t) for i, t in enumerate(texts)] + [("a.txt", texts[-1]), ("b.pdf", "{"), ("c.pdf", None, "unreadable")])

    def content(df):
        return sorted(((r["path"] or "", list(r["fields"].items()), r["n_pairs"]) for r in df.collect()), key=str)

    for docs in (made, tables_.timesheet_docs(spark, sf001)):
        stepwise = records.extract_records(documents.document_pairs(docs)).select("path", "fields", "n_pairs")
        at_once = records.read_records(docs)
        assert at_once.count() == docs.count()
        assert content(records.found_records(at_once)) == content(stepwise) != []
