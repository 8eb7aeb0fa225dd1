"""Decoded documents: parse the decoder's JSON, list layout elements, find table elements.

Input rows are documents as the layout decoder leaves them: ``path``,
``modification_time``, ``length``, ``parsed_content`` (the decoder's JSON text, NULL
when decoding failed) and ``decode_error``. Every step here is a projection or a
generator over one document row, so the whole flow is map-only: no shuffle, and one
bad document never stops the others.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions import frames, html, names, pdf
from docflow.functions.payloads import STRICT_JSON, exact_json, is_json, parse_json

ELEMENT_TYPE = "struct<element_type:string,content:string,has_content:boolean>"
INVALID_JSON_MESSAGE = "decoder output is not valid JSON"
EMPTY_OUTPUT_MESSAGE = "empty decoder output"
ERROR_MESSAGE_LIMIT = 500


def glob_to_regex(glob: str) -> str:
    """Anchored, case-sensitive regular expression for a name pattern with ``*`` and ``?``."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "(?s)^" + "".join(out) + r"\z"


def scan_documents(docs: DataFrame, glob: str | None = None) -> DataFrame:
    """The document folder's rows, optionally restricted to names matching ``glob``.

    Zero-byte files and names starting with '_' or '.' are kept."""
    out = docs.select("path", "modification_time", "length", "parsed_content")
    if glob is not None:
        out = out.filter(names.base_name("path").rlike(glob_to_regex(glob)))
    return out


def pdf_sources(docs: DataFrame, suffixes=(".pdf",)) -> DataFrame:
    """Listed files whose name ends with one of ``suffixes``, case-sensitively."""
    return (
        docs.select("path", names.base_name("path").alias("name"))
        .filter(names.has_suffix("name", suffixes))
    )


def source_file_names(docs: DataFrame) -> DataFrame:
    """The record name of every document: the '.pdf' name, else ''."""
    return docs.select("path", names.record_name("path").alias("filename"))


def decoded_pdfs(pages: DataFrame) -> DataFrame:
    """Documents from the page contents of PDF files (:func:`docflow.sources.pdf.read_pages`):
    their layout elements as JSON text, or the reason why there are none."""
    return pages.select("path", "modification_time", "length", pdf.document_json(F.col("pages")).alias("parsed_content"), "decode_error")


def _string_member(v: Column, key: str) -> Column:
    member = F.try_variant_get(v, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(member, "$", "string"))


def _has_string_member(v: Column, key: str) -> Column:
    member = F.try_variant_get(v, f"$.{key}", "variant")
    return F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))


def _element_of_text(element: Column) -> Column:
    """A layout element from its JSON text, whose string members start with a quote there."""
    members = F.from_json(element, "map<string,string>", STRICT_JSON)

    def text(key: str) -> Column:
        return F.when(element.contains(f'"{key}":"'), F.try_element_at(members, F.lit(key)))
    return F.struct(text("type").alias("element_type"), text("content").alias("content"), text("content").isNotNull().alias("has_content"))


def with_parsed(docs: DataFrame) -> DataFrame:
    """Add ``parsed`` (the decoder text as a variant, NULL when not valid JSON), ``ok``
    and ``elements`` (the typed members of ``document.elements``; empty when it is
    missing or not an array)."""
    parsed = frames.spread(docs).withColumn("parsed", parse_json("parsed_content"))
    # Only texts that the variant parser refuses are read once more.
    parsed = parsed.withColumn("exact", F.when(F.col("parsed").isNull(), exact_json("parsed_content")))
    refused = F.transform(F.from_json("exact", "document struct<elements:array<string>>", STRICT_JSON)["document"]["elements"], _element_of_text)
    members = F.try_variant_get("parsed", "$.document.elements", "array<variant>")
    elements = F.transform(
        members,
        lambda e: F.struct(
            _string_member(e, "type").alias("element_type"),
            _string_member(e, "content").alias("content"),
            _has_string_member(e, "content").alias("has_content"),
        ),
    )
    return parsed.select(
        "*",
        (F.col("parsed").isNotNull() | F.col("exact").isNotNull()).alias("ok"),
        F.coalesce(elements, F.when(F.col("exact").isNotNull(), refused), F.array().cast(f"array<{ELEMENT_TYPE}>")).alias("elements"),
    ).drop("parsed", "exact")


def parse_error() -> Column:
    """NULL for a parsed document; else the decoder's error, or a fixed message."""
    return F.when(~F.col("ok"), F.coalesce(
        F.col("decode_error"),
        F.when(F.col("parsed_content").isNull(), F.lit(EMPTY_OUTPUT_MESSAGE)),
        F.lit(INVALID_JSON_MESSAGE),
    ))


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document: whether its decoder text parsed, the error if not, and
    the number of layout elements."""
    return with_parsed(docs).select(
        "path",
        "ok",
        parse_error().alias("parse_error"),
        F.size("elements").cast("int").alias("n_elements"),
    )


def explode_elements(parsed: DataFrame) -> DataFrame:
    """One row per layout element (from :func:`with_parsed`): position, type, content."""
    return parsed.select("path", frames.explode_indexed("elements", "element_pos", "e")).select(
        "path",
        F.col("element_pos").cast("int").alias("element_pos"),
        F.col("e.element_type").alias("element_type"),
        F.col("e.content").alias("content"),
        F.col("e.has_content").alias("has_content"),
    )


def project_elements(parsed: DataFrame) -> DataFrame:
    return explode_elements(parsed)


def table_elements(parsed: DataFrame) -> DataFrame:
    """Table elements only; running text, titles, headers, footers and figures are ignored."""
    return explode_elements(parsed).filter(F.col("element_type") == "table").select("path", "element_pos", "content")


def decode_failures(docs: DataFrame) -> DataFrame:
    """Documents the decoder could not read or whose output is unusable, with the reason."""
    parsed = docs.withColumn("_ok", is_json("parsed_content"))
    bad = F.col("decode_error").isNotNull() | F.col("parsed_content").isNull() | ~F.col("_ok")
    reason = (
        F.when(F.col("length") == 0, "empty_file")
        .when(F.col("decode_error").isNotNull(), "decoder_error")
        .when(F.col("parsed_content").isNull(), "no_output")
        .otherwise("invalid_json")
    )
    return parsed.filter(bad).select(
        "path", "length", "modification_time",
        reason.alias("reason"),
        F.substring("decode_error", 1, ERROR_MESSAGE_LIMIT).alias("message"),
    )


def with_pairs(parsed: DataFrame) -> DataFrame:
    """Add ``table_rows`` (cleaned rows per element) and ``pairs`` (every field/value
    pair of the document, in document order, with its element and pair position).

    Runs as three projections of array expressions over the document row, so each
    element's markup is read once and no shuffle is needed."""
    rows = parsed.withColumn(
        "table_rows",
        F.transform(
            "elements",
            lambda e: F.when(e["element_type"] == "table", html.clean_rows(html.raw_rows(e["content"])))
            .otherwise(F.array().cast(html.ROW_TYPE)),
        ),
    )
    heads = rows.withColumn("table_heads", F.transform("table_rows", html.headers_before))
    pairs = F.flatten(
        F.transform(
            "table_rows",
            lambda r, i: F.transform(
                html.element_pairs(r, F.get(F.col("table_heads"), i)),
                lambda p, j: F.struct(
                    i.alias("element_pos"),
                    j.alias("pair_pos"),
                    p["row_pos"].alias("row_pos"),
                    p["cell_pos"].alias("cell_pos"),
                    p["rule"].alias("rule"),
                    p["field"].alias("field"),
                    p["value"].alias("value"),
                ),
            ),
        )
    )
    return heads.withColumn("pairs", pairs).drop("table_heads")


def document_pairs(docs: DataFrame) -> DataFrame:
    """Documents with ``filename``, ``ok``, ``elements`` and ``pairs`` columns."""
    return with_pairs(with_parsed(docs)).withColumn("filename", names.record_name("path"))


# Independent SQL (DuckDB, tables registered as views under their names) stating what
# the listing queries return; the tests compare each query with it.

PDF_SOURCES_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM timesheet_docs
WHERE ends_with(regexp_extract(path, '([^/]*)$', 1), '.pdf')
"""

SOURCE_FILE_NAMES_SQL = """
SELECT path, CASE WHEN ends_with(regexp_extract(path, '([^/]*)$', 1), '.pdf')
                  THEN regexp_extract(path, '([^/]*)$', 1) ELSE '' END AS filename
FROM timesheet_docs
"""

DECODE_FAILURES_SQL = """
SELECT path, length, modification_time,
       CASE WHEN length = 0 THEN 'empty_file'
            WHEN decode_error IS NOT NULL THEN 'decoder_error'
            WHEN parsed_content IS NULL THEN 'no_output'
            ELSE 'invalid_json' END AS reason,
       left(decode_error, 500) AS message
FROM timesheet_docs
WHERE decode_error IS NOT NULL OR parsed_content IS NULL OR NOT json_valid(parsed_content)
"""
