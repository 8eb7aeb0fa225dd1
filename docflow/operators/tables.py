"""Table markup → rows → cells → field/value pairs, per element and per rule.

The pairs themselves are computed once per document by
:func:`docflow.operators.documents.with_pairs`; the functions here expose the
intermediate states (rows, cleaned cells, remembered headers, the pairs of each
rule) as tables for inspection and testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.functions import frames, html
from docflow.operators import documents


def _table_markup(parsed: DataFrame) -> DataFrame:
    return documents.table_elements(parsed).filter(F.col("content").contains("<table"))


def table_rows(parsed: DataFrame) -> DataFrame:
    """One row per table row: ordered raw header cells and data cells."""
    return (
        _table_markup(parsed)
        .select("path", "element_pos", frames.explode_indexed(html.raw_rows("content"), "row_pos", "r"))
        .select("path", "element_pos", F.col("row_pos").cast("int").alias("row_pos"),
                F.col("r.ths").alias("ths"), F.col("r.tds").alias("tds"))
    )


def clean_cells(parsed: DataFrame) -> DataFrame:
    """Table rows with nested tags and outer white space removed from every cell."""
    return table_rows(parsed).select(
        "path", "element_pos", "row_pos",
        F.transform("ths", html.clean_cell).alias("ths"),
        F.transform("tds", html.clean_cell).alias("tds"),
    )


def carried_headers(parsed: DataFrame) -> DataFrame:
    """For every table row, the header list remembered from earlier rows of its element."""
    rows = _table_markup(parsed).select(
        "path", "element_pos", html.clean_rows(html.raw_rows("content")).alias("rows")
    )
    return (
        rows.select("path", "element_pos", html.headers_before("rows").alias("hs"))
        .select("path", "element_pos", frames.explode_indexed("hs", "row_pos", "headers"))
        .select("path", "element_pos", F.col("row_pos").cast("int").alias("row_pos"), "headers")
    )


def extract_pairs(paired: DataFrame) -> DataFrame:
    """Every field/value pair of every table element, in document order."""
    return paired.select("path", frames.explode_structs("pairs")).select(
        "path", "element_pos", "pair_pos", "field", "value")


def _rule_pairs(paired: DataFrame, rule: int) -> DataFrame:
    return (
        paired.select("path", F.inline(F.filter("pairs", lambda p: p["rule"] == rule)))
        .select("path", "element_pos", "row_pos", "cell_pos", "field", "value")
    )


def mixed_row_pairs(paired: DataFrame) -> DataFrame:
    """Pairs of rows holding header cells and a non-empty data cell (rule 1)."""
    return _rule_pairs(paired, 1)


def two_cell_pairs(paired: DataFrame) -> DataFrame:
    """Pairs of header-less rows of exactly two non-empty data cells (rule 3)."""
    return _rule_pairs(paired, 3).drop("cell_pos")


def header_position_pairs(paired: DataFrame) -> DataFrame:
    """Pairs of header-less rows of three or more cells, matched to remembered headers (rule 4)."""
    return _rule_pairs(paired, 4)


def html_page_pairs(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Pairs of whole HTML pages, each page read as one table element."""
    rows = frames.spread(pages).select(id_col, html.clean_rows(html.raw_rows(html_col)).alias("rows"))
    heads = rows.select(id_col, "rows", html.headers_before("rows").alias("hs"))
    return (
        heads.select(id_col, frames.explode_indexed(html.element_pairs("rows", "hs"), "pair_pos", "p"))
        .select(id_col, F.col("pair_pos").cast("int").alias("pair_pos"),
                F.col("p.field").alias("field"), F.col("p.value").alias("value"))
    )
