"""Column functions that read field/value pairs out of HTML table markup.

A table element's markup is split into rows and each row into header cells
(``<th>``) and data cells (``<td>``). The rows are then read in order with a
remembered header list:

1. header cells and a non-empty data cell: pair the i-th header with the i-th
   non-empty data cell; an empty header uses up its value and emits nothing;
2. header cells and no non-empty data cell: the non-empty headers become the
   remembered headers (cleared when there are none);
3. no header cell and exactly two non-empty data cells: emit (first, second);
4. no header cell, three or more data cells and remembered headers: pair by position,
   skipping empty values and surplus cells;
5. anything else emits nothing.

Each step is a projection of built-in array expressions per element, which show rows, cells and
remembered headers on the way. Where only the pairs are wanted, :func:`markup_pairs` reads them
several times faster. Neither needs a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions of the markup reader. Tags match case-sensitively and may carry
# attributes; rows and cells must be closed; '.' spans lines.
ROW_PATTERN = r"(?s)<tr[^>]*>(.*?)</tr>"
HEADER_CELL_PATTERN = r"(?s)<th[^>]*>(.*?)</th>"
DATA_CELL_PATTERN = r"(?s)<td[^>]*>(.*?)</td>"
INNER_TAG_PATTERN = r"<[^>]+>"
# White space as Unicode defines it, plus the separators U+001C..U+001F, at either end.
EDGE_SPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# The same characters one by one: trimming them is much faster than the expression.
EDGE_SPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

ROW_TYPE = "array<struct<ths:array<string>,tds:array<string>>>"
PAIR_TYPE = "struct<row_pos:int,cell_pos:int,rule:int,field:string,value:string>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_rows(html) -> Column:
    """Rows of the markup, each as ``struct(ths, tds)`` of raw inner texts.

    Empty when the markup is NULL or holds no ``<table``. Two tables in one element
    give one row sequence.
    """
    html = _col(html)
    rows = F.regexp_extract_all(html, F.lit(ROW_PATTERN), 1)
    parsed = F.transform(
        rows,
        lambda r: F.struct(
            F.regexp_extract_all(r, F.lit(HEADER_CELL_PATTERN), 1).alias("ths"),
            F.regexp_extract_all(r, F.lit(DATA_CELL_PATTERN), 1).alias("tds"),
        ),
    )
    return F.when(html.contains("<table"), parsed).otherwise(F.array().cast(ROW_TYPE))


def clean_cell(cell) -> Column:
    """Remove nested tags without a separator, then outer white space."""
    cell = _col(cell)
    return F.trim(F.when(cell.contains("<"), F.regexp_replace(cell, INNER_TAG_PATTERN, "")).otherwise(cell), F.lit(EDGE_SPACE))


def clean_rows(rows) -> Column:
    """Clean every header and data cell of every row; list lengths are kept."""
    return F.transform(
        _col(rows),
        lambda r: F.struct(
            F.transform(r["ths"], clean_cell).alias("ths"),
            F.transform(r["tds"], clean_cell).alias("tds"),
        ),
    )


def _nonempty(x: Column) -> Column:
    return x != F.lit("")


def _sets_headers(r: Column) -> Column:
    return (F.size(r["ths"]) > 0) & ~F.exists(r["tds"], _nonempty)


def headers_before(rows) -> Column:
    """For each cleaned row, the header list remembered when that row is read."""
    rows = _col(rows)
    sets = F.filter(
        F.transform(rows, lambda r, i: F.struct(i.alias("at"), F.when(_sets_headers(r), F.filter(r["ths"], _nonempty)).alias("headers"))),
        lambda h: h["headers"].isNotNull(),
    )
    none = F.struct(F.lit(-1).alias("at"), F.array().cast("array<string>").alias("headers"))
    # Headers hold for the rows after their own, up to and including the next header row.
    ends = F.concat(F.transform(sets, lambda h: h["at"]), F.array(F.size(rows) - 1))
    return F.flatten(F.zip_with(F.concat(F.array(none), sets), ends, lambda h, end: F.array_repeat(h["headers"], end - h["at"])))


def _zip_pairs(row_pos, keys, vals, rule: int) -> Column:
    """Pairs by position; the longer list's surplus meets NULL and is dropped with the empty ones."""
    return F.filter(
        F.transform(
            F.zip_with(keys, vals, lambda k, v: F.struct(k.alias("field"), v.alias("value"))),
            lambda p, i: F.struct(
                row_pos.alias("row_pos"),
                i.alias("cell_pos"),
                F.lit(rule).alias("rule"),
                p["field"].alias("field"),
                p["value"].alias("value"),
            ),
        ),
        lambda p: _nonempty(p["field"]) & _nonempty(p["value"]),
    )


def row_pairs(row, remembered, row_pos) -> Column:
    """The pairs one cleaned row emits, given the remembered headers (rules 1 to 5)."""
    ths, tds = row["ths"], row["tds"]
    rule1 = (F.size(ths) > 0) & F.exists(tds, _nonempty)
    rule3 = (F.size(ths) == 0) & (F.size(tds) == 2) & _nonempty(F.get(tds, 0)) & _nonempty(F.get(tds, 1))
    rule4 = (F.size(ths) == 0) & (F.size(tds) > 2) & (F.size(remembered) > 0)
    two_cell = F.array(
        F.struct(
            row_pos.alias("row_pos"),
            F.lit(0).alias("cell_pos"),
            F.lit(3).alias("rule"),
            F.get(tds, 0).alias("field"),
            F.get(tds, 1).alias("value"),
        )
    )
    return (
        F.when(rule1, _zip_pairs(row_pos, ths, F.filter(tds, _nonempty), 1))
        .when(rule3, two_cell)
        .when(rule4, _zip_pairs(row_pos, remembered, tds, 4))
        .otherwise(F.array().cast(f"array<{PAIR_TYPE}>"))
        .cast(f"array<{PAIR_TYPE}>")
    )


def element_pairs(rows, remembered) -> Column:
    """All pairs of one element in document order, from its cleaned rows and the
    per-row remembered headers (see :func:`headers_before`)."""
    rows, remembered = _col(rows), _col(remembered)
    return F.flatten(F.transform(rows, lambda r, i: row_pairs(r, F.get(remembered, i), i)))


def table_pairs(html) -> Column:
    """Shortcut for one markup string: its pairs in document order."""
    rows = clean_rows(raw_rows(html))
    return element_pairs(rows, headers_before(rows))


_ROW, _HEADER_CELL, _DATA_CELL, _INNER_TAG = map(re.compile, (ROW_PATTERN, HEADER_CELL_PATTERN, DATA_CELL_PATTERN, INNER_TAG_PATTERN))


def _clean_texts(cells: list[str]) -> list[str]:
    return [(_INNER_TAG.sub("", c) if "<" in c else c).strip(EDGE_SPACE) for c in cells]


def markup_pairs(markup: str) -> list[tuple[str, str]]:
    """What :func:`table_pairs` finds in one markup string, as (field, value), for use inside a task."""
    pairs, remembered = [], []
    for row in _ROW.findall(markup) if "<table" in markup else ():
        headers, cells = _clean_texts(_HEADER_CELL.findall(row)), _clean_texts(_DATA_CELL.findall(row))
        values = [c for c in cells if c]
        if headers and values:
            pairs += [p for p in zip(headers, values) if p[0]]
        elif headers:
            remembered = [h for h in headers if h]
        elif len(cells) == 2 and len(values) == 2:
            pairs.append((cells[0], cells[1]))
        elif len(cells) > 2:
            pairs += [p for p in zip(remembered, cells) if p[1]]
    return pairs
