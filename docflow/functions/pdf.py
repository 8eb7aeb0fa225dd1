"""Column functions that turn the content of tagged PDF pages into layout elements.

A page's content is a list of operators. Marked-content operators (``/Table BMC`` ... ``EMC``) nest
and say what the text between them is; text stands in strings between operators that move the pen.
The content is cut into these tokens, tokens become markup, and markup is folded from the inside
out: cells, rows, then the elements of the page. Text outside of any mark, such as a stamp, is not
part of an element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening, closing and ending sign of a mark while it waits to be folded.
_OPEN, _NAMED, _END = "\x01", "\x02", "\x03"
_LITERAL = r"\((?:[^\\()]++|\\.|\((?:[^\\()]++|\\.)*+\))*+\)"
_HEX = r"<[0-9A-Fa-f\s]*+>"
_MARK = r"/\w++\s*+(?:<<.*?>>|/\w++)?\s*+B(?:MC|DC)\b"
# Operators after which text goes on elsewhere: the next line or cell of a page.
_MOVE = r"(?<![\w/])(?:T\*|T[dDm]\b|['\"])"
TOKEN_PATTERN = rf"(?s){_LITERAL}|{_HEX}|{_MARK}|\bEMC\b|{_MOVE}"
STRING_PART_PATTERN = r"(?s)\\[0-7]{1,3}|\\\r?\n|\\.|[^\\]++"
ESCAPES = {"\\n": "\n", "\\r": "\r", "\\t": "\t", "\\b": "\b", "\\f": "\f"}
# Marks that only dress text or group rows and cells.
INNER_MARKS = "span|link|em|strong|sub|quote|code|note|reference|lbl|lbody|thead|tbody|tfoot"
CELL_MARKS = "th|td"
ELEMENT_TYPES = {"table": "table", "p": "text", "artifact": "page_header", "figure": "figure", "title": "title",
                 "h": "title", "h1": "title", "h2": "title", "h3": "title", "h4": "title", "h5": "title", "h6": "title"}
# Windows-1252 differs from Latin-1 in these 32 places.
_HIGH = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS = "".join(bytes([i]).decode("cp1252", "replace") for i in range(0x80, 0xA0))


def literal_text(token: Column) -> Column:
    """The text of a string in parentheses, its escapes and octal codes resolved."""
    def resolved(part: Column) -> Column:
        text = F.when(part.rlike(r"^\\[0-7]"), F.call_function("char", F.conv(F.substring(part, F.lit(2), F.lit(3)), 8, 10).cast("int")))
        for escape, meaning in ESCAPES.items():
            text = text.when(part == escape, F.lit(meaning))
        return text.when(part.rlike(r"^\\\r?\n"), F.lit("")).when(part.startswith("\\"), F.substring(part, F.lit(2), F.lit(1))).otherwise(part)
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(inner.contains("\\"), F.array_join(F.transform(F.regexp_extract_all(inner, F.lit(STRING_PART_PATTERN), 0), resolved), "")).otherwise(inner)


def hex_text(token: Column) -> Column:
    """The text of a string of hexadecimal digits; a missing last digit is a zero."""
    digits = F.regexp_replace(token, r"[<>\s]", "")
    return F.decode(F.unhex(F.concat(digits, F.repeat(F.lit("0"), F.length(digits) % 2))), "ISO-8859-1")


def _escaped(text: Column) -> Column:
    """Text as it stands in markup, without signs that marks use."""
    out = F.translate(text, _OPEN + _NAMED + _END, "")
    for sign, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        out = F.replace(out, F.lit(sign), F.lit(entity))
    return out


def _markup(token: Column) -> Column:
    name = F.lower(F.regexp_extract(token, r"^/(\w+)", 1))
    return (
        F.when(token.startswith("("), _escaped(literal_text(token)))
        .when(token.startswith("<"), _escaped(hex_text(token)))
        .when(token.startswith("/"), F.concat(F.lit(_OPEN), name, F.lit(_NAMED)))
        .when(token == "EMC", F.lit(_END))
        .otherwise(F.lit(" "))
    )


def _folded(markup: Column, marks: str, replacement: str) -> Column:
    """Innermost ``marks`` replaced, ``$1`` being the name and ``$2`` what it holds."""
    return F.regexp_replace(markup, f"{_OPEN}({marks}){_NAMED}([^{_OPEN}{_END}]*+){_END}", replacement)


def page_elements(content: Column) -> Column:
    """The layout elements of one page: an array of structs of ``type`` and ``content``. Tables are HTML."""
    markup = F.array_join(F.transform(F.regexp_extract_all(content, F.lit(TOKEN_PATTERN), 0), _markup), "")
    markup = F.translate(markup, _HIGH, _WINDOWS)
    for marks, replacement in ((INNER_MARKS, "$2"), (CELL_MARKS, "<$1>$2</$1>"), ("tr", "<$1>$2</$1>"), (INNER_MARKS, "$2")):
        markup = _folded(markup, marks, replacement)
    whole = f"{_OPEN}(\\w+){_NAMED}([^{_OPEN}{_END}]*+){_END}"
    types = F.create_map(*[F.lit(x) for pair in ELEMENT_TYPES.items() for x in pair])
    return F.transform(F.regexp_extract_all(markup, F.lit(whole), 0), lambda e: F.struct(
        F.coalesce(F.try_element_at(types, F.regexp_extract(e, whole, 1)), F.lit("text")).alias("type"),
        F.when(F.regexp_extract(e, whole, 1) == "table", F.concat(F.lit("<table>"), F.regexp_extract(e, whole, 2), F.lit("</table>")))
        .otherwise(F.trim(F.regexp_extract(e, whole, 2))).alias("content")))


def document_json(pages: Column) -> Column:
    """The elements of all pages as the JSON text that other decoders give for a document; NULL without pages."""
    elements = F.flatten(F.transform(pages, page_elements))
    return F.when(pages.isNotNull(), F.to_json(F.struct(F.struct(elements.alias("elements")).alias("document"))))
