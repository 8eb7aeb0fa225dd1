"""Read a flat file's text into a map of normalized field names to text values.

JSON is parsed with Spark's own reader, which keeps the order of members; XML and CSV with strict regular
expressions, because their field sets change from batch to batch and a CSV header
must bind to its own file's values (a schema-driven CSV reader binds by position).
Keys are lower-cased, every run of characters other than letters and digits becomes
'_', and outer '_' are removed, so 'Total Hours' (JSON, CSV) and 'Total_Hours' (XML)
meet as ``total_hours``. A repeated key keeps its first value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON as its standard has it, strings of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str((1 << 31) - 1)}
ENTRY_TYPE = "array<struct<k:string,v:string>>"
_BOM = "^\\x{FEFF}"

# An XML file: optional declaration, a <timesheet> root and <T>V</T> children.
XML_DOCUMENT_PATTERN = (
    r"(?s)\A\s*+(?:<\?xml[^>]*\?>\s*+)?<timesheet>((?:\s*+<([^<>/\s]++)>[^<]*+</\2>)*+)\s*+</timesheet>\s*+\z"
)
XML_CHILD_PATTERN = r"<([^<>/\s]++)>([^<]*+)</\1>"
# A CSV field is bare (no quote, comma or newline) or quoted with inner quotes doubled.
# Repetitions are possessive: nothing they match is ever given back, and Java's regex
# engine then loops instead of recursing, so wide files and long values fit any stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = rf'(?:{_QUOTED}|[^",\n]*+)'
_CSV_RECORD = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"
CSV_DOCUMENT_PATTERN = rf"(?s)\A({_CSV_RECORD})\n({_CSV_RECORD})\z"
CSV_FIELD_PATTERN = rf',({_QUOTED}|[^",\n]*+)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_key(key) -> Column:
    """'Total Hours', 'Total_Hours', 'total hours ' → 'total_hours'."""
    k = F.regexp_replace(F.lower(_col(key)), r"[^\p{L}\p{Nd}]+", "_")
    return F.regexp_replace(k, r"^_+|_+$", "")


def with_first_per_key(df: DataFrame, entries: str, out: str) -> DataFrame:
    """Add a map from each key of an ordered ``array<struct<k, v>>`` to its first value."""
    ranked = df.withColumn("__ranked", F.array_sort(
        F.transform(entries, lambda e, i: F.struct(e["k"].alias("k"), i.alias("i"), e["v"].alias("v")))))
    firsts = F.filter("__ranked", lambda x, i: (i == 0) | (F.get(F.col("__ranked"), i - 1)["k"] != x["k"]))
    return ranked.withColumn(out, F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["k"], x["v"])))).drop("__ranked")


def _entries(keys: Column, values: Column) -> Column:
    return F.zip_with(keys, values, lambda k, v: F.struct(normalize_key(k).alias("k"), v.alias("v")))


def strip_bom(text) -> Column:
    return F.regexp_replace(_col(text), _BOM, "")


def _closed(text: Column, mark: Column) -> Column:
    """A text as the first of two array elements, the second one telling that the first ended.

    Parsers stop after the first value and ignore what follows. No text can hold its own hash, so
    only a text that is exactly one value leaves the hash in second place."""
    return F.concat(F.lit("["), text, F.lit("\n,"), mark, F.lit("]"))


def parse_json(text) -> Column:
    """The JSON value a text holds as a variant, NULL when it is not valid JSON, or when it repeats
    a key or has a string that is too long for a variant (:func:`exact_json` reads these)."""
    text = _col(text)
    pair = F.try_parse_json(_closed(text, F.concat(F.lit('"'), F.md5(text), F.lit('"'))))
    ended = (F.try_variant_get(pair, "$[1]", "string") == F.md5(text)) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(ended, F.try_variant_get(pair, "$[0]", "variant"))


def exact_json(text) -> Column:
    """The text of the JSON value a text holds, repeated keys and strings of any length included;
    NULL when it is not valid JSON."""
    text = _col(text)
    pair = F.from_json(_closed(text, F.concat(F.lit('"'), F.md5(text), F.lit('"'))), "array<string>", STRICT_JSON)
    return F.when((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == F.md5(text)), F.coalesce(F.get(pair, F.lit(0)), F.lit("null")))


def is_json(text) -> Column:
    """True for one valid JSON value. The slower reader only sees what the variant parser refuses."""
    return F.when(parse_json(text).isNotNull(), F.lit(True)).otherwise(exact_json(text).isNotNull())


def json_entries(text: Column) -> Column:
    """Entries of a JSON object in the order of the text, NULL when the text is not one object.

    String members keep their value; other members are given as JSON text. A repeated key has an
    entry for each time."""
    pair = F.from_json(_closed(text, F.concat(F.lit('{"":"'), F.md5(text), F.lit('"}'))), "array<map<string,string>>", STRICT_JSON)
    ended = (F.size(pair) == 2) & (F.try_element_at(F.get(pair, F.lit(1)), F.lit("")) == F.md5(text))
    return F.when(ended, F.transform(F.map_entries(F.get(pair, F.lit(0))), lambda e: F.struct(
        normalize_key(e["key"]).alias("k"), F.coalesce(e["value"], F.lit("null")).alias("v"))))


def unescape_xml(value: Column) -> Column:
    out = value
    for entity, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(entity), F.lit(ch))
    return out


def xml_entries(text: Column) -> Column:
    """Ordered entries of a ``<timesheet>`` file, NULL when it is not one."""
    body = F.regexp_extract(text, XML_DOCUMENT_PATTERN, 1)
    tags = F.regexp_extract_all(body, F.lit(XML_CHILD_PATTERN), 1)
    values = F.transform(F.regexp_extract_all(body, F.lit(XML_CHILD_PATTERN), 2), unescape_xml)
    return F.when(text.rlike(XML_DOCUMENT_PATTERN), _entries(tags, values))


def _csv_fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def csv_records(text: Column) -> dict:
    """Header and value fields of a two-record CSV file (CR before LF and one final
    newline dropped); both NULL when the text is not such a file."""
    t = F.regexp_replace(F.replace(text, F.lit("\r\n"), F.lit("\n")), r"\n\z", "")
    ok = t.rlike(CSV_DOCUMENT_PATTERN)
    header = F.when(ok, _csv_fields(F.regexp_extract(t, CSV_DOCUMENT_PATTERN, 1)))
    values = F.when(ok, _csv_fields(F.regexp_extract(t, CSV_DOCUMENT_PATTERN, 2)))
    return {"header": header, "values": values}


def csv_entries(text: Column) -> Column:
    r = csv_records(text)
    return F.when(F.size(r["header"]) == F.size(r["values"]), _entries(r["header"], r["values"]))


def payload_entries(fmt, payload) -> Column:
    """Ordered normalized entries of a flat file by its format; NULL when unreadable."""
    fmt = _col(fmt)
    text = strip_bom(payload)
    return (
        F.when(fmt == "json", json_entries(text))
        .when(fmt == "xml", xml_entries(text))
        .when(fmt == "csv", csv_entries(text))
        .cast(ENTRY_TYPE)
    )
