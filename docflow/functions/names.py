"""Column functions on file names: record names, period keys, output names, formats.

Reporting periods are read from document names such as ``March17th_March23rd_2025.pdf``
(a month-name range) or ``20250317_to_20250323`` (a numeric range). All functions are
built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 23 accepted month spellings (full English names and three-letter forms;
# "may" has one form) and their month numbers.
MONTH_NUMBERS = {
    "january": 1, "jan": 1,
    "february": 2, "feb": 2,
    "march": 3, "mar": 3,
    "april": 4, "apr": 4,
    "may": 5,
    "june": 6, "jun": 6,
    "july": 7, "jul": 7,
    "august": 8, "aug": 8,
    "september": 9, "sep": 9,
    "october": 10, "oct": 10,
    "november": 11, "nov": 11,
    "december": 12, "dec": 12,
}

# <letters><1-2 digits>[st|nd|rd|th]_<the same>_<4 digits>, any case, leftmost match only.
MONTH_RANGE_PATTERN = r"(?i)([a-zA-Z]+[0-9]{1,2}(?:st|nd|rd|th)?)_([a-zA-Z]+[0-9]{1,2}(?:st|nd|rd|th)?)_([0-9]{4})"
NUMERIC_RANGE_PATTERN = r"([0-9]{8}_to_[0-9]{8})"
NUMERIC_RANGE_PARTS = r"([0-9]{8})_to_([0-9]{8})"
OUTPUT_FORMATS = ("json", "xml", "csv")
# Name of a flat file written for one source: period key and MD5 of the source name.
SOURCE_OUTPUT_PATTERN = r"^timesheets_[0-9]{8}_to_[0-9]{8}_([0-9a-f]{32})\.(json|xml|csv)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """The last path segment, exactly as stored (spaces and '%' kept)."""
    return F.substring_index(_col(path), "/", -1)


def has_suffix(name, suffixes=(".pdf",)) -> Column:
    """True when ``name`` ends with one of ``suffixes``, case-sensitively."""
    name = _col(name)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def record_name(path, suffixes=(".pdf",)) -> Column:
    """The record name of a document: its last path segment when it ends in a source
    suffix, otherwise the empty string."""
    name = base_name(path)
    return F.when(has_suffix(name, suffixes), name).otherwise(F.lit(""))


def _month_map() -> Column:
    items = []
    for k, v in MONTH_NUMBERS.items():
        items += [F.lit(k), F.lit(v)]
    return F.create_map(*items)


def month_range_parts(name) -> dict:
    """The start token, end token and year of the leftmost month-name range in ``name``
    ('' when the name holds none)."""
    # Searched for once; its three parts hold no '_' themselves.
    found = F.regexp_extract(_col(name), MONTH_RANGE_PATTERN, 0)
    return {part: F.split_part(found, F.lit("_"), F.lit(i)) for i, part in enumerate(("start_token", "end_token", "year"), 1)}


def month_day_key(token, year) -> Column:
    """``March17th`` with ``2025`` gives ``20250317``; NULL when the token's whole letter
    run is not a known month spelling. The day is zero-padded, never validated."""
    token, year = _col(token), _col(year)
    letters = F.lower(F.regexp_extract(token, r"^([a-zA-Z]+)", 1))
    day = F.nullif(F.regexp_extract(token, r"^[a-zA-Z]+([0-9]{1,2})", 1), F.lit(""))
    month = F.try_element_at(_month_map(), letters)
    return F.concat(year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))


def month_range_key(name) -> Column:
    """``<start>_to_<end>`` from the month-name range of ``name``, NULL when there is
    none or a month spelling is unknown."""
    p = month_range_parts(name)
    start = month_day_key(p["start_token"], p["year"])
    end = month_day_key(p["end_token"], p["year"])
    return F.concat(start, F.lit("_to_"), end)


def writer_period_key(name, run_date: str) -> Column:
    """The period key the exporter puts in file names: the month-name range, else the
    run date (``yyyy-MM-dd``) twice."""
    fallback = run_date.replace("-", "")
    return F.coalesce(month_range_key(name), F.lit(f"{fallback}_to_{fallback}"))


def match_key(name) -> Column:
    """The reconciler's key: the leftmost numeric range, else the month-name range,
    else NULL."""
    name = _col(name)
    numeric = F.nullif(F.regexp_extract(name, NUMERIC_RANGE_PATTERN, 1), F.lit(""))
    return F.coalesce(numeric, month_range_key(name))


def output_file_name(key, fmt) -> Column:
    """Period-only output name: ``timesheets_<key>.<format>``."""
    return F.concat(F.lit("timesheets_"), _col(key), F.lit("."), _col(fmt))


def source_output_file_name(key, source_name, fmt) -> Column:
    """Collision-free output name: ``timesheets_<key>_<md5 of source name>.<format>``."""
    return F.concat(F.lit("timesheets_"), _col(key), F.lit("_"), F.md5(_col(source_name)), F.lit("."), _col(fmt))


def source_hash_of_output(name) -> Column:
    """The source-name MD5 inside an output name, NULL when the name has no such part."""
    h = F.regexp_extract(_col(name), SOURCE_OUTPUT_PATTERN, 1)
    return F.when(h != "", h)


def classify_format(name) -> Column:
    """``xml``, ``json``, ``txt`` or ``csv`` by exact suffix, else NULL."""
    name = _col(name)
    out = None
    for fmt in ("xml", "json", "txt", "csv"):
        cond = name.endswith("." + fmt)
        out = F.when(cond, F.lit(fmt)) if out is None else out.when(cond, F.lit(fmt))
    return out


def format_priority(fmt) -> Column:
    """Rank of an output format when several files claim one key: csv over xml over json."""
    fmt = _col(fmt)
    return F.when(fmt == "csv", 3).when(fmt == "xml", 2).when(fmt == "json", 1).otherwise(0)


def basic_xml_tag(field) -> Column:
    """The basic XML tag of a field: spaces and '/' become '_', parentheses are dropped."""
    return F.translate(_col(field), " /()", "__")


def legal_xml_tag(field) -> Column:
    """A legal XML element name: the basic tag with other characters than letters,
    digits, '_', '-' and '.' as '_', and '_' in front unless it starts with a letter or '_'."""
    t = F.regexp_replace(basic_xml_tag(field), r"[^\p{L}\p{Nd}_.\-]", "_")
    return F.when(t.rlike(r"^[\p{L}_]"), t).otherwise(F.concat(F.lit("_"), t))


PERIOD_COLUMNS = ("raw_start", "raw_end", "corrected", "period_start", "period_end", "valid")


def with_period_dates(df: DataFrame, key, prefix: str = "") -> DataFrame:
    """Add the start and end dates of a ``YYYYMMDD_to_YYYYMMDD`` key with the New Year fix.

    ``raw_start``/``raw_end`` are the two ends read as dates (NULL when not a real
    date); a start that follows its end is moved back one year (``corrected``; 29
    February becomes 28 February); ``valid`` is true when both ends are dates and the
    start precedes the end. Each date is parsed once, in its own projection.
    """
    key = _col(key)
    c = {n: prefix + n for n in PERIOD_COLUMNS}
    df = df.withColumns({
        c["raw_start"]: F.try_to_date(F.regexp_extract(key, NUMERIC_RANGE_PARTS, 1), "yyyyMMdd"),
        c["raw_end"]: F.try_to_date(F.regexp_extract(key, NUMERIC_RANGE_PARTS, 2), "yyyyMMdd"),
    })
    rs, re_ = F.col(c["raw_start"]), F.col(c["raw_end"])
    df = df.withColumn(c["corrected"], F.coalesce(rs > re_, F.lit(False)))
    df = df.withColumns({
        c["period_start"]: F.when(F.col(c["corrected"]), F.add_months(rs, -12)).otherwise(rs),
        c["period_end"]: re_,
    })
    return df.withColumn(c["valid"], F.coalesce(F.col(c["period_start"]) < F.col(c["period_end"]), F.lit(False)))
