"""Bronze, Silver and Gold: load flat files, type and check them, aggregate hours.

Bronze keeps every JSON, XML and CSV file as it is. Silver reads each payload into
a field map, types worker, site, buyer, supplier, submission time, period and hours,
and checks the data quality expectations; passing rows get the -1 sentinel for
missing values, failing or unreadable rows go to the error table. Gold totals hours
per worker and week, month or year. Per-file work is a projection; Gold is one
aggregation with map-side partial sums, so a hot worker costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docflow.functions import frames, html, names, payloads

SILVER_COLUMNS = ["source_file", "worker", "site", "buyer", "supplier", "submitted_at", "period_start", "period_end", "hours"]
HOURS_TYPE = "decimal(9,2)"
MISSING_HOURS = -1
MISSING_TEXT = "-1"
MAX_WEEK_HOURS = 168
SUBMIT_FORMAT = "MM/dd/yyyy hh:mm a"
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
RULES = ("period_valid", "hours_valid")
PARSE_RULE = "payload_parse"


def bronze_rows(outputs: DataFrame) -> DataFrame:
    """Bronze rows of an output folder listing: every JSON, XML and CSV file as it is."""
    named = outputs.withColumn("_name", names.base_name("path"))
    fmt = names.classify_format("_name")
    return named.filter(fmt.isin(*names.OUTPUT_FORMATS)).select(
        F.col("path").alias("source_file"),
        fmt.alias("format"),
        F.col("payload"),
        F.col("modification_time").alias("file_modified"),
        F.current_timestamp().alias("ingested_at"),
    )


def new_bronze_rows(outputs: DataFrame, bronze: DataFrame | None) -> DataFrame:
    """Bronze rows of files not yet in ``bronze`` (an anti join on the file path)."""
    return frames.without_known(bronze_rows(outputs), bronze, "source_file")


def payload_fields(bronze: DataFrame) -> DataFrame:
    """Each Bronze payload read as its format: ``ok`` and the normalized field map."""
    read = frames.spread(bronze).select(
        "source_file", "format", payloads.payload_entries("format", "payload").alias("_entries"))
    keyed = payloads.with_first_per_key(read, "_entries", "_fields")
    return keyed.select(
        "source_file", "format",
        F.col("_entries").isNotNull().alias("ok"),
        F.when(F.col("_entries").isNotNull(), F.col("_fields")).alias("fields"),
    )


def csv_header_variants(bronze: DataFrame) -> DataFrame:
    """Distinct normalized header sequences of the readable CSV files."""
    csv = bronze.filter(F.col("format") == "csv")
    r = payloads.csv_records(payloads.strip_bom("payload"))
    header = F.when(F.size(r["header"]) == F.size(r["values"]), F.transform(r["header"], payloads.normalize_key))
    return (
        frames.keep_rows(csv.select(header.alias("header"), "file_modified"), F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("file_modified").alias("first_modified"), F.max("file_modified").alias("last_modified"))
    )


def _text(fields: Column, key: str) -> Column:
    v = F.regexp_replace(fields[F.lit(key)], html.EDGE_SPACE_PATTERN, "")
    return F.nullif(v, F.lit(""))


def _exact_number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,18)"))


def standardize(fields_df: DataFrame) -> DataFrame:
    """Typed columns of each readable file, plus its fields; the period comes from the
    leftmost numeric range of the file name."""
    return _standardize_with_key(frames.keep_rows(fields_df, F.col("ok")), _name_key())


def _name_key() -> Column:
    return F.regexp_extract(names.base_name("source_file"), names.NUMERIC_RANGE_PATTERN, 1)


def failed_rules(period_valid: Column, hours_valid: Column) -> Column:
    """Names of the failing rules in order; a rule that cannot be decided fails."""
    return F.array_compact(F.array(
        F.when(~F.coalesce(period_valid, F.lit(False)), F.lit("period_valid")),
        F.when(~F.coalesce(hours_valid, F.lit(False)), F.lit("hours_valid")),
    ))


def expectations(typed: DataFrame) -> DataFrame:
    return typed.withColumn("failed_rules", failed_rules(F.col("_period_valid"), F.col("_hours_valid")))


def fill_missing(df: DataFrame) -> DataFrame:
    """The -1 sentinel by type: hours -1, text '-1'; dates stay missing."""
    return df.select(
        "source_file",
        *[F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias(c) for c in ("worker", "site", "buyer", "supplier")],
        "submitted_at", "period_start", "period_end",
        F.coalesce(F.col("hours"), F.lit(MISSING_HOURS).cast(HOURS_TYPE)).alias("hours"),
    )


def checked_rows(bronze: DataFrame) -> DataFrame:
    """Every Bronze row once, with ``layer`` 'silver' or 'error'.

    Silver rows are filled; error rows keep their typed columns unfilled with their
    fields and failed rules, and unreadable payloads fail ``payload_parse``."""
    typed = expectations(_standardize_with_key(payload_fields(bronze), _name_key()))
    # An unreadable file has no fields, so only its period could be filled, from its name.
    readable = F.col("fields").isNotNull()
    rows = typed.select(
        *[F.when(readable, F.col(c)).alias(c) if c.startswith("period_") else F.col(c) for c in SILVER_COLUMNS],
        "fields", F.when(readable, F.col("failed_rules")).otherwise(F.array(F.lit(PARSE_RULE))).alias("failed_rules"))
    passing = F.size("failed_rules") == 0
    filled = {
        "worker": F.coalesce(F.col("worker"), F.lit(MISSING_TEXT)),
        "site": F.coalesce(F.col("site"), F.lit(MISSING_TEXT)),
        "buyer": F.coalesce(F.col("buyer"), F.lit(MISSING_TEXT)),
        "supplier": F.coalesce(F.col("supplier"), F.lit(MISSING_TEXT)),
        "hours": F.coalesce(F.col("hours"), F.lit(MISSING_HOURS).cast(HOURS_TYPE)),
    }
    cols = [F.when(passing, filled[c]).otherwise(F.col(c)).alias(c) if c in filled else F.col(c) for c in SILVER_COLUMNS]
    return rows.select(
        *cols,
        F.when(~passing, F.col("fields")).alias("fields"),
        "failed_rules",
        F.when(passing, "silver").otherwise("error").alias("layer"),
    )


def silver_of(checked: DataFrame) -> DataFrame:
    return frames.keep_rows(checked, F.col("layer") == "silver").select(*SILVER_COLUMNS)


def errors_of(checked: DataFrame) -> DataFrame:
    return frames.keep_rows(checked, F.col("layer") == "error").select(*SILVER_COLUMNS, "fields", "failed_rules")


def expectation_failure_counts(errors: DataFrame) -> DataFrame:
    """Error rows per failed rule; a row failing two rules counts for both.

    ``inline`` over structs, unlike ``explode`` of the bare array, keeps the
    optimizer from copying the whole typing expression into the generator."""
    rules = F.transform("failed_rules", lambda r: F.struct(r.alias("rule")))
    return errors.select(F.inline(rules)).groupBy("rule").agg(F.count(F.lit(1)).alias("n_rows"))


def _known_hours_total() -> Column:
    known = F.when(F.col("hours") != MISSING_HOURS, F.col("hours"))
    return F.coalesce(F.sum(known), F.lit(0).cast("decimal(19,2)")).cast("double")


def period_of(grain: str) -> Column:
    """The ``month`` (its first day) or ``year`` in which a reporting period starts."""
    return (F.trunc("period_start", "month") if grain == "month" else F.year("period_start").cast("int")).alias(grain)


def in_periods(silver: DataFrame, grain: str, periods: list) -> DataFrame:
    """Silver rows that start in one of ``periods``. The scan skips what lies before or after all of them."""
    if not periods:
        return silver.limit(0)
    if grain == "month":
        first, last = F.lit(min(periods)), F.last_day(F.lit(max(periods)))
    else:
        first, last = (F.to_date(F.lit(f"{year:04}-{day}")) for year, day in ((min(periods), "01-01"), (max(periods), "12-31")))
    return silver.filter(F.col("period_start").between(first, last) & period_of(grain).isin(periods))


def gold_by(silver: DataFrame, *keys: Column) -> DataFrame:
    """Timesheets and known hours per worker and ``keys``; -1 hours count but add nothing."""
    return silver.groupBy(F.col("worker"), *keys).agg(
        F.count(F.lit(1)).alias("n_timesheets"), _known_hours_total().alias("total_hours"))


def gold_monthly(silver: DataFrame) -> DataFrame:
    return gold_by(silver, period_of("month"))


def gold_yearly(silver: DataFrame) -> DataFrame:
    return gold_by(silver, period_of("year"))


def weekly_hours(silver: DataFrame, week: str | None = None) -> DataFrame:
    """Hours per worker and reporting week, or for one week (``yyyy-MM-dd`` start)."""
    if week is not None:
        silver = silver.filter(F.col("period_start") == F.to_date(F.lit(week)))
    return gold_by(silver, F.col("period_start"), F.col("period_end"))


def weekly_hours_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of known hours per week.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    1/accuracy), so a week of any size never collects its rows into one task."""
    known = frames.keep_rows(silver, F.col("hours") != MISSING_HOURS)
    q = F.percentile_approx(F.col("hours").cast("double"), [0.5, 0.9], accuracy)
    return known.groupBy("period_start").agg(F.count(F.lit(1)).alias("n_timesheets"), q.alias("q")).select(
        "period_start", "n_timesheets", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))


def worker_week_duplicates(silver: DataFrame) -> DataFrame:
    """Workers with two or more Silver timesheets for one week, and their files."""
    return (
        silver.groupBy("worker", "period_start")
        .agg(F.count(F.lit(1)).alias("n_timesheets"), F.array_sort(F.collect_list("source_file")).alias("sources"))
        .filter(F.col("n_timesheets") >= 2)
    )


def worker_week_duplicate_sources(silver: DataFrame) -> DataFrame:
    """Long form of :func:`worker_week_duplicates`: one row per Silver file of a worker
    and week held by two or more files, with the group's size. The pool worker code
    on a tenth of all files never gathers its files into one row."""
    keyed = silver.select("worker", "period_start", "source_file")
    shared = (
        keyed.groupBy("worker", "period_start").agg(F.count(F.lit(1)).alias("n_timesheets"))
        .filter(F.col("n_timesheets") >= 2)
    )
    return keyed.join(shared, ["worker", "period_start"]).select("worker", "period_start", "source_file", "n_timesheets")


def staffing_hours(silver: DataFrame) -> DataFrame:
    """Monthly timesheets, known hours and workers per buyer, supplier and site, with subtotals per
    supplier, buyer and month.

    Timesheets are first summed per worker, so the subtotals are made of few rows."""
    names_ = ["buyer", "supplier", "site"]
    known = F.when(F.col("hours") != MISSING_HOURS, F.col("hours"))
    each = silver.groupBy(period_of("month"), *names_, "worker").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(known), F.lit(0).cast("decimal(19,2)")).alias("known"))
    level = F.element_at(F.array(*[F.lit(x) for x in ("site", "supplier", "buyer", "month")]),
                         (F.grouping("buyer") + F.grouping("supplier") + F.grouping("site") + 1).cast("int"))
    months = F.col("month")
    sets = [[months, *map(F.col, names_[:n])] for n in range(3, -1, -1)]
    totals = each.groupingSets(sets, months, *names_).agg(
        level.alias("level"), F.sum("n").alias("n_timesheets"), F.sum("known").cast("double").alias("total_hours"),
        F.count_distinct(F.when(F.col("worker") != MISSING_TEXT, F.col("worker"))).alias("n_workers"))
    return totals.select("month", "level", *names_, "n_timesheets", "total_hours", "n_workers")


def content_differences(files: DataFrame) -> DataFrame:
    """Fields in which a flat file and its source document differ: ``files`` has ``source_file``, and the
    normalized field maps ``fields`` of the file and ``source_fields`` of the document.

    Values are compared without outer white space and with entities decoded; empty is missing."""
    def value(fields: str, key: Column) -> Column:
        found = payloads.unescape_xml(F.regexp_replace(F.try_element_at(F.col(fields), key), html.EDGE_SPACE_PATTERN, ""))
        return F.nullif(found, F.lit(""))
    keys = F.array_remove(F.array_union(F.map_keys("fields"), F.coalesce(F.map_keys("source_fields"), F.array().cast("array<string>"))), "filename")
    both = F.transform(keys, lambda k: F.struct(k.alias("field"), value("fields", k).alias("file_value"), value("source_fields", k).alias("source_value")))
    return files.select("source_file", F.inline(F.filter(both, lambda x: ~x["file_value"].eqNullSafe(x["source_value"]))))


def missing_weeks(silver: DataFrame) -> DataFrame:
    """Unbroken runs of weeks without a timesheet between a worker's first and last week.

    Every worker is reduced to distinct weeks before they are put in order, so a code shared by
    very many timesheets brings no more rows than the calendar has weeks."""
    weeks = silver.filter(F.col("worker") != MISSING_TEXT).select("worker", F.trunc("period_start", "week").alias("week")).distinct()
    before = F.lag("week").over(Window.partitionBy("worker").orderBy("week"))
    gaps = weeks.withColumn("before", before).filter(F.date_diff("week", "before") > 7)
    return gaps.select("worker", F.date_add("before", 7).alias("gap_start"), F.date_sub("week", 1).alias("gap_end"),
                       (F.date_diff("week", "before") / 7 - 1).cast("int").alias("n_weeks"))


def restatements(silver: DataFrame, bronze: DataFrame, as_of: str) -> DataFrame:
    """Workers' months closed before ``as_of`` whose timesheets or hours have changed since: as known
    from the files there were then, and as known now. Both come from one aggregation."""
    moment = F.to_timestamp(F.lit(as_of))
    dated = silver.select("source_file", "worker", F.trunc("period_start", "month").alias("month"), "hours")
    closed = dated.filter(F.last_day("month") < moment).join(bronze.select("source_file", (F.col("file_modified") <= moment).alias("early")), "source_file")
    hours = F.when(F.col("hours") != MISSING_HOURS, F.col("hours")).otherwise(F.lit(0).cast(HOURS_TYPE))
    totals = closed.groupBy("worker", "month").agg(
        F.count_if("early").alias("n_then"), F.sum(F.when(F.col("early"), hours).otherwise(F.lit(0).cast(HOURS_TYPE))).alias("then"),
        F.count(F.lit(1)).alias("n_now"), F.sum(hours).alias("now"))
    changed = totals.filter((F.col("n_then") != F.col("n_now")) | (F.col("then") != F.col("now")))
    return changed.select("worker", "month", "n_then", F.col("then").cast("double").alias("hours_then"), "n_now", F.col("now").cast("double").alias("hours_now"))


def record_silver_rows(records: DataFrame, source_file: str = "filename", key: Column | None = None) -> DataFrame:
    """Type extracted records (``fields``) the Silver way. The period comes from ``key``, or else from
    the month-name range of the file name (no run-date fallback).

    Fields are taken in code-point order of their names, as a flat file lists them."""
    entries = F.transform(
        F.array_sort(F.map_entries("fields")),
        lambda e: F.struct(payloads.normalize_key(e["key"]).alias("k"), e["value"].alias("v")),
    )
    read = records.select(F.col(source_file).alias("source_file"), entries.alias("_entries"))
    read = payloads.with_first_per_key(read, "_entries", "fields").drop("_entries")
    return expectations(_standardize_with_key(read, names.month_range_key("source_file") if key is None else key))


def document_fields(paired: DataFrame) -> DataFrame:
    """``path, source_fields``: the first value of each normalized field of a document, in document order."""
    entries = F.transform("pairs", lambda p: F.struct(payloads.normalize_key(p["field"]).alias("k"), p["value"].alias("v")))
    return payloads.with_first_per_key(paired.select("path", entries.alias("_entries")), "_entries", "source_fields").drop("_entries")


def repaired_rows(matched: DataFrame) -> DataFrame:
    """Error-table files typed again from their source's record: ``matched`` has ``source_file`` and
    ``fields``, NULL without a record. Adds ``outcome``, and keeps ``failed_rules`` where there is a record."""
    typed = record_silver_rows(matched, "source_file", _name_key())
    known = F.col("fields").isNotNull()
    return typed.withColumn("outcome", F.when(~known, "no_record").when(F.size("failed_rules") == 0, "repaired").otherwise("failed")).withColumn(
        "failed_rules", F.when(known, F.col("failed_rules"))).drop("fields")


def _standardize_with_key(read: DataFrame, key: Column) -> DataFrame:
    """Type one field map per row; each intermediate is computed once, in stages."""
    f = F.col("fields")
    staged = read.select(
        "source_file", "fields",
        key.alias("_key"),
        _text(f, "worker").alias("worker"),
        _text(f, "site").alias("site"),
        _text(f, "buyer").alias("buyer"),
        _text(f, "supplier").alias("supplier"),
        _text(f, "submit_date").alias("_submit"),
        _text(f, "total_hours").alias("_hours_text"),
    )
    staged = staged.withColumn("_exact", _exact_number(F.col("_hours_text")))
    staged = names.with_period_dates(staged, "_key", prefix="_p_")
    return staged.select(
        "source_file", "worker", "site", "buyer", "supplier",
        F.try_to_timestamp(F.concat(F.col("_submit"), F.lit(" +0000")), F.lit(SUBMIT_FORMAT + " Z")).alias("submitted_at"),
        F.col("_p_period_start").alias("period_start"),
        F.col("_p_period_end").alias("period_end"),
        F.round("_exact", 2).try_cast(HOURS_TYPE).alias("hours"),
        "fields",
        F.col("_p_valid").alias("_period_valid"),
        (F.col("_hours_text").isNull() | F.col("_exact").between(0, MAX_WEEK_HOURS)).alias("_hours_valid"),
    )


def monthly_hours_from_records(records: DataFrame) -> DataFrame:
    """Hours per worker and month straight from extracted records: type, check, total."""
    checked = record_silver_rows(records)
    passing = fill_missing(frames.keep_rows(checked, F.size("failed_rules") == 0))
    return gold_monthly(passing)
