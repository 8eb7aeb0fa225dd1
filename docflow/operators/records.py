"""Pairs → records: the long table, one record per source, field inventories, pivots.

Records are built inside each document row from its pair array (first value per
field in document order), so building them needs no shuffle. Only the inventory of
field names (distinct_fields and friends) aggregates across documents, with
map-side partial aggregation.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions import frames, html, names
from docflow.operators import documents


def with_first_values(df: DataFrame, pairs: str = "pairs", out: str = "fields") -> DataFrame:
    """Add a map from each distinct field of a pair array to its first value in
    document order (sort by field and position, keep the first of each field)."""
    keyed = F.sort_array(
        F.transform(pairs, lambda p: F.struct(
            p["field"].alias("field"), p["element_pos"].alias("e"), p["pair_pos"].alias("j"), p["value"].alias("value")
        ))
    )
    ranked = df.withColumn("__ranked", keyed)
    firsts = F.filter("__ranked", lambda x, i: (i == 0) | (F.get(F.col("__ranked"), i - 1)["field"] != x["field"]))
    return ranked.withColumn(out, F.map_from_entries(F.transform(firsts, lambda x: F.struct(x["field"], x["value"])))).drop("__ranked")


def long_pairs(paired: DataFrame) -> DataFrame:
    """Every pair with its document's record name; nothing is deduplicated."""
    return paired.select("path", "filename", frames.explode_structs("pairs")).select(
        "path", "filename", "element_pos", "pair_pos", "field", "value")


def extract_records(paired: DataFrame) -> DataFrame:
    """One record per '.pdf' source with at least one pair: the first value per field."""
    sources = frames.keep_rows(paired, (F.col("filename") != "") & (F.size("pairs") > 0))
    return with_first_values(sources.select("path", "filename", "pairs")).select(
        "path", "filename", "fields", F.size("pairs").cast("bigint").alias("n_pairs"))


RECORD_TYPE = "fields map<string,string>, n_pairs bigint"


def _read_tables(markups: pa.Array) -> pa.Array:
    """The first value of every field, and the number of pairs, in each document's list of table markup."""
    ends, fields, values, counts = [0], [], [], []
    for tables in markups.to_pylist():
        pairs = [p for markup in tables if markup is not None for p in html.markup_pairs(markup)]
        # Of equal keys a dict keeps the last.
        firsts = sorted(dict(reversed(pairs)).items())
        fields += [field for field, _ in firsts]
        values += [value for _, value in firsts]
        ends.append(len(fields))
        counts.append(len(pairs))
    maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(fields, pa.string()), pa.array(values, pa.string()))
    return pa.StructArray.from_arrays([maps, pa.array(counts, pa.int64())], ["fields", "n_pairs"])


def read_records(docs: DataFrame) -> DataFrame:
    """Every document with its record: ``path, filename, decode_error, parse_error, fields, n_pairs``;
    ``fields`` is NULL for those that :func:`extract_records` leaves out.

    For jobs that need records only: the tables are read in one go, without the columns that
    :func:`docflow.operators.documents.document_pairs` keeps of each step."""
    markups = F.transform(F.filter("elements", lambda e: e["element_type"] == "table"), lambda e: e["content"])
    read = documents.with_parsed(docs).select(
        "path", names.record_name("path").alias("filename"), "decode_error", documents.parse_error().alias("parse_error"),
        F.arrow_udf(_read_tables, RECORD_TYPE)(markups).alias("record"))
    found = (F.col("filename") != "") & (F.col("record.n_pairs") > 0)
    return read.select("path", "filename", "decode_error", "parse_error",
                       F.when(found, F.col("record.fields")).alias("fields"), "record.n_pairs")


def found_records(read: DataFrame) -> DataFrame:
    """The records among stored rows of :func:`read_records`, as :func:`extract_records` gives them."""
    return read.filter(F.col("fields").isNotNull()).select("path", "filename", "fields", "n_pairs")


def record_for(records_df: DataFrame, filename: str):
    """The record of one source by name, as a Row; a missing record is an error.

    A lookup for inspection or a retry of one source, never a loop over sources: the
    filter reaches the stored records' scan and at most one row reaches the driver."""
    rows = records_df.filter(F.col("filename") == F.lit(filename)).limit(1).collect()
    if not rows:
        raise LookupError(f"no record for {filename!r}")
    return rows[0]


def record_field_maps(paired: DataFrame) -> DataFrame:
    """Map form of every document with pairs, '.pdf' or not."""
    docs = frames.keep_rows(paired, F.size("pairs") > 0).select("path", "filename", "pairs")
    return with_first_values(docs).select("path", "filename", "fields", F.size("fields").cast("int").alias("n_fields"))


def _source_fields(paired: DataFrame, name=lambda field: field) -> DataFrame:
    """``name, field, n_documents, n_pairs``: a row for every pair of the '.pdf' sources, and one for
    every name in a document. Summed by name they count pairs and documents, so no path is shuffled."""
    sources = frames.keep_rows(paired.select("filename", "pairs"), F.col("filename") != "")

    def row(named, field, documents: int):
        return F.struct(named.alias("name"), field.alias("field"), F.lit(documents).alias("n_documents"), F.lit(1 - documents).alias("n_pairs"))

    pairs = F.transform("pairs", lambda p: row(name(p["field"]), p["field"], 0))
    names = F.transform(F.array_distinct(F.transform("pairs", lambda p: name(p["field"]))), lambda n: row(n, F.lit(None).cast("string"), 1))
    return sources.select(frames.explode_structs(F.concat(pairs, names)))


def distinct_fields(paired: DataFrame) -> DataFrame:
    """Field names of '.pdf' sources, sorted, with document and pair counts; one row of ``paired`` is one document."""
    return (
        _source_fields(paired)
        .groupBy(F.col("name").alias("field"))
        .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_pairs").alias("n_pairs"))
        .orderBy("field")
    )


def field_name_clashes(paired: DataFrame) -> DataFrame:
    """Field names that collide as columns: spellings differing only in case, or 'filename'."""
    return (
        _source_fields(paired, F.lower)
        .groupBy(F.col("name").alias("field_lower"))
        .agg(F.array_sort(F.collect_set("field")).alias("spellings"), F.sum("n_documents").alias("n_documents"))
        .filter((F.size("spellings") >= 2) | (F.col("field_lower") == "filename"))
    )


def documents_without_pairs(paired: DataFrame) -> DataFrame:
    """'.pdf' sources without pairs, with the stage at which they fell out."""
    stage = (
        F.when(~F.col("ok"), "unparsed")
        .when(F.size("elements") == 0, "no_elements")
        .when(~F.exists("elements", lambda e: e["element_type"] == "table"), "no_tables")
        .otherwise("no_pairs")
    )
    return frames.keep_rows(paired, (F.col("filename") != "") & (F.size("pairs") == 0)).select(
        "path", "filename", stage.alias("stage"))


def batch_fields(records: DataFrame) -> list[str]:
    """The distinct field names of a batch of records, in code-point order.

    Only field names reach the driver; the list is what every flat file of the batch
    carries, as in the wide pivot."""
    rows = (
        records.select(F.explode(F.filter(F.map_keys("fields"), lambda k: k.isNotNull())).alias("field"))
        .distinct()
        .orderBy("field")
        .collect()
    )
    return [r["field"] for r in rows]


def unique_column_names(fields: list[str], taken=("path", "filename")) -> list[str]:
    """Column names for ``fields`` that never clash case-insensitively with each other or
    with ``taken``: a clashing name gets '_2', '_3', ... appended."""
    used = {t.lower() for t in taken}
    out = []
    for f in fields:
        name, n = f, 1
        while name.lower() in used:
            n += 1
            name = f"{f}_{n}"
        used.add(name.lower())
        out.append(name)
    return out


def pivot_all_fields(records: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Wide records: one string column per distinct field of the batch.

    The pivot is a projection of map lookups, so it needs no shuffle. Field names that
    clash (case, or the reserved 'filename') get suffixed columns."""
    if fields is None:
        fields = batch_fields(records)
    cols = [F.col("fields")[F.lit(f)].alias(c) for f, c in zip(fields, unique_column_names(fields))]
    return records.select("path", "filename", *cols)


def stage_counts(paired: DataFrame, ledger: DataFrame, outputs: DataFrame) -> DataFrame:
    """Row counts at each stage of the document flow, the ledger and the output folder."""
    is_source = F.col("filename") != ""
    doc_counts = paired.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(is_source).alias("pdf_sources"),
        F.count_if(F.col("ok")).alias("parsed"),
        F.sum(F.size("elements")).alias("elements"),
        F.sum(F.size(F.filter("elements", lambda e: e["element_type"] == "table"))).alias("table_elements"),
        F.sum(F.size("pairs")).alias("pairs"),
        F.count_if(is_source & (F.size("pairs") > 0)).alias("records"),
    )
    stages = ["files", "pdf_sources", "parsed", "elements", "table_elements", "pairs", "records"]
    docs_long = doc_counts.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n")) for s in stages])).alias("s")
    ).select("s.*")
    fields = _source_fields(paired).select("name").distinct().agg(F.count(F.lit(1)).alias("n")).select(F.lit("fields").alias("stage"), "n")
    ledger_n = ledger.agg(F.count(F.lit(1)).alias("n")).select(F.lit("ledger_rows").alias("stage"), "n")
    outputs_n = outputs.agg(F.count(F.lit(1)).alias("n")).select(F.lit("output_files").alias("stage"), "n")
    return docs_long.unionByName(fields).unionByName(ledger_n).unionByName(outputs_n)
