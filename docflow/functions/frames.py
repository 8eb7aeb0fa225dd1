"""DataFrame helpers that keep expensive expressions evaluated once per row.

Catalyst pushes a filter below the projection that computes the filtered column and
substitutes the column's whole expression into the filter. For cheap columns that
is what we want (it reaches the Parquet scan); for a column computed from parsed
documents it copies the parsing into the filter, once per reference, nested copies
multiplying. :func:`keep_rows` filters through a generator instead, which the
optimizer does not look through, and :func:`with_columns_staged` materializes
intermediate columns in their own projection so later expressions reference them
instead of repeating them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "__keep"
_ONE = "__one"


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (NULL counts as false), the condition
    evaluated once, above the projections that compute its inputs."""
    marked = df.withColumn(_KEEP, F.coalesce(condition, F.lit(False)))
    gate = F.when(F.col(_KEEP), F.array(F.lit(1))).otherwise(F.array().cast("array<int>"))
    return marked.select("*", F.explode(gate).alias(_ONE)).drop(_KEEP, _ONE)


def with_columns_staged(df: DataFrame, *stages: dict) -> DataFrame:
    """Add columns in successive projections: each dict's expressions may refer to the
    columns of the dicts before it."""
    for stage in stages:
        df = df.withColumns(stage)
    return df


def explode_structs(array_col) -> Column:
    """One row per element of an array of structs, the struct's fields as columns.

    The array goes through a higher-order function before ``inline``: given a bare
    column, the optimizer copies the expression that computes the array into the
    generator, once per field it reads, and each copy re-parses the document."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.inline(F.filter(col, lambda x: x.isNotNull()))


def explode_indexed(array_col, index_name: str, value_name: str) -> Column:
    """Like :func:`explode_structs` for any array: rows of (0-based index, element)."""
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.inline(F.transform(col, lambda x, i: F.struct(i.alias(index_name), x.alias(value_name))))


def spread(df: DataFrame) -> DataFrame:
    """A table of one file dealt out over all cores before CPU-heavy per-row work.

    One small file arrives in one partition and would keep one core busy. Tables of more
    files, and anything derived from several tables, are returned as they are."""
    if len(df.inputFiles()) != 1:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def without_known(rows: DataFrame, known: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not in ``known`` (a left anti join).

    The keys are matched by themselves first, so that wide rows only meet the keys they
    share with ``known``, which are few unless a batch is loaded again."""
    if known is None:
        return rows
    repeated = known.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(repeated, key, "left_anti")
