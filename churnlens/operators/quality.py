"""Data-quality checks of the subscriber extract.

Allowed category values come from a domain table of (column_name, value) rows
and are matched with equi-joins, so a domain may be of any size; Spark
broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.functions import sqltext as Q


def _allowed(domains: DataFrame) -> DataFrame:
    """The domain table without repeated rows and NULLs."""
    return domains.select("column_name", "value").dropna().distinct()


def domain_columns(df: DataFrame, domains: DataFrame) -> list[str]:
    """Columns of ``df`` that have a domain, in table order."""
    named = domains.where(F.col("column_name").isin(df.columns) & F.col("value").isNotNull())
    found = {row.column_name for row in named.select("column_name").distinct().collect()}
    return [c for c in df.columns if c in found]


def _cells(columns: Sequence[str]) -> str:
    """One (column_name, value) row per column, with the exact text of its cell."""
    return Q.rows_from_struct_array([
        f"named_struct('column_name', {Q.literal(c)}, 'value', CAST({Q.ident(c)} AS STRING))" for c in columns
    ])


def offending_cells(df: DataFrame, domains: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per non-NULL cell whose exact text is not an allowed value.

    Rows repeat as often as the input repeats them.
    """
    columns = domain_columns(df, domains)
    if not columns:
        return df.selectExpr(Q.ident(key), "'' AS column_name", "'' AS value").limit(0)
    cells = df.selectExpr(Q.ident(key), _cells(columns)).where(F.col("value").isNotNull())
    return cells.join(_allowed(domains), ["column_name", "value"], "left_anti").select(key, "column_name", "value")


def split_by_domain(df: DataFrame, domains: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with only allowed values, quarantined rows with an offending cell)."""
    allowed, rows, valid = _allowed(domains), df, F.lit(True)
    for i, c in enumerate(domain_columns(df, domains)):
        values = allowed.where(F.col("column_name") == c).select(F.col("value").alias(f"_allowed_{i}"))
        rows = rows.join(values, F.col(Q.ident(c)).cast("string") == F.col(f"_allowed_{i}"), "left")
        valid = valid & (F.col(Q.ident(c)).isNull() | F.col(f"_allowed_{i}").isNotNull())
    columns = [Q.ident(c) for c in df.columns]
    return rows.where(valid).select(*columns), rows.where(~valid).select(*columns)


def category_value_counts(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Rows per value of each domain column, flagging values outside the domain."""
    counts = (
        df.selectExpr(_cells(domain_columns(df, domains)))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = _allowed(domains).withColumn("known", F.lit(True))
    in_domain = F.when(F.col("value").isNotNull(), F.col("known").isNotNull())
    return counts.join(known, ["column_name", "value"], "left").select(
        "column_name", "value", "n", in_domain.alias("in_domain"))


def standardize_categories(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Fold case and surrounding-space variants into the allowed spelling.

    A value is replaced only when, trimmed and lower-cased, it matches exactly
    one allowed value of its column; other values, including NULL, stay.
    Only string columns are touched.
    """
    spellings = (
        _allowed(domains).groupBy("column_name", F.lower(F.trim("value")).alias("folded"))
        .agg(F.min("value").alias("spelling"), F.count(F.lit(1)).alias("n")).where(F.col("n") == 1)
    )
    rows, columns = df, {c: F.col(Q.ident(c)) for c in df.columns}
    for i, c in enumerate(domain_columns(df, domains)):
        if not isinstance(df.schema[c].dataType, T.StringType):
            continue
        one = spellings.where(F.col("column_name") == c).select(
            F.col("folded").alias(f"_folded_{i}"), F.col("spelling").alias(f"_spelling_{i}"))
        rows = rows.join(one, F.lower(F.trim(columns[c])) == F.col(f"_folded_{i}"), "left")
        columns[c] = F.coalesce(F.col(f"_spelling_{i}"), F.col(Q.ident(c)))
    return rows.select(*(value.alias(c) for c, value in columns.items()))


_QUALITY_FIELDS = ["n_rows", "n_null", "n_empty", "n_blank", "n_padded", "n_not_numeric"]


def _distinct_text(field: T.StructField) -> str:
    """A value as text for distinct counting, equal exactly when the values are equal."""
    c = Q.ident(field.name)
    if isinstance(field.dataType, T.StringType):
        return c
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        # -0.0 equals 0.0 as a number but not as text.
        return f"CAST(CASE WHEN {c} = 0 THEN 0.0D ELSE {c} END AS STRING)"
    return f"CAST({c} AS STRING)"


def distinct_counts(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values per column: ``column_name, n_distinct``.

    Values are unpivoted into (column, value) pairs and deduplicated with one
    partially aggregated shuffle, instead of one expanded copy of every row
    per column.
    """
    pairs = ", ".join(
        f"named_struct('column_name', {Q.literal(f.name)}, 'value', {_distinct_text(f)})" for f in df.schema.fields
    )
    return (
        df.selectExpr(f"inline(array({pairs}))")
        .where(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )


def data_quality_summary(df: DataFrame, numeric_text_columns: Sequence[str] = (S.TOTAL,)) -> DataFrame:
    """Per column: rows, NULL, empty, blank, padded, distinct and non-numeric counts.

    One scan computes every count but the distinct ones; a second,
    independent aggregation counts distinct values per column. Both results
    have one row per column and are joined on the column name.
    """
    aggs: list[str] = []
    structs: list[str] = []
    for i, field in enumerate(df.schema.fields):
        c = Q.ident(field.name)
        text = isinstance(field.dataType, T.StringType)
        blank = Q.is_blank(c)
        zero = "CAST(0 AS BIGINT)"
        if text and field.name in numeric_text_columns:
            not_numeric = f"count_if({c} IS NOT NULL AND {c} <> '' AND NOT {blank} AND NOT {Q.is_decimal(c)})"
        else:
            not_numeric = "CAST(NULL AS BIGINT)"
        parts = [
            "count(1)",
            f"count_if({c} IS NULL)",
            f"count_if({c} = '')" if text else zero,
            f"count_if({blank})" if text else zero,
            f"count_if(NOT {blank} AND (startswith({c}, ' ') OR endswith({c}, ' ')))" if text else zero,
            not_numeric,
        ]
        aggs += [f"{p} AS c{i}_{j}" for j, p in enumerate(parts)]
        structs.append(
            f"named_struct('position', {i}, 'column_name', {Q.literal(field.name)}, "
            + ", ".join(f"'{name}', c{i}_{j}" for j, name in enumerate(_QUALITY_FIELDS)) + ")"
        )
    counts = df.selectExpr(*aggs).selectExpr(Q.rows_from_struct_array(structs))
    joined = counts.join(distinct_counts(df), on="column_name", how="left")
    return joined.orderBy("position").select(
        "column_name", *_QUALITY_FIELDS[:5],
        F.coalesce(F.col("n_distinct"), F.lit(0).cast(T.LongType())).alias("n_distinct"),
        "n_not_numeric",
    )


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row (NULL equals NULL); no version is chosen among keys."""
    return df.distinct()


def duplicate_keys(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Keys that occur in two or more rows, with their row and distinct-version counts.

    Two aggregations, both partially aggregated on the map side: first the
    distinct rows with their multiplicity, then per key. A key holding a large
    share of the rows is therefore reduced before any exchange.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_key.where(F.col("n_rows") >= 2)
