"""Data-quality jobs over the raw subscriber extract and its category domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.operators import quality as Q
from churnlens.plans.cleaning import DECIMAL_REGEX_SQL
from churnlens.session import fresh_path
from churnlens.sources import tables

# Columns the domain table describes: the 16 attributes and the label.
DOMAIN_COLUMNS = S.ATTRIBUTE_COLUMNS + [S.LABEL]
_STRING_DOMAIN_COLUMNS = [c for c, t in S.SUBSCRIBER_FIELDS if c in DOMAIN_COLUMNS and isinstance(t, T.StringType)]


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.subscribers(spark, root)


def _quality_sql(column: str, data_type: T.DataType) -> str:
    text = isinstance(data_type, T.StringType)
    blank = f"regexp_full_match({column}, ' +')"
    zero = "CAST(0 AS BIGINT)"
    if column == S.TOTAL:
        not_numeric = (
            f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {column} <> '' AND NOT {blank} "
            f"AND NOT regexp_full_match(trim({column}), {DECIMAL_REGEX_SQL})) AS BIGINT)"
        )
    else:
        not_numeric = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{column}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS n_null, "
        + (f"CAST(count(*) FILTER (WHERE {column} = '') AS BIGINT)" if text else zero) + " AS n_empty, "
        + (f"CAST(count(*) FILTER (WHERE {blank}) AS BIGINT)" if text else zero) + " AS n_blank, "
        + (
            f"CAST(count(*) FILTER (WHERE NOT {blank} AND (starts_with({column}, ' ') OR ends_with({column}, ' '))) AS BIGINT)"
            if text else zero
        )
        + " AS n_padded, "
        f"CAST(count(DISTINCT {column}) AS BIGINT) AS n_distinct, {not_numeric} AS n_not_numeric "
        "FROM subscribers"
    )


DATA_QUALITY_SUMMARY_SQL = " UNION ALL ".join(_quality_sql(n, t) for n, t in S.SUBSCRIBER_FIELDS)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty, blank, padded, distinct and non-numeric counts per column, one job."""
    return Q.data_quality_summary(_raw(spark, root))


CATEGORY_VALUE_COUNTS_SQL = (
    "WITH counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n "
        f"FROM subscribers GROUP BY {c}"
        for c in DOMAIN_COLUMNS
    )
    + ") SELECT column_name, value, n, CASE WHEN value IS NULL THEN NULL ELSE EXISTS ("
    "SELECT 1 FROM value_domains d WHERE d.column_name = counts.column_name AND d.value = counts.value"
    ") END AS in_domain FROM counts"
)


def category_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of each category column, flagged in or out of its domain."""
    raw = _raw(spark, root)
    return Q.category_value_counts(raw, tables.value_domains(spark, root))


OFFENDING_CATEGORY_CELLS_SQL = " UNION ALL ".join(
    f"SELECT customerID, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM subscribers "
    f"WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN "
    f"(SELECT value FROM value_domains WHERE column_name = '{c}')"
    for c in DOMAIN_COLUMNS
)


def offending_category_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL category cell whose exact text is not an allowed value."""
    raw = _raw(spark, root)
    return Q.offending_cells(raw, tables.value_domains(spark, root))


def quarantine_category_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose category cells are all allowed or NULL, rows with an offending cell)."""
    raw = _raw(spark, root)
    return Q.split_by_domain(raw, tables.value_domains(spark, root))


QUARANTINED_SUBSCRIBER_ROWS_SQL = "SELECT * FROM subscribers s WHERE " + " OR ".join(
    f"(s.{c} IS NOT NULL AND CAST(s.{c} AS VARCHAR) NOT IN "
    f"(SELECT value FROM value_domains WHERE column_name = '{c}'))"
    for c in DOMAIN_COLUMNS
)


def quarantined_subscriber_rows(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber rows holding at least one category value outside its domain."""
    _, quarantined = quarantine_category_rows(spark, root)
    return quarantined


def check_categories(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """List every offending category cell, and write the rows that hold one to a quarantine."""
    quarantined_subscriber_rows(spark, root).write.mode("errorifexists").parquet(
        out or fresh_path(spark, "quarantine", "subscribers"))
    return offending_category_cells(spark, root)


def _standardized_sql(column: str) -> str:
    return (
        f"COALESCE((SELECT min(d.value) FROM value_domains d WHERE d.column_name = '{column}' "
        f"AND lower(trim(d.value)) = lower(trim(s.{column})) HAVING count(*) = 1), s.{column}) AS {column}"
    )


STANDARDIZED_CATEGORIES_SQL = "SELECT " + ", ".join(
    _standardized_sql(c) if c in _STRING_DOMAIN_COLUMNS else f"s.{c}" for c in S.SUBSCRIBER_COLUMNS
) + " FROM subscribers s"


def standardized_categories(spark: SparkSession, root: str) -> DataFrame:
    """The extract with case and spacing variants folded into the allowed spelling."""
    raw = _raw(spark, root)
    return Q.standardize_categories(raw, tables.value_domains(spark, root))


REPEATED_SUBSCRIBER_IDS_SQL = (
    "WITH versions AS (SELECT *, count(*) AS copies FROM subscribers GROUP BY ALL) "
    "SELECT customerID, CAST(sum(copies) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions "
    "FROM versions GROUP BY customerID HAVING sum(copies) >= 2"
)


def repeated_subscriber_ids(spark: SparkSession, root: str) -> DataFrame:
    """customerIDs in two or more rows, with their row and distinct-version counts."""
    return Q.duplicate_keys(_raw(spark, root))


DISTINCT_SUBSCRIBER_ROWS_SQL = "SELECT DISTINCT * FROM subscribers"


def distinct_subscriber_rows(spark: SparkSession, root: str) -> DataFrame:
    """The extract without exact repeats."""
    return Q.dedupe_exact_rows(_raw(spark, root))
