"""Cleaning jobs over the subscriber extract, each one step of the repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import cleaning as C
from churnlens.session import fresh_path
from churnlens.sources import tables

# Decimal-number test and conversion of TotalCharges, shared by the SQL below.
DECIMAL_REGEX_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"
TOTAL_AS_DECIMAL_SQL = (
    f"CASE WHEN regexp_full_match(trim(TotalCharges), {DECIMAL_REGEX_SQL}) "
    "THEN TRY_CAST(trim(TotalCharges) AS DECIMAL(6,2)) END"
)


def typed_subscribers_sql(source: str) -> str:
    """Rows of ``source`` with a usable TotalCharges, as decimal, before the service recode."""
    return f"""
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
       MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
       TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       MonthlyCharges, {TOTAL_AS_DECIMAL_SQL} AS TotalCharges, Churn
FROM {source}
WHERE {TOTAL_AS_DECIMAL_SQL} IS NOT NULL
"""


def clean_subscribers_sql(source: str) -> str:
    """Cleaned rows of ``source``: typed, 'No internet service' folded into 'No'
    in OnlineSecurity and TechSupport."""
    return f"""
SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
       MultipleLines, InternetService,
       CASE WHEN OnlineSecurity = 'No internet service' THEN 'No' ELSE OnlineSecurity END AS OnlineSecurity,
       OnlineBackup, DeviceProtection,
       CASE WHEN TechSupport = 'No internet service' THEN 'No' ELSE TechSupport END AS TechSupport,
       StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       MonthlyCharges, TotalCharges, Churn
FROM ({typed_subscribers_sql(source)}) typed
"""


TYPED_SUBSCRIBERS_SQL = typed_subscribers_sql("subscribers")
CLEAN_SUBSCRIBERS_SQL = clean_subscribers_sql("subscribers")

_STRING_COLUMNS = [n for n, t in S.SUBSCRIBER_FIELDS if t.typeName() == "string"]

SINGLE_SPACE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} = ' ') AS BIGINT) AS n FROM subscribers"
    for c in _STRING_COLUMNS
)

TOTAL_BLANK_TO_NULL_SQL = (
    "SELECT customerID, CASE WHEN TotalCharges = ' ' THEN NULL ELSE TotalCharges END AS TotalCharges "
    "FROM subscribers"
)

_BLANKED_SQL = (
    "SELECT * REPLACE (CASE WHEN TotalCharges = ' ' THEN NULL ELSE TotalCharges END AS TotalCharges) "
    "FROM subscribers"
)

MISSING_AFTER_BLANK_SQL = f"WITH b AS ({_BLANKED_SQL}) " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) FILTER (WHERE {n} IS NULL"
    + (f" OR {n} = ''" if t.typeName() == "string" else "")
    + ") AS BIGINT) AS n FROM b"
    for n, t in S.SUBSCRIBER_FIELDS
)

ROWS_WITH_TOTAL_SQL = f"SELECT customerID, TotalCharges FROM ({TOTAL_BLANK_TO_NULL_SQL}) b WHERE TotalCharges IS NOT NULL"

TOTAL_AS_DECIMAL_ROWS_SQL = (
    f"SELECT customerID, TotalCharges AS total_text, {TOTAL_AS_DECIMAL_SQL} AS TotalCharges "
    f"FROM ({ROWS_WITH_TOTAL_SQL}) kept"
)

RECODED_SERVICES_SQL = f"SELECT customerID, OnlineSecurity, TechSupport FROM ({CLEAN_SUBSCRIBERS_SQL}) c"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return tables.subscribers(spark, root)


def count_single_space(spark: SparkSession, root: str) -> DataFrame:
    """Single-space cells per text column of the raw extract."""
    return C.count_blank(_raw(spark, root))


def total_blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """customerID and TotalCharges with a single space turned into NULL."""
    return C.blank_to_null(_raw(spark, root)).select(S.KEY, S.TOTAL)


def count_missing_after_blank(spark: SparkSession, root: str) -> DataFrame:
    """NULL-or-empty cells per column once single-space TotalCharges are NULL."""
    return C.count_missing(C.blank_to_null(_raw(spark, root)))


def rows_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose TotalCharges is not NULL after the blank replacement, text unchanged."""
    return C.drop_missing(C.blank_to_null(_raw(spark, root))).select(S.KEY, S.TOTAL)


def total_as_decimal(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows with their TotalCharges text and its decimal(6,2) value (NULL if unusable)."""
    kept = C.drop_missing(C.blank_to_null(_raw(spark, root)))
    with_text = kept.select(S.KEY, F.col(S.TOTAL).alias("total_text"), S.TOTAL)
    return C.cast_decimal(with_text).select(S.KEY, "total_text", S.TOTAL)


def recoded_services(spark: SparkSession, root: str) -> DataFrame:
    """OnlineSecurity and TechSupport of the cleaned rows, 'No internet service' folded."""
    return C.clean_subscribers(_raw(spark, root)).select(S.KEY, *S.RECODED_COLUMNS)


def cleaned_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned extract, lazily (no write)."""
    return C.clean_subscribers(_raw(spark, root))


def write_clean_subscribers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the extract, write it as Parquet, and return the written table.

    The TotalCharges defect counts before and after the blank repair are
    written beside the rows, in ``<out>/defects``.
    """
    target = out or fresh_path(spark, "tables", "clean_subscribers")
    total_defects(spark, root).write.mode("errorifexists").parquet(f"{target}/defects")
    cleaned_subscribers(spark, root).write.mode("errorifexists").parquet(f"{target}/rows")
    return spark.read.parquet(f"{target}/rows")


TOTAL_DEFECTS_SQL = (
    "SELECT CAST(count(*) FILTER (WHERE TotalCharges = ' ') AS BIGINT) AS n_single_space_before, "
    "CAST(count(*) FILTER (WHERE TotalCharges IS NULL OR TotalCharges = '') AS BIGINT) AS n_missing_before, "
    "CAST(count(*) FILTER (WHERE TotalCharges IS NULL OR TotalCharges IN ('', ' ')) AS BIGINT) AS n_missing_after "
    "FROM subscribers"
)


def total_defects(spark: SparkSession, root: str) -> DataFrame:
    """Single-space TotalCharges, and NULL-or-empty ones before and after the blank repair."""
    return C.total_defects(_raw(spark, root))
