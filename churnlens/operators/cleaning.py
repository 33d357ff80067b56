"""Cleaning steps of the subscriber extract.

The extract stores ``TotalCharges`` as text because a handful of cells hold a
single space (subscribers who joined this month). The study repairs it in four
steps - blank to NULL, drop NULLs, cast to decimal, fold the "not applicable"
service category - and counts defects before and after. All steps are narrow
projections and filters; the counts are single-pass aggregates.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.functions import sqltext as Q
from churnlens.functions.text import decimal_or_null


def _per_column_counts(df: DataFrame, predicates: dict[str, str]) -> DataFrame:
    """Rows matching a SQL predicate per column, in a single scan, as (column_name, n) rows."""
    if not predicates:
        return df.sparkSession.createDataFrame([], "column_name string, n bigint")
    wide = df.selectExpr(*[f"count_if({p}) AS {Q.ident(name)}" for name, p in predicates.items()])
    return wide.unpivot([], list(predicates), "column_name", "n")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def count_blank(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cells equal to exactly one space, per string column, in column order."""
    cols = list(columns) if columns is not None else string_columns(df)
    return _per_column_counts(df, {c: f"{Q.ident(c)} = ' '" for c in cols})


def blank_to_null(df: DataFrame, column: str = S.TOTAL) -> DataFrame:
    """Replace a value of exactly one space by NULL; everything else stays."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(" ")))


def count_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cells that are NULL, or for text the empty string, per column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(columns) if columns is not None else df.columns
    return _per_column_counts(df, {
        c: f"{Q.ident(c)} IS NULL" + (f" OR {Q.ident(c)} = ''" if isinstance(types[c], T.StringType) else "")
        for c in cols
    })


def drop_missing(df: DataFrame, columns: Iterable[str] = (S.TOTAL,)) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating types) in any listed column."""
    return df.dropna(how="any", subset=list(columns))


def cast_decimal(
    df: DataFrame,
    column: str = S.TOTAL,
    precision: int = S.TOTAL_PRECISION,
    scale: int = S.TOTAL_SCALE,
) -> DataFrame:
    """Convert numeric text to ``decimal(precision, scale)``, NULL when it does not fit."""
    return df.withColumn(column, decimal_or_null(column, precision, scale))


def recode_category(
    df: DataFrame,
    columns: Iterable[str] = tuple(S.RECODED_COLUMNS),
    old: str = S.NOT_APPLICABLE,
    new: str = S.RETAINED,
) -> DataFrame:
    """Replace the exact value ``old`` by ``new`` in the given columns."""
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(old), F.lit(new)).otherwise(F.col(c)) for c in columns}
    )


def typed_subscribers(
    df: DataFrame,
    column: str = S.TOTAL,
    precision: int = S.TOTAL_PRECISION,
    scale: int = S.TOTAL_SCALE,
) -> DataFrame:
    """Rows with a usable charge total, converted to decimal, before any recode.

    Equivalent to blank-to-NULL, drop NULLs, cast and drop what failed the
    cast, expressed as one projection and one filter.
    """
    converted = cast_decimal(df, column, precision, scale)
    return converted.where(F.col(column).isNotNull())


def clean_subscribers(
    df: DataFrame,
    recode_columns: Iterable[str] = tuple(S.RECODED_COLUMNS),
) -> DataFrame:
    """The study's cleaning: usable decimal ``TotalCharges`` and folded service values."""
    return recode_category(typed_subscribers(df), recode_columns)


def total_defects(df: DataFrame, column: str = S.TOTAL) -> DataFrame:
    """Single-space cells, and NULL-or-empty cells before and after the blank repair, in one pass."""
    value = F.col(column)
    repaired = F.nullif(value, F.lit(" "))
    return df.agg(
        F.count_if(value == F.lit(" ")).alias("n_single_space_before"),
        F.count_if(value.isNull() | (value == F.lit(""))).alias("n_missing_before"),
        F.count_if(repaired.isNull() | (repaired == F.lit(""))).alias("n_missing_after"),
    )
