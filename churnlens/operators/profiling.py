"""Counts and summaries that profile a table.

Every summary is a single aggregation over the input (partial aggregation on
the map side, one small exchange), whatever the number of columns or
segments; the wide one-row result is then reshaped into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.functions import sqltext as Q


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_matching(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Count the rows matching each predicate, all in one scan (0 when none match)."""
    return df.agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def label_counts(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Retained and churned rows, exact text comparison, in one pass."""
    return count_matching(
        df,
        {"n_no": F.col(label) == F.lit(S.RETAINED), "n_yes": F.col(label) == F.lit(S.CHURNED)},
    )


def group_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct value tuple; NULL is a group of its own."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def distinct_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def _numeric_sql(expr: str, data_type: T.DataType) -> str:
    """Values as double: numbers as they are, text only when it is a decimal number."""
    if isinstance(data_type, T.StringType):
        return Q.double_or_null(expr)
    if isinstance(data_type, T.NumericType):
        return f"CAST({expr} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def _mean_sql(expr: str, num: str, data_type: T.DataType) -> str:
    if isinstance(data_type, T.DecimalType):
        # The exact decimal sum over the count, not Spark's rounded decimal average;
        # widened first, so that the sum has room for any number of rows.
        wide = f"CAST({expr} AS DECIMAL({max(data_type.precision, 28)}, {data_type.scale}))"
        return f"try_divide(CAST(sum({wide}) AS DOUBLE), CAST(count({expr}) AS DOUBLE))"
    return f"avg({num})"


def _summary_sql(expr: str, data_type: T.DataType, prefix: str) -> list[str]:
    """Count, mean, sample deviation, numeric and text extremes of one column."""
    num = _numeric_sql(expr, data_type)
    text = isinstance(data_type, T.StringType)
    parts = [
        f"count({expr})",
        _mean_sql(expr, num, data_type),
        f"stddev_samp({num})",
        f"min({num})",
        f"max({num})",
        f"min({expr})" if text else "CAST(NULL AS STRING)",
        f"max({expr})" if text else "CAST(NULL AS STRING)",
    ]
    return [f"{p} AS {prefix}_{j}" for j, p in enumerate(parts)]


_SUMMARY_FIELDS = ["n", "mean", "stddev", "min_num", "max_num", "min_text", "max_text"]


def _one_row_per(wide: DataFrame, labels: list[str], prefix: str, key: str) -> DataFrame:
    structs = [
        f"named_struct('{key}', {Q.literal(label)}, "
        + ", ".join(f"'{name}', {prefix}{i}_{j}" for j, name in enumerate(_SUMMARY_FIELDS))
        + ")"
        for i, label in enumerate(labels)
    ]
    return wide.selectExpr(Q.rows_from_struct_array(structs))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed summary of each column, one row per column, from one aggregation.

    For text columns the mean, deviation and numeric extremes use the cells
    that hold a decimal number, while ``min_text`` and ``max_text`` keep the
    text order (where ``'999.9'`` sorts after ``'8550'``).
    """
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [a for i, c in enumerate(cols) for a in _summary_sql(Q.ident(c), types[c], f"c{i}")]
    return _one_row_per(df.selectExpr(*aggs), cols, "c", "column_name")


def describe_stages(df: DataFrame, column: str, stages: dict[str, str]) -> DataFrame:
    """Summaries of several versions of one column, e.g. before and after a repair.

    ``stages`` maps a stage name to a SQL expression over the input.
    """
    data_type = df.schema[column].dataType
    aggs = [a for i, expr in enumerate(stages.values()) for a in _summary_sql(f"({expr})", data_type, f"s{i}")]
    return _one_row_per(df.selectExpr(*aggs), list(stages), "s", "stage")


def describe_by_segment(
    df: DataFrame,
    columns: Sequence[str],
    segment: str,
    values: Sequence[str],
) -> DataFrame:
    """Summaries of numeric columns per segment value, all from one scan.

    Each segment gets its rows even when no input row falls in it (n 0, the
    rest NULL). Decimal means are the exact sum over the count.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs: list[str] = []
    structs: list[str] = []
    for v in values:
        for c in columns:
            k = len(structs)
            raw = f"(CASE WHEN {Q.ident(segment)} = {Q.literal(v)} THEN {Q.ident(c)} END)"
            num = f"CAST({raw} AS DOUBLE)"
            parts = [f"count({raw})", _mean_sql(raw, num, types[c]), f"stddev_samp({num})",
                     f"min({num})", f"max({num})"]
            aggs += [f"{p} AS g{k}_{j}" for j, p in enumerate(parts)]
            fields = ", ".join(f"'{name}', g{k}_{j}" for j, name in
                               enumerate(["n", "mean", "stddev", "min_value", "max_value"]))
            structs.append(f"named_struct('{segment}', {Q.literal(v)}, 'column_name', {Q.literal(c)}, {fields})")
    return df.selectExpr(*aggs).selectExpr(Q.rows_from_struct_array(structs))


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def keep_equal(df: DataFrame, column: str, value: object, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows whose column equals ``value`` exactly; NULL never matches."""
    kept = df.where(F.col(column) == F.lit(value))
    return kept.select(*columns) if columns is not None else kept
