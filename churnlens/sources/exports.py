"""CSV export files delivered as (export_id, line_no, line) rows.

Each export is one comma-separated file from a billing system, starting with a
header. Lines are classified against their own file's header with a join on
export_id (the header side has one row per file, so Spark broadcasts it when
small and adaptive execution splits a hot file on the line side), then split
into fields by Spark's CSV parser (a doubled quote inside quotes stands for
one; a carriage return after a closing quote is dropped). Every line ends up in exactly one
place: skipped (header, empty, repeated header), parsed, or quarantined with a
reason.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.functions.text import is_decimal_text, is_integer_text

# Line kinds.
HEADER = "header"
EMPTY = "empty"
REPEATED_HEADER = "repeated_header"
DATA = "data"

# Quarantine reasons.
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_INTEGER = "bad_integer"
BAD_DECIMAL = "bad_decimal"


def file_headers(lines: DataFrame) -> DataFrame:
    """Line 1 of every export: (export_id, header)."""
    return lines.where(F.col("line_no") == 1).select("export_id", F.col("line").alias("header"))


def _split(line: Column, width: int) -> Column:
    """The line's first ``width`` fields as text; ``malformed`` is set when it has more or fewer."""
    fields = "".join(f"c{i} STRING, " for i in range(width))
    return F.from_csv(line, f"{fields}malformed STRING", {"escape": '"', "columnNameOfCorruptRecord": "malformed"})


def classify_lines(lines: DataFrame, headers: DataFrame | None = None,
                   width: int = len(S.SUBSCRIBER_COLUMNS)) -> DataFrame:
    """Add ``kind`` (header, empty, repeated_header, data) and ``record`` to each line.

    ``headers`` (export_id, header) defaults to the line 1 of each file among
    ``lines``. ``record`` holds ``width`` fields, for data lines only. A file without a
    line 1 has no header, so none of its lines counts as a repeated header.
    """
    known = file_headers(lines) if headers is None else headers
    joined = lines.join(known, on="export_id", how="left")
    kind = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("line") == F.lit(""), F.lit(EMPTY))
        .when(F.col("header").isNotNull() & (F.col("line") == F.col("header")), F.lit(REPEATED_HEADER))
        .otherwise(F.lit(DATA))
    )
    classified = joined.withColumn("kind", kind)
    return classified.withColumn("record", F.when(F.col("kind") == F.lit(DATA), _split(F.col("line"), width)))


def _malformed() -> Column:
    """True for a data line without the expected number of fields (a NULL line has none)."""
    return F.col("record").isNull() | F.col("record.malformed").isNotNull()


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the line; an empty field is NULL."""
    return F.nullif(F.col(f"record.c{i}"), F.lit(""))


def parse_subscriber_lines(
    classified: DataFrame,
    fields: Sequence[tuple[str, T.DataType]] = tuple(S.SUBSCRIBER_FIELDS),
) -> tuple[DataFrame, DataFrame]:
    """Parse data lines with a fixed schema: (valid rows, quarantined lines).

    A data line is valid when it has exactly as many fields as the schema and
    every integer or double field is empty or a number of that kind. Text
    fields are kept exactly; an empty field is NULL.
    """
    data = classified.where(F.col("kind") == F.lit(DATA))
    checks: list[tuple[Column, str]] = [(_malformed(), WRONG_FIELD_COUNT)]
    for i, (_, data_type) in enumerate(fields):
        value = _field(i)
        if isinstance(data_type, T.IntegerType):
            checks.append((value.isNotNull() & ~is_integer_text(value), BAD_INTEGER))
        elif isinstance(data_type, (T.DoubleType, T.DecimalType)):
            checks.append((value.isNotNull() & ~is_decimal_text(value, trim=False), BAD_DECIMAL))
    reason: Column = F.lit(None).cast(T.StringType())
    for failed, label in reversed(checks):
        reason = F.when(failed, F.lit(label)).otherwise(reason)
    with_reason = data.withColumn("reason", reason)
    typed = _typed(T.StructType([T.StructField(name, data_type) for name, data_type in fields]))
    valid = with_reason.where(F.col("reason").isNull()).select("export_id", "line_no", *typed)
    quarantined = with_reason.where(F.col("reason").isNotNull()).select(
        "export_id", "line_no", "line", "reason"
    )
    return valid, quarantined


def ingest_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every export with the fixed 21-column subscriber schema."""
    return parse_subscriber_lines(classify_lines(lines))


def audit_exports(lines: DataFrame, expected_header: str = S.EXPECTED_EXPORT_HEADER,
                  width: int = len(S.SUBSCRIBER_COLUMNS)) -> DataFrame:
    """Per export: is line 1 the expected header, and how many lines of each kind."""
    classified = classify_lines(lines, width=width)
    is_data = F.col("kind") == F.lit(DATA)
    return classified.groupBy("export_id").agg(
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, F.col("line") == F.lit(expected_header))),
            F.lit(False),
        ).alias("header_ok"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("kind") == F.lit(EMPTY)).alias("n_empty"),
        F.count_if(F.col("kind") == F.lit(REPEATED_HEADER)).alias("n_headers"),
        F.count_if(is_data & _malformed()).alias("n_malformed"),
        F.count_if(is_data & ~_malformed()).alias("n_records"),
    )


def _type_name(data_type: T.DataType) -> str:
    return {T.IntegerType(): "int", T.DoubleType(): "double"}.get(data_type, "string")


def infer_schema(classified: DataFrame, names: Sequence[str]) -> T.StructType:
    """Infer a type per column position from the data lines, as a CSV reader would.

    A position is int when every present value is a 32-bit integer, double
    when every one is a decimal number, else string (also with no values).
    One aggregation computes all positions; only the counts reach the driver.
    """
    if not names:
        return T.StructType([])
    data = classified.where(F.col("kind") == F.lit(DATA))
    aggs: list[Column] = []
    for i in range(len(names)):
        value = _field(i)
        aggs += [
            F.count(value).alias(f"p{i}"),
            F.count_if(value.isNotNull() & ~is_integer_text(value)).alias(f"i{i}"),
            F.count_if(value.isNotNull() & ~is_decimal_text(value, trim=False)).alias(f"d{i}"),
        ]
    counts = data.agg(*aggs).first()
    fields = []
    for i, name in enumerate(names):
        present, not_int, not_dec = counts[f"p{i}"], counts[f"i{i}"], counts[f"d{i}"]
        if present and not not_int:
            data_type: T.DataType = T.IntegerType()
        elif present and not not_dec:
            data_type = T.DoubleType()
        else:
            data_type = T.StringType()
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


def source_header(lines: DataFrame) -> list[str]:
    """Column names of a multi-file CSV source: the header of its first file."""
    first = lines.where((F.col("line_no") == 1) & F.col("line").isNotNull()).orderBy("export_id").select("line").first()
    return next(csv.reader([first.line]), []) if first is not None else []


def _typed(schema: T.StructType) -> list[Column]:
    """The record's fields converted to the schema's types."""
    return [
        (_field(i) if isinstance(f.dataType, T.StringType) else _field(i).try_cast(f.dataType)).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]


def scan_exports(lines: DataFrame) -> tuple[T.StructType, DataFrame]:
    """Read all exports as one CSV source with a header and inferred types.

    Returns the inferred schema and the data lines parsed with it (fields
    beyond the header's width are ignored, missing ones are NULL).
    """
    names = source_header(lines)
    classified = classify_lines(lines, width=len(names))
    schema = infer_schema(classified, names)
    data = classified.where(F.col("kind") == F.lit(DATA))
    return schema, data.select("export_id", "line_no", *_typed(schema))


def schema_table(spark, schema: T.StructType) -> DataFrame:
    """A schema as rows of (position, column_name, data_type)."""
    rows = [(i + 1, f.name, _type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def drop_malformed(lines: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Data lines that fit the schema exactly: right field count and every value of its type.

    The decision looks at every field, whichever columns are selected later.
    Returns export_id, line_no and the fields parsed with the schema.
    """
    if schema is None:
        schema, _ = scan_exports(lines)
    fits = (F.col("kind") == F.lit(DATA)) & ~_malformed()
    for i, f in enumerate(schema.fields):
        value = _field(i)
        if isinstance(f.dataType, T.IntegerType):
            fits = fits & (value.isNull() | is_integer_text(value))
        elif isinstance(f.dataType, T.DoubleType):
            fits = fits & (value.isNull() | is_decimal_text(value, trim=False))
    classified = classify_lines(lines, width=len(schema.fields))
    return classified.where(fits).select("export_id", "line_no", *_typed(schema))
