"""CSV files read with Spark's CSV source, as the study's loader reads them.

Column names come from the header, types are inferred from the data unless a
schema is given, and malformed records can be dropped. Spark's CSV parser
normally judges malformed records only on the columns a query reads, so the
count of a projection can differ from the count of the full table; the reader
here turns that pruning off so that the set of surviving records never
depends on the query.

An unquoted empty field reads as NULL and a quoted empty field (``""``) as
the empty string, so NULL and empty text written by :func:`write_csv` read
back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | str | None = None,
    drop_malformed: bool = True,
) -> DataFrame:
    """Read CSV files with a header; infer types when no schema is given."""
    reader = (
        spark.read.option("header", True)
        .option("mode", "DROPMALFORMED" if drop_malformed else "PERMISSIVE")
        .option("columnPruning", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # Spark compares every field with nullValue, an empty string by
        # default, which would turn "" into NULL too; a NUL character never
        # occurs as a whole field, while unquoted empty fields still read as NULL.
        .option("nullValue", "\u0000")
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header to a new folder, keeping leading and trailing blanks of text values.

    Spark's writer trims blanks by default, which would erase a single-space
    value and change what a later read infers.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
