"""Jobs over the raw CSV export files: ingest, audit, infer, drop malformed.

Fields are split by Spark's CSV parser, whose rules SQL elsewhere cannot state,
so their tests compare them with a line-by-line parser instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens import schema as S
from churnlens.session import cut_lineage, fresh_path
from churnlens.sources import exports as X
from churnlens.sources import tables


def ingested_exports(spark: SparkSession, root: str) -> DataFrame:
    """Valid export lines parsed with the fixed 21-column schema (lazily)."""
    valid, _ = X.ingest_exports(tables.subscriber_exports(spark, root))
    return valid


def export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Export lines that failed parsing, with export_id, line_no, the line and a reason."""
    _, quarantined = X.ingest_exports(tables.subscriber_exports(spark, root))
    return quarantined


def write_ingested_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse all exports, write parsed rows and quarantined lines, return the parsed table.

    Every line is accounted for once: skipped (header, empty, repeated
    header), parsed, or quarantined. Lines are classified once and the result
    is checkpointed, so both outputs come from a single parse.
    """
    target = out or fresh_path(spark, "tables", "ingested_exports")
    classified = cut_lineage(X.classify_lines(tables.subscriber_exports(spark, root)))
    valid, quarantined = X.parse_subscriber_lines(classified)
    valid.write.mode("errorifexists").parquet(f"{target}/rows")
    quarantined.write.mode("errorifexists").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/rows")


def export_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: header check and counts of empty, repeated-header, malformed and record lines."""
    return X.audit_exports(tables.subscriber_exports(spark, root), S.EXPECTED_EXPORT_HEADER, len(S.SUBSCRIBER_COLUMNS))


def write_export_scan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read all exports as one CSV source, write the parsed rows and return their schema, one row per column.

    Column names come from the header, types from the data.
    """
    target = out or fresh_path(spark, "tables", "export_scan")
    schema, rows = X.scan_exports(tables.subscriber_exports(spark, root))
    rows.write.mode("errorifexists").parquet(target)
    return X.schema_table(spark, schema)


def export_records_fitting_schema(spark: SparkSession, root: str) -> DataFrame:
    """Export data lines that fit the inferred schema exactly; malformed lines are dropped."""
    kept = X.drop_malformed(tables.subscriber_exports(spark, root))
    return kept.select("export_id", "line_no", S.KEY)
