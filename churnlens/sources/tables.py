"""Parquet tables of the churn data model.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBERS = "subscribers"
SUBSCRIBER_CHANGES = "subscriber_changes"
SUBSCRIBER_EXPORTS = "subscriber_exports"
VALUE_DOMAINS = "value_domains"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def subscribers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBSCRIBERS)


def subscriber_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBSCRIBER_CHANGES)


def subscriber_exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SUBSCRIBER_EXPORTS)


def value_domains(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VALUE_DOMAINS)
