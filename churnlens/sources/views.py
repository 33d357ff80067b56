"""Named SQL views over the stages of the study.

The study registers its raw, typed and recoded tables as session views and
asks questions of them in SQL. The views store plans, not rows, so each query
is optimised end to end (filters reach the Parquet scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.cleaning import recode_category, typed_subscribers

RAW_VIEW = "main_view"
TYPED_VIEW = "perf_df_view"
RECODED_VIEW = "renamed_view"


def register_study_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Register the raw, typed (before the recode) and recoded stages as views."""
    typed = typed_subscribers(raw)
    stages = {RAW_VIEW: raw, TYPED_VIEW: typed, RECODED_VIEW: recode_category(typed)}
    for name, frame in stages.items():
        frame.createOrReplaceTempView(name)
    return stages


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """Row count of each view, answered in SQL text."""
    parts = [f"SELECT '{v}' AS view_name, count(*) AS n FROM {v}" for v in views]
    return spark.sql(" UNION ALL ".join(parts))
