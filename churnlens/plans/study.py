"""The churn study end to end, and its exploration report.

``run_churn_study`` is the single entry point: it reads the raw 21-column
extract (Parquet, or CSV with the fixed schema), reports the TotalCharges
defects before and after the blank repair, builds the exploration report,
cleans, numbers the label, featurises, splits with the seed, trains the
boosted trees on the training part only and reports the held-out confusion
matrix with its accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.operators import association as A
from churnlens.operators import cleaning as C
from churnlens.operators import evaluation as EV
from churnlens.operators import modeling as M
from churnlens.operators import profiling as P
from churnlens.plans.exports import write_ingested_exports
from churnlens.session import fresh_path
from churnlens.sources import tables
from churnlens.sources.csv_files import read_csv

REPORT_SCHEMA = "report string, item string, metric string, value double"


@dataclass
class StudyResult:
    defects: DataFrame
    exploration: DataFrame
    confusion: DataFrame
    model_path: str | None


def read_extract(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """The raw extract with its 21-column schema."""
    if input_format == "csv":
        return read_csv(spark, path, schema=S.SUBSCRIBER_SCHEMA, drop_malformed=True)
    return spark.read.parquet(path).select(*[F.col(n).cast(t).alias(n) for n, t in S.SUBSCRIBER_FIELDS])


def _long(df: DataFrame, report: str, item: Column, metrics: list[str]) -> DataFrame:
    """Reshape metric columns into (report, item, metric, value) rows."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(T.DoubleType()).alias("value")) for m in metrics
    ])
    return df.select(F.lit(report).alias("report"), item.alias("item"), F.inline(pairs))


def exploration_report(clean: DataFrame, typed: DataFrame) -> DataFrame:
    """Class balance, distinct service tuples, eight crosstabs, charge summaries and correlations."""
    balance = P.group_count(clean, [S.LABEL])
    tuples = P.distinct_combinations(typed, S.SERVICE_COLUMNS + [S.LABEL]).withColumn("present", F.lit(1))
    crosstabs = A.crosstab_many(clean, S.STUDY_CROSSTAB_COLUMNS)
    charges = P.describe_by_segment(clean, [S.MONTHLY, S.TOTAL], S.LABEL, [S.RETAINED, S.CHURNED])
    correlations = A.correlations(clean, [(S.MONTHLY, S.TOTAL), ("SeniorCitizen", S.MONTHLY),
                                          ("SeniorCitizen", S.TOTAL)])
    parts = [
        _long(balance, "class_balance", F.col(S.LABEL), ["n"]),
        _long(tuples, "service_tuples",
              F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("NULL")) for c in S.SERVICE_COLUMNS + [S.LABEL]]),
              ["present"]),
        _long(crosstabs, "crosstab", F.concat_ws("=", "attribute", F.coalesce("value", F.lit("NULL"))),
              [S.RETAINED, S.CHURNED]),
        _long(charges, "charges", F.concat_ws(":", S.LABEL, "column_name"),
              ["n", "mean", "stddev", "min_value", "max_value"]),
        _long(correlations, "correlation", F.concat_ws("~", "left_column", "right_column"), ["n", "pearson"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_accuracy(confusion: DataFrame) -> DataFrame:
    """Add the overall accuracy to every row of a confusion table.

    The table has one row per (label, prediction) pair, so the window over
    all of it spans a handful of rows.
    """
    everything = Window.partitionBy()
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).over(everything)
    return confusion.withColumn("accuracy", correct / F.sum("n").over(everything))


def run_churn_study(
    spark: SparkSession,
    path: str,
    seed: int = M.SEED,
    input_format: str = "parquet",
    out: str | None = None,
) -> StudyResult:
    """Run the whole study on the extract at ``path``; write reports and model under ``out``."""
    target = out or fresh_path(spark, "study", "run")
    raw = read_extract(spark, path, input_format)
    typed = C.typed_subscribers(raw)
    clean = C.recode_category(typed)

    defects = C.total_defects(raw)
    exploration = exploration_report(clean, typed)
    defects.write.mode("errorifexists").parquet(f"{target}/defects")
    exploration.write.mode("errorifexists").parquet(f"{target}/exploration")

    indexer = M.fit_label_index(clean)
    positive, negative = M.label_of(indexer, S.CHURNED), M.label_of(indexer, S.RETAINED)
    labelled = indexer.transform(M.add_features(M.labelled_rows(clean))).withColumn(
        "split", M.split_column(S.KEY, seed)
    ).select(S.KEY, *M.FEATURE_COLUMNS, "label", "features", "split")
    train = M.binned_training_frame(labelled.where(F.col("split") == "train")).persist()
    try:
        model = M.fit_gbt(train, seed)
    finally:
        train.unpersist()
    model_path = f"{target}/model"
    model.write().save(model_path)

    scored = M.score(model, labelled.where(F.col("split") == "test"), positive, negative)
    report = with_accuracy(EV.confusion_matrix(scored))
    report.write.mode("errorifexists").parquet(f"{target}/confusion")
    return StudyResult(
        spark.read.parquet(f"{target}/defects"),
        spark.read.parquet(f"{target}/exploration"),
        spark.read.parquet(f"{target}/confusion"),
        model_path,
    )


def churn_study(spark: SparkSession, root: str) -> DataFrame:
    """Held-out confusion matrix with accuracy, from the whole study on the extract."""
    return run_churn_study(spark, tables.table_path(root, tables.SUBSCRIBERS)).confusion


def churn_exploration(spark: SparkSession, root: str) -> DataFrame:
    """The study's exploration half as one long report table."""
    raw = tables.subscribers(spark, root)
    typed = C.typed_subscribers(raw)
    return exploration_report(C.recode_category(typed), typed)


def explore_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The study's cleaning and exploration straight from the CSV exports.

    The lines are parsed once. The defects of their charge totals and the whole
    exploration report are written; the eight attributes crossed with churn are
    returned.
    """
    target = out or fresh_path(spark, "study", "exports")
    raw = write_ingested_exports(spark, root, f"{target}/ingested")
    typed = C.typed_subscribers(raw)
    clean = C.recode_category(typed)
    C.total_defects(raw).write.mode("errorifexists").parquet(f"{target}/defects")
    exploration_report(clean, typed).write.mode("errorifexists").parquet(f"{target}/exploration")
    return A.crosstab_many(clean, S.STUDY_CROSSTAB_COLUMNS)
