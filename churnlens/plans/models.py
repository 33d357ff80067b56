"""Model jobs: features, labels, split, training, scoring and evaluation.

The study's label numbering is fitted on all cleaned rows before the split;
the split hashes the seed with customerID; the boosted trees and the forest
train on the training part only. A fitted model is saved under the session's
shared folder. Scoring jobs load the model whose path they are given, and train
one where they are given none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import cleaning as C
from churnlens.operators import evaluation as EV
from churnlens.operators import modeling as M
from churnlens.operators.changes import merge_changes
from churnlens.plans.cleaning import CLEAN_SUBSCRIBERS_SQL
from churnlens.plans.history import write_monthly_observations
from churnlens.session import cut_lineage, fresh_path
from churnlens.sources import exports as X
from churnlens.sources import tables

_CLEAN = f"clean AS ({CLEAN_SUBSCRIBERS_SQL})"

# Label numbers: non-NULL Churn texts by falling count, ties by text; NULL and
# unseen texts get the next number.
_LABEL_INDEX = (
    "label_counts AS (SELECT Churn, count(*) AS c FROM clean WHERE Churn IS NOT NULL GROUP BY Churn), "
    "label_ranks AS (SELECT Churn, CAST(row_number() OVER (ORDER BY c DESC, Churn) - 1 AS DOUBLE) AS label "
    "FROM label_counts)"
)
_LABEL_OF = "COALESCE(r.label, (SELECT CAST(count(*) AS DOUBLE) FROM label_counts))"
_YES = "(SELECT label FROM label_ranks WHERE Churn = 'Yes')"
_NO = "(SELECT label FROM label_ranks WHERE Churn = 'No')"

# Which part of the 70:30 split a customerID falls in, seed 5043.
SPLIT_SQL = "CASE WHEN substr(md5('5043:' || customerID), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END"

_LABELLED = "labelled AS (SELECT * FROM clean WHERE Churn IN ('No', 'Yes') AND MonthlyCharges IS NOT NULL)"

# Rows judged by the stand-in rule: labelled with known tenure, churn predicted below 18 months.
_RULE_ROWS = (
    "rule_rows AS (SELECT c.customerID, c.tenure, " + _LABEL_OF + " AS label, "
    f"CASE WHEN c.tenure < 18 THEN {_YES} ELSE {_NO} END AS prediction "
    "FROM clean c LEFT JOIN label_ranks r ON c.Churn = r.Churn "
    "WHERE c.Churn IN ('No', 'Yes') AND c.tenure IS NOT NULL)"
)


@dataclass
class Prepared:
    """Cleaned rows, the fitted label numbering and the labelled, featurised, split rows."""

    clean: DataFrame
    indexer: StringIndexerModel
    positive: float
    negative: float
    labelled: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(F.col("split") == F.lit("train"))

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("split") == F.lit("test"))


def prepare(spark: SparkSession, root: str, seed: int = M.SEED) -> Prepared:
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    indexer = M.fit_label_index(clean)
    labelled = indexer.transform(M.add_features(M.labelled_rows(clean))).withColumn(
        "split", M.split_column(S.KEY, seed)
    )
    return Prepared(clean, indexer, M.label_of(indexer, S.CHURNED), M.label_of(indexer, S.RETAINED), labelled)


# --- features, labels and split ----------------------------------------------

MODEL_FEATURES_SQL = (
    f"WITH {_CLEAN} SELECT customerID, MonthlyCharges AS f_monthly, CAST(TotalCharges AS DOUBLE) AS f_total "
    "FROM clean WHERE MonthlyCharges IS NOT NULL"
)


def model_features(spark: SparkSession, root: str) -> DataFrame:
    """The two unscaled features per cleaned row (the vector is packed in the same step)."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    return M.add_features(clean).select(S.KEY, *M.FEATURE_COLUMNS)


LABEL_NUMBERS_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX} SELECT c.customerID, c.Churn, {_LABEL_OF} AS label "
    "FROM clean c LEFT JOIN label_ranks r ON c.Churn = r.Churn"
)


def label_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Churn numbered by falling frequency on all cleaned rows, NULL and unseen kept."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    return M.fit_label_index(clean).transform(clean).select(S.KEY, S.LABEL, "label")


TRAIN_TEST_SPLIT_SQL = f"WITH {_CLEAN}, {_LABELLED} SELECT customerID, {SPLIT_SQL} AS split FROM labelled"


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled row's part, from a hash of seed 5043 and its customerID."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    return M.labelled_rows(clean).select(S.KEY, M.split_column(S.KEY, M.SEED).alias("split"))


MAJORITY_BASELINE_SQL = (
    f"WITH {_CLEAN}, {_LABELLED}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE Churn = 'No') AS n_no, "
    "count(*) FILTER (WHERE Churn = 'Yes') AS n_yes FROM labelled) "
    "SELECT CASE WHEN n_yes > n_no THEN 'Yes' ELSE 'No' END AS majority, CAST(n AS BIGINT) AS n, "
    "CAST(greatest(n_no, n_yes) AS BIGINT) AS n_majority, "
    "CASE WHEN n > 0 THEN greatest(n_no, n_yes) / n END AS accuracy FROM c"
)


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of always predicting the more frequent class on the labelled rows."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    return EV.majority_baseline(M.labelled_rows(clean))


SPLIT_CLASS_BALANCE_SQL = (
    f"WITH {_CLEAN}, {_LABELLED} SELECT {SPLIT_SQL} AS split, Churn, CAST(count(*) AS BIGINT) AS n "
    "FROM labelled GROUP BY 1, 2"
)


def split_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (part, Churn), to check that both parts keep the churn share."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    rows = M.labelled_rows(clean).withColumn("split", M.split_column(S.KEY, M.SEED))
    return EV.split_balance(rows)


FEATURE_TABLE_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX}, {_LABELLED} SELECT c.customerID, c.MonthlyCharges AS f_monthly, "
    f"CAST(c.TotalCharges AS DOUBLE) AS f_total, {_LABEL_OF} AS label, "
    f"CASE WHEN substr(md5('5043:' || c.customerID), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END AS split "
    "FROM labelled c LEFT JOIN label_ranks r ON c.Churn = r.Churn"
)


def write_feature_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write features, label and split per labelled row, and save the label numbering beside them."""
    target = out or fresh_path(spark, "tables", "feature_table")
    prepared = prepare(spark, root)
    prepared.labelled.select(S.KEY, *M.FEATURE_COLUMNS, "label", "split").write.mode("errorifexists").parquet(
        f"{target}/rows"
    )
    prepared.indexer.write().save(f"{target}/label_numbering")
    return spark.read.parquet(f"{target}/rows")


# --- training ------------------------------------------------------------------

def fitted_model_path(spark: SparkSession, root: str, kind: str = "gbt", seed: int = M.SEED) -> str:
    """Fit a model on the training part and save it; return where it is saved."""
    path = fresh_path(spark, "models", kind)  # also sets the checkpoint folder MLlib uses while boosting
    rows = prepare(spark, root, seed).train
    train = (M.binned_training_frame(rows) if kind == "gbt" else M.training_frame(rows)).persist()
    try:
        model = M.fit_gbt(train, seed) if kind == "gbt" else M.fit_random_forest(train, seed)
    finally:
        train.unpersist()
    model.write().save(path)
    return path


def load_model(path: str, kind: str = "gbt"):
    return GBTClassificationModel.load(path) if kind == "gbt" else RandomForestClassificationModel.load(path)


def gbt_importances(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the study's boosted trees; report each feature's importance."""
    model = load_model(fitted_model_path(spark, root, "gbt"), "gbt")
    return M.feature_importances(model, spark)


def forest_importances(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the 50-tree random forest; report each feature's importance."""
    model = load_model(fitted_model_path(spark, root, "forest"), "forest")
    return M.feature_importances(model, spark)


# --- scoring -----------------------------------------------------------------
# Each job scores with the saved model it is given, or trains one on the extract.

def score_test_part(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out rows scored by the saved boosted trees: label, p_positive, prediction."""
    prepared = prepare(spark, root)
    model = load_model(model_path or fitted_model_path(spark, root))
    scored = M.score(model, prepared.test, prepared.positive, prepared.negative)
    return scored.select(S.KEY, "label", "p_positive", "prediction")


def write_subscriber_scores(spark: SparkSession, root: str, out: str | None = None,
                            model_path: str | None = None) -> DataFrame:
    """Score every cleaned subscriber with usable features, label known or not; write the scores."""
    target = out or fresh_path(spark, "tables", "subscriber_scores")
    prepared = prepare(spark, root)
    model = load_model(model_path or fitted_model_path(spark, root))
    rows = M.add_features(prepared.clean)
    M.score(model, rows, prepared.positive, prepared.negative).select(
        S.KEY, "p_positive", "prediction"
    ).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def score_deciles(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Lift table of the held-out scores in ten equal bands."""
    prepared = prepare(spark, root)
    return EV.score_bands(score_test_part(spark, root, model_path), prepared.positive, 10)


def export_rows_for_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Parsed export rows whose TotalCharges is usable (as cleaning decides) and MonthlyCharges present."""
    valid, _ = X.ingest_exports(tables.subscriber_exports(spark, root))
    return M.feature_rows(C.typed_subscribers(valid))


def write_export_scores(spark: SparkSession, root: str, out: str | None = None,
                        model_path: str | None = None) -> DataFrame:
    """Score the subscribers arriving in CSV exports with the model trained on the extract."""
    target = out or fresh_path(spark, "tables", "export_scores")
    prepared = prepare(spark, root)
    model = load_model(model_path or fitted_model_path(spark, root))
    rows = M.add_features(export_rows_for_scoring(spark, root))
    M.score(model, rows, prepared.positive, prepared.negative).select(
        "export_id", "line_no", S.KEY, "p_positive", "prediction"
    ).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def gbt_rounds_curve(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out accuracy and log loss after each boosting round."""
    prepared = prepare(spark, root)
    model = load_model(model_path or fitted_model_path(spark, root))
    return EV.rounds_curve(model, prepared.test, prepared.positive, prepared.negative)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees and random forest scored on the same held-out rows."""
    prepared = prepare(spark, root)
    frames = []
    for name, kind in (("gbt", "gbt"), ("random_forest", "forest")):
        model = load_model(fitted_model_path(spark, root, kind), kind)
        scored = M.score(model, prepared.test, prepared.positive, prepared.negative)
        metrics = EV.binary_metrics(scored, prepared.positive)
        frames.append(metrics.select(
            F.lit(name).alias("model"),
            (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_test"),
            "accuracy", "precision", "recall", "f1",
        ))
    return frames[0].unionByName(frames[1])


def all_attributes_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What all attributes add to the two charges, on the same held-out rows.

    The model on all attributes is saved and scores cleaned rows as they are.
    """
    prepared = prepare(spark, root)
    path = out or fresh_path(spark, "models", "all_attributes")
    M.fit_attribute_gbt(prepared.train.drop("features")).write().save(path)
    frames = []
    for name, model in (("two_charges", load_model(fitted_model_path(spark, root))), ("all_attributes", PipelineModel.load(path))):
        rows = prepared.test if name == "two_charges" else prepared.test.drop("features")
        scored = cut_lineage(M.score(model, rows, prepared.positive, prepared.negative).select("label", "p_positive", "prediction"))
        metrics = EV.binary_metrics(scored, prepared.positive).join(F.broadcast(EV.area_under_curve(scored, prepared.positive)))
        frames.append(metrics.select(
            F.lit(name).alias("model"), F.expr("tp + fp + fn + tn").alias("n_test"), "accuracy", "precision", "recall", "f1", "auc"))
    return frames[0].unionByName(frames[1])


def next_month_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How well two models foresee who leaves in the latest month, which neither has seen.

    ``next_month`` learned from each earlier month's active subscribers whether
    they were lost in it, and is saved; ``study`` learned from those already gone.
    """
    observed = write_monthly_observations(spark, root)
    latest = observed.agg(F.max("month")).first()[0]
    rows = M.add_features(C.clean_subscribers(observed)).withColumn("label", F.col("lost").cast("double"))
    path = out or fresh_path(spark, "models", "next_month")
    train = M.binned_training_frame(rows.where(F.col("month") < F.lit(latest))).persist()
    try:
        M.fit_gbt(train).write().save(path)
    finally:
        train.unpersist()
    prepared = prepare(spark, root)
    test, frames = rows.where(F.col("month") == F.lit(latest)), []
    for name, model, labels in (("next_month", load_model(path), (1.0, 0.0)),
                                ("study", load_model(fitted_model_path(spark, root)), (prepared.positive, prepared.negative))):
        scored = cut_lineage(M.score(model, test, *labels).select("label", "p_positive"))
        counts = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 1.0).alias("n_lost"))
        frames.append(counts.join(F.broadcast(EV.area_under_curve(scored, 1.0))).select(  # one row each
            F.lit(name).alias("model"), F.lit(latest).cast("date").alias("month"), "n_test", "n_lost", "auc"))
    return frames[0].unionByName(frames[1])


def write_retention_list(spark: SparkSession, root: str, out: str | None = None, model_path: str | None = None) -> DataFrame:
    """Rank current subscribers by the monthly revenue they are expected to take with them; write the list.

    The change feed is merged first, and only those who have not left are listed.
    """
    target = out or fresh_path(spark, "tables", "retention_list")
    prepared = prepare(spark, root)
    model = load_model(model_path or fitted_model_path(spark, root))
    current = C.clean_subscribers(merge_changes(tables.subscribers(spark, root), tables.subscriber_changes(spark, root)))
    staying = M.add_features(current.where(F.col(S.LABEL) == S.RETAINED))
    scored = M.score(model, staying, prepared.positive, prepared.negative)
    EV.expected_loss(scored).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def export_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how far the exported subscribers differ from those the model was trained on."""
    known = C.clean_subscribers(tables.subscribers(spark, root))
    exported = C.clean_subscribers(X.ingest_exports(tables.subscriber_exports(spark, root))[0])
    numbers = ["tenure", S.MONTHLY, S.TOTAL]
    drift = EV.population_drift(known, exported, numbers, [c for c in S.RECORD_COLUMNS if c not in numbers])
    return drift.withColumnsRenamed({"n_left": "n_subscribers", "n_right": "n_exports"})


def tune_churn_model(spark: SparkSession, root: str, depths: tuple[int, ...] = (3, 5, 10), folds: int = 3,
                     out: str | None = None) -> DataFrame:
    """Choose the trees' depth by cross-validation on the training part; refit and save the best.

    The test part plays no role. A row's fold follows from the seed and its key,
    so all depths are judged on the same folds.
    """
    prepared = prepare(spark, root)
    path = out or fresh_path(spark, "models", "tuned")  # also sets the checkpoint folder MLlib uses while boosting
    train = cut_lineage(prepared.train.select("label", "features", *M.FEATURE_COLUMNS, M.fold_column(folds).alias("fold")))
    p_true = F.when(F.col("label") == prepared.positive, F.col("p_positive")).otherwise(1 - F.col("p_positive"))
    loss = -F.log(F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), p_true)))
    sums = {depth: [0, 0.0, 0] for depth in depths}
    for fold in range(folds):
        rows = M.binned_training_frame(train.where(F.col("fold") != fold)).persist()
        for depth in depths:
            model = M.fit_gbt(rows, maxDepth=depth)
            scored = M.score(model, train.where(F.col("fold") == fold), prepared.positive, prepared.negative)
            found = scored.agg(F.count("*"), F.sum(loss), F.count_if(F.col("label") == F.col("prediction"))).first()
            sums[depth] = [a + (b or 0) for a, b in zip(sums[depth], found)]
        rows.unpersist()
    chosen = min(depths, key=lambda d: (sums[d][1], d))
    M.fit_gbt(M.binned_training_frame(train), maxDepth=chosen).write().save(path)
    return spark.createDataFrame(
        [(d, n, total / n, right / n, d == chosen) for d, (n, total, right) in sums.items()],
        "max_depth int, n_scored long, log_loss double, accuracy double, chosen boolean")


# --- evaluation with the stand-in rule ---------------------------------------

def rule_rows(spark: SparkSession, root: str) -> tuple[DataFrame, float]:
    """Labelled rows with known tenure and the stand-in prediction; also the positive label."""
    clean = C.clean_subscribers(tables.subscribers(spark, root))
    indexer = M.fit_label_index(clean)
    positive, negative = M.label_of(indexer, S.CHURNED), M.label_of(indexer, S.RETAINED)
    rows = indexer.transform(
        clean.where(F.col(S.LABEL).isin(S.RETAINED, S.CHURNED) & F.col("tenure").isNotNull())
    )
    return M.rule_prediction(rows, positive, negative), positive


PREDICTED_CHURNERS_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX}, {_RULE_ROWS} "
    f"SELECT customerID, tenure, label, prediction FROM rule_rows WHERE prediction = {_YES}"
)


def predicted_churners(spark: SparkSession, root: str) -> DataFrame:
    """Rows the stand-in rule predicts to churn."""
    rows, positive = rule_rows(spark, root)
    return rows.where(F.col("prediction") == F.lit(positive)).select(S.KEY, "tenure", "label", "prediction")


RULE_ACCURACY_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX}, {_RULE_ROWS} "
    "SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS n_correct, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE label = prediction) / count(*) END AS accuracy FROM rule_rows"
)


def rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = rule_rows(spark, root)
    return EV.accuracy(rows)


RULE_CONFUSION_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX}, {_RULE_ROWS} "
    "SELECT label, prediction, CAST(count(*) AS BIGINT) AS n FROM rule_rows GROUP BY 1, 2"
)


def rule_confusion(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = rule_rows(spark, root)
    return EV.confusion_matrix(rows)


RULE_METRICS_SQL = (
    f"WITH {_CLEAN}, {_LABEL_INDEX}, {_RULE_ROWS}, "
    f"c AS (SELECT CAST(count(*) FILTER (WHERE label = {_YES} AND prediction = {_YES}) AS BIGINT) AS tp, "
    f"CAST(count(*) FILTER (WHERE label <> {_YES} AND prediction = {_YES}) AS BIGINT) AS fp, "
    f"CAST(count(*) FILTER (WHERE label = {_YES} AND prediction <> {_YES}) AS BIGINT) AS fn, "
    f"CAST(count(*) FILTER (WHERE label <> {_YES} AND prediction <> {_YES}) AS BIGINT) AS tn FROM rule_rows), "
    "m AS (SELECT *, CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c) "
    "SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m"
)


def rule_metrics(spark: SparkSession, root: str) -> DataFrame:
    rows, positive = rule_rows(spark, root)
    return EV.binary_metrics(rows, positive)


