"""Ranks, areas under curves, drift and the models on all attributes."""

import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import evaluation as EV
from churnlens.operators import modeling as M
from churnlens.plans import models as MD


def test_area_under_curve(spark):
    rng = random.Random(2)
    rows = [(float(rng.random() < 0.3), rng.choice([0.1, 0.2, 0.25, rng.random()])) for _ in range(400)]
    scored = spark.createDataFrame(rows, "label double, p_positive double").repartition(7)
    yes, no = ([p for label, p in rows if label == kind] for kind in (1.0, 0.0))
    expected = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert EV.area_under_curve(scored, 1.0).first().auc == pytest.approx(expected)
    assert EV.area_under_curve(scored.where("label = 1"), 1.0).first().auc is None
    assert EV.area_under_curve(scored.limit(0), 1.0).first().auc is None


def test_expected_loss(spark):
    rows = [("a", 10.0, 0.5), ("a", 20.0, 0.5), ("b", 100.0, 0.1), ("c", 40.0, 0.5), ("d", 1.0, 0.0)]
    scored = spark.createDataFrame(rows, "customerID string, MonthlyCharges double, p_positive double")
    got = {r.customerID: (r.MonthlyCharges, r.expected_loss, r["rank"]) for r in EV.expected_loss(scored).collect()}
    assert got == {"a": (20.0, 10.0, 2), "b": (100.0, 10.0, 2), "c": (40.0, 20.0, 1), "d": (1.0, 0.0, 4)}


def test_drift(spark):
    left = spark.createDataFrame([(1, "x"), (2, "x"), (3, None), (None, "y")], "n int, c string")
    right = spark.createDataFrame([(2, "x"), (9, "z")], "n int, c string")
    def drift(a, b):
        return {r.column_name: (r.n_left, r.n_right, r.drift) for r in EV.population_drift(a, b, ["n"], ["c"]).collect()}
    got = drift(left, right)
    assert got["n"][:2] == (3, 2) and got["n"][2] == pytest.approx(0.5)
    assert got["c"] == (4, 2, 0.5)
    assert drift(right, left)["n"][2] == pytest.approx(0.5)
    assert drift(left, left) == {"n": (3, 3, 0.0), "c": (4, 4, 0.0)}
    assert drift(left, right.limit(0)) == {"n": (3, 0, None), "c": (4, 0, None)}


def test_trees_on_all_attributes_take_any_row(spark, tmp_path):
    # Made up: churn follows from the payment method alone, which has no order.
    kinds = ["a", "b", "c", "d", None]
    names = [S.KEY, "label", "tenure", *S.ATTRIBUTE_COLUMNS, S.MONTHLY, S.TOTAL]
    def row(i, kind, label):
        return [str(i), label, i % 7 or None, *["v"] * (len(S.ATTRIBUTE_COLUMNS) - 1), kind, None, None]
    rows = [row(i, kinds[i % 5], float(i % 5 in (0, 2, 4))) for i in range(500)]
    schema = ", ".join(f"{n} {'double' if n in ('label', S.MONTHLY, S.TOTAL) else 'int' if n == 'tenure' else 'string'}" for n in names)
    model = M.fit_attribute_gbt(spark.createDataFrame(rows, schema), maxIter=2, maxDepth=2)
    model.write().save(str(tmp_path / "model"))
    asked = spark.createDataFrame([row(0, k, None) for k in [*kinds, "new"]], schema)
    scored = M.score(PipelineModel.load(str(tmp_path / "model")), asked, 1.0, 0.0)
    assert [r.prediction for r in scored.collect()] == [1.0, 0.0, 1.0, 0.0, 1.0, 1.0]


def test_folds_are_even(spark):
    rows = spark.range(9000).select(F.col("id").cast("string").alias("customerID"))
    assert all(2800 < r["count"] < 3200 for r in rows.groupBy(M.fold_column(3)).count().collect())


def test_retention_list_and_models_keep_their_laws(spark, root):
    listed = MD.write_retention_list(spark, root, model_path=MD.fitted_model_path(spark, root))
    assert listed.count() == listed.select("customerID").distinct().count() > 5000
    assert listed.agg(F.min("rank")).first()[0] == 1
    assert listed.where("p_positive < 0 OR p_positive > 1 OR expected_loss <> p_positive * MonthlyCharges").count() == 0
    rows = {r.model: r for r in MD.all_attributes_model(spark, root).collect()}
    assert rows["two_charges"].n_test == rows["all_attributes"].n_test > 2000
    assert rows["all_attributes"].auc > rows["two_charges"].auc > 0.5


def test_tuned_depth_is_the_least_loss(spark, small_root):
    rows = MD.tune_churn_model(spark, small_root, depths=(1, 2)).collect()
    assert [r.max_depth for r in rows if r.chosen] == [min(rows, key=lambda r: r.log_loss).max_depth]
    assert {r.n_scored for r in rows} == {MD.prepare(spark, small_root).train.count()}
    drift = MD.export_drift(spark, small_root).collect()
    assert sorted(r.column_name for r in drift) == sorted(S.RECORD_COLUMNS)
    assert all(0 <= r.drift <= 1 for r in drift)
