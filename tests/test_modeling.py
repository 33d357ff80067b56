"""Features, labels, split, models and evaluation on small inputs."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from churnlens import schema as S
from churnlens.operators import evaluation as EV
from churnlens.operators import modeling as M
from churnlens.operators.ranking import equal_bands, with_position
from churnlens.plans import exploration as EX
from churnlens.plans import models as MD
from tests.conftest import data_dir


def test_label_numbers_by_frequency_keep_unseen_and_null(spark):
    fit = spark.createDataFrame([("Yes",), ("Yes",), ("No",)], "Churn string")
    model = M.fit_label_index(fit)
    applied = spark.createDataFrame([("No",), ("?",), (None,)], "Churn string")
    assert [r.label for r in model.transform(applied).collect()] == [1.0, 2.0, 2.0]
    tie = M.fit_label_index(spark.createDataFrame([("Yes",), ("No",)], "Churn string"))
    assert (M.label_of(tie, "No"), M.label_of(tie, "Yes")) == (0.0, 1.0)


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(f"{i:04d}-ABCDE",) for i in range(2000)], "customerID string")
    one = {r.customerID: r.split for r in df.coalesce(1).select("customerID", M.split_column().alias("split")).collect()}
    four = {r.customerID: r.split for r in df.repartition(4).select("customerID", M.split_column().alias("split")).collect()}
    assert one == four
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.65 <= share <= 0.75


def test_metrics_of_the_recorded_confusion_matrix(spark):
    counts = [((1.0, 1.0), 260), ((0.0, 1.0), 162), ((1.0, 0.0), 324), ((0.0, 0.0), 1405)]
    rows = [pair for pair, n in counts for _ in range(n)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    m = EV.binary_metrics(df, 1.0).first()
    assert (m.tp, m.fp, m.fn, m.tn) == (260, 162, 324, 1405)
    assert m.accuracy == 0.7740585774058577
    assert math.isclose(m.precision, 260 / 422) and math.isclose(m.recall, 260 / 584)
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    assert math.isclose(evaluator.evaluate(df), m.accuracy)
    assert EV.accuracy(df).first().accuracy == m.accuracy
    assert {(r.label, r.prediction): r.n for r in EV.confusion_matrix(df).collect()} == dict(counts)


def test_ratios_are_null_on_zero_divisors(spark):
    df = spark.createDataFrame([(0.0, 0.0)], "label double, prediction double")
    m = EV.binary_metrics(df, 1.0).first()
    assert m.precision is None and m.recall is None and m.f1 is None and m.accuracy == 1.0
    empty = spark.createDataFrame([], "label double, prediction double")
    assert EV.accuracy(empty).first().accuracy is None


@pytest.mark.parametrize("total", [0, 7, 10, 23, 1001])
def test_equal_bands_are_exact(spark, total):
    df = spark.createDataFrame([(float(i % 13),) for i in range(total)], "p double").repartition(5)
    positioned, n = with_position(df, [F.col("p").desc()])
    assert n == total
    rows = positioned.select("p", "_pos", equal_bands(F.col("_pos"), n, 10).alias("band")).collect()
    assert sorted(r._pos for r in rows) == list(range(total))
    by_pos = sorted(rows, key=lambda r: r._pos)
    assert all(a.p >= b.p for a, b in zip(by_pos, by_pos[1:]))
    sizes = [sum(r.band == b for r in rows) for b in range(1, 11)]
    expected = [total // 10 + (1 if b < total % 10 else 0) for b in range(10)]
    assert sizes == expected


@pytest.fixture(scope="module")
def small_model(spark):
    root = data_dir("sf0.001")
    prepared = MD.prepare(spark, root)
    model = MD.load_model(MD.fitted_model_path(spark, root, "gbt"), "gbt")
    return root, prepared, model


def test_scores_are_probabilities_and_round_20_is_the_model(spark, small_model):
    root, prepared, model = small_model
    scored = M.score(model, prepared.test, prepared.positive, prepared.negative)
    rows = scored.select("features", "p_positive", "prediction", "label").collect()
    assert all(0.0 <= r.p_positive <= 1.0 for r in rows)
    assert all((r.prediction == prepared.positive) == (r.p_positive > 0.5) for r in rows)
    by_features = {}
    for r in rows:
        by_features.setdefault(tuple(r.features), set()).add(r.p_positive)
    assert all(len(v) == 1 for v in by_features.values())
    curve = EV.rounds_curve(model, prepared.test, prepared.positive, prepared.negative).orderBy("round").collect()
    assert [c.round for c in curve] == list(range(1, 21))
    accuracy = sum(r.prediction == r.label for r in rows) / len(rows)
    assert math.isclose(curve[-1].accuracy, accuracy)
    assert all(c.log_loss > 0 and c.n_test == len(rows) for c in curve)


def test_importances_are_shares(spark, small_model):
    root, _, model = small_model
    values = [r.importance for r in MD.gbt_importances(spark, root).collect()]
    assert all(0.0 <= v <= 1.0 for v in values) and math.isclose(sum(values), 1.0)


def test_fit_refuses_a_single_class(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(0.0, Vectors.dense([1.0, 2.0]))] * 5, ["label", "features"])
    with pytest.raises(ValueError, match="both classes"):
        M.fit_gbt(df)


def test_deciles_laws(spark, small_model):
    root, prepared, _ = small_model
    bands = sorted(MD.score_deciles(spark, root).collect(), key=lambda r: r.decile)
    test_size = MD.score_test_part(spark, root).count()
    assert sum(b.n for b in bands) == test_size
    assert all(a.min_p >= b.max_p for a, b in zip(bands, bands[1:]))


def test_approx_quartiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    got = EX.charge_quartiles(spark, root).collect()
    labelled = [r for r in MD.prepare(spark, root).clean.select(S.LABEL, S.MONTHLY, S.TOTAL).collect()
                if r.Churn in ("No", "Yes")]
    for r in got:
        values = sorted(float(x[r.column_name]) for x in labelled
                        if x.Churn == r.Churn and x[r.column_name] is not None)
        n = len(values)
        below = sum(v < r.value for v in values)
        at_or_below = sum(v <= r.value for v in values)
        assert r.value in values
        assert below <= (r.q + 0.01) * n and at_or_below >= (r.q - 0.01) * n


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    raw = spark.read.parquet(f"{root}/subscribers.parquet")
    exact = {r.Contract: r.n for r in raw.groupBy("Contract").agg(F.count_distinct(S.KEY).alias("n")).collect()}
    for r in EX.distinct_subscribers_by_contract(spark, root).collect():
        assert abs(r.approx_subscribers - exact[r.Contract]) <= 0.05 * exact[r.Contract]


def test_arrival_delay_quantiles_within_rank_error(spark):
    from churnlens.plans import changes as CHP

    root = data_dir("sf0.01")
    got = {str(r.month): r for r in CHP.change_arrival_delay(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/subscriber_changes.parquet").select(
        "change_id", "changed_at", "ingested_at").distinct().collect()
    by_month = {}
    for r in rows:
        month = str(r.changed_at.date().replace(day=1))  # the test session runs in UTC
        by_month.setdefault(month, []).append((r.ingested_at - r.changed_at).total_seconds())
    assert set(got) == set(by_month)
    for month, delays in by_month.items():
        delays.sort()
        g = got[month]
        n = len(delays)
        assert g.n_changes == n and g.n_over_a_day == sum(d > 86400 for d in delays)
        assert g.n_clock_skew == sum(d < 0 for d in delays)
        for q, value in ((0.5, g.p50_delay_s), (0.9, g.p90_delay_s), (0.99, g.p99_delay_s)):
            assert sum(d < value - 1e-6 for d in delays) <= (q + 0.01) * n
            assert sum(d <= value + 1e-6 for d in delays) >= (q - 0.01) * n


def test_training_layout_is_even_under_a_hot_key(spark):
    from pyspark.ml.linalg import Vectors

    rows = [("HOT-KEY", float(i % 7), float(i), Vectors.dense([float(i % 7), float(i)])) for i in range(3000)]
    rows += [(f"{i:04d}-OTHER", float(i % 5), float(i), Vectors.dense([float(i % 5), float(i)])) for i in range(6000)]
    df = spark.createDataFrame(rows, ["customerID", "label", "f_total", "features"]).withColumn(
        "f_monthly", F.col("label"))
    def layout(frame):
        return [[str(r) for r in part] for part in M.training_frame(frame).rdd.glom().collect()]

    parts = layout(df)
    sizes = [len(part) for part in parts]
    assert len(sizes) == 8 and sum(sizes) == 9000 and max(sizes) < 1.5 * min(sizes)
    # The same rows in other files, tasks and order.
    assert layout(df.orderBy(F.rand(1)).repartition(5)) == parts


def test_boosted_trees_learn_from_few_weighted_rows(spark):
    numbers = spark.range(20_000).select(
        (F.col("id") % 3 == 0).cast("double").alias("label"), (F.col("id") % 5003 / 7).alias("f_monthly"),
        F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.sqrt("id")).alias("f_total"))
    rows = M.binned_training_frame(numbers).collect()
    assert len(rows) <= 2 * 32 * 32 and sum(r.weight for r in rows) == 20_000
    assert rows == M.binned_training_frame(numbers.orderBy(F.rand(1)).repartition(5)).collect()
    monthly, total = (sorted({r.features[i] for r in rows}) for i in (0, 1))
    assert len(monthly) == 32 and total[0] == 0.0
    # Thresholds halfway between the levels part the original values into the same rows.
    edge = (monthly[9] + monthly[10]) / 2
    assert sum(r.weight for r in rows if r.features[0] <= edge) == numbers.where(F.col("f_monthly") <= edge).count()
    few = numbers.select(F.when(F.col("f_total") > 141.4, 9.0).otherwise(F.signum("f_total")).alias("f_total"))
    assert M.value_levels(few, ["f_total"]) == [[0.0, 1.0, 9.0]]


def test_rule_jobs_on_an_extract_without_churners(spark, small_root, tmp_path):
    whole = spark.read.parquet(f"{small_root}/subscribers.parquet")
    for name, rows in (("one", whole.where("Churn = 'No'")), ("none", whole.where("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/subscribers.parquet")
        root = f"{tmp_path}/{name}"
        accuracy = MD.rule_accuracy(spark, root).first()
        assert (accuracy.accuracy is None) == (name == "none")
        assert MD.rule_metrics(spark, root).first().recall is None
        assert all(r.label == 0.0 for r in MD.rule_confusion(spark, root).collect())
        MD.predicted_churners(spark, root).collect()
