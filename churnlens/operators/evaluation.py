"""Evaluation of churn predictions: counts, rates and per-round curves.

Every metric is a single aggregation over (label, prediction[, score]) rows;
only the final handful of numbers reaches the driver, if anything does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.operators.ranking import equal_bands, with_position, with_running_total
from churnlens.session import cut_lineage


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast(T.DoubleType()), den.cast(T.DoubleType()))


def accuracy(df: DataFrame) -> DataFrame:
    """n, n_correct and their ratio (NULL when there are no rows)."""
    n = F.count(F.lit(1))
    correct = F.count_if(F.col("label") == F.col("prediction"))
    return df.agg(n.alias("n"), correct.alias("n_correct"), _ratio(correct, n).alias("accuracy"))


def confusion_matrix(df: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return df.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def binary_metrics(df: DataFrame, positive: float) -> DataFrame:
    """tp, fp, fn, tn, accuracy, precision, recall and F1 with ``positive`` as the positive label."""
    pos_label = F.col("label") == F.lit(positive)
    pos_pred = F.col("prediction") == F.lit(positive)
    counts = df.agg(
        F.count_if(pos_label & pos_pred).alias("tp"),
        F.count_if(~pos_label & pos_pred).alias("fp"),
        F.count_if(pos_label & ~pos_pred).alias("fn"),
        F.count_if(~pos_label & ~pos_pred).alias("tn"),
    )
    return with_rates(counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to tp/fp/fn/tn columns; NULL on a zero divisor."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return counts.select(
        "*",
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def majority_baseline(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """The more frequent of 'No' and 'Yes' ('No' on a tie) and the accuracy of always predicting it."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == F.lit(S.RETAINED)).alias("_no"),
        F.count_if(F.col(label) == F.lit(S.CHURNED)).alias("_yes"),
    )
    yes_wins = F.col("_yes") > F.col("_no")
    return counts.select(
        F.when(yes_wins, F.lit(S.CHURNED)).otherwise(F.lit(S.RETAINED)).alias("majority"),
        "n",
        F.when(yes_wins, F.col("_yes")).otherwise(F.col("_no")).alias("n_majority"),
        _ratio(F.when(yes_wins, F.col("_yes")).otherwise(F.col("_no")), F.col("n")).alias("accuracy"),
    )


def split_balance(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Rows per (split, label) pair."""
    return df.groupBy("split", label).agg(F.count(F.lit(1)).alias("n"))


def score_bands(scored: DataFrame, positive: float, bands: int = 10) -> DataFrame:
    """Lift table: rows ranked by p_positive (highest first) cut into equal bands.

    Band sizes differ by at most one, larger bands first; rows with equal
    scores may fall on either side of a cut.
    """
    positioned, total = with_position(scored.select("label", "p_positive"), [F.col("p_positive").desc()])
    banded = positioned.withColumn("decile", equal_bands(F.col("_pos"), total, bands))
    n = F.count(F.lit(1))
    churned = F.count_if(F.col("label") == F.lit(positive))
    return banded.groupBy("decile").agg(
        n.alias("n"),
        churned.alias("n_churned"),
        _ratio(churned, n).alias("churn_rate"),
        F.min("p_positive").alias("min_p"),
        F.max("p_positive").alias("max_p"),
    )


def rounds_curve(model, df: DataFrame, positive: float, negative: float, eps: float = 1e-15) -> DataFrame:
    """Accuracy and log loss of the first r trees of a boosted model, for every r, in one pass.

    Each tree scores the rows once (JVM-side); the running weighted sums give
    every prefix ensemble's margin, turned into a probability as the logistic
    loss does: P(label 1) = 1 / (1 + exp(-2 * margin)).
    """
    trees = model.trees
    weights = model.treeWeights
    scored = df.select("label", "features")
    for i, tree in enumerate(trees):
        tree = tree.copy()
        tree.setFeaturesCol("features").setPredictionCol(f"_t{i}")
        scored = tree.transform(scored)
    margin: Column = F.lit(0.0)
    aggs: list[Column] = []
    for r in range(len(trees)):
        margin = margin + F.lit(float(weights[r])) * F.col(f"_t{r}")
        p_one = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
        p_pos = p_one if positive == 1.0 else F.lit(1.0) - p_one
        prediction = F.when(p_pos > F.lit(0.5), F.lit(positive)).otherwise(F.lit(negative))
        p_true = F.when(F.col("label") == F.lit(positive), p_pos).otherwise(F.lit(1.0) - p_pos)
        clipped = F.least(F.greatest(p_true, F.lit(eps)), F.lit(1.0 - eps))
        aggs += [
            F.count_if(prediction == F.col("label")).alias(f"c{r}"),
            F.avg(-F.log(clipped)).alias(f"l{r}"),
        ]
    wide = scored.agg(F.count(F.lit(1)).alias("n_test"), *aggs)
    rows = F.array(*[
        F.struct(
            F.lit(r + 1).alias("round"),
            F.col("n_test").alias("n_test"),
            _ratio(F.col(f"c{r}"), F.col("n_test")).alias("accuracy"),
            F.col(f"l{r}").alias("log_loss"),
        )
        for r in range(len(trees))
    ])
    return wide.select(F.inline(rows))



def area_under_curve(scored: DataFrame, positive: float, score: str = "p_positive") -> DataFrame:
    """``auc``: the chance that a random positive row scores above a random other one, ties counting half.

    NULL if either kind is absent. Exact: each distinct score is placed by the
    number of other rows below it.
    """
    is_positive = F.col("label") == F.lit(positive)
    by_score = scored.groupBy(score).agg(
        F.count_if(is_positive).alias("_positive"), F.count_if(~is_positive).alias("_other"))
    placed = with_running_total(by_score, [F.col(score)], "_other")
    above = F.sum(F.col("_positive") * (F.col("_total") - F.col("_other") / 2))
    return placed.agg(F.try_divide(above, F.sum("_positive").cast("double") * F.sum("_other")).alias("auc"))


def expected_loss(scored: DataFrame, key: str = S.KEY, value: str = S.MONTHLY) -> DataFrame:
    """Each key's greatest ``p_positive`` times ``value``, with its rank among all keys; ties share one."""
    loss = (F.col("p_positive") * F.col(value)).alias("expected_loss")
    worst = scored.select(key, F.struct(loss, value, "p_positive").alias("_row")).groupBy(key).agg(F.max("_row").alias("_row"))
    worst = cut_lineage(worst.select(key, f"_row.{value}", "_row.p_positive", "_row.expected_loss"))
    counts = worst.groupBy("expected_loss").agg(F.count("*").alias("_n"))
    ranks = with_running_total(counts, [F.desc("expected_loss")], "_n")
    return worst.join(ranks, "expected_loss").select(
        key, value, "p_positive", "expected_loss", (F.col("_total") - F.col("_n") + 1).alias("rank"))


def population_drift(left: DataFrame, right: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """How far two populations' values differ, per column: ``column_name, n_left, n_right, drift``.

    For numbers, the greatest difference between the shares at or below any
    value; NULLs are left out. For categories, half the summed differences
    between the shares of each value, NULL being one. NULL without rows to compare.
    """
    def counted(columns: Sequence[str], kind: str) -> DataFrame:
        cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(kind).alias("value")) for c in columns]))
        sides = [df.select(F.lit(side).alias("left"), cells) for df, side in ((left, True), (right, False))]
        return sides[0].unionByName(sides[1]).groupBy("column_name", "value").agg(
            F.count_if("left").alias("a"), F.count_if(~F.col("left")).alias("b"))

    by_value = {"double": counted(numbers, "double").where("value IS NOT NULL"), "string": counted(categories, "string")}
    totals = by_value["double"].drop("value").unionByName(by_value["string"].drop("value")).groupBy("column_name").agg(
        F.sum("a").alias("n_left"), F.sum("b").alias("n_right"))
    totals = cut_lineage(totals)  # one row per column
    apart = F.try_divide("a", "n_left") - F.try_divide("b", "n_right")
    shares = {kind: df.join(F.broadcast(totals), "column_name").withColumn("apart", apart) for kind, df in by_value.items()}
    # The differences of a column add up to nothing, so the running total starts anew with each.
    running = with_running_total(shares["double"].where("apart IS NOT NULL"), [F.col("column_name"), F.col("value")], "apart")
    drift = running.groupBy("column_name").agg(F.max(F.abs("_total")).alias("drift")).unionByName(
        shares["string"].groupBy("column_name").agg((F.sum(F.abs("apart")) / 2).alias("drift")))
    names = F.array(*map(F.lit, [*numbers, *categories]))
    every = left.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return every.join(totals, "column_name", "left").fillna(0).join(drift, "column_name", "left").select(
        "column_name", "n_left", "n_right", F.when(F.col("drift").isNotNull(), F.least("drift", F.lit(1.0))).alias("drift"))
