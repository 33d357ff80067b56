"""Features, label numbering, a repeatable split and the tree-ensemble models.

Training and scoring use Spark MLlib, which distributes tree induction (one
histogram aggregation per tree level) and scores with JVM-side expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.operators.ranking import with_running_total
from churnlens.session import cut_lineage

FEATURE_COLUMNS = ["f_monthly", "f_total"]
FEATURE_SOURCES = [S.MONTHLY, S.TOTAL]
SEED = 5043
TRAIN_WEIGHT = 0.7

# The study's boosted trees.
GBT_PARAMS = dict(maxDepth=10, maxIter=20, stepSize=0.1, maxBins=32, lossType="logistic",
                  featureSubsetStrategy="auto")
# The 50-tree forest it describes as a second model.
FOREST_PARAMS = dict(numTrees=50, maxDepth=10, impurity="gini", maxBins=32, bootstrap=True,
                     featureSubsetStrategy="auto")


# Layout of the training rows: fixed numbers, so that a model never depends on the cluster.
MIN_TRAINING_PARTITIONS = 8
TRAINING_PARTITION_ROWS = 500_000
EQUAL_ROWS_BLOCK = 100
BINNED_PARTITION_ROWS = 100_000


def feature_rows(clean: DataFrame) -> DataFrame:
    """Rows that can be featurised: MonthlyCharges present (TotalCharges is by cleaning)."""
    return clean.where(F.col(S.MONTHLY).isNotNull() & F.col(S.TOTAL).isNotNull())


def add_features(clean: DataFrame, vector: bool = True) -> DataFrame:
    """Add f_monthly and f_total as doubles, and the ``features`` vector (monthly first)."""
    rows = feature_rows(clean).withColumns({
        "f_monthly": F.col(S.MONTHLY).cast(T.DoubleType()),
        "f_total": F.col(S.TOTAL).cast(T.DoubleType()),
    })
    if not vector:
        return rows
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="error").transform(rows)


def fit_label_index(df: DataFrame, label: str = S.LABEL) -> StringIndexerModel:
    """Number label texts by falling frequency, ties by text; NULL and unseen values get one extra number."""
    return StringIndexer(
        inputCol=label, outputCol="label", handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(df)


def label_of(indexer: StringIndexerModel, value: str) -> float:
    """The number given to a label text; a text never seen in fitting has the next free number."""
    labels = list(indexer.labels)
    return float(labels.index(value) if value in labels else len(labels))


def split_column(key: str = S.KEY, seed: int = SEED, train_weight: float = TRAIN_WEIGHT) -> Column:
    """'train' or 'test' from a hash of the seed and the row's key.

    The assignment depends only on the key and seed, never on partitioning or
    row order, and all rows of a key land in the same part.
    """
    threshold = format(min(int(train_weight * 2 ** 32), 2 ** 32 - 1), "08x")
    bucket = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8)
    return F.when(bucket < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def labelled_rows(clean: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Cleaned rows with a known label and usable features."""
    return feature_rows(clean).where(F.col(label).isin(S.RETAINED, S.CHURNED))


def training_frame(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Training rows in a layout that depends on the rows alone.

    Tree induction samples rows per partition, so a refit only gives the same
    model if the same rows land in the same partitions in the same order. The
    number of partitions follows from the number of rows, and a row's
    partition from its values, whatever the cluster and the input's files.
    Equal rows are counted and dealt out in blocks, so a large group of them
    spreads over all tasks.
    """
    values = ["label", *columns]
    partitions = max(MIN_TRAINING_PARTITIONS, math.ceil(train.count() / TRAINING_PARTITION_ROWS))
    last = F.floor((F.col("n") - 1) / EQUAL_ROWS_BLOCK)
    rows = (
        train.groupBy(*values).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .repartition(partitions, *values, "block")
        .withColumn("size", F.least(F.lit(EQUAL_ROWS_BLOCK), F.col("n") - F.col("block") * EQUAL_ROWS_BLOCK))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("size").cast("long"))))
        .sortWithinPartitions(*columns, "label")
    )
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows).select("label", "features")


def value_levels(rows: DataFrame, columns: Sequence[str], most: int = GBT_PARAMS["maxBins"]) -> list[list[float]]:
    """At most ``most`` values of each column, in order, that stand for all of its values.

    They are all values where these are few enough, else those in the middle of
    ``most`` equal shares of the rows. Counts are exact, so that the same rows
    always give the same levels.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("at"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns))))
    counts = rows.select(cells.alias("cell")).groupBy("cell.at", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_total(counts, [F.col("at"), F.col("value")], "n")
    sizes = ranked.groupBy("at").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("rows"))

    def middles(rank: Column) -> Column:  # how many shares have their middle up to this rank
        return F.floor(rank * most / F.col("rows") + 0.5)

    chosen = ranked.join(F.broadcast(sizes), "at").where(  # one row per column
        (F.col("distinct") <= most) | (middles(F.col("_total")) > middles(F.col("_total") - F.col("n"))))
    levels: list[list[float]] = [[] for _ in columns]
    for at, value in sorted(chosen.select("at", "value").collect()):
        levels[at].append(value)
    return levels


def _nearest(column: str, levels: list[float]) -> Column:
    """The level nearest to a value, the lower one halfway; NaN stays."""
    value = F.col(column).cast("double")
    near = F.when(F.isnan(value), value)
    for low, high in zip(levels, levels[1:]):
        near = near.when(value <= (low + high) / 2, F.lit(low))
    return near.otherwise(F.lit(levels[-1]) if levels else value)


def binned_training_frame(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS,
                          numbers: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Training rows for boosted trees, each with the ``weight`` of all rows that the trees can't tell apart.

    Trees split a number at no more than ``maxBins`` - 1 thresholds, which lie
    halfway between neighbouring values. Here every number becomes the nearest of
    ``maxBins`` levels, so the thresholds part the original values just as they
    part the levels, and rows that are then equal are counted. On two numbers
    this leaves some 2,000 rows, however many there were.
    """
    levels = dict(zip(numbers, value_levels(train, numbers)))
    rows = train.select("label", *(_nearest(c, levels[c]).alias(c) if c in levels else F.col(c) for c in columns))
    cells = cut_lineage(rows.groupBy("label", *columns).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    partitions = math.ceil(cells.count() / BINNED_PARTITION_ROWS) or 1
    laid_out = cells.repartition(partitions, "label", *columns).sortWithinPartitions(*columns, "label")
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(laid_out).select("label", "features", "weight")


def _binary_training_frame(train: DataFrame) -> DataFrame:
    """Training rows with the label's category metadata removed.

    The label numbering reserves a slot for unseen values, which would make
    MLlib see three classes; the classes are taken from the data instead.
    """
    values = [r[0] for r in train.select("label").distinct().limit(3).collect()]
    if len(values) < 2:
        raise ValueError(
            f"the training part holds {len(values)} label value(s); a churn model needs both classes"
        )
    if not set(values) <= {0.0, 1.0}:
        raise ValueError(f"binary training needs labels 0 and 1, found {sorted(values)}")
    return train.withColumn("label", F.col("label").alias("label", metadata={}))


def fit_gbt(train: DataFrame, seed: int = SEED, **overrides) -> GBTClassificationModel:
    """Boosted trees on ``label`` and ``features``; rows count by their ``weight`` where they have one."""
    params = {**GBT_PARAMS, **overrides}
    if "weight" in train.columns:
        params["weightCol"] = "weight"
    return GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **params).fit(
        _binary_training_frame(train)
    )


def fit_random_forest(train: DataFrame, seed: int = SEED, **overrides) -> RandomForestClassificationModel:
    params = {**FOREST_PARAMS, **overrides}
    return RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed, **params).fit(
        _binary_training_frame(train)
    )


def fit_attribute_encoder(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Turn every attribute of a cleaned row into a number; also the new columns' names.

    Months and charges stay numbers, with -1 for NULL. All others become
    unordered categories, numbered by falling frequency in ``train``; NULL and
    values not seen there share one more, as do values too rare for the trees'
    ``maxBins``.
    """
    numbers = ["tenure", S.MONTHLY, S.TOTAL]
    parts = [f"coalesce(CAST({c} AS DOUBLE), -1D) AS number_{c}" for c in numbers]
    parts += [f"CAST({c} AS STRING) AS text_{c}" for c in S.ATTRIBUTE_COLUMNS]
    prepare = SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")
    texts, categories = ([f"{kind}_{c}" for c in S.ATTRIBUTE_COLUMNS] for kind in ("text", "category"))
    fitted = StringIndexer(inputCols=texts, outputCols=categories, handleInvalid="keep").fit(prepare.transform(train))
    labels = [list(found)[: GBT_PARAMS["maxBins"] - 1] for found in fitted.labelsArray]
    indexer = StringIndexerModel.from_arrays_of_labels(labels, texts, categories, handleInvalid="keep")
    return PipelineModel([prepare, indexer]), [f"number_{c}" for c in numbers] + categories


def fit_attribute_gbt(train: DataFrame, seed: int = SEED, **overrides) -> PipelineModel:
    """The study's boosted trees on all attributes; the result scores cleaned rows as they are."""
    encoder, columns = fit_attribute_encoder(train)
    rows = binned_training_frame(encoder.transform(train), columns, [c for c in columns if c.startswith("number_")]).persist()
    try:
        model = fit_gbt(rows, seed, **overrides)
    finally:
        rows.unpersist()
    return PipelineModel([*encoder.stages, VectorAssembler(inputCols=columns, outputCol="features"), model])


def fold_column(folds: int, key: str = S.KEY, seed: int = SEED) -> Column:
    """A number from 0 to ``folds`` - 1 by a hash of the seed and the row's key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)).cast("int")


def feature_importances(model, spark, names: Sequence[str] = FEATURE_SOURCES) -> DataFrame:
    """One row per feature with its share of the total impurity decrease."""
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(n, float(v)) for n, v in zip(names, values)], "feature string, importance double"
    )


def score(model, df: DataFrame, positive: float, negative: float) -> DataFrame:
    """Add ``p_positive`` (probability of the positive label) and ``prediction``.

    The prediction is the positive label exactly when p_positive is above 0.5.
    """
    scored = model.transform(df.drop("prediction", "probability", "rawPrediction"))
    p = F.get(vector_to_array(F.col("probability")), int(positive))
    return scored.withColumn("p_positive", p).withColumn(
        "prediction",
        F.when(F.col("p_positive") > F.lit(0.5), F.lit(positive)).otherwise(F.lit(negative)),
    ).drop("probability", "rawPrediction")


def rule_prediction(df: DataFrame, positive: float, negative: float, threshold: int = 18) -> DataFrame:
    """A stand-in prediction: churn when tenure is below ``threshold`` months."""
    return df.withColumn(
        "prediction",
        F.when(F.col("tenure") < F.lit(threshold), F.lit(positive)).otherwise(F.lit(negative)),
    )
