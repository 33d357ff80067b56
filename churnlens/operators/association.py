"""How attributes relate to churn: crosstabs, rates, correlations, sketches.

Crosstabs use known label values, so there is no job to discover pivot
columns and NULL stays a key of its own (unlike ``DataFrame.stat.crosstab``).
Several attributes are crossed in one scan by unpivoting them into
(attribute, value) pairs; partial aggregation runs right after the unpivot in
the same stage, so the exchange carries one row per (attribute, value, task).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schema as S
from churnlens.functions import sqltext as Q
from churnlens.session import cut_lineage

EXPANDED_ROWS = 1_000_000  # per task, after rows are expanded into segments


def as_text(df: DataFrame, column: str) -> Column:
    """A column as text; integers become their digits."""
    col = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        return col
    return col.cast(T.StringType())


def crosstab(
    df: DataFrame,
    row: str,
    column: str = S.LABEL,
    values: Sequence[str] = (S.RETAINED, S.CHURNED),
) -> DataFrame:
    """Contingency table: one row per value of ``row``, one count per listed ``column`` value.

    Only rows whose ``column`` is one of ``values`` are counted. The key
    column is text named ``<row>_<column>``; absent pairs count 0.
    """
    kept = df.where(F.col(column).isin(*values))
    key = f"{row}_{column}"
    return kept.groupBy(as_text(kept, row).alias(key)).agg(
        *[F.count_if(F.col(column) == F.lit(v)).alias(v) for v in values]
    )


def attribute_pairs(df: DataFrame, attributes: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Unpivot attributes into (attribute, value) rows, values as text, keeping other columns."""
    pairs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), as_text(df, a).alias("value")) for a in attributes]
    )
    return df.select(*keep, F.inline(pairs))


def crosstab_many(
    df: DataFrame,
    attributes: Sequence[str],
    column: str = S.LABEL,
    values: Sequence[str] = (S.RETAINED, S.CHURNED),
) -> DataFrame:
    """Crosstabs of several attributes against one column, in one scan."""
    kept = df.where(F.col(column).isin(*values))
    pairs = attribute_pairs(kept, attributes, [column])
    return pairs.groupBy("attribute", "value").agg(
        *[F.count_if(F.col(column) == F.lit(v)).alias(v) for v in values]
    )


def _rate_aggs(label: str, positive: str) -> list[Column]:
    n = F.count(F.lit(1))
    churned = F.count_if(F.col(label) == F.lit(positive))
    return [n.alias("n"), churned.alias("n_churned"), (churned / n).alias("churn_rate")]


def labelled_rows(df: DataFrame, label: str = S.LABEL,
                  values: Sequence[str] = (S.RETAINED, S.CHURNED)) -> DataFrame:
    return df.where(F.col(label).isin(*values))


def churn_rate_by(df: DataFrame, columns: Sequence[str], label: str = S.LABEL,
                  positive: str = S.CHURNED) -> DataFrame:
    """Rows, churned rows and churn rate per distinct tuple of ``columns``."""
    return df.groupBy(*columns).agg(*_rate_aggs(label, positive))


def churn_rate_by_attribute(df: DataFrame, attributes: Sequence[str], label: str = S.LABEL,
                            positive: str = S.CHURNED) -> DataFrame:
    """Churn rate for every value of every attribute, from one scan."""
    pairs = attribute_pairs(df, attributes, [label])
    return pairs.groupBy("attribute", "value").agg(*_rate_aggs(label, positive))


def _pearson_sql(x: str, y: str, k: int) -> list[str]:
    """n and Pearson's r over the rows where both values are present.

    NULL is never read as 0, and r is NULL (not an error) when it is
    undefined: fewer than two pairs or a constant side. Rounding noise is
    clipped into [-1, 1] inside that condition, since least and greatest
    skip NULLs.
    """
    both = f"({x} IS NOT NULL AND {y} IS NOT NULL)"
    xm = f"(CASE WHEN {both} THEN CAST({x} AS DOUBLE) END)"
    ym = f"(CASE WHEN {both} THEN CAST({y} AS DOUBLE) END)"
    denominator = f"(stddev_samp({xm}) * stddev_samp({ym}))"
    r = f"greatest(-1.0D, least(1.0D, covar_samp({xm}, {ym}) / {denominator}))"
    return [f"count_if({both}) AS n{k}", f"CASE WHEN {denominator} > 0 THEN {r} END AS r{k}"]


def correlations(df: DataFrame, pairs: Sequence[tuple[str | tuple[str, str], str | tuple[str, str]]]) -> DataFrame:
    """Pearson correlation of each (left, right) pair, all in one aggregation.

    A side is a column name or a (name, SQL expression) pair for derived
    values. Returns ``left_column, right_column, n, pearson`` in the order given.
    """
    def resolve(side):
        return (side, Q.ident(side)) if isinstance(side, str) else side

    aggs: list[str] = []
    structs: list[str] = []
    for k, (left, right) in enumerate(pairs):
        (ln, lx), (rn, rx) = resolve(left), resolve(right)
        aggs += _pearson_sql(lx, rx, k)
        structs.append(
            f"named_struct('left_column', {Q.literal(ln)}, 'right_column', {Q.literal(rn)}, "
            f"'n', n{k}, 'pearson', r{k})"
        )
    return df.selectExpr(*aggs).selectExpr(Q.rows_from_struct_array(structs))


def correlation_matrix(df: DataFrame, variables: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Correlations of every unordered pair of variables, left before right in list order."""
    pairs = [(variables[i], variables[j])
             for i in range(len(variables)) for j in range(i + 1, len(variables))]
    return correlations(df, pairs)


def category_association(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Chi-square and Cramér's V of every two columns, left before right in list order.

    Only rows where both values are present count for a pair. Rows are counted
    per pair of values first, so all later steps see one row per such pair.
    Both measures are NULL if a column has fewer than two values there.
    """
    cells = [F.struct(F.lit(c).alias("column"), as_text(df, c).alias("value")) for c in columns]
    pairs = [list(pair) for pair in combinations(range(len(columns)), 2)]
    places = F.explode(F.lit(pairs)).alias("pair")
    present = df.select(F.array(*cells).alias("cells"), places).select(
        F.get("cells", F.col("pair")[0]).alias("left"), F.get("cells", F.col("pair")[1]).alias("right"))
    counts = present.where("left.value IS NOT NULL AND right.value IS NOT NULL").groupBy("left", "right").agg(
        F.count(F.lit(1)).alias("seen"))
    names = [F.col("left.column").alias("left_column"), F.col("right.column").alias("right_column")]
    rows = F.sum("seen").over(Window.partitionBy("left", "right.column"))
    others = F.sum("seen").over(Window.partitionBy("right", "left.column"))
    of_pair = Window.partitionBy("left.column", "right.column")
    expected = counts.select(
        *names, "left", "right", "seen", F.sum("seen").over(of_pair).alias("n"), rows.alias("n_left"), others.alias("n_right"),
    ).withColumn("expected", F.col("n_left").cast("double") * F.col("n_right") / F.col("n"))
    summed = expected.groupBy("left_column", "right_column").agg(
        F.first("n").alias("n"), F.count_distinct("left").alias("lefts"), F.count_distinct("right").alias("rights"),
        F.count(F.lit(1)).alias("combinations"), F.sum("expected").alias("expected"),
        F.sum((F.col("seen") - F.col("expected")) ** 2 / F.col("expected")).alias("seen"))
    # A combination never seen adds what was expected of it.
    unseen = F.when(F.col("combinations") < F.col("lefts") * F.col("rights"), F.col("n") - F.col("expected")).otherwise(0.0)
    smaller = F.least("lefts", "rights")
    strength = F.least(F.lit(1.0), F.sqrt(F.col("chi_square") / (F.col("n") * (smaller - 1))))
    measured = summed.withColumn("chi_square", F.when(smaller >= 2, F.col("seen") + unseen)).select(
        "left_column", "right_column", "n", "chi_square", F.when(smaller >= 2, strength).alias("cramers_v"))
    every = df.sparkSession.createDataFrame(
        [(columns[a], columns[b]) for a, b in pairs], "left_column string, right_column string")
    return every.join(measured, ["left_column", "right_column"], "left").fillna(0, ["n"])


def churn_segments(df: DataFrame, attributes: Sequence[str], min_share: float = 0.01, most: int = 3,
                   label: str = S.LABEL, positive: str = S.CHURNED) -> DataFrame:
    """Segments of up to ``most`` attribute values that churn more than any part of their conditions.

    A segment holds the rows that meet all its conditions, at least
    ``min_share`` of ``df``. It is kept if its churn rate is higher than that of
    all rows and of every segment made of only some of its conditions. Rows that
    agree in all attributes are counted first and then expanded into segments, so
    that work follows the number of different subscribers, not of rows.
    """
    alike = cut_lineage(df.groupBy(*[as_text(df, a).alias(a) for a in attributes]).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.lit(positive)).alias("n_churned")))
    sums = [F.sum("n").alias("n"), F.sum("n_churned").alias("n_churned")]
    whole = alike.agg(*sums).select(F.expr("CAST(array() AS array<struct<place: int, value: string>>)").alias("segment"), "*")
    choices = [[*c, *["NULL"] * (most - size)] for size in range(1, most + 1) for c in combinations(range(len(attributes)), size)]
    places = f"explode(array({', '.join(f'array({", ".join(map(str, c))})' for c in choices)})) AS choice"
    # Few rows become many here, which Spark can't foresee when it sizes tasks.
    tasks = math.ceil(alike.count() * len(choices) / EXPANDED_ROWS) or 1
    spread = alike.repartition(tasks).select(F.array(*attributes).alias("cells"), F.expr(places), "n", "n_churned")
    conditions = [f"choice[{i}] AS place_{i}" for i in range(most)] + [f"get(cells, choice[{i}]) AS value_{i}" for i in range(most)]
    met = " AND ".join(f"(place_{i} IS NULL OR value_{i} IS NOT NULL)" for i in range(most))
    listed = ", ".join(f"struct(place_{i} AS place, value_{i} AS value)" for i in range(most))
    counted = (
        spread.selectExpr(*conditions, "n", "n_churned").where(met)
        .groupBy(*[f"{part}_{i}" for i in range(most) for part in ("place", "value")]).agg(*sums)
        .select(F.expr(f"filter(array({listed}), c -> c.place IS NOT NULL)").alias("segment"), "n", "n_churned")
    )
    all_rows = F.broadcast(whole.select(F.col("n").alias("all_rows")))  # one row
    large = counted.join(all_rows).where(F.col("n") / F.col("all_rows") >= min_share).drop("all_rows")
    rated = cut_lineage(large.unionByName(whole).withColumn("churn_rate", F.try_divide("n_churned", "n")))
    some = F.expr(
        "transform(sequence(0, shiftleft(1, size(segment)) - 2), "
        "some -> filter(segment, (c, i) -> getbit(some, i) = 1))")
    # Every part of a segment holds at least its rows, so it is among the large ones.
    parts = rated.where("size(segment) > 0").select(F.col("segment").alias("larger"), F.explode(some).alias("segment"))
    bar = parts.join(rated, "segment").groupBy("larger").agg(F.max("churn_rate").alias("bar"))
    names = F.lit(list(attributes))
    columns = []
    for i in range(most):
        condition = F.get("segment", F.lit(i))
        columns += [F.get(names, condition["place"]).alias(f"attribute_{i + 1}"), condition["value"].alias(f"value_{i + 1}")]
    return rated.join(bar, F.col("segment") == F.col("larger")).where("churn_rate > bar").select(
        *columns, "n", "n_churned", "churn_rate")


def approx_quantiles(
    df: DataFrame,
    segment: str,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per segment and column, within rank error 1/accuracy.

    Quantile sketches merge across partitions, so this is one aggregation
    with map-side partial sketches, and every value returned occurs in the data.
    """
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = [
        F.percentile_approx(F.col(c).cast(T.DoubleType()), probs, accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.groupBy(segment).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("values"))
        for i, c in enumerate(columns)
    ])
    per_column = wide.select(segment, F.inline(rows))
    return per_column.select(
        segment,
        "column_name",
        F.posexplode(F.arrays_zip(probs.alias("q"), F.col("values").alias("value"))),
    ).select(segment, "column_name", F.col("col.q").alias("q"), F.col("col.value").alias("value"))


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct count of ``column`` per group (HyperLogLog++, relative sd ``rsd``)."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(column, rsd).cast(T.DoubleType()).alias(f"approx_{column}")
    )
