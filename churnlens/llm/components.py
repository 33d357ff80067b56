"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (``a, b`` longs).

    A component is named by its smallest node. This is union-find by rounds of
    joins: every node hooks its larger neighbours, then its smaller ones, to
    the smallest it knows, until each component is a star. Loops, repeated
    edges and NULL ends do no harm; a node without edges does not appear.
    """
    stars = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        hooked = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = hooked.groupBy("a").agg(F.min("b").alias("m"))
        moved = hooked.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = cut_lineage(moved.unionByName(least.withColumnRenamed("m", "b")).distinct())
