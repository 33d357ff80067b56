"""Exact global row positions without funnelling rows through one task.

A window with no partitioning (``ntile`` over the whole table) moves every
row to a single task. Instead the rows are range-partitioned and sorted by
Spark, the sorted result is checkpointed so its partitioning is fixed, and
each partition's row count (one number per partition, a bounded collect)
gives the offset of its first row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_position(df: DataFrame, order: Sequence[Column]) -> tuple[DataFrame, int]:
    """Add ``_pos`` (0-based position in ``order``) to every row; also return the row count."""
    ordered = cut_lineage(df.orderBy(*order))
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sorted(
        (r["_part"], r["count"]) for r in ids.groupBy(part.alias("_part")).count().collect()
    )
    offsets: list[tuple[int, int]] = []
    total = 0
    for p, n in counts:
        offsets.append((p, total))
        total += n
    if not offsets:
        return ids.withColumn("_pos", F.lit(0).cast("long")).drop("_mid"), 0
    offset_map = F.create_map(*[x for p, o in offsets for x in (F.lit(p), F.lit(o))])
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ids.withColumn("_pos", F.element_at(offset_map, part) + local).drop("_mid"), total


def with_running_total(df: DataFrame, order: Sequence[Column], column: str) -> DataFrame:
    """Add ``_total``: the sum of ``column`` over all rows up to and including this one in ``order``.

    Rows should be distinct in ``order``, e.g. one per value with its count, so
    that frequent values don't fill a partition.
    """
    ordered = cut_lineage(df.orderBy(*order)).withColumn("_row", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    sums = sorted(ordered.groupBy("_part").agg(F.sum(column)).collect())
    starts, total = [], 0
    for part, own in sums:
        starts += [F.lit(part), F.lit(total)]
        total += own or 0
    if not starts:
        return ordered.withColumn("_total", F.col(column)).drop("_row", "_part")
    here = Window.partitionBy("_part").orderBy("_row")
    return ordered.withColumn("_total", F.sum(column).over(here) + F.create_map(*starts)[F.col("_part")]).drop("_row", "_part")


def equal_bands(position: Column, total: int, bands: int) -> Column:
    """Band number (1-based) of a 0-based position when ``total`` rows are cut into
    ``bands`` groups as equal as possible, larger groups first."""
    base, extra = divmod(total, bands)
    big = base + 1
    head = extra * big
    in_head = F.floor(position / F.lit(big)) + 1
    if base == 0:
        return in_head.cast("int")
    in_tail = F.lit(extra) + F.floor((position - F.lit(head)) / F.lit(base)) + 1
    return F.when(position < F.lit(head), in_head).otherwise(in_tail).cast("int")
