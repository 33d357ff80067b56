"""Exact Jaccard links among candidates that MinHash banding brings together.

Items that share a band form a family. Listing a family's pairs would grow
with the square of its size, so bands only tie each item to the smallest one
that shares them, and families are the connected components of these ties.
Members then meet in blocks of bounded size inside tasks; what leaves a task
is each member's number of links and a few links that hold each group together.

Weak ties can chain a large part of a corpus into one family. Where meeting
band by band takes fewer comparisons than meeting all at once, the members of
a large family do so, and a pair counts in the first band it shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow import in_batches, rows_of
from churnlens.llm.components import connected_components
from churnlens.session import cut_lineage

BLOCK_ITEMS = 512
#: Families beyond this many members may be compared band by band.
LARGE_FAMILY = 32_768
_COLUMNS_AT_ONCE = 8192
_LINKS = pa.schema([("item", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])


def families(bands: DataFrame) -> DataFrame:
    """``item, family, members`` (the family's size) of items that share a band, from ``item, band`` rows."""
    first = F.min("item").over(Window.partitionBy("band"))
    tied = connected_components(bands.select(F.col("item").alias("a"), first.alias("b")).where("a <> b"))
    sizes = tied.groupBy("component").agg(F.count("*").alias("members"))
    return tied.join(sizes, "component").select(F.col("node").alias("item"), F.col("component").alias("family"), "members")


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every left set with every right set."""
    sets = left + right
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(common) - 1
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    keep = common[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), "f4")
    for start in range(0, int(common.sum()), _COLUMNS_AT_ONCE):
        some = slice(*np.searchsorted(column, (start, start + _COLUMNS_AT_ONCE)))
        present = np.zeros((len(sets), _COLUMNS_AT_ONCE), "f4")
        present[row[some], column[some] - start] = 1
        total += present[: len(left)] @ present[len(left) :].T
    return total


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs reach the Jaccard threshold, exactly."""
    shared = shared_counts(left, right)
    sizes = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])
    return shared >= threshold * (sizes - shared) - 1e-6


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few links that connect what ``linked`` connects."""
    root = {i: i for i in {*left.tolist(), *right.tolist()}}

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in zip(*np.nonzero(linked)):
        x, y = find(int(left[a])), find(int(right[b]))
        if x != y:
            root[max(x, y)] = min(x, y)
            yield int(left[a]), int(right[b])


def _by_band(members: DataFrame, bands: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Regroup large families by band, where that takes fewer comparisons.

    ``at, band`` are added to name a group of a family, ``earlier`` to tell
    the bands before it, and ``members`` becomes the group's size.
    """
    columns = ["family", "members", "item", "weight", "text"]

    def sign(batches):
        for batch in batches:
            keys = bands(batch.column("text").to_pylist()).tolist()
            yield batch.append_column("bands", pa.array(keys, pa.list_(pa.int64())))

    signed = cut_lineage(members.select(columns).mapInArrow(
        sign, "family long, members long, item long, weight long, text binary, bands array<long>"))
    each = signed.select("*", F.posexplode("bands").alias("at", "band"))
    sizes = each.groupBy("family", "members", "at", "band").agg(F.count("*").alias("sharing"))
    split = sizes.groupBy("family", "members").agg(F.sum(F.col("sharing") * F.col("sharing")).alias("pairs"))
    split = split.where(F.col("pairs") < F.col("members") * F.col("members")).select("family")
    parts = each.join(split, "family", "left_semi").join(
        sizes.where("sharing > 1").drop("members"), ["family", "at", "band"])
    parts = parts.withColumn("members", F.col("sharing")).withColumn("earlier", F.expr("slice(bands, 1, at)"))
    return parts.select(*columns, "at", "band", "earlier").unionByName(_whole(signed.join(split, "family", "left_anti")))


def _whole(members: DataFrame) -> DataFrame:
    return members.select("family", "members", "item", "weight", "text", F.lit(0).alias("at"),
                          F.lit(0).cast("long").alias("band"), F.array().cast("array<long>").alias("earlier"))


def link_members(texts: DataFrame, family: DataFrame, bands: Callable[[list[bytes]], np.ndarray],
                 shingles: Callable[[bytes], np.ndarray],
                 links: Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Compare the members of each family: ``item, links, other`` rows.

    ``texts`` has ``item, text``, each item once, and ``family`` comes from
    ``families``, with a ``weight`` added. ``bands`` gives the band keys of some
    texts, a row each. In the result, ``links`` is the (weighted) number of an
    item's links, to be added over its rows; ``other``, where not NULL, is one
    item it is linked to.
    """
    members = texts.join(family, "item").select(
        "family", "members", "item", F.col("weight").cast("long").alias("weight"), F.col("text").cast("binary").alias("text"))
    large = F.col("members") > LARGE_FAMILY
    if family.where(large).isEmpty():
        groups = _whole(members)
    else:
        groups = _whole(members.where(~large)).unionByName(_by_band(members.where(large), bands))
    keys = ["family", "at", "band", "x", "y"]
    own = F.pmod(F.xxhash64("item"), F.col("blocks"))
    dealt = (
        groups.withColumn("blocks", F.ceil(F.col("members") / BLOCK_ITEMS))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .select(*keys, "own", "item", "weight", "text", "earlier")
    )

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        x, y = rows[0][3:5]
        sides = [[r for r in rows if r[5] == side] for side in (x, y)]
        if not all(sides):
            return
        ids, weights = ([np.array([r[i] for r in s]) for s in sides] for i in (6, 7))
        left = [shingles(r[8]) for r in sides[0]]
        linked = links(left, left if x == y else [shingles(r[8]) for r in sides[1]])
        if rows[0][9]:  # pairs that share an earlier band are counted there
            earlier = [np.array([r[9] for r in s]) for s in sides]
            for one, two in zip(earlier[0].T, earlier[1].T):
                linked &= one[:, None] != two
        if x == y:
            np.fill_diagonal(linked, False)
        counts = [*zip(ids[0].tolist(), (linked @ weights[1]).tolist())]
        if x != y:
            counts += zip(ids[1].tolist(), (linked.T @ weights[0]).tolist())
        yield from ((item, n, None) for item, n in counts if n)
        yield from ((a, 0, b) for a, b in _forest(linked, *ids))

    def run(batches):
        groups = groupby(rows_of(batches), key=itemgetter(0, 1, 2, 3, 4))
        yield from in_batches((row for _, rows in groups for row in compare(list(rows))), _LINKS)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "item long, links long, other long")
