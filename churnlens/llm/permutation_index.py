"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a fixed set of pivots,
nearest first: vectors that lie close together see them in a similar order.
Each segment of the table keeps an inverted file per pivot with the pivot's
place in every vector's order. A query adds up how far its own places are from
these (the footrule distance), and the nearest share of the segment is ranked
again by the true inner product. The best of all segments are merged.

Every distinct vector is indexed once, with the smallest ids that hold it, so a
large group of copies can't crowd out the rest of a segment or each other. Only
the pivots are a bounded sample. Queries and segments meet in blocks, so a task
holds one segment and one block of queries.
Vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite components take no part, neither do rows without an id. Ties go to
the smaller id, and rows that share the query's id are never its neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

PIVOTS = 128  # a power of two; places then fit a signed byte
SEGMENT_ROWS = 16_384
QUERY_ROWS = 4_096
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """(pivot, vector): the pivot's place in the vector's order, from 0 for the nearest."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, "i1")
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype="i1")[None], axis=1)
    return np.ascontiguousarray(places.T)


def _footrule(inverted: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Distance of every vector's order from one query's."""
    apart = np.abs(inverted - places[:, None]).view("u1")
    if len(apart) > 1:  # two places apart by at most 127 each still fit a byte
        apart = apart[: len(apart) // 2] + apart[len(apart) // 2 :]
    total = apart.astype("u2")
    while len(total) > 1:
        total = total[: len(total) // 2] + total[len(total) // 2 :]
    return total[0]


def _search(ids: list[np.ndarray], vectors, query_ids, queries, pivots, k: int, share: float, at_least: int):
    first, last = (np.array([own[i] for own in ids]) for i in (0, -1))
    inverted = _places(vectors, pivots)
    places = _places(queries, pivots).T
    n = max(at_least, int(len(ids) * share))
    for query_id, query, own in zip(query_ids, queries, places):
        near = np.arange(len(ids)) if n >= len(ids) else np.argpartition(_footrule(inverted, own), n)[:n]
        near = near[(first[near] != query_id) | (last[near] != query_id)]
        rough = vectors[near] @ query
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-4 * np.abs(rough).max()]
        score = (vectors[near].astype("f8") * query.astype("f8")).sum(axis=1)
        copies = [ids[i] for i in near]
        score = np.repeat(score, [len(c) for c in copies])
        found = np.concatenate([*copies, np.zeros(0, "i8")])
        score, found = score[found != query_id], found[found != query_id]
        best = np.lexsort((found, -score))[:k]
        yield np.full(len(best), query_id), found[best], score[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _dealt(vec_id: str | Column, n: int) -> Column:
    return F.pmod(F.xxhash64(vec_id), F.lit(n)).cast("int")


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _distinct(vectors: DataFrame, n_ids: int) -> DataFrame:
    """``embedding, ids``: every vector once, with the ``n_ids`` smallest ids that hold it, in order."""
    place = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    smallest = vectors.withColumn("place", place).where(F.col("place") <= n_ids)
    return cut_lineage(smallest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, share: float = 0.15,
                       at_least: int = 1024) -> DataFrame:
    """Return each query's ``k`` nearest: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries. Of
    every segment, the ``share`` nearest by footrule (``at_least`` so many
    rows) are ranked by inner product.
    """
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        "vec_id IS NOT NULL AND size(embedding) > 0 "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
        "AND exists(embedding, x -> x <> 0)"
    )
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == lengths["n"])
    distinct = _distinct(usable, k + 1)  # one more, as a query is not its own neighbour
    first = F.col("ids")[0]
    sample = distinct.orderBy(F.xxhash64(first), first).limit(PIVOTS).select("embedding").collect()
    pivots = np.array([r["embedding"] for r in sample], "f4")
    pivots = pivots[: 1 << (len(pivots).bit_length() - 1)]

    segments = -(-distinct.count() // SEGMENT_ROWS)
    blocks = -(-usable.where(is_query).count() // QUERY_ROWS) or 1
    stored = distinct.select("*", _dealt(first, segments).alias("segment"), _each(blocks).alias("block"))
    asked = usable.where(is_query).select("*", _dealt("vec_id", blocks).alias("block"), _each(segments).alias("segment"))

    def run(segment: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(segment) or not len(queries):
            return _FOUND.empty_table()
        ids = segment["ids"].combine_chunks()
        ids = np.split(ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())[:-1])
        found = list(_search(ids, _matrix(segment["embedding"]),
                             queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), pivots, k, share, at_least))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=_FOUND)

    found = (
        stored.groupBy("segment", "block")
        .cogroup(asked.groupBy("segment", "block"))
        .applyInArrow(run, "query_id long, vec_id long, score double")
    )
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
