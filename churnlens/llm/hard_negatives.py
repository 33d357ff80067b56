"""Mine hard negatives by exact inner products in a residue number system.

Vectors are scaled and rounded down to integers. Their inner products are then
worked out modulo several primes by single-precision matrix products, whose
sums stay below 2^24 and are therefore exact, and put together again by
Chinese remaindering. As many primes are used as the longest vectors ask for.

An anchor's positives are the best other rows of its label. A hard negative of
a positive is a row of another label whose score lies within a band below the
positive's: near enough to teach something, not so near as to be a mislabelled
positive.

Anchors are compared with all rows, in tiles: a task holds one segment of the
table and one block of anchors, and passes on only the best of each. Higher
scores come first, ties go to the smaller id.

Rows without an id or a label take no part, nor do vectors that are NULL, hold
NULL or non-finite components, have another length than most, or are so long
that scores would not fit 64 bits. Of several rows with one id, the least by
label and vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

SEGMENT_VALUES = 1 << 20  # components of the rows in a segment
ANCHOR_VALUES = 1 << 21  # components of the anchors in a block
_SCORES_AT_ONCE = 1 << 20
_EXACT = 1 << 24  # single precision holds every integer up to here
_LOWEST = np.iinfo("i8").min


def primes_for(length: int, largest: int) -> list[int]:
    """Primes whose residues multiply exactly and that tell apart all scores up to ``largest``."""
    top = max(int(2 * (_EXACT / max(length, 1)) ** 0.5), 3)
    chosen, product = [], 1
    for n in range(top | 1, 2, -2):
        if n <= top and all(n % d for d in range(3, int(n**0.5) + 1, 2)):
            chosen.append(n)
            product *= n
            if product > 2 * largest:
                return chosen
    raise ValueError(f"vectors of {length} components are too long for exact scores")


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    return values - np.rint(values * (1 / prime)) * prime


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [((vectors + p // 2) % p - p // 2).astype("f4") for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows, from the residues of both sides."""
    digits: list[np.ndarray] = []  # of the score in mixed radix, its places worth the primes so far
    for i, prime in enumerate(primes):
        rest = _balanced((left[i] @ right[i].T).astype("f8"), prime)
        for digit, before in zip(digits, primes):
            rest = _balanced(_balanced(rest - digit, prime) * pow(before, -1, prime), prime)
        digits.append(rest)
    total = digits.pop().astype("i8")
    while digits:
        total = total * primes[len(digits) - 1] + digits.pop().astype("i8")
    return total


def _vectors(column: pa.ChunkedArray, scale: float) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(flat.astype("f8") * scale).astype("i8").reshape(len(column), -1)


def _best(scores: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` highest columns of each row, ties to the left; the lowest number stands for none."""
    cut = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), _LOWEST)
    for row, least in zip(scores, cut):
        above = np.flatnonzero(row > least)
        ties = np.flatnonzero(row == least)[: k - len(above)] if least > _LOWEST else above[:0]
        found = np.sort(np.concatenate([above, ties]))
        yield found[np.argsort(-row[found], kind="stable")][:k]


def _in_tiles(rows: pa.Table, anchors: pa.Table, primes: list[int], scale: float):
    """Scores of the anchors against all rows, some anchors at a time."""
    right = residues(_vectors(rows["embedding"], scale), primes)
    left = residues(_vectors(anchors["anchor"], scale), primes)
    step = max(_SCORES_AT_ONCE // len(rows), 1)
    for at in range(0, len(anchors), step):
        yield at, exact_products([m[at : at + step] for m in left], right, primes)


def _find_positives(primes: list[int], scale: float, k: int):
    schema = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return schema.empty_table()
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels = anchors["anchor_id"].to_numpy(), anchors["anchor_label"].to_numpy()
        found = []
        for at, scores in _in_tiles(rows, anchors, primes, scale):
            some = slice(at, at + len(scores))
            other = (labels != anchor_labels[some, None]) | (ids == anchor_ids[some, None])
            scores[other] = _LOWEST
            for anchor, row, best in zip(anchor_ids[some], scores, _best(scores, k)):
                found.append((np.full(len(best), anchor), ids[best], row[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=schema)

    return run


def band_below(score: int, band: tuple[int, int]) -> tuple[int, int]:
    """Least and greatest score within ``band`` percent of a score."""
    return -(-score * band[0] // 100), score * band[1] // 100


def _find_negatives(primes: list[int], scale: float, k: int, band: tuple[int, int]):
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    schema = pa.schema([(n, pa.int64()) for n in names])

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(anchors):
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked = anchors.select(["anchor_id", "anchor_label", "positives"]).to_pylist()
            for at, scores in _in_tiles(rows, anchors, primes, scale):
                for anchor, row in zip(asked[at:], scores):
                    positives = [(p["positive_id"], p["positive_score"]) for p in anchor["positives"]]
                    bands = [band_below(score, band) for _, score in positives]
                    lowest, highest = min(b[0] for b in bands), max(b[1] for b in bands)
                    near = np.flatnonzero((row >= lowest) & (row <= highest) & (labels != anchor["anchor_label"]))
                    near = near[np.argsort(-row[near], kind="stable")]
                    down = -row[near]
                    for (positive, score), (low, high) in zip(positives, bands):
                        best = near[np.searchsorted(down, -high) : np.searchsorted(down, -low, "right")][:k]
                        found += [(anchor["anchor_id"], positive, score, ids[i], row[i]) for i in best]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema) if found else schema.empty_table()

    return run


def _dealt(key: str, n: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _ranked(found: DataFrame, keys: list[str], score: str, tie: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), tie))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), scale: float = 256.0) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` picks the
    anchors. ``band`` gives the least and greatest share, in percent, of its
    positive's score that a negative may have, and ``scale`` what components
    are multiplied by before they are rounded down.
    """
    squared = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2.0))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", is_anchor.alias("anchor"))
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 "
               "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
        .withColumn("squared", squared)
        .where(F.col("squared") < float(1 << 61))
    )
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "squared", "anchor")).alias("row"))
    rows = cut_lineage(once.select("vec_id", "row.*"))
    size = rows.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max("squared").alias("squared")
    ).orderBy(F.desc("rows"), "n").first()
    if size is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = rows.where(F.size("embedding") == size["n"])
    primes = primes_for(size["n"], int(size["squared"] * 1.001) + 1)
    segments = size["rows"] * size["n"] // SEGMENT_VALUES + 1
    blocks = size["anchors"] * size["n"] // ANCHOR_VALUES + 1

    tiled = rows.select("vec_id", "label", "embedding", _dealt("vec_id", segments).alias("segment"), _each(blocks).alias("block"))
    anchors = rows.where("anchor").select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("embedding").alias("anchor"),
        _dealt("vec_id", blocks).alias("block"))
    by_tile = tiled.groupBy("segment", "block")

    found = by_tile.cogroup(anchors.withColumn("segment", _each(segments)).groupBy("segment", "block")).applyInArrow(
        _find_positives(primes, scale, positives), "anchor_id long, positive_id long, positive_score long")
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    asked = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = anchors.join(asked, "anchor_id")
    found = by_tile.cogroup(anchors.withColumn("segment", _each(segments)).groupBy("segment", "block")).applyInArrow(
        _find_negatives(primes, scale, negatives, band),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
