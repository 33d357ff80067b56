"""Join documents whose word n-grams overlap, with Bayesian pruning of candidates.

Two texts are linked when the Jaccard similarity of their sets of five-word
runs is at least 0.8. MinHash bands find candidates. Their MinHash values are
then compared a few at a time: once the posterior probability that a pair
reaches the threshold, given the agreement so far and a uniform prior, falls
below a tolerance, the pair is dropped. The rest is verified on the sets.

Texts with the same set are copies; they are compared once and count as links
of each other. Words are lower-cased runs of letters, digits and non-ASCII
characters; a text of fewer than five is one run, and one without words (or
NULL) has no links. Ids are taken to be unique and not NULL.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.minhash import WordHashes, odd_numbers, signature, word_shingles
from churnlens.llm.similar_sets import families, link_members, similar
from churnlens.session import cut_lineage

BANDS, ROWS = 25, 5
STEP = 16  # MinHash values compared between two looks at the posterior


@cache
def least_agreement(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values of ``compared`` that keep a pair.

    With a uniform prior the posterior after m of n equal values is
    Beta(m + 1, n - m + 1), whose tail beyond t is P(Binomial(n + 1, t) <= m).
    """
    tail = 0.0
    for equal in range(compared + 1):
        tail += comb(compared + 1, equal) * threshold**equal * (1 - threshold) ** (compared + 1 - equal)
        if tail >= tolerance:
            return equal
    return compared


def _likely(left: np.ndarray, right: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Pairs of signatures that no look at the posterior drops."""
    a, b = np.nonzero(np.ones((len(left), len(right)), bool))
    equal = np.zeros(len(a), "i4")
    for start in range(0, left.shape[1], STEP):
        part = slice(start, start + STEP)
        equal += (left[a, part] == right[b, part]).sum(axis=1)
        alive = equal >= least_agreement(min(start + STEP, left.shape[1]), threshold, tolerance)
        a, b, equal = a[alive], b[alive], equal[alive]
    likely = np.zeros((len(left), len(right)), bool)
    likely[a, b] = True
    return likely


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Return ``doc_id, class_id, n_links`` for every row of ``docs`` (``doc_id, text``).

    Linked documents, directly or through others, share a class, named by its
    smallest id. ``n_links`` counts the documents a document is linked to.
    """
    factors = odd_numbers(BANDS * ROWS, seed=5)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def band_keys(found: np.ndarray) -> list[int]:
        rows = signature(found, factors).reshape(BANDS, ROWS)
        return [xxhash.xxh3_64_intdigest(r.tobytes(), i) - 2**63 for i, r in enumerate(rows)]

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            keys, bands = [], []
            for text in batch.column(1).cast(pa.binary()):
                found = word_shingles(text.as_py(), size, hashes)
                keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                bands.append(band_keys(found) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "key", "bands"])

    sketches = cut_lineage(texts.mapInArrow(sketch, "doc_id long, key binary, bands array<long>"))
    copies = sketches.where("key IS NOT NULL").groupBy("key").agg(
        F.min(F.struct("doc_id", "bands")).alias("first"), F.count("*").alias("weight"))
    copies = copies.select("key", "first.doc_id", "first.bands", "weight").withColumnRenamed("doc_id", "item")
    family = families(copies.select("item", F.explode("bands").alias("band")))
    family = cut_lineage(family.join(copies.select("item", "weight"), "item"))

    def shingles(text: bytes) -> np.ndarray:
        return word_shingles(text, size, WordHashes())

    def bands(some: list[bytes]) -> np.ndarray:
        return np.array([band_keys(shingles(text)) for text in some])

    def links(left, right):
        marks = [np.stack([signature(s, factors) for s in side]) for side in (left, right)]
        likely = _likely(*marks, threshold, tolerance)
        rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        if len(rows):
            likely[np.ix_(rows, columns)] &= similar([left[i] for i in rows], [right[i] for i in columns], threshold)
        return likely

    linked = cut_lineage(link_members(texts.withColumnRenamed("doc_id", "item"), family, bands, shingles, links))
    classes = connected_components(linked.where("other IS NOT NULL").select(F.col("item").alias("a"), F.col("other").alias("b")))
    counts = linked.groupBy("item").agg(F.sum("links").alias("links"))
    answers = (
        copies.select("key", "item", "weight")
        .join(counts, "item", "left")
        .join(classes, F.col("item") == F.col("node"), "left")
        .select("key", F.coalesce("component", "item").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    )
    return sketches.select("doc_id", "key").join(answers, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents that give their class its name, with all their columns.

    Documents without an id are not compared and all stay.
    """
    classes = similar_documents(docs.where("doc_id IS NOT NULL"))
    copies = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
