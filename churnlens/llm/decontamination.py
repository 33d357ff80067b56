"""Find and remove benchmark passages in training documents.

Texts are reduced to lower-case words: runs of letters, digits and non-ASCII
characters. Every run of ``size`` consecutive words of a benchmark item is a
window; a shorter item is one window of its own length. The hashes of these
windows form a set that is broadcast to the scan of the documents, where each
word position looks its own window up; a hit counts only if the words agree.

NULL and wordless texts have no words and are never hit. Repeated benchmark
rows count once; an item without an id marks words but is not listed. Rows
that share a ``doc_id`` (or have none) are judged together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.url_filter import CAPITALS, SMALL

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_APART = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: A larger set of windows is joined through a shuffle instead of broadcast.
BROADCAST_WINDOWS = 500_000


def words_of(text: Column) -> Column:
    """The lower-case words of a text, in order."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows: ``key`` (hash), ``window_words``, ``n`` (words in it), ``items``."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    return (
        words.where("size(words) > 0")
        .withColumn("n", F.least(F.size("words"), F.lit(size)))
        .withColumn("at", F.explode(F.expr("sequence(1, size(words) - n + 1)")))
        .groupBy("n", F.expr("slice(words, at, n)").alias("window_words"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("key", F.xxhash64("window_words"))
    )


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Return the documents with hits: ``doc_id, hit_positions, items, whole``.

    ``hit_positions`` are the word numbers (from 1) inside any occurrence of a
    window, ``items`` the sorted ids of the items that occur. ``whole`` says
    whether a window of full ``size`` occurs, not just an item shorter than that.
    """
    windows = benchmark_windows(benchmark, size)
    shape = windows.groupBy("n").count().collect()  # at most `size` rows
    lengths = sorted(r["n"] for r in shape) or [size]
    if sum(r["count"] for r in shape) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)

    length = F.explode(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0])
    grams = (
        docs.select("doc_id", words_of(F.col("text")).alias("words"))
        .withColumn("length", length)
        .withColumn("at", F.explode(F.expr("IF(size(words) >= length, sequence(1, size(words) - length + 1), array())")))
        .withColumn("gram", F.expr("slice(words, at, length)"))
    )
    hits = (
        grams.select("doc_id", "at", "length", "gram", F.xxhash64("gram").alias("gram_key"))
        # BETWEEN checks the words without making them part of the join's key.
        .join(windows, F.expr("gram_key = key AND gram BETWEEN window_words AND window_words"))
    )
    return (
        hits.groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", "length")).alias("found"), F.collect_set("items").alias("items"),
             F.max(F.col("length") >= size).alias("whole"))
        .select(
            "doc_id",
            "whole",
            F.expr("array_distinct(flatten(transform(found, f -> sequence(f.at, f.at + f.length - 1))))")
            .alias("hit_positions"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def leak_report(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """One row per document: word counts, items that occur, and whether it is contaminated."""
    leaks = find_leaks(docs, benchmark, size).withColumnRenamed("doc_id", "leak_id")
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.size(F.coalesce("hit_positions", F.array().cast("array<int>"))).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without those in which a window of ``size`` benchmark words occurs.

    An item shorter than that may be a word or two that any document can hold, so
    only the words that match it are cut, with what separates them from the next.
    """
    leaks = find_leaks(docs, benchmark, size).select(F.struct("doc_id", "hit_positions", "whole").alias("leak"))
    joined = docs.select(F.struct("*").alias("doc")).join(leaks, F.col("doc.doc_id").eqNullSafe(F.col("leak.doc_id")), "left")
    words = F.regexp_extract_all("doc.text", F.lit(f"{_WORD}{_APART}"), F.lit(0))
    left = F.filter(words, lambda _, at: ~F.array_contains("leak.hit_positions", at + 1))
    cut = F.concat(F.regexp_extract("doc.text", f"^{_APART}", 0), F.array_join(left, ""))
    text = F.when(F.col("leak").isNull(), F.col("doc.text")).otherwise(cut).alias("text")
    kept = joined.where("leak IS NULL OR NOT leak.whole")
    return kept.select(*[text if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
