"""The operators applied to whole tables: jobs of (spark, folder holding the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    bpe,
    class_lm,
    copied_passages,
    decontamination,
    language_id,
    line_dedup,
    ngram_join,
    permutation_index,
    repeated_passages,
    url_filter,
)
from churnlens.llm.url_filter import Rule
from churnlens.sources.tables import read_table

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document's id falls in one of ``folds`` equal parts."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's url."""
    return url_filter.judge_urls(read_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.leak_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(4, 2)
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out of training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = in_fold(7, 2)
    scores = class_lm.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded with a word-piece vocabulary and decoded again, as digests."""
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coded = bpe.decode(bpe.encode(read_table(spark, root, "documents"), tokenizer), tokenizer)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return permutation_index.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of similar texts and its number of links."""
    return ngram_join.similar_documents(read_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that another place in the corpus keeps."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere too."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def without_copied_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    cut = copied_passages.remove_copied_passages(read_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
