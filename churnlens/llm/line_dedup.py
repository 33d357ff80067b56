"""Remove repeated and nearly repeated lines from a corpus, keeping each once.

Lines are compared by their sets of eight-character shingles. One-permutation
MinHash signatures (the least hash in each of several bins) are cut into bands;
lines that share a band are compared exactly, and those of Jaccard similarity
0.8 or more are joined into components by distributed union-find. Of each
component the first line stays, by document id and position.

Lines are told apart by a 64-bit hash. A line shorter than a shingle goes only
if it is an exact copy, and blank lines are left alone. NULL texts stay NULL,
and a text may end up empty.
Ids are taken to be unique; a document without one keeps all its lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.minhash import mixed
from churnlens.llm.similar_sets import families, link_members, similar
from churnlens.session import cut_lineage

SHINGLE = 8
BANDS, ROWS = 12, 5
BINS = BANDS * ROWS
_EMPTY = np.uint32(0xFFFFFFFF)
_LINES_AT_ONCE = 20_000
_SIGNED_AT_ONCE = 500  # few enough for the processor's cache
_SPARK_SEED = 42  # of the SQL function xxhash64
_NOT_BLANK = r"(?U)\S"


def _character_shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and line number of every run of characters that lies within a line."""
    characters = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4").astype("u8")
    owner = np.repeat(np.arange(len(lines)), [len(line) for line in lines])
    n = max(0, len(characters) - SHINGLE + 1)
    total = np.zeros(n, "u8")
    for i in range(SHINGLE):
        total *= np.uint64(0x100000001B3)
        total += characters[i : i + n]
    within = owner[:n] == owner[SHINGLE - 1 : SHINGLE - 1 + n]
    return mixed(total)[within], owner[:n][within]


def _signatures(lines: list[str]) -> np.ndarray:
    """(line, bin): least hash per bin; an empty bin takes the next one's."""
    hashes, owner = _character_shingles(lines)
    bins = (hashes.astype("u8") * np.uint64(BINS) >> np.uint64(32)).astype("i8")
    least = np.full(len(lines) * BINS, _EMPTY)
    np.minimum.at(least, owner * BINS + bins, hashes * np.uint32(0x9E3779B1))
    least = least.reshape(-1, BINS)
    twice = np.concatenate([least, least], axis=1)
    place = np.where(twice != _EMPTY, np.arange(2 * BINS), 2 * BINS - 1)
    nearest = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :BINS]
    borrowed = (nearest - np.arange(BINS)).astype("u4")
    return np.take_along_axis(twice, nearest, axis=1) + borrowed * np.uint32(0x85EBCA6B)


def _band_keys(lines: list[str]) -> np.ndarray:
    """(line, band): hash of the band's part of the signature."""
    signed = [_signatures(lines[i : i + _SIGNED_AT_ONCE]) for i in range(0, len(lines), _SIGNED_AT_ONCE)]
    rows = np.concatenate(signed).reshape(len(lines), BANDS, ROWS)
    keys = np.zeros((len(lines), BANDS), "u8")
    for i in range(ROWS):
        keys = (keys ^ rows[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return (keys + np.arange(BANDS, dtype="u8")).view("i8")


def _bands(lines: list[str]) -> pa.RecordBatch:
    items = np.array([xxhash.xxh64_intdigest(line.encode(), _SPARK_SEED) for line in lines], "u8")
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(items, BANDS).view("i8")), pa.array(_band_keys(lines).ravel())], names=["item", "band"])


def _sketch(batches):
    lines: dict[str, None] = {}  # a frequent line is sent once per batch, not once per document
    for batch in batches:
        for text in batch.column(0):
            lines.update((line, None) for line in text.as_py().split("\n") if len(line) >= SHINGLE)
            if len(lines) >= _LINES_AT_ONCE:
                yield _bands(list(lines))
                lines = {}
    if lines:
        yield _bands(list(lines))


def similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``node, component`` (line hashes) of lines that are near copies of another line."""
    texts = docs.where("text IS NOT NULL").select("text")
    family = families(texts.mapInArrow(_sketch, "item long, band long"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where(F.length("text") >= SHINGLE)
    # A frequent line leaves each task once.
    distinct = lines.groupBy(F.xxhash64("text").alias("item")).agg(F.first("text").alias("text"))

    def bands(some: list[bytes]) -> np.ndarray:
        return _band_keys([line.decode() for line in some])

    def shingles(line: bytes) -> np.ndarray:
        return np.unique(_character_shingles([line.decode()])[0])

    linked = link_members(distinct, family.withColumn("weight", F.lit(1)), bands, shingles, lambda left, right: similar(left, right, threshold))
    return connected_components(
        linked.where("other IS NOT NULL").select(F.col("item").alias("a"), F.col("other").alias("b")))


def _without_lines(text: str, removed: str) -> Column:
    """The column ``text`` without the lines whose places ``removed`` lists; NULL removes none.

    The split text is bound to a name, so that it is split once and not for every line.
    """
    return F.expr(f"""
        CASE WHEN {removed} IS NULL THEN {text}
        ELSE transform(array(split({text}, '\n')), lines -> array_join(
            transform(array_except(sequence(0, size(lines) - 1), {removed}), i -> lines[i]), '\n'))[0] END""")


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, and ``lines_removed``, how many went.

    A column that is called ``lines_removed`` already is replaced.
    """
    components = similar_lines(docs, threshold)
    lines = (
        docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(_NOT_BLANK))
        .select("doc_id", "at", F.xxhash64("line").alias("line"))
    )
    distinct = lines.groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    distinct = distinct.join(components, F.col("line") == F.col("node"), "left").where("n > 1 OR node IS NOT NULL")
    distinct = cut_lineage(distinct.select("line", "first", F.coalesce("component", "line").alias("component")))
    kept = distinct.groupBy("component").agg(F.min("first").alias("kept"))
    repeated = distinct.join(kept, "component").select("line", "kept")
    removed = (
        lines.join(repeated, "line")
        .where("kept <> struct(doc_id, at)")
        .groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_list("at").alias("cut_lines"))
    )
    gone = F.size(F.coalesce("cut_lines", F.array().cast("array<int>")))
    # As one value, the document's columns can't clash with those joined to them.
    cut = docs.select(F.struct("*").alias("doc")).join(removed, F.col("doc.doc_id") == F.col("cut_id"), "left")
    columns = {c: F.col("doc")[c] for c in docs.columns} | {
        "text": _without_lines("doc.text", "cut_lines"), "lines_removed": gone}
    return cut.select(*(value.alias(name) for name, value in columns.items()))
