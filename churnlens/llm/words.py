"""Texts gathered in homes, and messages about their distinct words.

Joining every word of a corpus with a table of words would shuffle all of them.
Here texts are dealt to homes of a bounded size, and a home names each of its
distinct words once. Words are dealt to parts by their hash; whoever has a part
sees each distinct word of the corpus in one place, works out its value, and
answers every home that uses it. The number of homes and parts follows from the
size of the texts, so neither grows with the corpus.

Texts travel compressed, many to a row. Homes follow from document ids alone, so
a lost task is simply run again.
"""

from __future__ import annotations

import pickle
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOME_BYTES = 8 << 20
PART_BYTES = 16 << 20
MESSAGE_SQL = "part int, home int, words binary, numbers binary"
MESSAGE = pa.schema([("part", pa.int32()), ("home", pa.int32()), ("words", pa.binary()), ("numbers", pa.binary())])


class Texts(NamedTuple):
    """``rows`` holds ``home, texts``: some compressed texts of a home."""

    rows: DataFrame
    parts: int
    size: int


def _compress_by_home(batches) -> Iterator[pa.RecordBatch]:
    held: dict[int, list[tuple]] = defaultdict(list)
    size = 0

    def packed() -> pa.RecordBatch:
        texts = [zstandard.compress(pickle.dumps(rows, protocol=5), 3) for rows in held.values()]
        return pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(texts, pa.binary())], names=["home", "texts"])

    for batch in batches:
        homes, ids, learned = (batch.column(i).to_pylist() for i in range(3))
        for home, doc_id, learn, text in zip(homes, ids, learned, batch.column(3)):
            held[home].append((doc_id, learn, text.as_py()))
            size += len(held[home][-1][2])
            if size >= HOME_BYTES:
                yield packed()
                held.clear()
                size = 0
    if held:
        yield packed()


def gather_texts(docs: DataFrame, learn: Column) -> Texts:
    """Deal ``doc_id, text`` rows to homes; ``learn`` marks those to learn from. NULL texts are empty."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    doc_id = F.col("doc_id").cast("long")
    home = F.pmod(F.xxhash64(doc_id), F.lit(size // HOME_BYTES + 1)).cast("int")
    rows = docs.select(home.alias("home"), doc_id.alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return Texts(rows.mapInArrow(_compress_by_home, "home int, texts binary"), size // PART_BYTES + 1, size)


class Coded(NamedTuple):
    """A home's texts as numbers of its distinct words, which are in order of their parts."""

    ids: list
    learned: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    words: list[bytes]
    part: np.ndarray  # of each word

    def by_part(self) -> Iterator[tuple[int, slice]]:
        values, starts = np.unique(self.part, return_index=True)
        for p, a, b in zip(values.tolist(), starts, [*starts[1:], len(self.part)]):
            yield p, slice(a, b)


def texts_of(table: pa.Table) -> Iterator[tuple]:
    """``(doc_id, learn, text)`` of a home's rows."""
    for packed in table["texts"]:
        yield from pickle.loads(zstandard.decompress(packed.as_py()))


def code_words(table: pa.Table, parts: int, fold_case: bool) -> Coded:
    """Number the words between ASCII white space; ``fold_case`` lower-cases A to Z."""
    ids, learned, found = [], [], [pa.array([], pa.binary())]
    for doc_id, learn, text in texts_of(table):
        ids.append(doc_id)
        learned.append(learn)
        found.append(pa.array((text.lower() if fold_case else text).split(), pa.binary()))
    numbered = pa.chunked_array(found).dictionary_encode().combine_chunks()
    words = numbered.dictionary.to_numpy(zero_copy_only=False)
    part = np.array([zlib.crc32(w) % parts for w in words], "i4")
    # The order follows from the words alone, so that answers fit a home whose texts are read again.
    by_part = pa.table({"part": part, "word": numbered.dictionary})
    order = pc.sort_indices(by_part, [("part", "ascending"), ("word", "ascending")]).to_numpy()
    number = np.empty(len(order), "i4")
    number[order] = np.arange(len(order), dtype="i4")
    return Coded(ids, np.array(learned, bool), np.array([len(f) for f in found[1:]]), number[numbered.indices.to_numpy()],
                 words[order].tolist(), part[order])


def pack_words(words: list[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words), 1)


def unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split()


def messages(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), MESSAGE)], schema=MESSAGE) if rows else MESSAGE.empty_table()
