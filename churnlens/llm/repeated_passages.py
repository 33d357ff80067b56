"""Remove passages that occur more than once in a corpus, by suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts
somewhere else, in the same document or another. All are judged on the input.

Sorting every suffix of a corpus in one place is out of reach, so suffixes are
first brought together with those they could equal: every window of ``length``
bytes is filed under the smallest hash of the 32-byte strings within it, which
equal windows share. Only windows whose hash occurs again are sent on, as
passages. Where a string files too many of them for one task, they are filed
under the next smallest hash instead, which equal windows share as well. Each task sorts its passages' suffixes by two-stage sorting and finds
repeats from the common prefixes of neighbours. Identical passages are
repeats as they stand and only one of them is sorted.

Texts are UTF-8 bytes; NULL texts are empty, and texts shorter than ``length``
stay whole. Ids are taken to be unique and not NULL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow import in_batches, rows_of
from churnlens.llm.suffix_sort import agree, sort_suffixes, words_at

ANCHOR = 32  # bytes of the strings whose hashes file a window
HOT_PLACES = 10_000  # places of an anchor beyond which its windows are filed anew
_PLACE_BITS = 28
_HASHED_AT_ONCE = 1 << 19
_SORTED_AT_ONCE = 1 << 22
_SEGMENTS = pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("start", pa.int32()),
                       ("windows", pa.int32()), ("places", pa.int32())])
_RANGES = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if width > span else values


def _segments(ids: list[int], texts: list[bytes], length: int, passed_over: int | None = None) -> pa.RecordBatch:
    """Stretches of windows of some texts that are filed under the same anchor.

    The anchor ``passed_over`` is taken only where a window has no other.
    """
    text = np.frombuffer(b"".join(texts), "u1")
    sizes = np.array([len(t) for t in texts])
    hashes = text.astype("u8") + np.uint64(1)
    factor, span = 0x9E3779B97F4A7C15, 1
    while span < ANCHOR:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % 2**64, span * 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    placed = hashes & ~low | np.arange(len(hashes), dtype="u8")
    if passed_over is not None:
        placed[hashes.view("i8") == passed_over] |= ~low
    place = (_least_in(placed, length - ANCHOR + 1) & low).astype("i8")
    anchor = hashes[place]

    owner = np.repeat(np.arange(len(texts)), sizes)
    start = np.cumsum(sizes) - sizes
    whole = np.flatnonzero(owner[: len(anchor)] == owner[length - 1 :])  # windows within one text
    anchor, place, owner = anchor[whole], place[whole], owner[whole]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    last = np.append(new[1:], len(whole)) - 1
    return pa.RecordBatch.from_arrays([
        pa.array(np.array(ids)[owner[new]]), pa.array(anchor[new].view("i8")),
        pa.array((whole[new] - start[owner[new]]).astype("i4")), pa.array((last - new + 1).astype("i4")),
        pa.array(1 + (place[new] != place[last]).astype("i4")),
    ], schema=_SEGMENTS)


def _file_windows(length: int):
    def run(batches):
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                text = text.as_py()
                if len(text) < length:
                    continue
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= _HASHED_AT_ONCE:
                    yield _segments(ids, texts, length)
                    ids, texts, size = [], [], 0
        if ids:
            yield _segments(ids, texts, length)

    return run


def _cut_passages(length: int):
    """(anchor, doc_id, start, passage) for the stretches listed with each text."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("passage", pa.binary())])

    def passages(batches):
        for doc_id, text, found in rows_of(batches):
            for s in found:
                passage = text[s["start"] : s["start"] + s["windows"] + length - 1]
                if not s["hot"]:
                    yield s["anchor"], doc_id, s["start"], passage
                    continue
                for part in _segments([doc_id], [passage], length, s["anchor"]).to_pylist():
                    at = part["start"]
                    yield part["anchor"], doc_id, s["start"] + at, passage[at : at + part["windows"] + length - 1]

    return lambda batches: in_batches(passages(batches), schema, 5000)


def _repeats(passages: list[bytes], length: int) -> Iterator[np.ndarray]:
    """For each passage, the windows in it that start anywhere else too."""
    text = np.frombuffer(b"\0".join(passages) + b"\0" * (length + 8), "u1").copy()
    sizes = np.array([len(p) for p in passages])
    start = np.cumsum(sizes + 1) - sizes - 1
    inside = np.ones(len(text), bool)
    inside[start + sizes] = False
    inside[len(text) - length - 8 :] = False
    text[inside] += 1  # UTF-8 has no byte 255, so zeros are left to mark ends
    wanted = np.zeros(len(text) + 1, "i4")
    np.add.at(wanted, start, 1)
    np.add.at(wanted, start + sizes - length + 1, -1)
    wanted = np.cumsum(wanted[:-1]) > 0
    words = words_at(text)
    order = sort_suffixes(text, words, wanted, length)
    order = order[wanted[order]]
    equal = agree(words, order[:-1], order[1:], length)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][equal]] = True
    repeated[order[1:][equal]] = True
    for a, n in zip(start, sizes):
        yield np.flatnonzero(repeated[a : a + n - length + 1])


def _find_repeats(length: int):
    def ranges(held: list[tuple]) -> Iterator[tuple]:
        for (_, doc_id, start, _), windows in zip(held, _repeats([h[3] for h in held], length)):
            if len(windows):
                breaks = np.flatnonzero(np.diff(windows) > 1)
                firsts, lasts = windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)]
                for first, last in zip(firsts.tolist(), lasts.tolist()):
                    yield doc_id, start + first, start + last + length

    def found(rows: Iterable[tuple]) -> Iterator[tuple]:
        held, size = [], 0
        for _, filed in groupby(rows, key=itemgetter(0)):
            if size >= _SORTED_AT_ONCE:
                yield from ranges(held)
                held, size = [], 0
            for passage, copies in groupby(filed, key=itemgetter(3)):
                first = next(copies)
                again = False
                for _, doc_id, start, _ in copies:
                    again = True
                    yield doc_id, start, start + len(passage)
                if again:
                    yield first[1], first[2], first[2] + len(passage)
                held.append(first)
                size += len(passage)
        if held:
            yield from ranges(held)

    return lambda batches: in_batches(found(rows_of(batches)), _RANGES, 5000)


def _keep_rest(batches):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(doc_id: int, text: bytes, ranges: list[dict] | None) -> tuple:
        kept, end, spans = [], 0, 0
        for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
            if first > end or not spans:
                kept.append(text[end:first])
                spans += 1
            end = max(end, last)
        kept.append(text[end:])
        return doc_id, len(text), spans, b"".join(kept)

    return in_batches((cut(*row) for row in rows_of(batches)), schema, 500)


def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return ``doc_id, n_bytes, n_spans, kept`` for every row of ``docs`` (``doc_id, text``).

    ``kept`` holds the bytes that stay, joined, which may split a character;
    ``n_spans`` is the number of stretches removed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    filed = texts.mapInArrow(_file_windows(length), "doc_id long, anchor long, start int, windows int, places int")
    places = F.sum("places").over(Window.partitionBy("anchor"))
    shared = (
        filed.withColumn("places", places)
        .where("places > 1")
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(F.collect_list(F.struct("anchor", "start", "windows", (F.col("places") > HOT_PLACES).alias("hot"))).alias("found"))
    )
    ranges = (
        texts.join(shared, F.col("doc_id") == F.col("owner"))
        .select("doc_id", "text", "found")
        .mapInArrow(_cut_passages(length), "anchor long, doc_id long, start int, passage binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "passage")
        .mapInArrow(_find_repeats(length), "doc_id long, first int, last int")
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    )
    return (
        texts.join(ranges, F.col("doc_id") == F.col("owner"), "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_keep_rest, "doc_id long, n_bytes long, n_spans long, kept binary")
    )
