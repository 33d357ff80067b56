"""Remove passages that an earlier document already has, by fixed-block anchors.

A word goes when a window of 13 words that covers it also starts in a document
with a smaller id. All windows are judged on the input.

Every document is a reference: its words are cut into blocks of 7 that do not
overlap, of which any 13 words hold a whole one. Every document is also probed
with the rolling runs of 7 words at all its places. Where a run meets a block,
the match is extended to both sides: the 13-word windows around it are compared
across the corpus, and neighbouring hits make up a maximal exact repeat.

Blocks, runs and windows travel as packed hashes. Documents are dealt to homes of
a bounded size, and each home names a hash once, however often it holds it, so
neither a frequent phrase nor a large group of copies fills a task. Hashes are
dealt to parts by range; a part tells each home which of its hashes others share.
Runs have 48 bits, as a false meeting only costs a comparison; windows have 96.

A NULL or blank text has no words. Rows of equal ids never count as earlier
than each other, and rows without an id come last.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.payloads import gaps, pack, payloads_of, slices

HOME_BYTES = 8 << 20  # text a home holds on average
PART_BYTES = 16 << 20  # text whose hashes a part holds on average
_HASHED_AT_ONCE = 1 << 18
_RUN_BITS = 48
_SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
_LAST_ID = np.iinfo("i8").max

_POSTED = pa.schema([("part", pa.int32()), ("home", pa.int32()), ("payload", pa.binary())])
_POSTED_SQL = "part int, home int, payload binary"
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept string"


class _Home(NamedTuple):
    """The words of some documents, one after another."""

    ids: np.ndarray  # of documents
    text: np.ndarray  # bytes, with a space after each document
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each document's first word, and one past the last word of all
    hashes: np.ndarray  # two 64-bit hashes per word

    def whole(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each place on belong to one document."""
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.first))
        return owner[: len(owner) - n + 1] == owner[n - 1 :]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, "u8"), np.full(n - 1, base % 2**64, "u8")]).cumprod()


_LETTERS = np.random.default_rng(7).integers(0, 2**64, (2, 256), "u8", endpoint=False)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all words, as differences of running sums."""
    hashes = np.empty((2, len(starts)), "u8")
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(text) + _HASHED_AT_ONCE, _HASHED_AT_ONCE)))
    for a, b in zip(cuts, cuts[1:]):
        piece = text[starts[a] : ends[b - 1]]
        size = max(_HASHED_AT_ONCE, 1 << len(piece).bit_length())
        for own, letters, base in zip(hashes, _LETTERS, _BASES):
            total = np.zeros(len(piece) + 1, "u8")
            np.cumsum(letters[piece] * _powers(base, size)[: len(piece)], out=total[1:])
            at = starts[a:b] - starts[a]
            own[a:b] = _mixed((total[ends[a:b] - starts[a]] - total[at]) * _powers(pow(base, -1, 2**64), size)[at])
    return hashes


def _home(table: pa.Table) -> _Home:
    table = table.sort_by("doc_id")
    texts = [t.as_py() for t in table["text"]]
    text = np.frombuffer(b" ".join([*texts, b""]), "u1")
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    edge = np.flatnonzero(np.diff(_SPACES[text], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
    return _Home(ids, text, starts, ends, np.searchsorted(starts, offsets), _hash_words(text, starts, ends))


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` neighbouring words."""
    total = np.zeros(max(len(words) - n + 1, 0), "u8")
    for j in range(n if len(total) else 0):
        total = total * np.uint64(_BASES[0]) + words[j : j + len(total)]
    return _mixed(total)


def _anchors(home: _Home, n: int) -> np.ndarray:
    return _runs(home.hashes[0], n) >> np.uint64(64 - _RUN_BITS)


def _posted(home: int, parts: list[int], payloads: list[bytes]) -> pa.Table:
    return pa.table([pa.array(parts, pa.int32()), pa.array([home] * len(parts), pa.int32()),
                     pa.array(payloads, pa.binary())], schema=_POSTED)


def _post_anchors(block: int, parts: int):
    """Name each run of a home once, marked if it is a block there and if it is there twice."""
    def run(table: pa.Table) -> pa.Table:
        home = _home(table)
        place = np.arange(len(home.starts)) - np.repeat(home.first[:-1], np.diff(home.first))
        runs = _anchors(home, block)
        blocks = place[: len(runs)] % block == 0
        runs = np.sort((runs << np.uint64(1) | ~blocks)[home.whole(block)])
        new = np.flatnonzero(np.diff(runs >> np.uint64(1), prepend=np.uint64(2**63)))
        twice = np.diff(new, append=len(runs)) > 1
        runs = runs[new]
        marked = runs >> np.uint64(1) << np.uint64(2) | (~runs & np.uint64(1)) << np.uint64(1) | twice
        found = [(p, marked[s]) for p, s in enumerate(slices(marked, parts, _RUN_BITS + 2)) if s.stop > s.start]
        return _posted(table["home"][0].as_py(), [p for p, _ in found], [pack(gaps(m)) for _, m in found])

    return run


def _meet_anchors(table: pa.Table) -> pa.Table:
    """Tell each home which of its runs are blocks somewhere and occur again."""
    marked = [np.cumsum(m, dtype="u8") for m, in payloads_of(table)]
    every = np.sort(np.concatenate(marked))
    new = np.flatnonzero(np.diff(every >> np.uint64(2), prepend=np.uint64(2**63)))
    marks = np.bitwise_or.reduceat(every, new)
    again = (np.diff(new, append=len(every)) > 1) | (marks & np.uint64(1) > 0)
    shared = every[new[again & (marks & np.uint64(2) > 0)]] >> np.uint64(2)
    answers = [pack(gaps(np.intersect1d(m >> np.uint64(2), shared, assume_unique=True))) for m in marked]
    return pa.table([table["part"], table["home"], pa.array(answers, pa.binary())], schema=_POSTED)


class _Windows(NamedTuple):
    """The windows around a home's shared runs, equal ones together."""

    start: np.ndarray
    owner: np.ndarray  # document id
    new: np.ndarray  # where each distinct window begins
    high: np.ndarray  # 64 bits of each distinct window's hash
    low: np.ndarray  # 32 more


def _extend(home: _Home, answers: pa.Table, length: int, block: int) -> _Windows:
    shared = np.sort(np.concatenate([np.zeros(0, "u8"), *(np.cumsum(a, dtype="u8") for a, in payloads_of(answers))]))
    runs = _anchors(home, block)
    met = np.zeros(len(runs) + 1, "i8")
    if len(shared):
        met[1:] = shared[np.minimum(np.searchsorted(shared, runs), len(shared) - 1)] == runs
    met[1:][~home.whole(block)] = 0
    met = np.cumsum(met)
    reach = length - block + 1
    start = np.flatnonzero((met[reach:] > met[:-reach]) & home.whole(length)) if len(runs) >= reach else np.zeros(0, "i8")
    high = _runs(home.hashes[0], length)[start]
    low = _runs(home.hashes[1], length)[start].astype("u4")
    owner = np.repeat(home.ids, np.diff(home.first))[start]
    order = np.lexsort((owner, low, high))
    start, owner, high, low = start[order], owner[order], high[order], low[order]
    changed = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    new = np.flatnonzero(np.concatenate([np.ones(min(len(start), 1), bool), changed]))
    return _Windows(start, owner, new, high[new], low[new])


def _post_windows(length: int, block: int, parts: int):
    """Name each distinct window around a shared run once, with the first document that has it."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return _POSTED.empty_table()
        found = _extend(_home(table), answers, length, block)
        first = found.owner[found.new]
        some = [(p, s) for p, s in enumerate(slices(found.high, parts, 64)) if s.stop > s.start]
        return _posted(table["home"][0].as_py(), [p for p, _ in some],
                       [pack(gaps(found.high[s]), found.low[s], first[s]) for _, s in some])

    return run


def _meet_windows(table: pa.Table) -> pa.Table:
    """Tell each home which of its windows another home has in an earlier document."""
    posted = payloads_of(table)
    high = np.concatenate([np.cumsum(h, dtype="u8") for h, _, _ in posted])
    low, first = (np.concatenate([p[i] for p in posted]) for i in (1, 2))
    order = np.lexsort((first, low, high))
    high, low = high[order], low[order]
    changed = np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    least = first[order][np.maximum.accumulate(np.where(changed, np.arange(len(order)), 0))]
    earlier = np.empty(len(order), bool)
    earlier[order] = least < first[order]
    ends = np.cumsum([len(p[1]) for p in posted])
    answers = [pack(np.packbits(e), np.array([len(e)])) for e in np.split(earlier, ends[:-1])]
    return pa.table([table["part"], table["home"], pa.array(answers, pa.binary())], schema=_POSTED)


def _keep_first(length: int, block: int):
    """Cut the windows that an earlier document has."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        home = _home(table)
        is_window = pc.equal(answers["windows"], True)
        found = _extend(home, answers.filter(pc.invert(is_window)), length, block)
        told = payloads_of(answers.filter(is_window).sort_by("part"))
        earlier = np.concatenate([np.zeros(0, bool), *(np.unpackbits(b, count=n[0]).astype(bool) for b, n in told)])
        times = np.diff(found.new, append=len(found.start))
        gone = np.repeat(earlier, times) | (found.owner > np.repeat(found.owner[found.new], times))
        cover = np.zeros(len(home.starts) + 1, "i8")
        np.add.at(cover, found.start[gone], 1)
        np.add.at(cover, found.start[gone] + length, -1)
        kept = np.cumsum(cover)[:-1] == 0

        n_words = np.diff(home.first)
        owner = np.repeat(np.arange(len(home.ids)), n_words)
        n_kept = np.bincount(owner[kept], minlength=len(home.ids))
        stays = np.zeros(len(home.text) + 1, "i1")
        stays[home.starts[kept]] += 1
        stays[home.ends[kept] + 1] -= 1  # a word and the space after it
        stays = np.cumsum(stays[:-1], dtype="i1") > 0
        last = np.flatnonzero(kept)[np.cumsum(n_kept)[n_kept > 0] - 1]
        stays[home.ends[last]] = False
        left = np.where(_SPACES[home.text], np.uint8(32), home.text)[stays]
        sizes = np.bincount(owner[kept], (home.ends - home.starts)[kept] + 1, len(home.ids)).astype("i8") - (n_kept > 0)
        offsets = np.cumsum([0, *sizes]).astype("i4")
        texts = pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(left))
        return pa.table([table.sort_by("doc_id")["doc_id"], pa.array(n_words), pa.array(n_words - n_kept), texts],
                        names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_copied_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, kept`` for every row of ``docs`` (``doc_id, text``).

    Words are runs between ASCII white space; ``kept`` joins those that stay
    with single spaces. ``length`` is the number of words of a window.
    """
    block = (length + 1) // 2
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes, parts = (int(size // b) + 1 for b in (HOME_BYTES, PART_BYTES))
    doc_id = F.col("doc_id").cast("long")
    texts = docs.select(
        F.pmod(F.xxhash64(doc_id), F.lit(homes)).cast("int").alias("home"),
        doc_id.alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    by_home = texts.groupBy("home")
    runs = by_home.applyInArrow(_post_anchors(block, parts), _POSTED_SQL).groupBy("part").applyInArrow(_meet_anchors, _POSTED_SQL)
    windows = (
        by_home.cogroup(runs.groupBy("home"))
        .applyInArrow(_post_windows(length, block, parts), _POSTED_SQL)
        .groupBy("part")
        .applyInArrow(_meet_windows, _POSTED_SQL)
    )
    answers = runs.withColumn("windows", F.lit(False)).unionByName(windows.withColumn("windows", F.lit(True)))
    return by_home.cogroup(answers.groupBy("home")).applyInArrow(_keep_first(length, block), RESULT_SCHEMA)
