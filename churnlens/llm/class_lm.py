"""A class-based bigram language model over words, and its score of every text.

Words are put in classes by exchange clustering: each word moves to the class
that makes the training text most probable, given the classes of the words
before and after it. The model then reads a text as a walk over classes: the
probability of a word is that of its class after the class before, times that
of the word within its class.

Words and pairs of neighbours are counted once, over all training texts. Rounds
of clustering then move only the words' classes, one byte each. Half of the words
are revised in a round, so that neighbours stand still while a word moves. Rounds
go on until revising every word once no longer makes the training text more
probable.

Words that occur once give clustering no evidence and share a class of their own. In it, unseen words together get the
weight of the words seen once, which a model of spelling shares out among them: the
chance of each letter after the one before, learned from all distinct words. So
the probabilities of all words, seen or not, never add up to more than one.

A text's tokens are its words between ASCII white space (A to Z lower-cased)
and one end. A NULL text is empty: just the end. Repeated rows score alike.
Without training texts every word is unseen and scores are 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.payloads import gaps, pack, payloads_of, unpack
from churnlens.llm.words import MESSAGE_SQL, Coded, code_words, gather_texts, messages, pack_words, unpack_words
from churnlens.session import cut_lineage

CLASSES = 32
RARE = CLASSES  # the class of words too rare to be clustered, and of unseen ones
END = CLASSES + 1  # the class of the end of a text, which also stands before its first word
STATES = CLASSES + 2
PRIOR = 20.0  # weight of a class's overall share among the classes after another
WORD_BITS = 31  # two words and a side make up a 64-bit key
_SUMMARY = -1  # the home to which parts tell their sums
_WORDS_AT_ONCE = 50_000

SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Counts(NamedTuple):
    """What the whole training text adds up to."""

    first: np.ndarray  # each part's first clustered word, and their number
    known: int  # distinct words
    once: int  # distinct words seen once
    rare: int  # tokens in the class of rare words
    letters: np.ndarray  # (letter, next letter), words lying between spaces


def _post_words(parts: int):
    def run(table: pa.Table) -> pa.Table:
        coded, home = code_words(table, parts, fold_case=True), table["home"][0].as_py()
        seen = np.bincount(coded.codes[np.repeat(coded.learned, coded.lengths)], minlength=len(coded.words))
        return messages([(p, home, pack_words(coded.words[some]), pack(seen[some])) for p, some in coded.by_part()])

    return run


def _letters(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b" ".join([b"", *words, b""]), "u1")


def _count_words(least: int):
    """Tell each home its words' counts and numbers; words seen fewer than ``least`` times get -1."""
    def run(table: pa.Table) -> pa.Table:
        number: dict[bytes, int] = {}
        found = [np.array([number.setdefault(w, len(number)) for w in unpack_words(p.as_py())], "i8") for p in table["words"]]
        total = np.zeros(len(number), "i8")
        for at, (seen,) in zip(found, payloads_of(table, "numbers")):
            total[at] += seen
        often = total >= least
        place = np.where(often, np.cumsum(often) - 1, -1).astype("i4")
        part = table["part"][0].as_py()
        letters = _letters([w for w, n in zip(number, total.tolist()) if n]).astype("i4")
        sums = np.array([often.sum(), (total > 0).sum(), (total == 1).sum(), total[~often].sum()])
        pairs = np.bincount(letters[:-1] * 256 + letters[1:], minlength=256**2)
        return messages([(part, _SUMMARY, None, pack(sums, pairs))]
                        + [(part, h, None, pack(total[at], place[at])) for h, at in zip(table["home"].to_pylist(), found)])

    return run


def _cells(payloads: DataFrame, count, size: int) -> np.ndarray:
    """Add up small tables of numbers; ``count`` makes one from a payload."""
    def run(batches):
        total = np.zeros(size, "i8")
        for batch in batches:
            for payload in batch.column(0):
                total += count(unpack(payload.as_py()))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])

    result = np.zeros(size, "i8")
    cells = payloads.select("numbers").mapInArrow(run, "cell long, n long")
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        result[cell] = n
    return result


def _sums(told: DataFrame, parts: int) -> _Counts:
    def run(batches):
        for batch in batches:
            sums = [unpack(p.as_py())[0].tolist() for p in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.list_(pa.int64()))], names=["part", "sums"])

    summary = told.where(F.col("home") == _SUMMARY)
    by_part = np.zeros((parts, 4), "i8")
    for part, sums in summary.select("part", "numbers").mapInArrow(run, "part int, sums array<long>").collect():
        by_part[part] = sums
    letters = _cells(summary, lambda numbers: numbers[1], 256**2).reshape(256, 256)
    return _Counts(np.concatenate([[0], np.cumsum(by_part[:, 0])]), *by_part.sum(axis=0)[1:].tolist(), letters)


def _told(coded: Coded, answers: pa.Table, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and number of each of a home's words; the number after the last is that of all rare words."""
    told = payloads_of(answers.sort_by("part"), "numbers")
    total, place = (np.concatenate([np.zeros(0, "i8"), *(a[i] for a in told)]) for i in (0, 1))
    return total, np.where(place < 0, first[-1], place + first[coded.part])


def _count_pairs(parts: int, first: np.ndarray):
    """Count the neighbours of clustered words, on either side, and send them to the words' parts."""
    rare, end = int(first[-1]), int(first[-1]) + 1

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return messages([])
        coded, home = code_words(table, parts, fold_case=True), table["home"][0].as_py()
        number = _told(coded, answers, first)[1]
        lengths = coded.lengths[coded.learned]
        walk = np.full(lengths.sum() + len(lengths) + 1, end, "u8")
        used = coded.codes[np.repeat(coded.learned, coded.lengths)]
        walk[1 + np.arange(len(used)) + np.repeat(np.arange(len(lengths)), lengths)] = number[used]
        before, after = walk[:-1], walk[1:]
        bits, one = np.uint64(WORD_BITS), np.uint64(1)
        keys = np.sort(np.concatenate([
            (before << one << bits | after)[before < rare], ((after << one | one) << bits | before)[after < rare]]))
        new = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**63)))
        counts, keys = np.diff(new, append=len(keys)).astype("u4"), keys[new]
        edges = np.searchsorted(keys, first.astype("u8") << np.uint64(WORD_BITS + 1))
        both = (before >= rare) & (after >= rare)
        others = np.bincount(((before[both] - np.uint64(rare)) * np.uint64(2) + after[both] - np.uint64(rare)).astype("i8"), minlength=4)
        return messages([(_SUMMARY, home, None, pack(others))] + [
            (p, home, None, pack(gaps(keys[a:b]), counts[a:b])) for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a])

    return run


def _merge_pairs(table: pa.Table) -> pa.Table:
    """One row per part, with each pair once."""
    part, numbers = table["part"][0].as_py(), payloads_of(table, "numbers")
    if part == _SUMMARY:
        return messages([(part, 0, None, pack(np.sum([n for n, in numbers], axis=0)))])
    keys = np.concatenate([np.cumsum(k, dtype="u8") for k, _ in numbers])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([c for _, c in numbers])[order]
    new = np.flatnonzero(np.diff(keys, prepend=np.uint64(2**63)))
    return messages([(part, 0, None, pack(gaps(keys[new]), np.add.reduceat(counts.astype("i8"), new)))])


def _read_pairs(numbers: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Word, side (0: its neighbour comes after), neighbour and count."""
    keys = np.cumsum(numbers[0], dtype="u8").view("i8")
    return keys >> WORD_BITS + 1, keys >> WORD_BITS & 1, keys & (1 << WORD_BITS) - 1, numbers[1]


def _class_pairs(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each, over the whole training text."""
    def count(numbers: list[np.ndarray]) -> np.ndarray:
        if len(numbers) == 1:  # neither word is clustered
            total = np.zeros((STATES, STATES), "i8")
            total[RARE:, RARE:] = numbers[0].reshape(2, 2)
            return total.ravel()
        word, side, other, n = _read_pairs(numbers)
        own, near = classes[word].astype("i8"), classes[other]
        once = (side == 0) | (near >= RARE)  # pairs of clustered words are there from both sides
        cell = np.where(side == 0, own * STATES + near, near * np.int64(STATES) + own)[once]
        return np.bincount(cell, n[once], STATES**2).astype("i8")

    return _cells(pairs, count, STATES**2).reshape(STATES, STATES)


def _revise(pairs: DataFrame, classes: np.ndarray, transitions: np.ndarray, turn: int) -> np.ndarray:
    """Move half of the words to the classes that fit their neighbours best."""
    log = np.log(transitions + 0.1)
    follow, lead = log[:CLASSES], log[:, :CLASSES]
    weight = 2 * np.log(transitions.sum(axis=1)[:CLASSES] + 0.1 * STATES)

    def best(numbers: list[np.ndarray]) -> tuple[int, bytes]:
        word, side, other, n = _read_pairs(numbers)
        first, stop = int(word[0]), int(word[-1]) + 1
        new = classes[first:stop].copy()
        for at in range(first, stop, _WORDS_AT_ONCE):
            size = min(_WORDS_AT_ONCE, stop - at)
            some = slice(*np.searchsorted(word, (at, at + size)))
            cell = ((word[some] - at) * 2 + side[some]) * STATES + classes[other[some]]
            after, before = np.bincount(cell, n[some], size * 2 * STATES).reshape(size, 2, STATES).swapaxes(0, 1)
            gain = after @ follow.T + before @ lead - after.sum(axis=1, keepdims=True) * weight
            moves = (np.arange(at, at + size) * 2654435761 >> 16) % 2 == turn % 2
            new[at - first : at - first + size][moves] = gain.argmax(axis=1)[moves]
        return first, new.tobytes()

    def run(batches):
        for batch in batches:
            found = [best(unpack(p.as_py())) for p in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary()))],
                                             names=["first", "classes"])

    revised = classes.copy()
    for first, new in pairs.where(F.col("part") != _SUMMARY).select("numbers").mapInArrow(run, "first long, classes binary").collect():
        revised[first : first + len(new)] = np.frombuffer(new, "u1")
    return revised


def _fit(transitions: np.ndarray) -> float:
    """Log likelihood of a training token under its classes, up to a constant of the word counts."""
    def weighted(counts: np.ndarray) -> float:
        return float((counts * np.log(np.maximum(counts, 1))).sum())

    whole = weighted(transitions) - weighted(transitions.sum(axis=0)) - weighted(transitions.sum(axis=1))
    return whole / max(transitions.sum(), 1)


def _score(parts: int, counts: _Counts, classes: np.ndarray, transitions: np.ndarray):
    """Score texts with the final class counts."""
    n, shown = int(transitions.sum()), transitions.sum(axis=0)
    ends = int(shown[END])
    distinct = counts.known + (ends > 0)
    share = (shown + 1) / (n + STATES)
    follow = np.log10((transitions + PRIOR * share) / (transitions.sum(axis=1, keepdims=True) + PRIOR)).ravel()
    unseen = (counts.once + 1) / (counts.rare + counts.once + 2)
    spelling = np.log10((counts.letters + 1) / (counts.letters.sum(axis=1, keepdims=True) + 256)).ravel()

    def spell(words: list[bytes]) -> np.ndarray:
        letters = _letters(words).astype("i4")
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]
        return np.add.reduceat(spelling[letters[:-1] * 256 + letters[1:]], starts)

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        coded = code_words(table, parts, fold_case=True)
        total, number = _told(coded, answers, counts.first)
        state = classes[number]
        emitted = np.log10(np.maximum(total, 1) / np.maximum(shown[state], 1))
        emitted[state == RARE] += np.log10(1 - unseen)
        new = np.flatnonzero(total == 0)
        if len(new):
            emitted[new] = np.log10(unseen) + spell([coded.words[i] for i in new])
        place = np.arange(len(coded.codes)) + np.repeat(np.arange(len(coded.lengths)), coded.lengths)
        tokens = len(coded.codes) + len(coded.lengths)
        walk = np.full(tokens + 1, END, "i4")
        walk[place + 1] = state[coded.codes]
        score = follow[walk[:-1] * STATES + walk[1:]]
        score[place] += emitted[coded.codes]
        base = np.full(tokens, np.log10((ends + 1) / (n + distinct + 1)))
        base[place] = np.log10((total + 1) / (n + distinct + 1))[coded.codes]
        known = np.full(tokens, ends > 0)
        known[place] = (total > 0)[coded.codes]
        starts = np.cumsum(coded.lengths + 1) - coded.lengths - 1
        return pa.table({
            "doc_id": pa.array(coded.ids, pa.int64()), "n_tokens": coded.lengths + 1,
            "n_known": np.add.reduceat(known.astype("i8"), starts), "train_tokens": np.full(len(starts), n),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts) * (n > 0),
        })

    return run


def score_texts(docs: DataFrame, learn: Column, tolerance: float = 1e-3, min_count: int = 2) -> DataFrame:
    """Learn from the ``docs`` (``doc_id, text``) that ``learn`` marks and score all of them.

    Clustering ends when two rounds, which revise every word once, lower the
    training perplexity by less than the share ``tolerance``. Words that occur at
    least ``min_count`` times are clustered, however large the texts are.

    Per row: ``n_tokens``; ``n_known``, those that occur in training;
    ``train_tokens``, their number there; ``base_score``, the log10 probability
    under add-one word frequencies; ``score``, that under the class model.
    """
    texts = gather_texts(docs, learn)
    parts, by_home = texts.parts, texts.rows.groupBy("home")
    told = cut_lineage(
        by_home.applyInArrow(_post_words(parts), MESSAGE_SQL)
        .groupBy("part")
        .applyInArrow(_count_words(min_count), MESSAGE_SQL)
    )
    counts = _sums(told, parts)
    answers = told.where(F.col("home") != _SUMMARY).groupBy("home")
    pairs = cut_lineage(
        by_home.cogroup(answers).applyInArrow(_count_pairs(parts, counts.first), MESSAGE_SQL)
        .groupBy("part")
        .applyInArrow(_merge_pairs, MESSAGE_SQL)
    )
    classes = np.append(np.arange(counts.first[-1]) % CLASSES, [RARE, END]).astype("u1")
    fits: list[float] = []
    while True:
        transitions = _class_pairs(pairs, classes)
        fits.append(_fit(transitions))
        if len(fits) > 2 and fits[-1] - fits[-3] < tolerance:
            return by_home.cogroup(answers).applyInArrow(_score(parts, counts, classes, transitions), SCORE_SCHEMA)
        classes = _revise(pairs, classes, transitions, len(fits) - 1)
