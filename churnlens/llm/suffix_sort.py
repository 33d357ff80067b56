"""Two-stage suffix sorting with numpy, for the passages of one task."""

from __future__ import annotations

import numpy as np

_SORTED_AT_ONCE = 1 << 17


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number, in byte order."""
    words = text.astype("u8")
    for width in (1, 2, 4):
        words[:-width] = words[:-width] << np.uint64(8 * width) | words[width:]
    return words


def _sort_directly(text: np.ndarray, words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes, and those that tie by ``depth`` bytes."""
    places = places[np.argsort(words[places], kind="stable")]
    head = words[places]
    new = np.concatenate([[True], head[1:] != head[:-1]])
    tied = np.flatnonzero(~new | ~np.append(new[1:], True))
    group = np.cumsum(new)[tied]
    prefixes = np.lib.stride_tricks.sliding_window_view(text, depth)
    begin = 0
    while begin < len(tied):  # whole groups of ties, some at a time to bound memory
        end = int(np.searchsorted(group, group[min(begin + _SORTED_AT_ONCE, len(tied)) - 1], "right"))
        some = tied[begin:end]
        strings = prefixes[places[some]].view(f"S{depth}").ravel()
        places[some] = places[some][np.argsort(strings, kind="stable")]
        begin = end
    return places


def sort_suffixes(text: np.ndarray, words: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes at ``wanted`` places (and a few more) by their first ``depth`` bytes.

    ``text`` has a zero after every passage and ``depth`` zeros at its end.
    Suffixes smaller than their successor are sorted directly. The others
    follow from a scan over the buckets of first bytes, in order: the place
    before a sorted suffix goes next into its own bucket, ahead of those sorted
    directly.
    """
    changes = np.flatnonzero(text[1:] != text[:-1])
    run_end = changes[np.minimum(np.searchsorted(changes, np.arange(len(text))), len(changes) - 1)]
    smaller = (text[run_end] < text[run_end + 1]) | (text == 0)
    wanted = wanted.copy()
    ends = np.flatnonzero(wanted[:-1] & ~wanted[1:] & ~smaller[:-1])
    while len(ends):  # a larger suffix needs its successor
        wanted[ends + 1] = True
        ends = ends[~smaller[ends + 1]] + 1
        ends = ends[~wanted[ends + 1]]

    direct = _sort_directly(text, words, np.flatnonzero(wanted & smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced = wanted & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    done = []
    for first in range(256):
        bucket = []
        found = np.concatenate(waiting[first]) if waiting[first] else direct[:0]
        while len(found):  # a run of one byte feeds its own bucket
            bucket.append(found)
            before = found[found > 0] - 1
            found = before[induced[before] & (text[before] == first)]
        done.append(np.concatenate([*bucket, direct[bounds[first] : bounds[first + 1]]]))
        before = done[-1][done[-1] > 0] - 1
        before = before[induced[before] & (text[before] > first)]
        before = before[np.argsort(text[before], kind="stable")]
        values, at = np.unique(text[before], return_index=True)
        for value, group in zip(values, np.split(before, at[1:])):
            waiting[value].append(group)
    return np.concatenate(done)


def agree(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Whether the common prefix of each two suffixes reaches ``depth`` (at least 8) bytes."""
    same = np.arange(len(a))
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        same = same[words[a[same] + offset] == words[b[same] + offset]]
    reached = np.zeros(len(a), bool)
    reached[same] = True
    return reached
