"""Language identification with a small convolutional network over bytes.

The network reads a text as UTF-8 in fixed-length windows. Filters of several
widths slide over a window, the largest response of each filter is kept, and a
softmax layer turns these into language probabilities. A filter holds one
weight per byte value and position, so a response is a sum of table rows and
needs no embedding. A text's probabilities are the mean over its windows, each
weighted by the bytes it holds; every byte of a text is read.

Training runs in numpy on a bounded sample of labelled rows. A text that is
NULL or has no letters is ``und`` with score 0; so is every text when nothing
is labelled. Repeated rows get the same answer, ties go to the language that
sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12  # per width
_CHUNK = 16  # windows convolved at once, so that responses stay in the processor's cache


class LanguageModel(NamedTuple):
    languages: list[str]
    tables: np.ndarray  # (offset in a filter, byte, filter); zero beyond a filter's width
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


#: Which offsets each filter covers, (offset, 1, filter).
_COVERED = np.array([[w > j for w in WIDTHS for _ in range(FILTERS)] for j in range(max(WIDTHS))], "f4")[:, None]


def _new_model(languages: list[str], rng: np.random.Generator) -> LanguageModel:
    features = FILTERS * len(WIDTHS)
    return LanguageModel(languages,
                         rng.normal(0, 0.3, (max(WIDTHS), 256, features)).astype("f4") * _COVERED,
                         np.zeros(features, "f4"),
                         rng.normal(0, 0.1, (features, len(languages))).astype("f4"),
                         np.zeros(len(languages), "f4"))


def _responses(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """Filter responses, (windows, positions, filters)."""
    positions = windows.shape[1] - max(WIDTHS) + 1
    out = np.take(model.tables[0], windows[:, :positions], axis=0)
    for j, table in enumerate(model.tables[1:], 1):
        out += np.take(table, windows[:, j : j + positions], axis=0)
    return out


def _largest(responses: np.ndarray) -> np.ndarray:
    """Maximum over positions, by halves: much faster than a reduction along the axis."""
    while (n := responses.shape[1]) > 1:
        half = (n + 1) // 2
        responses = np.maximum(responses[:, :half], responses[:, n - half :])
    return responses[:, 0]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _probabilities(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    pooled = np.concatenate(
        [_largest(_responses(model, windows[i : i + _CHUNK])) for i in range(0, len(windows), _CHUNK)]
    )
    return _softmax(np.maximum(pooled + model.bias, 0) @ model.dense + model.dense_bias)


def fit(windows: np.ndarray, labels: list[str], epochs: int = 8, rate: float = 0.05, seed: int = 11) -> LanguageModel:
    """Train on (n, WINDOW) bytes and their languages by Adagrad on the cross-entropy."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    weight = (len(labels) / (len(languages) * np.bincount(target)))[target].astype("f4")
    model = _new_model(languages, rng)
    parameters = model[1:]
    squares = [np.full_like(p, 1e-3) for p in parameters]
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            x, n = windows[rows], len(rows)
            responses = _responses(model, x)
            at = responses.argmax(axis=1)
            pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + model.bias
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ model.dense + model.dense_bias)
            error[np.arange(n), target[rows]] -= 1
            error *= weight[rows, None] / n
            back = (error @ model.dense.T) * (pooled > 0)
            by_offset = np.zeros_like(model.tables)
            for j, g in enumerate(by_offset):
                np.add.at(g, (np.take_along_axis(x, at + j, axis=1), np.arange(at.shape[1])), back)
            gradients = [by_offset * _COVERED, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for p, g, s in zip(parameters, gradients, squares):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return model


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, zero-padded, with each one's text number and bytes held."""
    lengths = np.array([len(t) for t in texts], dtype="i8")
    counts = np.maximum(1, -(-lengths // WINDOW))
    joined = b"".join(t.ljust(c * WINDOW, b"\0") for t, c in zip(texts, counts))
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.clip(lengths[owner] - number * WINDOW, 1, WINDOW)
    return np.frombuffer(joined, "u1").reshape(-1, WINDOW), owner, held


def train(labelled: DataFrame, max_rows: int = 3000, windows_per_row: int = 3) -> LanguageModel | None:
    """Fit on at most ``max_rows`` rows of ``doc_id, text, lang``, chosen by a hash of the id.

    Each gives ``windows_per_row`` pieces spread evenly over its text. Rows
    without a language or without letters are left out; None if none is left.
    """
    piece = F.expr(
        f"transform(sequence(0, {windows_per_row - 1}), i -> substring(text, "
        f"1 + cast(i * greatest(length(text) - {WINDOW}, 0) / {max(1, windows_per_row - 1)} AS int), {WINDOW}))"
    )
    labelled = labelled.where("lang IS NOT NULL")
    # Twice the rows wanted, by a hash of their ids, so that tasks don't each send that many.
    share = min(1.0, 2 * max_rows / max(labelled.count(), 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= int(share * (1 << 20))
    rows = (
        labelled.where(drawn).where(F.col("text").rlike(r"\p{L}"))
        .select("doc_id", "lang", piece.alias("pieces"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "lang", "pieces")
        .limit(max_rows)
        .collect()
    )
    pairs = [(p.encode()[:WINDOW], r["lang"]) for r in rows for p in dict.fromkeys(r["pieces"])]
    if not pairs:
        return None
    return fit(cut_windows([p for p, _ in pairs])[0], [lang for _, lang in pairs])


def identify(docs: DataFrame, model: LanguageModel | None, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the columns ``keep`` with ``lang_pred, score`` for every row, from its whole text."""
    kept = [docs.schema[c] for c in keep if c not in ("lang_pred", "score")]
    names = [f.name for f in kept]
    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches):
        for batch in batches:
            texts, letters = batch["text"], batch["_letters"]
            known = np.flatnonzero(letters.to_numpy(zero_copy_only=False)) if model else []
            answers: list[str] = [UNDETERMINED] * len(batch)
            scores = np.zeros(len(batch))
            for some in np.array_split(known, max(1, len(known) // 500)):
                if len(some) == 0:
                    continue
                windows, owner, held = cut_windows(texts.take(pa.array(some)).cast(pa.binary()).to_pylist())
                weighted = _probabilities(model, windows) * held[:, None]
                total = np.stack([np.bincount(owner, c, len(some)) for c in weighted.T], axis=1)
                mean = total / np.bincount(owner, held, len(some))[:, None]
                best = mean.argmax(axis=1)
                scores[some] = np.clip(mean[np.arange(len(some)), best], 0, 1)
                for i, k in zip(some, best):
                    answers[i] = model.languages[k]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(answers), pa.array(scores)],
                                             names=schema.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(*dict.fromkeys([*names, "text"]), letters.alias("_letters")).mapInArrow(run, schema)
