"""Byte-pair encoding and decoding of a corpus through a table of distinct words.

The tokenizer's word boundaries always include white space, so a text's tokens
are those of its white-space-separated words, one after another. Texts are
split in Spark, each distinct word is encoded once, and the ids are joined
back by position. Decoding joins ids to their pieces.

This holds for tokenizers that never merge across white space and drop it
(``word ends`` vocabularies); others are refused. A NULL or blank text has no
ids and decodes to an empty text. Repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm.payloads import pack, payloads_of
from churnlens.llm.words import MESSAGE_SQL, code_words, gather_texts, messages, pack_words, unpack_words

_DOCS_AT_ONCE = 200


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if tokenizer.encode("a \n a", add_special_tokens=False).ids != 2 * tokenizer.encode("a", add_special_tokens=False).ids:
        raise ValueError(f"{path} keeps white space in its tokens; words can't be encoded on their own")
    return tokenizer.to_str()


def _post_words(parts: int):
    def run(table: pa.Table) -> pa.Table:
        coded, home = code_words(table, parts, fold_case=False), table["home"][0].as_py()
        return messages([(p, home, pack_words(coded.words[some]), None) for p, some in coded.by_part()])

    return run


def _encode_words(tokenizer: str):
    """Encode each distinct word of a part once and answer every home that uses it."""
    def run(table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        model = Tokenizer.from_str(tokenizer)
        found = [unpack_words(w.as_py()) for w in table["words"]]
        words = list({w for some in found for w in some})
        ids: dict[bytes, list[int]] = {}
        for i in range(0, len(words), 10_000):
            some = words[i : i + 10_000]
            coded = model.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            ids.update(zip(some, (c.ids for c in coded)))
        answers = []
        for part, home, asked in zip(table["part"].to_pylist(), table["home"].to_pylist(), found):
            own = [ids[w] for w in asked]
            lengths, values = np.array([len(x) for x in own], "i4"), np.array([i for x in own for i in x], "i4")
            answers.append((part, home, None, pack(lengths, values)))
        return messages(answers)

    return run


def _ids_by_text(parts: int):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        coded = code_words(table, parts, fold_case=False)
        told = payloads_of(answers.sort_by("part"), "numbers")
        n_ids, values = (np.concatenate([np.zeros(0, "i4"), *(a[i] for a in told)]) for i in (0, 1))
        starts = np.cumsum(n_ids, dtype="i8") - n_ids
        ends, lists = np.cumsum(coded.lengths), []
        for i in range(0, len(coded.ids), _DOCS_AT_ONCE):
            some = slice(i, i + _DOCS_AT_ONCE)
            found = coded.codes[ends[i] - coded.lengths[i] : ends[some][-1]]
            n = n_ids[found]
            last = np.cumsum(n, dtype="i8")
            at = np.repeat(starts[found] - last + n, n) + np.arange(n.sum())
            offsets = np.concatenate([[0], last])[np.concatenate([[0], np.cumsum(coded.lengths[some])])]
            lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[at], pa.int32())))
        return pa.table({"doc_id": pa.array(coded.ids, pa.int64()), "ids": pa.chunked_array(lists)})

    return run


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``doc_id, ids`` for every row; ``tokenizer`` is from ``read_tokenizer``."""
    texts = gather_texts(docs, F.lit(False))
    by_home = texts.rows.groupBy("home")
    answers = (
        by_home.applyInArrow(_post_words(texts.parts), MESSAGE_SQL)
        .groupBy("part")
        .applyInArrow(_encode_words(tokenizer), MESSAGE_SQL)
    )
    return by_home.cogroup(answers.groupBy("home")).applyInArrow(_ids_by_text(texts.parts), "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``encoded`` with ``decoded``: the pieces of ``ids`` with a space between them.

    A column already called ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    described = json.loads(tokenizer)
    by_id = {i: piece for piece, i in described["model"]["vocab"].items()}
    by_id |= {t["id"]: t["content"] for t in described["added_tokens"]}
    table = pa.array([by_id.get(i) for i in range(max(by_id) + 1)])
    kept = encoded.columns

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), _DOCS_AT_ONCE):
                some = batch.slice(i, _DOCS_AT_ONCE)
                ids = some.column(kept.index("ids"))
                pieces = pa.ListArray.from_arrays(
                    pc.subtract(ids.offsets, ids.offsets[0]), table.take(ids.flatten())
                )
                decoded = pc.binary_join(pieces, " ")
                yield pa.RecordBatch.from_arrays([*some.columns, decoded], names=[*kept, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, decoded string")
