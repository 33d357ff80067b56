"""Copied passages, hard negatives and the conversation tree against brute-force versions, on rows made up here."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import conversation_trie, copied_passages, hard_negatives


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_copies(texts, length):
    """``n_words, n_removed, kept`` by comparing every window of words."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    result = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - length + 1):
            if first[tuple(own[at : at + length])] < i:
                gone[at : at + length] = [True] * length
        result[i] = len(own), sum(gone), " ".join(w for w, g in zip(own, gone) if not g)
    return result


@pytest.mark.parametrize("size", [copied_passages.HOME_BYTES, 4000])
@pytest.mark.parametrize("length", [13, 4])
def test_copied_passages(spark, monkeypatch, size, length):
    monkeypatch.setattr(copied_passages, "HOME_BYTES", size)
    monkeypatch.setattr(copied_passages, "PART_BYTES", size)
    rng = random.Random(8)
    def said(n):
        return "".join(rng.choice(["aé", "b", "ab", "ba", "日本"]) + rng.choice([" ", "\n\t", "\x0b "]) for _ in range(n))
    passages = [said(n) for n in (12, 13, 14, 40)]
    texts = [None, "", " \n", "word", "same " * 50, "x" * 9000, said(5000), "\x85\xa0 \x1c" * 20]
    texts += [said(rng.randint(0, 40)) + rng.choice(passages) + said(rng.randint(0, 40)) for _ in range(60)]
    texts += texts[4:20]
    rows = {i * 3 - 50: t for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows.items()], "doc_id long, text string, home int")
    got = {r.doc_id: tuple(r)[1:] for r in copied_passages.remove_copied_passages(docs, length).collect()}
    assert got == without_copies(rows, length)


def test_copied_passages_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (1, "a b c d e")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in copied_passages.remove_copied_passages(docs, 3).collect())
    assert got == [(0, 5), (0, 5), (1, 0)]
    assert copied_passages.remove_copied_passages(docs.limit(0)).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for length, top in ((3, 5), (64, 300), (64, 2**25), (700, 2**20)):
        a, b = (rng.integers(-top, top + 1, (9, length)) for _ in range(2))
        primes = hard_negatives.primes_for(length, length * top**2)
        got = hard_negatives.exact_products(hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes)
        assert (got == a @ b.T).all()


@pytest.mark.parametrize("values", [1 << 20, 2000])
def test_hard_negatives(spark, monkeypatch, values):
    monkeypatch.setattr(hard_negatives, "SEGMENT_VALUES", values)
    monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", values // 10)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(600, 8)) + 0.4).astype("f4")
    vectors[100:300] = vectors[100]
    labels = rng.integers(0, 3, 600)
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))]
    rows += rows[:20] + [(900, None, 1), (901, [None] * 8, 1), (902, [float("inf")] * 8, 1), (903, [1.0] * 8, None), (904, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = defaultdict(list)
    for r in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got[r.anchor_id, r.positive_id].append((r["rank"], r.negative_id, r.positive_score, r.negative_score))
    whole = np.floor(vectors.astype("f8") * 256).astype("i8")
    expected = {}
    for a in range(0, 600, 50):
        scores = (whole @ whole[a]).tolist()
        order = sorted(range(600), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            if near:
                expected[a, p] = [(n + 1, i, scores[p], scores[i]) for n, i in enumerate(near)]
    assert got == expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def tree_of(conversations):
    """Every node's figures, from the sets of conversations that share a beginning."""
    members = defaultdict(list)
    for c, said in sorted(conversations.items()):
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
    return {
        (m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(children[p]), leaves[p], saved[p],
                         sha(",".join(str(c) for c in m if conversations[c] == p)))
        for p, m in members.items()
    }


@pytest.mark.parametrize("turns_at_once", [conversation_trie.SHARD_TURNS, 40])
def test_conversation_tree(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", turns_at_once)
    rng = random.Random(9)
    # Made up: few different turns, so that many conversations begin alike.
    said = [("user", ""), ("user", "hé"), ("", "hé"), ("assistant", "日本 ok"), ("a", "ssistant")]
    conversations = {c: tuple(rng.choices(said, k=rng.randint(0, 6))) for c in range(-5, 150)}
    conversations |= {c: conversations[3] for c in range(200, 240)}
    conversations |= {300: tuple(said * 20), 301: tuple(said * 20 + said[:1]), 302: tuple(said * 20)}
    rows = [(c, t - 1 if t else None, role or None, text or None, b"x")
            for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "x", b"y")], "conv_id long, turn int, role string, text string, path binary")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    tree = conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns, named)).collect()
    got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in tree}
    assert len(got) == len(tree)
    assert got == tree_of(conversations)
    assert conversation_trie.prefix_trie(conversation_trie.conversation_paths(turns.limit(0))).count() == 0
