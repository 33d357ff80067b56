"""The corpus operators against brute-force versions, on small rows made up here."""

import hashlib
import math
import os
import pickle
import random
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import bpe, chat, class_lm, decontamination, language_id, line_dedup, ngram_join
from churnlens.llm import permutation_index, repeated_passages, similar_sets, url_filter
from churnlens.llm.words import code_words, texts_of

DOCS = "doc_id long, text string, lang string, node string"  # `node` clashes with a name used inside


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def made_up_texts():
    """NULL, empty, short, repetitive and long texts, copies and near copies."""
    rng = random.Random(4)
    words = ["alpha", "Béta", "gamma", "δέλτα", "x1", "it's", "zzz", "日本", "A", "of"] + [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(12, 200))) for _ in range(25)]
    near = [b.replace(b.split()[3], "changed", 1) for b in base[:8]]
    lines = ["\n".join([base[i][:150], "the very same line of text", base[i + 1][:90]]) for i in range(6)]
    return [None, "", " \n ", "one two", "?!", "Und " * 400, "a" * 700, *base, *near, *base[:3], *lines,
            base[0] + " " + base[1] * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "n") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def groups(similar, n):
    """Smallest member of each item's component, and its number of links."""
    root, links = list(range(n)), Counter()
    for a, b in similar:
        links.update((a, b))
        x, y = root[a], root[b]
        root = [min(x, y) if r in (x, y) else r for r in root]
    return root, links


@pytest.mark.parametrize("hot_places", [repeated_passages.HOT_PLACES, 1])
def test_passages(docs, texts, empty, monkeypatch, hot_places):
    monkeypatch.setattr(repeated_passages, "HOT_PLACES", hot_places)
    size, starts = 200, Counter()
    data = {i: t.encode() for i, t in texts.items()}
    for t in data.values():
        starts.update(t[i : i + size] for i in range(len(t) - size + 1))
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, size).collect()}
    assert got.keys() == data.keys()
    for i, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - size + 1):
            if starts[t[at : at + size]] > 1:
                gone[at : at + size] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(t, gone) if not g)
        assert got[i].n_spans == sum(gone[1:] > gone[:-1]) + gone[0]
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_passages_around_a_frequent_line_are_spread():
    rng = random.Random(7)
    texts = [b"line 17 stands in every single document".join(rng.randbytes(150).hex().encode() for _ in range(2)) for _ in range(200)]
    stretches = repeated_passages._segments([*range(200)], texts, 200).to_pylist()
    anchor, n = Counter(s["anchor"] for s in stretches).most_common(1)[0]
    assert n > 150
    rows = [{"doc_id": s["doc_id"], "text": texts[s["doc_id"]], "found": [s | {"hot": True}]} for s in stretches if s["anchor"] == anchor]
    filed = repeated_passages._cut_passages(200)([pa.RecordBatch.from_pylist(rows)])
    assert max(Counter(key for batch in filed for key in batch["anchor"].to_pylist()).values()) < n / 2


@pytest.mark.parametrize("large_family", [similar_sets.LARGE_FAMILY, 1])
def test_similar_documents(docs, texts, empty, monkeypatch, large_family):
    monkeypatch.setattr(similar_sets, "LARGE_FAMILY", large_family)
    monkeypatch.setattr(similar_sets, "BLOCK_ITEMS", 512 if large_family > 1 else 2)

    def runs(text):
        words = "".join(c.lower() if c.isascii() else c for c in text)
        words = "".join(c if c.isalnum() or not c.isascii() else " " for c in words).split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(texts[i]) for i in range(len(texts))]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] | sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root, links = groups(pairs, len(sets))
    for r in ngram_join.similar_documents(docs).collect():
        assert (r.class_id, r.n_links) == (root[r.doc_id], links[r.doc_id])
    assert ngram_join.one_of_each_class(docs).columns == docs.columns
    assert ngram_join.similar_documents(empty).count() == 0


def test_chained_items_meet_by_band(spark):
    """Of 400 items that each share a band with the next only, no more than two meet."""
    chain = spark.createDataFrame([(0, 400, i, 1, bytearray(b"%d" % i)) for i in range(400)],
                                  "family long, members long, item long, weight long, text binary")

    def bands(some):
        return np.array([[int(t) // 2, (int(t) + 1) // 2] for t in some])

    groups = similar_sets._by_band(chain, bands)
    assert groups.groupBy("at", "band").count().where("count <> 2").count() == 0
    assert groups.select("item").distinct().count() == 400
    linked = similar_sets.link_members(
        chain.select("item", "text"), chain.select("item", "family", F.lit(10**6).cast("long").alias("members"), "weight"), bands,
        lambda text: np.array([int(text)]), lambda left, right: np.ones((len(left), len(right)), bool))
    assert {r.n for r in linked.groupBy("item").agg(F.sum("links").alias("n")).collect()} == {1, 2}


def test_lines_against_all_pairs(spark):
    rng = random.Random(12)
    lines = ["".join(rng.choices("abcdefgh ", k=rng.randint(40, 90))) for _ in range(60)]
    lines += [line[:20] + "#" + line[20:] for line in lines[:20]] + [line + "!" for line in lines[10:30]] + lines[:5]
    rows = [(i, "\n".join(lines[i * 7 : i * 7 + 7])) for i in range(15)]
    sets = [{line[i : i + 8] for i in range(len(line) - 7)} for line in lines]
    pairs = [(a, b) for a in range(len(lines)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root, _ = groups(pairs, len(lines))
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    for r in got.collect():
        own = range(r.doc_id * 7, min(r.doc_id * 7 + 7, len(lines)))
        assert r.text == "\n".join(lines[i] for i in own if root[i] == i)


def test_documents_without_id_stay(spark):
    rows = [(None, "one and the same text"), (5, "one and the same text"), (6, "one and the same text"), (None, "another")]
    kept = ngram_join.one_of_each_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 5]


def test_pruning_keeps_likely_pairs():
    assert ngram_join.least_agreement(16, 0.8, 1e-4) < 16 * 0.8
    assert ngram_join.least_agreement(125, 0.8, 1e-4) > 60


def test_lines(docs, texts, empty):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0].text is None
    kept = Counter(line for r in got.values() for line in (r.text or "").split("\n"))
    assert kept["the very same line of text"] == 1
    for i, text in texts.items():
        left = (got[i].text or "").split("\n")
        if text and got[i].lines_removed == 0:
            assert got[i].text == text
        assert set(left) <= {*text.split("\n"), ""}
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_short_lines(spark):
    rows = [(1, "Menu\n你好。\n\n \nHome"), (2, "Menu\n你好。\n\n \nhome\nMenu"), (3, "123456789\n12345678"), (4, "12345678\n123456789")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {
        1: (rows[0][1], 0), 2: ("\n \nhome", 3), 3: (rows[2][1], 0), 4: ("", 2)}


def test_leaks(spark, docs, texts, empty):
    item = " ".join(texts[8].split()[1:12])
    benchmark = spark.createDataFrame([(5, item), (5, item), (7, "One, TWO"), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.leak_report(docs, benchmark).collect()}
    assert (got[3].n_words, got[3].n_hit, got[3].items_sha256) == (2, 2, sha("7"))
    assert got[8].n_hit >= 10 and got[8].contaminated
    assert (got[0].n_words, got[0].n_items, got[0].items_sha256) == (0, 0, sha(""))
    kept = decontamination.remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    left = {r.doc_id: r.text for r in kept.collect()}
    assert left.keys() == {i for i, r in got.items() if not r.contaminated} | {3}
    assert left[3] == "" and all(left[i] == (t or None if i == 0 else t) for i, t in texts.items() if i in left and i != 3)
    assert decontamination.leak_report(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.leak_report(empty, benchmark).count() == 0


def test_short_benchmark_items_cost_only_their_words(spark):
    docs = spark.createDataFrame([(1, "(Well, YES: we said yes!\n"), (2, "no"), (None, "yes ")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    assert {(r.doc_id, r.text) for r in decontamination.remove_leaks(docs, benchmark).collect()} == {
        (1, "(Well, we said "), (2, "no"), (None, "")}


def test_language(spark, docs, empty):
    rng = random.Random(1)
    def text(words):
        return " ".join(rng.choices(words, k=60))
    rows = [(i, text(["the", "and", "this", "with"]) if i % 2 else text(["der", "und", "nicht", "ein"]), "en" if i % 2 else "de", "")
            for i in range(200)]
    labelled = spark.createDataFrame(rows, DOCS)
    model = language_id.train(labelled.where("doc_id < 150"))
    held_out = language_id.identify(labelled.where("doc_id >= 150"), model).join(labelled, "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 48
    odd = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert [(odd[i].lang_pred, odd[i].score) for i in (0, 1, 4)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.train(empty) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_words_are_clustered_whatever_the_size_of_the_texts(spark):
    # Made up: every word occurs twice. The other text is long, but blank and not learned from.
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *(
        F.concat(F.lit("abcdef"[i]), (F.col("id") % 100).cast("string")) for i in range(6))).alias("text"))
    blank = spark.range(1000, 1001).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" "), (F.col("id") * 70_000).cast("int")).alias("text"))
    alone, beside = (class_lm.score_texts(d, F.col("doc_id") < 1000).where("doc_id < 1000").agg(F.sum("score")).first()[0]
                     for d in (docs, docs.unionByName(blank)))
    # Clustering starts from other classes when words are dealt to more parts, so scores are only alike.
    assert beside == pytest.approx(alone, rel=0.2)


def test_language_model(docs, texts, empty):
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t).encode().split(), None] for i, t in texts.items()}
    learned = {i: zlib.crc32(str(i).encode()) % 3 != 0 for i in texts}
    counts = Counter(w for i, found in tokens.items() if learned[i] for w in found)
    total = sum(counts.values())
    learn = F.crc32(F.col("doc_id").cast("string")) % 3 != 0
    rows = class_lm.score_texts(docs, learn).collect()
    for r in rows:
        found = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), total)
        assert r.base_score == pytest.approx(base)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert class_lm.score_texts(empty, F.lit(True)).count() == 0
    assert {r.score for r in class_lm.score_texts(docs, F.lit(False)).collect()} == {0.0}


def test_language_model_finds_classes(spark):
    rng = random.Random(6)
    # Made up: thirty kinds of 25 words each, which mostly follow each other in turn.
    def word(turn):
        return f"w{rng.randrange(30) if rng.random() < 0.3 else turn % 30}x{rng.randrange(25)}"
    rows = [(i, " ".join(word(i + at) for at in range(100))) for i in range(300)]
    total = class_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).agg(
        F.sum("score") / F.sum("n_tokens")).first()[0]
    assert total > -2.5  # word frequencies alone give -2.87


def test_made_up_words_score_below_real_text(spark):
    rng = random.Random(11)
    def word(letters, n):
        return "".join(rng.choices(letters, k=n))
    known = [word("aeioulmnrst", rng.randint(2, 7)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(known, weights=range(400, 0, -1), k=150))) for i in range(200)]
    # Made up: nonsense of unseen words, with and without the usual letters.
    nonsense = [(500, " ".join(word("aeioulmnrst", 6) for _ in range(150))), (501, " ".join(word("qxzjkvw7#", 8) for _ in range(150)))]
    docs = spark.createDataFrame(rows + nonsense, "doc_id long, text string")
    got = {r.doc_id: r.score / r.n_tokens for r in class_lm.score_texts(docs, F.col("doc_id") < 150).collect()}
    real = min(v for i, v in got.items() if i < 500)
    assert real > got[500] + 1 > got[501] + 2
    assert abs(np.mean([got[i] for i in range(150)]) - np.mean([got[i] for i in range(150, 200)])) < 0.1


def test_word_chances_add_up(spark):
    """Over all words of two letters or fewer, next-word probabilities stay below one."""
    letters = "ab"
    words = [*letters, *(x + y for x in letters for y in letters)]
    rows = [(i, f"{rng} b ab") for i, rng in enumerate(["a", "aa", "b", "a", "ab", "bb"])] + [(100 + i, w) for i, w in enumerate(words)]
    rows.append((200, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: 10**r.score for r in class_lm.score_texts(docs, F.col("doc_id") < 100).collect()}
    assert 0 < sum(p for i, p in got.items() if i >= 100) < 1


def test_tokens(spark, docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, content = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    # Made up: a special token inside a word, odd spaces and letters with unusual lower case.
    odd = {-1: "x<|endoftext|>y <|ENDOFTEXT|>\u0085 ΑΣ \x1c İ e\u0301"}
    more = docs.select("doc_id", "text").union(spark.createDataFrame([*odd.items()], "doc_id long, text string"))
    for r in bpe.decode(bpe.encode(more, content), content).collect():
        ids = library.encode((texts | odd)[r.doc_id], add_special_tokens=False).ids
        assert (r.ids, r.decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    assert bpe.encode(empty, content).count() == 0
    with pytest.raises(ValueError):
        bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype("f4")
    vectors[7] = vectors[6]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0]), (9080, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert got.keys() == set(range(0, 3000, 20))
    exact = vectors.astype("f8") @ vectors.astype("f8").T
    np.fill_diagonal(exact, -np.inf)
    found = 0
    for query, rows in got.items():
        assert [r[0] for r in sorted(rows)] == list(range(1, 11))
        assert all(score == pytest.approx(exact[query, i]) for _, i, score in rows)
        found += len({i for _, i, _ in rows} & set(np.argsort(-exact[query], kind="stable")[:10].tolist()))
    assert found / (10 * len(got)) >= 0.9
    assert permutation_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_among_copies(spark):
    vectors = np.random.default_rng(5).normal(size=(6000, 16)).astype("f4")
    copies = [i for i in range(6000) if i % 3]
    vectors[copies] = 3 * vectors[1]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {}
    for r in permutation_index.nearest_neighbours(table, F.col("vec_id").isin(1, 4000, 5999), k=10).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i in copies if i != q][:10] for q in (1, 4000, 5999)}


def test_conversations(spark):
    rng = random.Random(3)
    # Made up: texts full of the template's own marks.
    parts = [*chat.CONTROLS, "\\", "<", "[", "<\\s>", " word", "\n", "é"]
    turns = [(c, t, rng.choice(["user", "assistant", "system", "tool[TEXT]", None]), "".join(rng.choices(parts, k=rng.randint(0, 60))))
             for c in range(20) for t in range(rng.randint(1, 9))]
    turns += [(50, 0, "user", None), (50, 1, "assistant", "long " * 3000)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(table, budget_tokens=60, history_tokens=30)
    assert windows.where("repeated > 0").count() > 0
    got = {r.conv_id: r for r in chat.read_windows(windows).collect()}
    for c in {t[0] for t in turns}:
        said = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        targets = "".join(text for role, text in said if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(targets), sha(targets))
    assert chat.read_windows(chat.format_conversations(table.limit(0))).count() == 0


def test_urls(spark):
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("a.net", "/en/", "allow"), url_filter.Rule("org", "/", "allow")]
    urls = {1: "http://X.A.net/en/1?q#f", 2: "https://b.net/en/", 3: "http://anet/", 4: None, 5: "a.net/en/", 6: "x://q.org/a://b", 7: "http://b.net?x"}
    table = spark.createDataFrame([*urls.items()], "page_id long, url string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(table, rules, trees=2, depth=2).collect()}
    assert got[1] == ("x.a.net", "/en/1", "a.net/en/", "allow")
    assert got[2] == ("b.net", "/en/", "net/", "block")
    assert got[6] == ("q.org", "/a://b", "org/", "allow")
    assert [got[i][:3] for i in (3, 4, 5, 7)] == [("anet", "/", None), ("", "", None), ("", "", None), ("b.net", "", None)]
    assert {v[3] for v in got.values()} == {"allow", "block"}
    assert {r.verdict for r in url_filter.judge_urls(table, []).collect()} == {"allow"}
    assert url_filter.judge_urls(table.limit(0), rules).count() == 0


def test_trees_judge_held_out_urls(spark):
    """Made-up urls: hosts under .bad and long query strings are blocked; a quarter of the verdicts is never shown."""
    rng = random.Random(9)
    rows = []
    for i in range(1600):
        bad = rng.random() < 0.5
        tail = "?" + "&".join(f"k{j}={rng.randrange(10**6)}" for j in range(5)) if bad else "/about"
        host = f"h{rng.randrange(10**5)}.{'bad' if bad and i % 3 else 'good'}"
        rows.append((i, f"http://{host}/p{tail}", "block" if bad else "allow"))
    pages = url_filter.with_url_parts(spark.createDataFrame(rows, "page_id long, url string, truth string"))
    shown = F.when(F.col("page_id") % 4 != 0, F.col("truth"))
    featured = url_filter.with_features(pages.withColumn("by_rule", shown))
    learned = url_filter.training_rows(featured, 300)
    assert 250 < learned.count() <= 300
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=7).fit(learned)
    judged = model.transform(featured.where("by_rule IS NULL"))
    right = judged.where((F.col("prediction") == 1) == (F.col("truth") == "block")).count()
    assert right >= 0.95 * judged.count() > 300


def test_words_are_numbered_much_faster_than_one_by_one():
    rng = np.random.default_rng(3)
    texts = [(i, True, b" ".join(b"w%d" % w for w in rng.zipf(1.3, 2000) % 10**9)) for i in range(300)]
    home = pa.table({"texts": [zstandard.compress(pickle.dumps(texts))]})

    def one_by_one():
        found = [w for _, _, text in texts_of(home) for w in text.lower().split()]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(found))}
        ordered = [w for _, w in sorted((zlib.crc32(w) % 5, w) for w in numbers)]
        place = {w: i for i, w in enumerate(ordered)}
        return ordered, np.array([place[w] for w in found])

    def seconds(run) -> float:
        began = time.process_time()
        run()
        return time.process_time() - began

    coded, (ordered, codes) = code_words(home, 5, fold_case=True), one_by_one()
    assert coded.words == ordered and np.array_equal(coded.codes, codes)
    assert coded.part.tolist() == [zlib.crc32(w) % 5 for w in ordered] and coded.lengths.tolist() == [2000] * 300
    quick, plain = (min(seconds(run) for _ in range(5)) for run in (lambda: code_words(home, 5, fold_case=True), one_by_one))
    assert quick < plain / 1.8
