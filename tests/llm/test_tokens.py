"""Token counts, packing, mixing and top-k search against plain versions."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableparity.llm import mixing, packing, tokens, topk, wordpiece


def greedy(vocabulary, word, inner):
    at = pieces = 0
    while at < len(word):
        ends = [e for e in range(len(word), at, -1) if (inner if at else b"") + word[at:e] in vocabulary]
        if not ends:
            return 1
        at, pieces = ends[0], pieces + 1
    return pieces


def test_automaton_counts_greedy_pieces():
    r = random.Random(3)
    piece = lambda: "".join(r.choice("abc") for _ in range(r.randint(1, 4))).encode()
    for _ in range(500):
        inner = r.choice([b"", b"##"])
        vocabulary = {piece() for _ in range(8)} | {inner + piece() for _ in range(8)}
        counter = wordpiece.PieceCounter(vocabulary, b"", inner)
        for _ in range(10):
            word = "".join(r.choice("abc") for _ in range(r.randint(1, 9)))
            assert counter.count(word) == greedy(vocabulary, word.encode(), inner)


def test_token_counts_of_odd_texts(spark):
    frame = spark.createDataFrame([(1, "ab abc"), (2, None), (3, ""), (4, "z"), (5, "ab " * 70_000)], "n long, text string")
    counted = frame.select("n", wordpiece.token_count([b" ab", b" a", b"b", b"c"]).alias("c")).collect()
    assert {r.n: r.c for r in counted} == {1: 3, 2: 0, 3: 0, 4: 1, 5: 70_000}


def test_word_table_gives_the_tokenizers_ids():
    r = random.Random(2)
    signs = "aB'ésß\x1c\x85 \t Σİ१2!.<|endoftext|>ñÑ́ﬁ中🙂-ªº×"
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(packing.tokenizer_file(name), encoding="utf-8") as file:
            encoder = tokens.TokenEncoder(file.read())
        plain = Tokenizer.from_file(packing.tokenizer_file(name))
        for _ in range(3000):
            text = "".join(r.choice(signs) for _ in range(r.randint(0, 14)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_strings_met_before_are_not_merged_again(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 3)
    path = packing.tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = tokens.TokenEncoder(file.read())
    merged, merge = [], encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda strings: merged.extend(strings) or merge(strings))
    plain, long = Tokenizer.from_file(path), "x1" * tokens.LONGEST
    for text in ("It's new, it's", "new, IT'S\xa0new,", f"{long} a b c d", f"a b {long}", "it's"):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    # A very long string isn't remembered, and a full memory starts afresh.
    assert merged == ["new,", "it's", long, "a", "b", "c", "d", long, "it's"]


def test_pieces_join_to_whole_documents_without_gaps(spark):
    rows = [(i, "some words to pack, " * (i % 40), "x") for i in range(200)] + [(None, None, None), (7, "again", None), (900, "long " * 9000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(6)
    path = packing.tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack(frame, path, end_id=2, length=64).collect()
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in by_place:
        assert (p.sequence_id, p.offset) == divmod(at, 64) and p.offset + p.length <= 64 and len(p.ids) == 4 * p.length
        at += p.length
    stream = np.frombuffer(b"".join(p.ids for p in by_place), "<u4").tolist()
    plain, expected = Tokenizer.from_file(path), Counter()
    for _, text, _ in rows:
        expected[tuple(plain.encode(text or "", add_special_tokens=False).ids) + (2,)] += 1
    found, doc = Counter(), []
    for i in stream:
        doc.append(i)
        if i == 2:
            found[tuple(doc)] += 1
            doc = []
    assert found == expected and not doc
    assert packing.pack(frame.limit(0), path, end_id=2).count() == 0


def test_mixture_meets_budgets(spark):
    rows = [(i, "w " * 10, "en" if i % 10 else "de", f"s{i % 3}") for i in range(3000)]
    rows += [(5000, None, None, None), (5001, "", "en", "s0"), (1, "w " * 10, "en", "s1")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("tokens", F.lit("x"))
    total, one = 10 * 3001, F.lit("all")
    mixed = mixing.mix(frame, share=0.5, max_epochs=2, seed=4, domain=one, weights={("all", "de"): 0.5, ("all", "en"): 0.5})
    rows = mixed.collect()
    spent = defaultdict(int)
    for r in rows:
        spent[r.lang] += r.mix_tokens
    # German text can give 2 epochs of 3,000 tokens; what it lacks goes to its sibling.
    assert spent["de"] == 6000 and total / 2 - 6000 - 40 <= spent["en"] <= total / 2 - 6000
    assert mixed.columns == [*frame.columns, "mix_domain", "mix_tokens", "mix_epoch"]
    # An epoch takes no row twice, and a later epoch starts only once all earlier ones are whole.
    taken = Counter((r.doc_id, r.mix_epoch) for r in rows if r.doc_id != 1)
    assert max(taken.values()) == 1 and {r.mix_epoch for r in rows if r.lang == "de"} == {0, 1}
    same = mixing.mix(frame, share=0.5, max_epochs=2, seed=4, domain=one, weights={("all", "de"): 0.5, ("all", "en"): 0.5})
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, rows))
    assert mixing.mix(frame.limit(0)).count() == 0


def plain_budgets(tree, budget, epochs, temper, weights, path=()):
    """Budgets of a tree's leaves, filled one child after the other."""
    if not isinstance(tree, dict):
        return {path: min(budget, tree * epochs)}
    size = lambda node: sum(map(size, node.values())) if isinstance(node, dict) else node
    stated = {c: weights[(*path, c)] for c in tree if (*path, c) in weights}
    loose = {c: size(tree[c]) ** temper for c in tree if c not in stated}
    left = max(0.0, 1 - sum(stated.values()))
    share = stated | {c: left * w / sum(loose.values()) for c, w in loose.items()}
    given, hungry, rest = dict.fromkeys(tree, 0.0), {c for c in tree if share[c] > 0}, budget
    while hungry and rest > 1e-9:
        total, full = sum(share[c] for c in hungry), set()
        for c in hungry:
            if given[c] + rest * share[c] / total >= size(tree[c]) * epochs:
                full.add(c)
        for c in full or hungry:
            given[c] = size(tree[c]) * epochs if full else given[c] + rest * share[c] / total
        hungry, rest = (hungry - full if full else set()), budget - sum(given[c] for c in full | {c for c in tree if given[c]})
        if not full:
            break
    return {leaf: n for c in tree for leaf, n in plain_budgets(tree[c], given[c], epochs, temper, weights, (*path, c)).items()}


def test_leaf_budgets_equal_a_plain_tree(spark):
    r = random.Random(8)
    for _ in range(8):
        tree = {d: {g: {s: r.randint(1, 2000) for s in "xyz"[: r.randint(1, 3)]} for g in ("de", "en", "fr")[: r.randint(1, 3)]} for d in "ab"}
        nodes = [(d, g) for d in tree for g in tree[d]] + [(d, g, s) for d in tree for g in tree[d] for s in tree[d][g]]
        weights = {n: r.choice([0.2, 0.5, 0.9]) for n in r.sample(nodes, len(nodes) // 3)}
        leaves = [(d, g, s, n) for d in tree for g in tree[d] for s, n in tree[d][g].items()]
        budget, epochs = sum(x[-1] for x in leaves) * r.choice([0.3, 1, 2]), r.choice([1, 4])
        frame = spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long")
        found = {(x.domain, x.lang, x.source): x.budget for x in mixing.leaf_budgets(frame, budget, epochs, 0.7, weights).collect()}
        plain = plain_budgets(tree, budget, epochs, 0.7, weights)
        assert found.keys() == plain.keys() and all(abs(found[n] - plain[n]) < 1e-6 * budget for n in plain)


def test_one_stated_language_gets_exactly_its_share(spark):
    rows = [(i, "w " * 10, "en" if i % 10 else "de", "s") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("mix_epoch", F.lit("own"))
    mixed = mixing.mix(frame, share=0.15, temper=1.0, domain=F.lit("all"), weights={("all", "en"): 0.5})
    spent = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("mix_tokens").alias("n")).collect()}
    assert spent == {"en": 1500, "de": 1500}


def test_everything_fits_when_the_budget_is_ample(spark):
    frame = spark.createDataFrame([(1, "a b", None, "s"), (2, "c", "en", None)], "doc_id long, text string, lang string, source string")
    assert sorted(r.doc_id for r in mixing.mix(frame, max_epochs=1).collect()) == [1, 2]


def test_top_products_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEADERS", 16)
    monkeypatch.setattr(topk, "BUCKET", 32)
    r = np.random.default_rng(1)
    vectors = np.floor(r.normal(size=(300, 8)) * r.choice([1, 5, 40], size=(300, 1)))
    vectors[10] = 0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 8, 1), (None, [99.0] * 8, 1), (903, [float("inf")] * 8, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, score int")
    found = defaultdict(list)
    for row in topk.top_products(frame, F.col("vec_id") % 10 == 0, 5).sort("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
    scores = vectors @ vectors.T
    for q in range(0, 300, 10):
        best = sorted((-scores[q, v], v) for v in range(300) if v != q)[:5]
        assert found[q] == [(v, -s) for s, v in best]
    assert set(found) == set(range(0, 300, 10))
    assert topk.top_products(frame.limit(0), F.col("vec_id") % 10 == 0, 5).count() == 0
    assert topk.top_products(frame.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, 5).count() == 2


def test_vectors_of_equal_length_are_spread_out(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(topk, "materialize", lambda df, name, write=topk.materialize: kept.append(write(df, name)) or kept[-1])
    frame = spark.range(4000).select(F.col("id").alias("vec_id"), F.array(F.lit(3.0), F.lit(4.0)).alias("vector"))
    topk.top_products(frame, F.col("vec_id") < 2, 3)
    files = kept[0].groupBy(F.input_file_name()).count().collect()
    assert len(files) >= 6 and max(f["count"] for f in files) < 1200


def test_tokenizer_folder_comes_from_the_environment():
    assert packing.tokenizer_file("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")
    assert packing.tokenizer_file("a.json", "/somewhere") == "/somewhere/a.json"
