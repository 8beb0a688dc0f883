"""Whitening, token files and aligned tokenizers against plain versions."""

import json
import random
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tableparity.llm import alignment, packing, tokenfiles, whitening


@pytest.mark.parametrize("near", [0.0, 1e-13, 1e-9, 1e-3])
def test_eigenvectors_of_clustered_eigenvalues(near):
    r = np.random.default_rng(4)
    basis = whitening._orthogonal(np.linalg.qr(r.normal(size=(30, 30)))[0].astype(np.longdouble))
    known = np.sort(np.concatenate([1 + near * np.arange(12), np.full(6, 2.0), r.uniform(0, 1, 12)]))[::-1].astype(np.longdouble)
    matrix = (basis * known) @ basis.T
    values, vectors = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(values - known).max() < 1e-16
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-16
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-15


def test_whitening_counts_distinct_vectors_and_is_exact(spark):
    r = random.Random(1)
    vectors = [[10**6 + r.randint(-9, 9) * (i + 1) for i in range(4)] for _ in range(60)]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(None, vectors[0], None)] * 3 + [(90, None, "x"), (91, [1, None, 2, 3], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>, whitened string").repartition(5)
    found = whitening.whiten(frame, most=3).collect()
    assert len(found) == 63 and {len(f.whitened) for f in found} == {3}
    distinct = sorted(set(map(tuple, vectors)))
    n, total = len(distinct), [sum(c) for c in zip(*distinct, strict=True)]
    assert {f.n for f in found} == {n}
    by_id = {f.vec_id: f for f in found}
    for i, v in enumerate(vectors):
        assert by_id[i].deviation == sum((n * x - t) ** 2 for x, t in zip(v, total, strict=True))
    assert by_id[None].whitened == by_id[0].whitened
    centred = np.array([[float(Fraction(n * x - t, n)) for x, t in zip(v, total, strict=True)] for v in distinct])
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    plain = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    white = np.array([by_id[vectors.index(list(v))].whitened for v in distinct])
    assert np.allclose(np.abs(white), np.abs(plain), atol=1e-9)
    assert np.allclose(found[0].explained, values[::-1][:3] / values.sum()) and found[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [(r.vec_id, r.whitened, r.deviation, r.n) for r in whitening.whiten(same).orderBy("vec_id").collect()] == [(1, [], 0, 1), (2, [], 0, 1)]
    assert whitening.whiten(same.limit(0)).collect() == []
    large = spark.createDataFrame([(1, [2**60, 0]), (2, [0, 1])], "vec_id long, vector array<long>")
    assert {r.deviation for r in whitening.whiten(large).collect()} == {2**120 + 1}


def test_token_files_hold_what_the_tokenizer_gives(spark):
    made_up = ["Some words, and more.", "", None, "naïve Ωmega <|endoftext|> text", "long " * 30_000, "it's 12 o'clock\x85now"]
    rows = [(i % 50 if i % 7 else None, made_up[i % len(made_up)], "x") for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    path = packing.tokenizer_file("word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    tokenfiles.write_token_files(frame, path, 2, folder)
    plain = Tokenizer.from_file(path)
    expected = Counter((doc_id, tuple([*plain.encode(text or "", add_special_tokens=False).ids, 2])) for doc_id, text, _ in rows)
    read = tokenfiles.read_token_files(spark, folder).orderBy("start").collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in read) == expected
    ids = [r.doc_id for r in read]
    assert ids == sorted(ids, key=lambda i: (i is None, i or 0))
    files = tokenfiles.TokenFiles(folder)
    joined = np.concatenate([np.frombuffer(r.ids, "<u4") for r in read])
    assert np.array_equal(files.window(0, files.tokens), joined) and np.array_equal(files.window(files.tokens - 5, 99), joined[-5:])
    at = 0
    for number, row in enumerate(read):
        assert row.start == at and np.array_equal(files[number], np.frombuffer(row.ids, "<u4"))
        at += len(row.ids) // 4


def test_token_files_of_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/files"
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), packing.tokenizer_file("word_bpe_49k.json"), 2, folder)
    assert tokenfiles.read_token_files(spark, folder).collect() == [] and len(tokenfiles.TokenFiles(folder).window(0, 5)) == 0


def plain_groups(a, b):
    """Groups of two rows of byte strings that end at the same places."""
    groups, i, j, end_a, end_b, left, right = [], 0, 0, 0, 0, [], []
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            left.append(a[i][0])
            end_a, i = end_a + len(a[i][1]), i + 1
        else:
            right.append(b[j][0])
            end_b, j = end_b + len(b[j][1]), j + 1
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_aligned_tokenizers_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 64)
    r = random.Random(6)
    words = ["over", "the", "naïve", "Straße", "1234", "don't", "🙂", "antidisestablishment", "\n\n", "  ", "x▁y", "", "日本", "aaaaaaaaaaaaaaaaaaaaaaaa", "<|endoftext|>"]
    texts = [" ".join(r.choice(words) for _ in range(r.randint(0, 30))) for _ in range(300)] + [None, "", "the " * 20_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, a int").repartition(3)
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(packing.tokenizer_file(name), "rb") as file:
            files.append(file.read())
    first, second = map(alignment.load_tokens, files)
    whole = Tokenizer.from_str(files[0].decode())
    whole.encode_special_tokens = True
    groups, links = {}, {}
    for i, text in enumerate(texts):
        a = [(t, first.spelling[t]) for t in whole.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(t, second.spelling[t]) for t in second.encode(text)] if text else []
        kept = b"".join(s for _, s in a) == b"".join(s for _, s in b) == f" {text}".encode()
        groups[i] = plain_groups(a, b) if kept else []
        links[i] = Counter((x, y) for left, right in groups[i] for x in left for y in right)
    documents = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    found, pairs = alignment.align_tokenizers(frame, *files)
    assert {(p.a, p.b): p.documents for p in pairs.collect()} == documents
    rows = found.collect()
    assert len(rows) == len(texts) and 0 < sum(not g for g in groups.values()) < 200
    for row in rows:
        here, own = groups[row.doc_id], links[row.doc_id]
        spelt = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in here)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (
            sum(len(x) for x, _ in here), sum(len(y) for _, y in here), len(here), sum(own.values()), spelt)
        assert row.n_best == sum(n for p, n in own.items() if documents[p] == most[p[0]])
        assert row.count_sum == sum(n * documents[p] for p, n in own.items())


def test_bitmaps_merge_and_give_back_their_documents():
    numbers = np.array([0, 1, 15, 16, 16_383, 1])
    pair, words = alignment.bitmaps(np.array([7, 7, 7, 9, 7, 9]), numbers, 3)
    back = sorted((int(pair[i]), int(n), int(p)) for at, number, plane in alignment.members(words) for i, n, p in zip(at, number, plane, strict=True))
    assert back == [(7, 0, 3), (7, 1, 3), (7, 15, 3), (7, 16_383, 3), (9, 1, 3), (9, 16, 3)] and len(words) == 4
