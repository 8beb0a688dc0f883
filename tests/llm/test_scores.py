"""Quality and toxicity classifiers and personal data: small texts made up for the tests, odd rows included."""

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.llm import pii, quality, toxicity
from tableparity.llm.labels import fit_line, held_out

DOCS = "doc_id long, text string, quality int, toxic int, score string"


def made_up_rows():
    """Plain sentences, shouted junk and a few insults; odd rows at the end. `score` clashes with result names."""
    words = "the river runs down to a quiet town where people read and talk in spring".split()
    rows = []
    for i in range(300):
        pick = [words[(i * 7 + j * (i % 5 + 1)) % len(words)] for j in range(20 + i % 9)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            pick[i % 10] = "blockhead"
        text = "!! ".join(pick).upper() + "!!" if bad else " ".join(pick).capitalize() + "."
        rows.append((i, text, int(not bad), int(toxic), "x"))
    return [*rows, (None, "No id here.", 1, 0, None), (900, None, None, None, None), (901, "", 1, 0, None),
            (902, "word " * 50_000, None, None, None), (5, rows[5][1], 1, 1, "x")]


def test_quality_ranks_good_texts_first(spark):
    table = spark.createDataFrame(made_up_rows(), DOCS)
    model = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality"))
    rows = table.select("doc_id", "quality", held_out(F.col("doc_id")).alias("out"), quality.quality_score(model).alias("s")).collect()
    assert len(rows) == 305 and all(0 <= r.s <= 1 for r in rows)
    good, bad = ([r.s for r in rows if r.out and r.quality == q and r.doc_id is not None and r.doc_id < 300] for q in (1, 0))
    assert good and bad and min(good) > max(bad)


def test_models_without_labels_score_all_alike(spark):
    table = spark.createDataFrame(made_up_rows(), DOCS)
    none = table.limit(0)
    for model, column in ((quality.fit_quality(table, none), quality.quality_score), (toxicity.fit_toxicity(table, none), toxicity.toxicity_score)):
        assert table.select(column(model)).distinct().count() == 1
        assert none.select(column(model)).collect() == []


def test_toxicity_sees_through_disguises(spark):
    table = spark.createDataFrame(made_up_rows(), DOCS)
    model = toxicity.fit_toxicity(table, table)
    texts = ["you blockhead", "you bl0ckh3ad", "you b l o c k h e a d ok", "you bloooockhead", "you reader", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    scores = [r[1] for r in frame.select("i", toxicity.toxicity_score(model)).sort("i").collect()]
    assert min(scores[:4]) > 0.5 > max(scores[4:])


def letter_model(text):
    """A character model of one text."""
    grams = next(toxicity.count_trigrams([pa.record_batch({"text": [text]})])).to_pydict()
    counts = np.zeros(toxicity.SIZE**3)
    counts[grams["gram"]] = grams["n"]
    return toxicity.model_of_counts(counts)


#: Made up for the tests: mild insults among plain words.
PLAIN = "what a blockhead he is and you are an idiot too , the dolts sat on a bench and read all day . " * 50


def test_spaced_words_are_told_apart():
    model = toxicity.ToxicityModel(letter_model(PLAIN))
    found = lambda text: {w for written in model.words(text) for w in model.clean(written)}
    assert "blockhead" in found("what a b l o c k h e a d")
    assert {"blockhead", "idiot"} <= found("you b l o c k h e a d  i d i o t")
    assert "idiot" in found("an i d ! o t") and "sat" in found("he s a t")
    assert "blockhead" in found("b  l  o  c  k  h  e  a  d")


def test_all_disguised_words_are_restored():
    model = toxicity.ToxicityModel(letter_model(PLAIN))
    found = lambda text: {w for written in model.words(text) for w in model.clean(written)}
    assert "blockhead" in found("bl" + "o" * 60 + "ckhead") and "dolts" in found("d0lt$")
    assert "all" in found("a||") and "sat" in found("$@+") | found("s@+")
    assert found("bench! (read) day") == {"bench", "read", "day"}


def test_words_of_any_length_are_restored():
    model = toxicity.ToxicityModel(letter_model(PLAIN))
    joined = "what_a_bl0ckh3ad_he_is_" + "and_you_are_an_" * 12
    assert "blockhead" in model.clean(joined + "1d1ot") and "idiot" in model.clean(joined + "1d1ot")
    # Long enough for the best path to be settled many times, with and without letters in between.
    assert model.clean("what_a_bl0ckh3ad_he_is_" * 2000).count("blockhead") == 2000
    assert "blockhead" in model.clean("1047" * 10_000 + "_what_a_bl0ckh3ad")


def test_restored_word_is_the_best_of_all_paths():
    letters = letter_model(PLAIN)
    r = np.random.default_rng(8)
    for _ in range(300):
        word = "".join(r.choice(list("abdeiost0134$!_"), r.integers(1, 7)))
        steps = [step for m in re.finditer(r"(.)\1*", word) for step in toxicity.choices(m[1], len(m[0]))]
        totals = {}
        for path in itertools.product(*steps, [("", (0,), 0.0)]):
            codes = [0, 0, *(code for _, added, _ in path for code in added)]
            total = sum(cost for *_, cost in path) + sum(
                float(letters[x, y, z]) for x, y, z in zip(codes, codes[1:], codes[2:]) if y or z)
            text = " ".join("".join(text for text, *_ in path).split())
            totals[text] = max(total, totals.get(text, -np.inf))
        assert totals[toxicity.restore(word, letters)] >= max(totals.values()) - 1e-6


def test_non_negative_risk_needs_no_bad_examples():
    r = np.random.default_rng(5)
    good, bad = r.normal(2, 1, (400, 2)), r.normal(-2, 1, (400, 2))
    weights, bias = quality.fit_non_negative_risk(quality.Moments.of(good[:200]), quality.Moments.of(np.vstack([good[200:], bad[:200]])), 0.5)
    assert ((good @ weights + bias > 0).mean() > 0.95) and ((bad @ weights + bias < 0).mean() > 0.95)
    slope, offset = fit_line(np.array([-1.0, -2, 1, 2]), np.array([0.0, 0, 1, 1]))
    assert np.isfinite([slope, offset]).all() and slope > 0


def test_risk_is_the_smallest_also_where_it_is_clipped():
    r = np.random.default_rng(7)
    clipped = 0
    for n_good, prior in [(6, 0.9), (8, 0.7), (300, 0.5), (300, 0.2)]:
        good, web = r.normal(1, 1, (n_good, 4)), np.vstack([r.normal(1, 1, (30, 4)), r.normal(-1, 1, (30, 4))])
        loss = lambda x, v, side: ((side - x @ v[:-1] - v[-1]) ** 2).mean() / 4
        bad = lambda v: loss(web, v, -1) - prior * loss(good, v, -1)
        risk = lambda v: prior * loss(good, v, 1) + max(0, bad(v)) + 1e-3 * v @ v / 2
        best = np.append(*quality.fit_non_negative_risk(quality.Moments.of(good), quality.Moments.of(web), prior))
        clipped += abs(bad(best)) < 1e-6
        assert all(risk(best) <= risk(best + step) + 1e-7 for size in (1e-3, 0.1, 1) for step in r.normal(0, size, (500, 5)))
    assert clipped


def test_web_moments_cover_every_text_however_partitioned(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, DOCS)
    one, many = quality.web_moments(frame.coalesce(1)), quality.web_moments(frame.repartition(7))
    assert (one.mean == many.mean).all() and (one.products == many.products).all()
    plain = quality.Moments.of(quality.features([row[1] or "" for row in rows]).astype(float))
    assert np.allclose(one.mean, plain.mean, atol=2e-4) and np.allclose(one.products, plain.products, atol=1e-3)
    assert quality.web_moments(frame.limit(0)) is None


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_linear_patterns_find_what_the_plain_ones_find():
    r = np.random.default_rng(6)
    for _ in range(20_000):
        text = "".join(r.choice(list("a1.@-+ 25"), r.integers(1, 30)))
        found = pii.find_spans(text)
        assert [s[1:3] for s in found if s[0] == "email"] == [m.span() for m in EMAIL.finditer(text)]
        parts = [m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m.group().split("."))]
        assert [s[1:3] for s in found if s[0] == "ip"] == parts


def test_checksums_confirm_and_context_decides():
    # Numbers made up for the test; the card and account numbers are common textbook examples.
    kinds = lambda text: [s[0] for s in pii.find_spans(text)]
    assert kinds("card 4111 1111 1111 1111") == ["card"] and kinds("card 4111 1111 1111 1112") == []
    assert kinds("IBAN GB82 WEST 1234 5698 7654 32.") == ["iban"] and kinds("IBAN GB83 WEST 1234 5698 7654 32.") == []
    assert kinds("social security 123-45-6789") == ["ssn"] and kinds("part 123-45-6789") == []
    assert kinds("call +1 (234) 555-1234") == ["phone"] and kinds("9" * 100_000) == [] and kinds("1.2.3.999") == []
    assert pii.redact("é bob@x.org, 10.0.0.1") == "é [EMAIL], [IP]" and pii.redact(None) is None


def test_spans_as_a_column(spark):
    frame = spark.createDataFrame([(1, "é a@b.cd"), (2, None), (3, "")], "kind long, text string")
    rows = {r.kind: r.s for r in frame.select("kind", pii.personal_data().alias("s")).collect()}
    assert [tuple(s)[:3] for s in rows[1]] == [("email", 2, 8)] and rows[2] == rows[3] == []
    assert frame.limit(0).select(pii.redacted()).collect() == [] and isinstance(frame.select(pii.redacted()).schema[0].dataType, T.StringType)
