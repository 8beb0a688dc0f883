"""Toxicity of texts whose writers disguise the telling words.

Disguised words are treated as plain ones sent through a noisy channel. Each is spread out into a
lattice: a digit or sign may stand for a letter or for itself, a run of one letter for one or two of them, and
a separator for nothing or for the end of a word. The best path through the lattice, by a character
model of the corpus and the cost of each disguise, is the restored word, or words (Viterbi decoding).

The restored text is scored by its most telling word: how much likelier toxic documents are to hold it,
or words that begin like it, than others, learned from labelled texts. Null texts count as empty;
an empty text gets the score of a text without telling words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableparity.llm.labels import fit_line, sigmoid, training_texts
from tableparity.session import materialize

#: Labelled texts that a model is fitted on at most.
SAMPLE = 20_000

LETTERS = "abcdefghijklmnopqrstuvwxyz"
SIZE = len(LETTERS) + 1
#: What digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h",
}
#: Log-probability of writing a sign for a letter, of a sign that means itself, of stretching a letter, and of a
#: separator inside a word.
DISGUISE, LITERAL, STRETCH, SPACING = -1.0, -2.0, -0.5, -1.0
#: Steps after which a long word's best path is settled: as soon as a single one is left, and at the latest ten times later.
SETTLE = 1000

_SIGNS = re.escape("".join(STANDS_FOR))
_STANDS = re.compile(f"[{_SIGNS}]")
_LETTER = re.compile(r"[^\W\d_]")
_REPEATED = re.compile(r"(.)\1{3,}", re.DOTALL)
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
#: Three or more single characters with separators between them.
_SPACED = re.compile(rf"(?<![^\W_])(?:[^\W_]|[{_SIGNS}])(?:[\s._-]+(?:[^\W_]|[{_SIGNS}])(?![^\W_])){{2,}}")
_EDGES = ".,;:?!\"'()[]{}<>|*#%&-_=/\\+"

#: Letter number by code point, accents dropped; 0 for all else.
_CODE = np.zeros(0x251, np.uint16)
for _cp in range(0x250):
    _base = unicodedata.normalize("NFKD", chr(_cp).lower())[:1]
    _CODE[_cp] = LETTERS.find(_base) + 1 if _base else 0


def _plain(word: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter trigrams of the column `text`, summed up for all batches."""
    counts = np.zeros(SIZE**3, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
            codes = _CODE[np.minimum(points, 0x250)]
            if len(codes) > 2:
                counts += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * np.int64(SIZE) + codes[2:], minlength=SIZE**3)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["gram", "n"])


def model_of_counts(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others: an array of 27 x 27 x 27, 0 for no letter."""
    counts = counts.reshape(SIZE, SIZE, SIZE)
    pairs = counts.sum(0) + 0.5
    backed = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * backed) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def character_model(docs: DataFrame) -> np.ndarray:
    """The character model of all texts."""
    grams = docs.select("text").mapInArrow(count_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SIZE**3)
    for row in grams.collect():
        counts[row.gram] = row.n
    return model_of_counts(counts)


#: One step of the lattice: pieces of text, the letter numbers that they add (0 ends a word) and their cost.
Choices = list[tuple[str, tuple[int, ...], float]]


@lru_cache(10_000)
def choices(char: str, times: int) -> list[Choices]:
    """The steps that a run of one character adds to the lattice."""
    if char in LETTERS:
        code = LETTERS.index(char) + 1
        return [[(char, (code,), 0.0)]] * times if times <= 2 else [[(char * n, (code,) * n, STRETCH) for n in (1, 2)]]
    if char in STANDS_FOR:
        known = [(c, LETTERS.index(c) + 1) for c in STANDS_FOR[char]]
        if times <= 2:
            return [[(" ", (0,), LITERAL), *((c, (code,), DISGUISE) for c, code in known)]] * times
        return [[(" ", (0,), LITERAL), *((c * n, (code,) * n, DISGUISE + STRETCH) for c, code in known for n in (1, 2))]]
    return [[(" ", (0,), 0.0), ("", (), SPACING * min(times, 3))]]


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one in lower case; several words have spaces between them.

    Time and memory grow with the word's length only, so words of any length are restored.
    """
    runs = re.finditer(r"(.)\1*", _plain(word), re.DOTALL)
    steps = chain(chain.from_iterable(choices(m[1], len(m[0])) for m in runs), [[("", (0,), 0.0)]])
    settled: list[str] = []
    waiting = 0
    # Paths are linked lists, so that long runs take no longer for each step.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    for options in steps:
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, path) in best.items():
            for text, codes, cost in options:
                x, y, total = a, b, score + cost
                for code in codes:
                    # Further signs after the end of a word say nothing about it.
                    total += float(model[x, y, code]) if y or code else 0.0
                    x, y = y, code
                if total > reached.get((x, y), (-np.inf,))[0]:
                    reached[x, y] = (total, (text, path))
        best = reached
        waiting += 1
        if waiting >= SETTLE and (len(best) == 1 or waiting >= 10 * SETTLE):
            state, (_, path) = max(best.items(), key=lambda x: x[1][0])
            settled.append(_text_of(path))
            best, waiting = {state: (0.0, ())}, 0
    settled.append(_text_of(max(best.values(), key=lambda x: x[0])[1]))
    return " ".join("".join(settled).split())


def _text_of(path: tuple) -> str:
    texts = []
    while path:
        texts.append(path[0])
        path = path[1]
    return "".join(reversed(texts))


def _clues(word: str) -> tuple[str, ...]:
    return word, word[:4] + "-", word[:5] + "-"


@dataclass
class ToxicityModel:
    """A character model and the weights of telling words; `slope` and `offset` turn a weight into a probability."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def clean(self, word: str) -> list[str]:
        """The plain words behind a lower-case word, or a run of spaced characters: without signs at the edges, disguises undone."""
        core = word if word.isalpha() else word.strip(_EDGES)
        spaced = _SPACED.fullmatch(word)
        if _LETTER.search(word) and (spaced or _STRETCHED.search(core) or (not word.isalpha() and _STANDS.search(word))):
            restored = restore(word, self.characters)
            if restored != _plain(core):
                return restored.split()
        return [core]

    def words(self, text: str) -> set[str]:
        """Different lower-case words of a text as written, and runs of spaced characters; long repetitions are shortened."""
        low = _REPEATED.sub(r"\1\1\1", text.lower())
        found = set(low.split())
        found.update(m.group() for m in _SPACED.finditer(low))
        return found

    def clues(self, text: str, clean: Callable[[str], list[str]] | None = None) -> set[str]:
        """The clues of a text's words; `clean` may be a version of the method that remembers words."""
        return {clue for written in self.words(text) for word in (clean or self.clean)(written) for clue in _clues(word)}


class _Weights(dict):
    """Weight by word as written; a new word is restored when it is looked up."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        weight = max((self.model.weights.get(clue, 0.0) for plain in self.model.clean(word) for clue in _clues(plain)), default=0.0)
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = weight
        return weight


#: Words that a task remembers before it starts afresh, and their length; longer ones seldom come again.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 40


def top_weights(model: ToxicityModel, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The weight of each text's most telling word."""
    known = _Weights(model)
    for texts in batches:
        top = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if len(known) > REMEMBERED:
                known.clear()
            top[i] = max(map(known.__getitem__, model.words(text or "")), default=0.0)
        yield pd.Series(top)


def count_clues(marked: DataFrame, model: ToxicityModel) -> DataFrame:
    """(clue, toxic, others): how many toxic texts and how many others hold each clue; only clues of two toxic texts or more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remembered = lru_cache(REMEMBERED)(model.clean)
        clean = lambda word: (remembered if len(word) <= REMEMBERED_LENGTH else model.clean)(word)
        toxic, others = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                (toxic if label else others).update(model.clues(text, clean))
        clues = list(toxic | others)
        yield pd.DataFrame({"clue": clues, "toxic": [toxic[c] for c in clues], "others": [others[c] for c in clues]})

    counts = marked.select("text", "label").mapInPandas(count, "clue string, toxic long, others long")
    return counts.groupBy("clue").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")).where("toxic >= 2")


def learn_clues(marked: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fill in the model's weights from different texts and their labels (1 toxic, 0 not); only counts reach the driver."""
    texts = {row.label: row["count"] for row in marked.groupBy("label").count().collect()}
    n_toxic, n_clean = texts.get(1, 0), texts.get(0, 0)
    if not n_toxic or not n_clean:
        return model
    # Log-odds against the base rate, pulled towards it as if each clue had also been seen in a few other documents.
    rate = n_toxic / (n_toxic + n_clean)
    for clue, t, c in count_clues(marked, model).collect():
        odds = np.log((t + rate) / (c + 1 - rate)) - np.log(rate / (1 - rate))
        spread = np.sqrt(1 / (t + rate) + 1 / (c + 1 - rate))
        if odds - 2 * spread > 1:
            model.weights[clue] = float(odds - spread)
    tops = marked.select(_top_weight(model, "text").alias("top"), "label").groupBy("top", "label").count().sort("top", "label").collect()
    model.slope, model.offset = fit_line(*np.repeat([(r.top, r.label) for r in tops], [r["count"] for r in tops], axis=0).T)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit the character model on all texts, the telling words on at most `sample` labelled ones outside the held-out fold.

    Copies of a text with the same label count once.
    """
    marked = training_texts(docs, labels, "toxic", sample).where("label IN (0, 1)")
    marked = marked.withColumn("digest", F.sha2("text", 256)).dropDuplicates(["digest", "label"])
    return learn_clues(materialize(marked, "toxicity"), ToxicityModel(character_model(docs)))


def _top_weight(model: ToxicityModel, text: str) -> Column:
    @F.pandas_udf(T.DoubleType())
    def top(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return top_weights(model, batches)

    return top(F.col(text))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """The probability, 0 to 1, that the text is toxic."""

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for top in top_weights(model, batches):
            yield pd.Series(sigmoid(model.slope * top.to_numpy() + model.offset))

    return score(F.col(text))
