"""Token counts by greedy longest match, in time proportional to the text.

The vocabulary is a trie. Where a word leaves the trie, greedy matching would go back to the end of
the longest piece found and start again. Instead each trie node has a failure link to the node where matching goes on,
and the number of pieces that are complete by then. Both are computed once, so a word is read once,
and its pieces are counted without being built.
"""

from __future__ import annotations

import base64
import functools
from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words that a worker remembers before it starts afresh, and the longest word it keeps.
REMEMBERED = 400_000
LONGEST = 64


class PieceCounter(dict):
    """Number of pieces by word; a new word is counted when it is looked up.

    `start` stands before each word and `inner` before pieces that continue a word: b" " and b"" for
    vocabularies that mark where words begin, b"" and b"##" for those that mark where they go on.
    A word that the vocabulary can't spell counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes], start: bytes = b" ", inner: bytes = b""):
        self.start = start
        steps: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        whole = {0: False}

        def walk(piece: bytes) -> int:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in steps:
                    steps[key] = len(children)
                    children[node].append((byte, steps[key]))
                    children.append([])
                node = steps[key]
            return node

        for piece in vocabulary:
            if piece and piece != inner:
                whole[walk(piece)] = True
        self.resume = walk(inner)
        self.steps = steps
        #: Where matching goes on after a node, -1 for nowhere, and how many pieces are complete by then.
        self.link, self.done = [-1] * len(children), [0] * len(children)
        queue = deque({0, self.resume})
        while queue:
            node = queue.popleft()
            for byte, child in children[node]:
                if child == self.resume:
                    continue
                if whole.get(child):
                    self.link[child], self.done[child] = self.resume, 1
                else:
                    at, done = self.link[node], self.done[node]
                    while at >= 0 and (at << 8 | byte) not in steps:
                        done, at = done + self.done[at], self.link[at]
                    if at >= 0:
                        self.link[child], self.done[child] = steps[at << 8 | byte], done
                queue.append(child)

    def count(self, word: str) -> int:
        steps, link, done = self.steps, self.link, self.done
        node = pieces = 0
        for byte in self.start + word.encode("utf-8", "replace"):
            key = node << 8 | byte
            while key not in steps:
                pieces, node = pieces + done[node], link[node]
                if node < 0:
                    return 1
                key = node << 8 | byte
            node = steps[key]
        while node != self.resume:
            pieces, node = pieces + done[node], link[node]
            if node < 0:
                return 1
        return pieces

    def __missing__(self, word: str) -> int:
        pieces = self.count(word)
        if len(word) <= LONGEST:
            if len(self) > REMEMBERED:
                self.clear()
            self[word] = pieces
        return pieces


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with a base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: bytes, start: bytes, inner: bytes) -> PieceCounter:
    return PieceCounter(map(base64.b64decode, vocabulary.split()), start, inner)


def token_count(vocabulary: Iterable[bytes], text: str = "text", start: bytes = b" ", inner: bytes = b"") -> Column:
    """Number of pieces in each text's words, which white space separates; 0 for a null or empty text."""
    packed = b"\n".join(map(base64.b64encode, vocabulary))

    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        known = _counter(packed, start, inner)
        return pd.Series([sum(map(known.__getitem__, (x or "").split())) for x in texts], dtype="int64")

    return count(F.col(text))
