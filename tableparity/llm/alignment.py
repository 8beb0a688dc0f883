"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Places where tokens of both end cut a text into groups; all pairs of a first and a second tokenizer's token
within a group are linked. For each pair of token ids, bitmaps say which documents link it: documents
are numbered in blocks, and the bitmaps of a block have one plane for each binary digit of the number of links. The planes
merged by OR give a pair's documents, and their bit counts its links, without one row for each document and pair.

The same bitmaps then take each pair's corpus-wide score back to the documents that hold it.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.llm.tokens import byte_vocabulary
from tableparity.session import materialize

#: How byte-level vocabularies split texts into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Documents in a block at most, and pairs of a token pair and a document from which a block is closed early.
BLOCK, ENTRIES = 1 << 14, 3_000_000
#: Bits of a bitmap that are stored together; words without a set bit are left out.
WORD = 16


class Tokens:
    """A tokenizer's ids of texts that start with a space, and the bytes each id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], spelling: list[bytes]):
        self.encode, self.spelling = encode, spelling
        self.lengths = np.array([len(s) for s in spelling], np.int64)
        self.size = len(spelling)

    def ids(self, text: str) -> np.ndarray | None:
        """The ids of a space and the text, or None if they don't stand for exactly that."""
        ids = self.encode(text)
        whole = b"".join(map(self.spelling.__getitem__, ids)) == f" {text}".encode("utf-8", "replace")
        return np.array(ids, np.int64) if whole else None


@functools.lru_cache(maxsize=4)
def load_tokens(definition: bytes) -> Tokens:
    """A byte-level tokenizer from its JSON file, or a sentence-piece model, by the file's contents."""
    if definition.lstrip()[:1] == b"{":
        ranks = byte_vocabulary(json.loads(definition))
        merger = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        spelling = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelling[i] = token
        return Tokens(lambda text: merger.encode_ordinary(" " + text), spelling)
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return Tokens(model.encode, [
        bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])


@dataclass
class Alignment:
    """The groups of one text: group numbers of both sides' tokens, and the links of each pair of ids."""

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray
    second_group: np.ndarray
    pairs: np.ndarray
    links: np.ndarray


def align(first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray, size: int) -> Alignment:
    """Group tokens by the ends that both sides share; a pair is the number first * size + second."""
    shared = np.intersect1d(first_ends, second_ends, assume_unique=True)
    group_a, group_b = np.searchsorted(shared, first_ends), np.searchsorted(shared, second_ends)
    # Equal tokens of a group are counted first, so that a long group without shared ends has few pairs.
    in_a, n_a = np.unique(group_a * (int(first.max(initial=0)) + 1) + first, return_counts=True)
    in_b, n_b = np.unique(group_b * size + second, return_counts=True)
    of_a, id_a = np.divmod(in_a, int(first.max(initial=0)) + 1)
    of_b, id_b = np.divmod(in_b, size)
    starts = np.searchsorted(of_b, np.arange(len(shared) + 1))
    partners = np.diff(starts)[of_a]
    a = np.repeat(np.arange(len(in_a)), partners)
    b = np.arange(len(a)) + np.repeat(starts[of_a] - np.cumsum(partners) + partners, partners)
    pairs, place = np.unique(id_a[a] * size + id_b[b], return_inverse=True)
    links = np.zeros(len(pairs), np.int64)
    np.add.at(links, place, n_a[a] * n_b[b])
    return Alignment(first, second, group_a, group_b, pairs, links)


def spell_groups(found: Alignment) -> str:
    """Ids in groups, as `a1,a2|b1;a3|b2,b3`."""
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (found.first_group, found.second_group))
    order = np.argsort(np.concatenate([2 * found.first_group, 2 * found.second_group + 1]), kind="stable").tolist()
    words = [f"{i}{'|' if last else ','}" for i, last in zip(found.first.tolist(), last_a.tolist(), strict=True)]
    words += [f"{i}{';' if last else ','}" for i, last in zip(found.second.tolist(), last_b.tolist(), strict=True)]
    return "".join(map(words.__getitem__, order))[:-1]


def bitmaps(pair: np.ndarray, number: np.ndarray, plane: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Compressed bitmaps of document numbers by pair: the pair and content of each word that isn't empty.

    A word holds its plane, its place in the bitmap and 16 bits. Bits of the same word are merged by OR.
    """
    place = (np.int64(plane) << 10) + number // WORD
    key = pair * (1 << 16) + place
    order = np.argsort(key, kind="stable")
    key, bits = key[order], (np.int64(1) << (number % WORD))[order]
    starts = np.flatnonzero(np.diff(key, prepend=-1))
    merged = np.bitwise_or.reduceat(bits, starts) if len(starts) else bits
    pair, place = np.divmod(key[starts], 1 << 16)
    return pair, (place << WORD | merged).astype(np.uint32)


def members(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of a word's 16 bits: which words have it set, the document number it stands for, and its plane."""
    place, plane = (words >> WORD & 1023).astype(np.int64) * WORD, words >> 26
    for bit in range(WORD):
        i = np.flatnonzero(words >> bit & 1)
        yield i, place[i] + bit, plane[i].astype(np.int64)


class _Block:
    """Links of the documents of a block, until they are written as bitmaps."""

    def __init__(self, number: int):
        self.number, self.documents, self.entries = number, 0, 0
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, found: Alignment | None) -> int:
        """Enter a document; its number within the block."""
        if found:
            self.held.append((found.pairs, np.full(len(found.pairs), self.documents), found.links))
            self.entries += len(found.pairs)
        self.documents += 1
        return self.documents - 1

    def rows(self, size: int) -> pa.RecordBatch:
        """One row for each pair of ids: its documents in this block, and the planes of its links."""
        pair, number, links = (np.concatenate(c) for c in zip(*self.held, strict=True))
        planes = [bitmaps(pair[i], number[i], p) for p in range(int(links.max()).bit_length()) if len(i := np.flatnonzero(links >> p & 1))]
        owner, words = (np.concatenate(c) for c in zip(*planes, strict=True))
        order = np.argsort(owner, kind="stable")
        pairs, starts = np.unique(owner[order], return_index=True)
        # The planes without their numbers, merged by OR, are the documents that hold a pair at all.
        place = owner * 1024 + (words >> WORD & 1023)
        by_place = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[by_place], prepend=-1))
        present = np.bitwise_count(np.bitwise_or.reduceat(words[by_place] & 0xFFFF, first))
        documents = np.add.reduceat(present.astype(np.int64), np.searchsorted(place[by_place][first], pairs * 1024))
        limits = np.append(starts, len(words)).astype(np.int32) * 4
        a, b = np.divmod(pairs, size)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(pairs), self.number)), pa.array(a), pa.array(b), pa.array(documents),
             pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(limits), pa.py_buffer(words[order])])],
            names=["block", "a", "b", "documents", "planes"])


_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, block long, number int"
_PAIR = "a int, b int, documents long, planes binary"


def _sum_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the scores of pairs to their documents; rows come sorted by block."""
    block, sums = None, np.zeros((2, BLOCK), np.int64)

    def done() -> pa.RecordBatch:
        held = np.flatnonzero(sums[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(held), block, np.int64)), pa.array(held, pa.int32()), pa.array(sums[0, held]), pa.array(sums[1, held])],
            names=["block", "number", "n_best", "count_sum"])

    for batch in batches:
        blocks, score, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "score", "best"))
        raw, planes = batch.column("planes"), None
        limits = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset : raw.offset + len(raw) + 1] // 4
        planes = np.frombuffer(raw.buffers()[2], np.uint32) if limits[-1] else np.zeros(0, np.uint32)
        starts = [*np.flatnonzero(np.diff(blocks, prepend=-1)).tolist(), len(blocks)]
        for lo, hi in zip(starts, starts[1:], strict=False):
            if blocks[lo] != block:
                if block is not None:
                    yield done()
                block, sums = int(blocks[lo]), np.zeros((2, BLOCK), np.int64)
            row = np.repeat(np.arange(lo, hi), np.diff(limits[lo : hi + 1]))
            for i, number, plane in members(planes[limits[lo] : limits[hi]]):
                links = np.int64(1) << plane
                np.add.at(sums[0], number, links * best[row[i]])
                np.add.at(sums[1], number, links * score[row[i]])
    if block is not None:
        yield done()


def align_tokenizers(docs: DataFrame, first: bytes, second: bytes,
                     describe: Callable[[str], str] = str) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers, given by their files' contents, over `docs` (doc_id, text): documents and pairs.

    Documents have their numbers of tokens (`n_a`, `n_b`), groups and links; `groups`, the ids of each group as
    `a1,a2|b1;a3|b2,b3`, passed through `describe`; `n_best`, the links whose pair no other pair of the same first id
    exceeds in documents; and `count_sum`, the sum of their pairs' documents over all links. Pairs have the ids `a` and
    `b` and the number of `documents` that link them.

    Texts that are null or empty, or that one of the tokenizers doesn't keep whole, have no tokens: their
    numbers are 0 and their groups an empty text. Repeated rows and null ids count like others.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((first, second))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_side, b_side = map(load_tokens, files.value)
        block = _Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = (side.ids(text) if text else None for side in (a_side, b_side))
                found = None
                if a is not None and b is not None:
                    found = align(a, b, np.cumsum(a_side.lengths[a]), np.cumsum(b_side.lengths[b]), b_side.size)
                at, number = block.number, block.add(found)
                counts = (len(a), len(b), int(found.first_group[-1]) + 1, int(found.links.sum())) if found else (0, 0, 0, 0)
                rows.append((doc_id, *counts, describe(spell_groups(found)) if found else "", at, number))
                if block.documents == BLOCK or block.entries >= ENTRIES:
                    if block.held:
                        yield _columns(block.rows(b_side.size))
                    block = _Block(block.number + 1)
            yield _columns(pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names[:8]) if rows else None)
        if block.held:
            yield _columns(block.rows(b_side.size))

    names = [f.split()[0] for f in f"{_DOCUMENT}, {_PAIR}".split(", ")]
    kinds = dict(f.split() for f in f"{_DOCUMENT}, {_PAIR}".split(", "))
    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}

    def _columns(batch: pa.RecordBatch | None) -> pa.RecordBatch:
        n = len(batch) if batch else 0
        return pa.RecordBatch.from_arrays(
            [batch.column(c).cast(arrow[kinds[c]]) if n and c in batch.schema.names else pa.nulls(n, arrow[kinds[c]]) for c in names], names=names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # Both kinds of rows are written in one pass; those of documents have no pair.
    both = materialize(rows.mapInArrow(read, f"{_DOCUMENT}, {_PAIR}"), "alignment")
    documents, postings = both.where("a is null").select(*names[:8]), both.where("a is not null").select("block", *names[8:])
    pairs = materialize(postings.groupBy("a", "b").agg(F.sum("documents").alias("documents")), "alignment")
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    scores = pairs.join(most, "a").select("a", "b", F.col("documents").alias("score"), (F.col("documents") == F.col("most")).cast("long").alias("best"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored = postings.join(scores, ["a", "b"]).select("block", "score", "best", "planes").repartition(parts, "block")
    sums = scored.sortWithinPartitions("block").mapInArrow(_sum_scores, "block long, number int, n_best long, count_sum long")
    whole = documents.join(sums, ["block", "number"], "left").drop("block", "number")
    return whole.fillna(0, ["n_best", "count_sum"]), pairs
