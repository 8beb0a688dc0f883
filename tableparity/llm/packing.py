"""Pack documents into fixed-length token sequences: concatenate everything, then cut.

Two passes of prefix sums give every token its place in one long row. The first pass tokenizes the
documents, numbers the tokens within each partition, and writes both down. The partition totals
(one number for each partition) are summed up on the driver. The second pass adds a partition's offset to its
documents' starts and cuts them at multiples of the sequence length. No row moves between
partitions, so a hot source or a very long document changes nothing, and only the very last
sequence can be short.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableparity.llm.tokens import encoder, pack_ids
from tableparity.session import materialize

SEQUENCE_LENGTH = 4096

_PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces that `docs` (doc_id, text) are cut into, one row each.

    Every document's ids, followed by `end_id`, fill sequences of `length` tokens without gaps.
    A piece holds `length` ids (`ids`: little-endian unsigned 32-bit integers) of its document from
    `start`, and lies at `offset` in sequence `sequence_id`. A null text is empty and gives `end_id`
    alone. Repeated rows and null ids are packed like any others; an empty table gives no pieces.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = pack_ids([end_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value).encode
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode(text or "") + end for text in batch.column("text").to_pylist()]
            starts = list(accumulate((len(x) // 4 for x in ids), initial=at))
            at = starts.pop()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(ids, pa.binary())],
                names=["doc_id", "part", "before", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tokens = materialize(rows.mapInArrow(tokenize, "doc_id long, part int, before long, ids binary"), "packing")
    ends = tokens.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n"))
    totals = sorted(ends.collect())
    offsets = dict(zip([t.part for t in totals], accumulate((t.n for t in totals), initial=0), strict=False))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, part, before, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n, first = len(ids) // 4, offsets[part] + before
                cuts = [0, *range(length - first % length, n, length), n]
                for start, stop in zip(cuts, cuts[1:], strict=False):
                    pieces.append((doc_id, start, stop - start, n, *divmod(first + start, length), ids[4 * start : 4 * stop]))
            columns = list(zip(*pieces, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return tokens.select("doc_id", "part", "before", "ids").mapInArrow(cut, _PIECES)
