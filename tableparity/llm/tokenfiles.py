"""Token ids in flat binary files that training jobs map into memory.

A folder holds one set of files for each partition of the documents, in ascending order of their ids:

- `.ids`: the token ids of all its documents, one after the other, as unsigned integers of 16 bits, or 32 if the
  vocabulary needs them;
- `.offsets`: where each document starts in it, and its end, as 64-bit integers;
- `.docs`: the documents' own ids as 64-bit integers; documents without one come last and have 0.

`index.json` lists the files with the number of the first document and token in each. These bases are
prefix sums of the partitions' totals, so no partition waits for another. All numbers are little-endian.

The folder can be local to all machines or lie in any store that Arrow can open; only local files are mapped.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableparity.llm.tokens import encoder, pack_ids

INDEX = "index.json"
#: Documents, and bytes of their ids, that a task hands on at a time when it reads.
ROWS, BYTES = 5000, 1 << 26


def _write_part(folder: str, name: str, width: str, rows: Iterator[tuple[int | None, np.ndarray]]) -> tuple[int, int, int]:
    """Write one set of files; the number of documents, of those without id, and of tokens."""
    store, path = fs.FileSystem.from_uri(folder)
    streams = [store.open_output_stream(f"{path}/{name}.{kind}", buffer_size=1 << 20) for kind in ("ids", "offsets", "docs")]
    documents = nameless = tokens = 0
    ids, offsets, docs = streams
    offsets.write(np.array([0], "<i8").tobytes())
    for doc_id, values in rows:
        ids.write(values.astype(width).tobytes())
        documents, nameless, tokens = documents + 1, nameless + (doc_id is None), tokens + len(values)
        offsets.write(np.array([tokens], "<i8").tobytes())
        docs.write(np.array([doc_id or 0], "<i8").tobytes())
    for stream in streams:
        stream.close()
    return documents, nameless, tokens


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Write the token ids of `docs` (doc_id, text), each document ended by `end_id`, to a new folder.

    A null text is empty and gives `end_id` alone. Rows with the same id are all written, side by side; null ids
    come last. A table without rows gives an index without files.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    width = "<u2" if max(encoder(definition).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    end = pack_ids([end_id])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encode = TaskContext.get().partitionId(), encoder(shared.value).encode
        rows = ((doc_id, np.frombuffer(encode(text or "") + end, "<u4"))
                for batch in batches for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        # A task that is run again writes files of its own; the index names those of the run that was counted.
        name = f"part-{part:05d}-{uuid.uuid4().hex[:12]}"
        totals = _write_part(folder, name, width, rows)
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "name", "documents", "nameless", "tokens"), (part, name, *totals), strict=True))])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The text's hash splits up an id that very many rows share.
    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    written = placed.mapInArrow(write, "part long, name string, documents long, nameless long, tokens long").collect()
    files = [r.asDict() for r in sorted(written) if r.documents]
    for total, first in (("documents", "first_document"), ("tokens", "first_token")):
        for file, base in zip(files, accumulate((f[total] for f in files), initial=0), strict=False):
            file[first] = base
    with store.open_output_stream(f"{path}/{INDEX}") as out:
        out.write(json.dumps({"width": width, "end_id": end_id, "files": files}).encode())


class TokenFiles:
    """The documents of a folder in their order, read as they are asked for."""

    def __init__(self, folder: str):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        with self.store.open_input_stream(f"{self.path}/{INDEX}") as index:
            self.index = json.loads(index.read())
        self.files = self.index["files"]
        self.documents = sum(f["documents"] for f in self.files)
        self.tokens = sum(f["tokens"] for f in self.files)

    def array(self, file: int, kind: str) -> np.ndarray:
        """One of the arrays of a set of files: `ids`, `offsets` or `docs`."""
        path, width = f"{self.path}/{self.files[file]['name']}.{kind}", self.index["width"] if kind == "ids" else "<i8"
        if isinstance(self.store, fs.LocalFileSystem):
            return np.memmap(path, width, "r")
        with self.store.open_input_file(path) as stream:
            return np.frombuffer(stream.read(), width)

    def __getitem__(self, number: int) -> np.ndarray:
        """The ids of a document by its number from 0."""
        if not 0 <= number < self.documents:
            raise IndexError(number)
        file = bisect_right(self.files, number, key=lambda f: f["first_document"]) - 1
        start, end = self.array(file, "offsets")[number - self.files[file]["first_document"] :][:2]
        return self.array(file, "ids")[start:end]

    def window(self, start: int, length: int) -> np.ndarray:
        """`length` ids from the place `start` in the row of all documents' ids, or as many as there are."""
        pieces = [np.zeros(0, self.index["width"])]
        file = bisect_right(self.files, start, key=lambda f: f["first_token"]) - 1
        while length > 0 and 0 <= file < len(self.files):
            at = start - self.files[file]["first_token"]
            pieces.append(self.array(file, "ids")[at : at + length])
            start, length, file = start + len(pieces[-1]), length - len(pieces[-1]), file + 1
        return np.concatenate(pieces)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: doc_id, the place `start` among all ids, and `ids` as unsigned 32-bit integers."""
    files = len(TokenFiles(folder).files)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TokenFiles(folder)
        for file in (i for batch in batches for i in batch.column("id").to_pylist()):
            ids, offsets, docs = (source.array(file, kind) for kind in ("ids", "offsets", "docs"))
            about, at = source.files[file], 0
            named = len(docs) - about["nameless"]
            while at < len(docs):
                end = min(len(docs), at + ROWS, max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES // 4, "right")) - 1))
                places = offsets[at : end + 1]
                raw = pa.py_buffer(ids[places[0] : places[-1]].astype("<u4"))
                limits = pa.py_buffer(((places - places[0]) * 4).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[at:end], mask=np.arange(at, end) >= named), pa.array(places[:-1] + about["first_token"]),
                     pa.Array.from_buffers(pa.large_binary(), end - at, [None, limits, raw]).cast(pa.binary())],
                    names=["doc_id", "start", "ids"])
                at = end

    return spark.range(0, files, 1, max(1, files)).mapInArrow(read, "doc_id long, start long, ids binary")
