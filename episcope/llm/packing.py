"""Packing of tokenised documents into training sequences of fixed length.

Bounded-space online packing: each partition keeps a fixed number of open
windows.  A document goes into the open window that it fills best.  When none
has room, the fullest is filled up with the document's first tokens and
emitted.  What is open at the end of the partition is merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.llm.common import table
from episcope.llm.tokens import token_ids

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class Windows:
    """The open windows of one partition; `closed` collects finished pieces."""

    def __init__(self, size: int, n_open: int, first_id: int) -> None:
        self.size, self.n_open, self.next_id = size, n_open, first_id
        self.open: list[tuple[int, list]] = []
        self.closed: list[tuple] = []

    def emit(self, pieces: list) -> None:
        """Close a sequence of (doc_id, start, ids, doc_tokens) pieces."""
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.closed.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a whole document."""
        total, start = len(ids), 0
        while total - start >= self.size:
            self.emit([(doc_id, start, ids[start:start + self.size], total)])
            start += self.size
        while start < total:
            rest = total - start
            fits = [i for i, (fill, _) in enumerate(self.open) if fill + rest <= self.size]
            if fits:
                fill, pieces = self.open.pop(max(fits, key=lambda i: self.open[i][0]))
            elif len(self.open) < self.n_open:
                fill, pieces = 0, []
            else:
                fill, pieces = self.open.pop(max(range(len(self.open)), key=lambda i: self.open[i][0]))
            end = min(total, start + self.size - fill)
            pieces.append((doc_id, start, ids[start:end], total))
            fill, start = fill + end - start, end
            if fill == self.size:
                self.emit(pieces)
            else:
                self.open.append((fill, pieces))

    def merge(self) -> None:
        """Join the open windows into full sequences; cut the last rest at powers of two."""
        left = [piece for _, pieces in self.open for piece in pieces]
        n = sum(len(piece[2]) for piece in left)
        self.open = []
        while n:
            room = self.size if n >= self.size else 1 << (n.bit_length() - 1)
            n -= room
            pieces = []
            while room:
                doc_id, start, ids, total = left.pop(0)
                pieces.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    left.insert(0, (doc_id, start + room, ids[room:], total))
                room -= len(pieces[-1][2])
            self.emit(pieces)

    def take(self) -> pa.RecordBatch:
        """The pieces closed since the last call."""
        columns = list(zip(*self.closed)) or [()] * 7
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        self.closed = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 2048, n_open: int = 64,
         end_id: int = 1, order: str | None = None) -> DataFrame:
    """Pieces of documents, each with its place in a training sequence.

    A document is its byte-level BPE ids and ``end_id``; null or empty text is
    ``end_id`` alone.  Each id is in exactly one piece: ``start`` and
    ``length`` say which ids of the document, ``ids`` holds them as
    little-endian 32-bit integers, ``sequence_id`` and ``offset`` say where
    they stand.  Sequences hold ``size`` ids.  Only the last few of a partition
    are shorter, and those have a power of two, so nothing is padded.

    One pass without a shuffle: a task holds ``n_open`` windows at most, and a
    repeated task gives the same sequences.  Repeated rows are packed each.
    ``order`` names a column by which the documents are sorted first, over all
    partitions; the sequence ids then rise with it.
    """
    if order:
        docs = docs.orderBy(order, "doc_id", F.xxhash64("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, n_open, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                windows.add(doc_id.as_py(), np.array([*token_ids(text.as_py() or "", tokenizer_dir), end_id], "<u4"))
                if len(windows.closed) >= 1000:
                    yield windows.take()
        windows.merge()
        yield windows.take()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with the checksum of its ids and its place."""
    return pack(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
