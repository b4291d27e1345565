"""Packing tokenized documents into training windows with little padding.

Each task keeps a fixed number of windows open.  A document goes, whole if possible,
into the window that it fills best; when it fits none, the fullest window is closed.
What the tasks leave open is merged at the end, so only there are windows short.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tarmac.llm.tokens import SINGLE_SPACE
from tarmac.session import materialize

#: Windows that a task keeps open, and the gap that is padded rather than filled by
#: cutting a document, in tokens.
OPEN_WINDOWS, SMALL_GAP = 64, 16
#: Left-over tokens that are merged in one task, about.
MERGED_TOKENS = 1 << 19
#: Words whose tokens each worker remembers.
REMEMBERED = 1_200_000
BYTES = 4  # of an id


class Piece(NamedTuple):
    """Part of a document: its ids from ``start`` on, as little-endian bytes."""
    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    def part(self, begin: int, end: int) -> Piece:
        return self._replace(start=self.start + begin, ids=self.ids[begin * BYTES:end * BYTES])

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self.part(0, at), self.part(at, self.length)

    @property
    def length(self) -> int:
        return len(self.ids) // BYTES


class Words(dict):
    """Token ids by word, made when first asked for.

    No token reaches over a single space between two words, so a text's tokens are
    those of its words, each with the space before it.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(word) < 64 and len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, *words = SINGLE_SPACE.split(text)
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def words_of(path: str) -> Words:
    """One for each worker process, which keeps it from task to task."""
    return Words(path)


class Windows:
    """A fixed number of open windows; ``place`` gives those that it closes."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.made = size, most, count()
        self.open: list[tuple[int, int, list[Piece]]] = []  # room, number, pieces; by room

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        whole = piece.length // self.size * self.size
        for begin in range(0, whole, self.size):
            yield [piece.part(begin, begin + self.size)]
        piece = piece.part(whole, piece.length)
        if not piece.length:
            return
        at = bisect_left(self.open, (piece.length,))
        if at == len(self.open) == self.most:
            room, _, pieces = self.open.pop(0)
            if room > SMALL_GAP:
                filling, piece = piece.cut(room)
                pieces.append(filling)
            yield pieces
            at = bisect_left(self.open, (piece.length,))
        room, number, pieces = self.open.pop(at) if at < len(self.open) else (self.size, next(self.made), [])
        pieces.append(piece)
        if room > piece.length:
            insort(self.open, (room - piece.length, number, pieces))
        else:
            yield pieces


def fill_up(pieces: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """Full windows from the pieces, cut where a window ends.  The last tokens go to
    windows of a power of two, which need no padding either."""
    pieces = list(pieces)
    left = sum(p.length for p in pieces)
    while left:
        room = size if left >= size else 1 << left.bit_length() - 1
        left -= room
        window = []
        while room:
            piece = pieces.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            window.append(piece)
            room -= piece.length
        yield window


def rows(window: list[Piece], number: int, keep_ids: bool = False) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield (piece.doc_id, piece.start, piece.length, crc32(piece.ids), piece.doc_tokens, number, offset,
               piece.ids if keep_ids else None)
        offset += piece.length


def pack(docs: DataFrame, size: int = 2048, end_id: int = 1, vocabulary_path: str | None = None,
         open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Where each piece of each document's tokens lies: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in that window.

    A document's tokens are those of its whole text and ``end_id``; a null or empty text
    has that alone.  Every token lies in exactly one piece.  Windows hold ``size`` tokens
    (a power of two), at most SMALL_GAP of them padding; the last ones may be shorter powers of
    two instead.  Repeated rows and null ids are documents like others.
    ``vocabulary_path`` is a ``tokenizers`` file that every executor can read, by
    default byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint, ids binary")
    arrow = to_arrow_schema(schema)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[] for _ in arrow]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, windows = words_of(path), Windows(size, open_windows)
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.ids(text.as_py()) + end
                for window in windows.place(Piece(doc_id, 0, len(ids) // BYTES, ids)):
                    found += rows(window, next(numbers))
            yield batch_of(found)
        for _, _, window in windows.open:
            yield batch_of(list(rows(window, next(numbers), keep_ids=True)))

    placed = materialize(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(place, schema))
    left = placed.where("ids is not null")
    groups = (left.agg(F.sum("length")).first()[0] or 0) // MERGED_TOKENS + 1

    def merge(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        windows, found = Windows(size, open_windows), []
        numbers = count((1 << 30) + key[0] << 32)
        pieces = pieces.sort_values(["length", "doc_id", "start", "sequence_id"], ascending=False)
        for p in pieces.itertuples():
            doc_id = None if pd.isna(p.doc_id) else p.doc_id
            for window in windows.place(Piece(doc_id, p.start, p.doc_tokens, p.ids)):
                found += rows(window, next(numbers))
        for window in fill_up((p for _, _, window in windows.open for p in window), size):
            found += rows(window, next(numbers))
        return pd.DataFrame(found, columns=schema.names).astype({"doc_id": object})

    merged = left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group")).applyInPandas(merge, schema)
    return placed.where("ids is null").unionByName(merged).drop("ids")
