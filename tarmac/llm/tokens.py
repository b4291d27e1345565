"""Exact token counts of a byte-level byte-pair vocabulary, without token ids.

A token count needs no token: a piece of text starts as one symbol for each
byte, and every merge makes one symbol fewer.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import annotate

#: How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts of so many pieces, and of so many words, are remembered in each worker.
REMEMBERED = 600_000
#: More than the largest symbol, and a symbol that is in no pair.
PAIR = 1 << 20
GONE = -(1 << 40)
SINGLE_SPACE = re.compile(r" (?<=\S )(?=\S)")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is printable Latin-1, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def count_symbols(symbols: list[int], ranks: dict[int, int], made: list[int]) -> int:
    """Symbols left when no adjacent pair can merge.

    ``ranks`` has the rank of each pair that can, ``made`` the symbol by rank.
    The heap gives the pair of lowest rank, leftmost first; a linked list holds
    the neighbours.  A merge makes at most two new pairs, and pairs that are out
    of date are skipped when they come up, so n symbols take n log n.
    """
    n = count = len(symbols)
    get, push, pop = ranks.get, heapq.heappush, heapq.heappop
    heap = [rank * n + i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if (rank := get(a * PAIR + b)) is not None]
    heapq.heapify(heap)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    while heap:
        rank, i = divmod(pop(heap), n)
        j = right[i]
        if j == n or get(symbols[i] * PAIR + symbols[j]) != rank:
            continue
        symbol = symbols[i] = made[rank]
        symbols[j] = GONE
        count -= 1
        right[i] = after = right[j]
        if after < n:
            left[after] = i
            if (rank := get(symbol * PAIR + symbols[after])) is not None:
                push(heap, rank * n + i)
        if (before := left[i]) >= 0 and (rank := get(symbols[before] * PAIR + symbol)) is not None:
            push(heap, rank * n + before)
    return count


class Vocabulary:
    """A byte-level ``tokenizers`` file, and what it made of pieces seen before."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {ids[a] * PAIR + ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.first = {byte: ids[shown] for shown, byte in byte_symbols().items()}
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None
        self.findall = regex.compile(PIECES).findall
        self.pieces = Remembered(lambda piece: count_symbols(
            [self.first[b] for b in piece.encode()], self.ranks, self.made))
        self.words = Remembered(lambda word: self.count_run(" " + word))

    def count_run(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.findall(text)))

    def count(self, text: str) -> int:
        """Special strings inside a text are one token each.

        No piece goes on past a single space between two words, so the words
        after the first can be looked up whole.
        """
        runs = self.special.split(text) if self.special else [text]
        count = len(runs) - 1
        for run in runs:
            first, *words = SINGLE_SPACE.split(run)
            count += self.count_run(first) + sum(map(self.words.__getitem__, words))
        return count


class Remembered(dict):
    """Counts by string, made when first asked for; long strings are not kept."""

    def __init__(self, count):
        super().__init__()
        self.make = count

    def __missing__(self, key: str) -> int:
        count = self.make(key)
        if len(key) < 64 and len(self) < REMEMBERED:
            self[key] = count
        return count


@lru_cache(maxsize=2)
def vocabulary_at(path: str) -> Vocabulary:
    """One for each worker process, which keeps it from task to task."""
    return Vocabulary(path)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None, limit: int = 1024,
                 keep: Iterable[str] | None = None) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)
    of each whole text, beside ``row``.

    ``vocabulary_path`` is that of a byte-level vocabulary that every executor
    can read; by default byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    A null or empty text has no tokens; repeated rows count alike.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        vocabulary = vocabulary_at(path)
        for text in texts:
            yield len(text), vocabulary.count(text.decode())

    return (annotate(docs, judge, "n_bytes bigint, n_tokens bigint", keep)
            .withColumn("over_limit", F.col("n_tokens") > limit))
