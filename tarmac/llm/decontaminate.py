"""Benchmark passages inside training documents.

Each batch of documents is a shard with an index of its own, in which the
benchmark's phrases are searched.  Only stretches of words that the benchmark
knows can match, so only those are indexed; that loses no match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import FOLDED, annotate
from tarmac.llm.fm_index import FMIndex
from tarmac.session import materialize

WINDOW = 10
#: Benchmark text that is sent to every executor at once; more takes more passes.
BLOCK_BYTES = 2_000_000
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

GAP = 1  # between stretches of indexed words; words count from 2


class Phrases:
    """The distinct windows of some benchmark items, by length, and their items."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int):
        self.words: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = [self.words.setdefault(w, len(self.words) + 2)
                     for w in (text or "").encode().translate(FOLDED).split()]
            for i in range(max(len(words) - window, 0) + 1 if words else 0):
                found[tuple(words[i:i + window])].add(item)
        by_length = defaultdict(list)
        for phrase in found:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: (np.array(p), [found[x] for x in p]) for n, p in sorted(by_length.items())}

    def search(self, texts: Iterable[bytes]) -> Iterator[tuple]:
        """Number of words, hit stretches of words, and items found, of each text."""
        numbers, ends = [], [0]
        for text in texts:
            words = text.translate(FOLDED).split()
            numbers.append(np.fromiter(map(self.words.get, words, (0,) * len(words)), np.int32, len(words)))
            ends.append(ends[-1] + len(words))
        if not numbers:
            return
        every, ends = np.concatenate(numbers), np.array(ends)
        hit = np.zeros(len(every) + 1, np.int64)
        items: dict[int, set[str]] = defaultdict(set)
        where = self.stretches(every, ends)
        if len(where):
            index = FMIndex(np.where(where >= 0, every[where], GAP))
            for length, (phrases, owners) in self.by_length.items():
                which, position = index.find(phrases)
                start = where[position]
                np.add.at(hit, start, 1)
                np.add.at(hit, start + length, -1)
                doc = np.searchsorted(ends, start, "right") - 1
                for d, k in np.unique(np.stack([doc, which], 1), axis=0).tolist():
                    items[d] |= owners[k]
        covered = np.cumsum(hit)[:-1] > 0
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            edges = np.flatnonzero(np.diff(covered[start:end].astype(np.int8), prepend=0, append=0))
            yield (int(end - start), [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                   sorted(items[i]) if i in items else [])

    def stretches(self, every: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Places of the known words in stretches as long as the shortest phrase,
        with -1 between the stretches; none goes on into the next document."""
        if not self.by_length:
            return np.empty(0, np.int64)
        known = np.concatenate([[False], every > 0, [False]])
        starts = np.union1d(np.flatnonzero(known[1:] & ~known[:-1]),
                            ends[:-1][known[1:][ends[:-1]]])
        stops = np.union1d(np.flatnonzero(~known[1:] & known[:-1]), ends[1:][known[ends[1:]]])
        long = stops - starts >= min(self.by_length)
        starts, lengths = starts[long], (stops - starts)[long] + 1
        if not len(starts):
            return np.empty(0, np.int64)
        first = np.cumsum(lengths) - lengths
        where = np.arange(lengths.sum()) + np.repeat(starts - first, lengths)
        where[first + lengths - 1] = -1
        return where


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  keep: Iterable[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``n_words``, ``spans`` and ``items`` of each whole text, beside ``row``.

    ``benchmark`` has ``item_id`` and ``text``.  A phrase is ``window`` words in a
    row, or a shorter item whole.  ``spans`` are the stretches of words that
    phrases cover, as start and exclusive end; ``items`` are the distinct ids, as
    strings, of items with a phrase in the text.  Letter case A to Z and
    punctuation do not count.  Null and empty texts have no words; items without
    an id count as one item named "".  The benchmark is sent out in blocks of
    bounded size, one narrow pass over the documents for each.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    keep = docs.columns if keep is None else list(keep)
    found = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"), "text",
                        F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = Phrases(((r["id"], r["text"]) for r in rows), window)
        more = annotate(found, phrases.search,
                        "words bigint, new_spans array<struct<start:int,end:int>>, new_items array<string>")
        more = more.select("row.row", "row.text", F.col("words").alias("n_words"),
                           F.concat("row.spans", "new_spans").alias("spans"),
                           F.array_union("row.items", "new_items").alias("items"))
        # stored, so that no task holds the phrases of several blocks
        found = materialize(more) if blocks > 1 else more
    return found.select("row", "n_words", F.expr(MERGED).alias("spans"), F.array_sort("items").alias("items"))


#: Overlapping and touching spans as one.
MERGED = """aggregate(array_sort(spans), cast(array() as array<struct<start:int,end:int>>), (done, s) ->
    if(size(done) > 0 and element_at(done, -1).end >= s.start,
       concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
              greatest(element_at(done, -1).end, s.end) as end))),
       concat(done, array(s))))"""


def cut_words(text: str | None, spans: list) -> str | None:
    """The text without the given stretches of words."""
    if not spans:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(data)]
    kept, done = [], 0
    for span in spans:
        kept.append(data[done:words[span["start"]][0]])
        done = words[span["end"] - 1][1]
    return (b"".join(kept) + data[done:]).decode()
