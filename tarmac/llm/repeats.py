"""Passages that documents repeat, to the byte.

A string of LENGTH bytes that starts in two places is a repeat.  Suffixes are
compared as in a suffix array that is built by refining buckets: strings with the
same first bytes share a bucket, and the buckets that lie further on in the text
tell its members apart, over twice the length each time.

Over a large corpus only every seventieth suffix or so is needed to find the
buckets with more than one member: of all GRAM-byte strings in a window the one
with the lowest hash is its anchor, and equal windows have equal anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.documents import annotate
from tarmac.session import materialize, work_dir

LENGTH, GRAM = 200, 64
#: Places that an anchor can have in its window, less one.
REACH = LENGTH - GRAM
#: Bytes that are hashed in one go, so that they stay in the processor's cache;
#: bits of a position within them; bytes that one task refines, and that may meet
#: there around one string.
CHUNK, POSITION_BITS, TASK_BYTES, CORE_BYTES = 1 << 17, 30, 4_000_000, 1_000_000

RANDOM = np.random.default_rng(11)
BYTES = RANDOM.integers(1, 1 << 63, 256, np.uint64)
FACTORS = RANDOM.integers(1, 1 << 62, 12, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTORS[10]
    return x ^ (x >> np.uint64(29))


def anchors(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its anchors' bucket, context and place.

    An anchor stands for the windows that have it; ``context`` is a hash of all
    their bytes.  A place holds the first window's start, how many windows follow
    each other, and how far the anchor is from that start, 8 bits each of the last two.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    hashed, n, grams = BYTES[data], 1, None
    for factor in FACTORS[:7]:
        hashed, n = hashed[:-n] * factor + hashed[n:], 2 * n
        if n == GRAM:
            grams = mixed(hashed)
    windows = mixed(hashed[:n - LENGTH] * FACTORS[7] + hashed[LENGTH - n:])
    place = np.uint64((1 << POSITION_BITS) - 1)
    lowest, n = (grams & ~place) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * n <= REACH + 1:
        lowest, n = np.minimum(lowest[:-n], lowest[n:]), 2 * n
    rest = REACH + 1 - n
    anchor = (np.minimum(lowest[:-rest], lowest[rest:]) & place).astype(np.int64)
    found = []
    for start, end in zip(ends - [len(t) for t in texts], ends):
        own = anchor[start:max(start, end - LENGTH + 1)]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        many = np.diff(first, append=len(own))
        at, away = own[first], own[first] - start - first
        context = mixed(mixed(windows[start + first] * FACTORS[8] + windows[start + first + many - 1])
                        + (many << 8 | away).astype(np.uint64))
        found.append((grams[at].view(np.int64), context.view(np.int64), first << 16 | many << 8 | away))
    return found


def anchor_rows(texts: Iterable[bytes]) -> Iterator[tuple]:
    def done(chunk: list[bytes]) -> Iterator[tuple]:
        long = [t for t in chunk if len(t) >= LENGTH]
        found = iter(anchors(long) if long else [])
        return (tuple(next(found)) if len(t) >= LENGTH else ([], [], []) for t in chunk)

    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= CHUNK:
            yield from done(chunk)
            chunk, size = [], 0
    yield from done(chunk)


def repeated_starts(data: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Starts among ``whole`` of LENGTH-byte strings that start there twice or more.

    Buckets begin with 8 bytes.  A string alone in its bucket drops out, and with it
    every string that would look there for its next bucket.
    """
    def refine(key: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, own, size = np.unique(key, return_inverse=True, return_counts=True)
        several = size[own] > 1
        bucket = np.full(len(data), -1)
        bucket[at[several]] = own[several]
        return bucket, at[several]

    first = np.lib.stride_tricks.sliding_window_view(data, 8)
    bucket, at = refine(np.ascontiguousarray(first).view(np.uint64).ravel(), np.arange(len(first)))
    length = 8
    while length < LENGTH:
        step = min(length, LENGTH - length)
        if length + step == LENGTH:
            at = at[whole[at]]
        at = at[at + step < len(data)]
        at = at[bucket[at + step] >= 0]
        bucket, at = refine(bucket[at] * len(data) + bucket[at + step], at)
        length += step
    return at


def covered(starts: list[tuple[int, int]], size: int) -> np.ndarray:
    """Which bytes lie in windows that start in the given ranges."""
    change = np.zeros(size + 1, np.int64)
    for first, last in starts:
        change[first] += 1
        change[last + LENGTH] -= 1
    return np.cumsum(change)[:-1] > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of each document.

    Every byte inside a 200-byte string that also starts elsewhere, in the same
    document or another, is removed; there is no first copy that stays.  Null texts
    are empty; shorter texts stay whole; equal rows are documents that repeat each
    other.  See ``repeated_ranges`` for the removed stretches.
    """
    ranges = repeated_ranges(docs)

    def cut(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in texts:
            places, text = text.split(b"\n", 1)
            pairs = np.array(places.split(), np.int64).reshape(-1, 2).tolist()
            gone = covered(pairs, len(text))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            yield int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), \
                hashlib.sha256(kept).hexdigest()

    marked = ranges.select("row_key", F.concat_ws("\n", F.array_join("starts", " "), "text").alias("text"))
    changed = (annotate(marked, cut, "n_removed bigint, n_spans bigint, kept_sha256 string", ["row_key"])
               .select("row.row_key", "n_removed", "n_spans", F.col("kept_sha256").alias("rest"))
               .groupBy("row_key").agg(F.max("n_removed").alias("n_removed"), F.max("n_spans").alias("n_spans"),
                                       F.max("rest").alias("rest")))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return whole.join(changed, "row_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("rest", "sha256").alias("kept_sha256"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``row_key``, ``text`` and ``starts`` of the documents that may hold repeats.

    ``starts`` are the first and last start, in pairs, of runs of repeated windows.
    """
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = (annotate(keyed, anchor_rows, "bucket array<bigint>, context array<bigint>, place array<bigint>",
                      ["row_key"])
             .select("row.row_key", F.explode(F.arrays_zip("bucket", "context", "place")).alias("a"))
             .select("row_key", "a.*"))
    # Finding the anchors again costs less than storing them all.  The counts are
    # stored, so that Spark can split the joins where a bucket is hot.
    several = materialize(
        found.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("context").alias("low"), F.max("context").alias("high"))
        .where("n > 1").select("bucket", (F.col("low") == F.col("high")).alias("alike")))
    shared = materialize(found.join(several, "bucket"))
    contexts = materialize(
        shared.where("not alike").groupBy("bucket", "context")
        .agg(F.count("*").alias("n"), F.min(F.hash("row_key", "place")).alias("shown")))
    marked = shared.join(contexts, ["bucket", "context"], "left")
    per_text = marked.groupBy("row_key").agg(F.collect_set(F.struct(
        "place", (F.col("alike") | (F.col("n") > 1)).alias("whole"),
        (~F.col("alike") & ((F.col("n") == 1) | (F.col("shown") == F.hash("row_key", "place")))).alias("open")))
        .alias("anchors"))
    path = work_dir(docs.sparkSession, "repeats")
    keyed.join(per_text, "row_key").write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    whole = F.transform(F.filter("anchors", lambda a: a["whole"]), first_and_last)
    open_ranges = refine_open(texts).groupBy("row_key").agg(F.collect_set("starts").alias("more"))
    return (texts.join(open_ranges, "row_key", "left")
            .select("row_key", "text", F.flatten(F.concat(whole, F.coalesce("more", F.array()))).alias("starts"))
            .where(F.size("starts") > 0))


def first_and_last(anchor):
    first = F.shiftright(anchor["place"], 16)
    return F.array(first, first + F.shiftright(anchor["place"], 8).bitwiseAND(F.lit(255)) - 1)


def refine_open(texts: DataFrame) -> DataFrame:
    """Repeated starts around anchors that are shared while not all around is.

    The windows of an anchor are dealt by the longest string that half of them have
    in common, so that a phrase in many documents brings together only those that
    also go on alike.  Where even that string is in too many places for one task,
    the windows around it are counted by their hashes instead.
    """
    def parts(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in texts:
            places, text = text.split(b"\n", 1)
            rows = []
            for place in map(int, places.split()):
                first, many, away = place >> 16, place >> 8 & 255, place & 255
                at, stop = first + away, first + many
                middle = min(max(first, at - REACH // 2 + 1), stop)
                for a, b, core in ((first, middle, text[at - REACH // 2:at + GRAM]),
                                   (middle, stop, text[at:at + LENGTH - REACH // 2 + 1])):
                    if a < b:
                        rows.append((xxh3_64_intdigest(core) >> 1, a, text[a:b - 1 + LENGTH]))
            yield (rows,)

    opened = F.transform(F.filter("anchors", lambda a: a["open"]), lambda a: a["place"])
    marked = (texts.where(F.exists("anchors", lambda a: a["open"]))
              .select("row_key", F.concat_ws("\n", F.array_join(opened, " "), "text").alias("text")))
    rows = materialize(annotate(marked, parts, "part array<struct<core:bigint,start:bigint,data:binary>>", ["row_key"])
                       .select("row.row_key", F.explode("part").alias("p")).select("row_key", "p.*"))
    size = rows.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    common = F.broadcast(materialize(rows.groupBy("core").agg(F.sum(F.octet_length("data")).alias("size"))
                                     .where(F.col("size") > CORE_BYTES).select("core")))

    def refine(rows: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        sizes = rows["data"].map(len).to_numpy()
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(rows)), sizes)
        whole = np.arange(len(data)) + LENGTH <= (begin + sizes)[owner]
        at = repeated_starts(data, whole)
        run = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
        last = np.append(run[1:], len(at))[:len(run)] - 1
        own = owner[at[run]]
        shift = rows["start"].to_numpy()[own] - begin[own]
        starts = list(np.stack([at[run] + shift, at[last] + shift], 1))
        return pd.DataFrame({"row_key": rows["row_key"].to_numpy()[own], "starts": pd.Series(starts, dtype=object)})

    gathered = (rows.join(common, "core", "left_anti")
                .groupBy(F.pmod("core", F.lit(size // TASK_BYTES + 1)).alias("task"))
                .applyInPandas(refine, "row_key bigint, starts array<bigint>"))
    return gathered.union(counted_starts(rows.join(common, "core", "left_semi")))


def counted_starts(rows: DataFrame) -> DataFrame:
    """Repeated starts in the stretches ``data``, by a 128-bit hash of each window."""
    def window(i):
        return F.struct((F.col("start") + i).alias("at"),
                        F.unhex(F.md5(F.substring("data", i + 1, F.lit(LENGTH)))).alias("digest"))

    each = F.transform(F.sequence(F.lit(0), F.octet_length("data") - LENGTH), window)
    windows = rows.select("row_key", F.explode(each).alias("w")).select("row_key", "w.*")
    # Stored, so that Spark can split the join where a window is hot.
    several = materialize(windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"))
    return windows.join(several, "digest").select("row_key", F.array("at", "at").alias("starts"))
