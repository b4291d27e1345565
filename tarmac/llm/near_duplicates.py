"""Groups of documents that have nearly the same words.

Documents are posted under coordinates of their MinHash signatures.  Two similar
ones agree in many coordinates, so they must meet under one of each document's
rarest; how many rarest are enough follows from the agreement that is asked for.
Where documents meet, the coordinates they share are counted, and only those with
enough of them are linked.  What such links connect is then compared exactly, on the
full sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tarmac.llm.documents import annotate
from tarmac.session import materialize

COORDINATES = 48
#: Chance at which a pair just similar enough may agree in too few coordinates.
MISS = 1e-6
#: Sets, and shingles in them, that a block of documents to compare has at most on average.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 21
#: Sets in a block where only coordinates are counted, and in a task with many small groups.
MEETING_SETS, TASK_SETS = 4096, 1 << 15

RANDOM = np.random.default_rng(7)
FACTORS = RANDOM.integers(1 << 62, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = RANDOM.integers(1 << 62, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Distinct hashed runs of so many words; a shorter text is one run."""
    split = text.lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    words = min(words, len(hashed))
    runs = np.full(len(hashed) - words + 1, words, np.uint64)
    for i in range(words):
        runs += hashed[i:i + len(runs)] * PLACES[i]
    runs = (runs ^ (runs >> np.uint64(31))) * MIX
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(hashed: np.ndarray) -> np.ndarray:
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(hashed), 4096):
        lowest = np.minimum(lowest, (hashed[i:i + 4096, None] * FACTORS).min(0))
    return lowest


def posts(signed: np.ndarray) -> np.ndarray:
    """A hash of each coordinate's number and value."""
    mixed = (signed + np.arange(1, COORDINATES + 1, dtype=np.uint64) * PLACES[1]) * MIX
    return (mixed ^ (mixed >> np.uint64(32))) * PLACES[2]


def agreements(similarity: float) -> int:
    """Coordinates in which similar documents agree, but for a chance of MISS."""
    below, least = 0.0, 0
    while True:
        below += comb(COORDINATES, least) * similarity ** least * (1 - similarity) ** (COORDINATES - least)
        if below > MISS:
            return max(least, 1)
        least += 1


def connected(links: np.ndarray) -> np.ndarray:
    """The first member of each one's component, from a symmetric table of links."""
    label = np.arange(len(links))
    while True:
        lower = np.where(links, label, len(links)).min(1)
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def similar(sets: list[np.ndarray], percent: int, least: int) -> np.ndarray:
    """Which sets are similar: their signatures agree in ``least`` coordinates or
    more, and intersection over union reaches ``percent`` on the full sets."""
    signatures = np.stack([signature(s) for s in sets])
    agree = np.zeros((len(sets), len(sets)), np.int16)
    for column in signatures.T:
        agree += column[:, None] == column
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(shared.sum()), 8192):
        inside = (column >= first) & (column < first + 8192)
        member = np.zeros((len(sets), min(8192, int(shared.sum()) - first)), np.float32)
        member[owner[inside], column[inside] - first] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes - common
    return (agree >= least) & (100 * common >= percent * union)


def joined(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The first member of each one's component, from links between ``a`` and ``b``."""
    label = np.arange(size)
    while True:
        lower = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, lower)
        np.minimum.at(label, b, lower)
        label = label[label]
        if (label == before).all():
            return label


def agreeing(group: np.ndarray, digests: np.ndarray, least: int) -> np.ndarray:
    """The first member of each one's component, where those of one group are linked that
    agree in ``least`` coordinates or more.  Groups must be in order.

    Every row is compared with the next of its group, then with the next but one and so
    on, for all groups at once; rows that are connected already are not compared again.
    """
    label, at, step = np.arange(len(group)), np.arange(len(group)), 0
    while len(at):
        step += 1
        at = at[at + step < len(group)]
        at = at[group[at] == group[at + step]]
        apart = at[label[at] != label[at + step]]
        a = apart[(digests[apart] == digests[apart + step]).sum(1) >= least]
        if len(a):
            label = joined(np.concatenate([a, np.arange(len(label))]), np.concatenate([a + step, label]), len(label))
    return label


def connected_sets(members: DataFrame) -> DataFrame:
    """``root`` of each set (``f1``) that shares a ``group``: one set for all that
    it can reach from group to group.

    Each round merges a set into the lowest one that it shares a group with.  Sets
    that share none any more are done, so the rounds soon have little to read.
    """
    steps = []
    while True:
        shared = (members.groupBy("group").agg(F.min("f1").alias("low"), F.max("f1").alias("high"))
                  .where("low < high").drop("high"))
        step = materialize(members.join(shared, "group").groupBy("f1").agg(F.min("low").alias("root")))
        steps.append(step)
        if step.isEmpty():
            break
        members = materialize(members.join(step, "f1").select(F.col("root").alias("f1"), "group").distinct())
    found = steps.pop()
    while steps:
        after = found.select(F.col("f1").alias("root"), F.col("root").alias("next"))
        found = steps.pop().join(after, "root", "left").select("f1", F.coalesce("next", "root").alias("root"))
    return materialize(found)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``component_key``
    of each document.

    Two documents are linked if their sets of ``words``-word shingles (A to Z in
    lower case) have an intersection of ``percent`` % of their union or more;
    ``component_id`` is the smallest doc_id of all that links connect.  Texts
    without words are linked with nothing.  Null ids count only where a
    component has no other.  ``row_key`` (``xxhash64`` of doc_id and text) tells
    apart rows that share an id, and ``component_key`` is that of the component's
    first row; equal rows are alike.
    """
    least = agreements(percent / 100)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    def sign(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in texts:
            found = shingles(text, words)
            if not len(found):
                yield 0, 0, 0, []
                continue
            f1, f2 = (found * MIX).sum(dtype=np.uint64), np.bitwise_xor.reduce(found * PLACES[0])
            yield (len(found), int(f1.view(np.int64)), int(f2.view(np.int64)),
                   posts(signature(found)).view(np.int64).tolist())

    signed = materialize(annotate(keyed, sign, "n_shingles bigint, f1 bigint, f2 bigint, posts array<bigint>",
                                  ["doc_id", "row_key"]).select("row.*", "n_shingles", "f1", "f2", "posts"))
    if not signed.groupBy("row_key").count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["row_key"])  # else every repeat of a row would be compared
    first_row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = materialize(signed.where("n_shingles > 0").groupBy("f1", "f2").agg(
        F.min(first_row).alias("label"), F.first("n_shingles").alias("n_shingles"), F.first("posts").alias("posts")))
    families = connected_sets(materialize(meetings(sets, least))).withColumnRenamed("root", "family")
    linked = connected_sets(materialize(compare(keyed, sets, families, words, percent, least)))
    labels = sets.select("f1", "f2", "label").join(linked, "f1", "left")
    smallest = labels.where("root is not null").groupBy("root").agg(F.min("label").alias("smallest"))
    components = (labels.join(smallest, "root", "left")
                  .select("f1", "f2", F.coalesce("smallest", "label").alias("first")))
    return (signed.drop("posts").join(components, ["f1", "f2"], "left")
            .withColumn("first", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(first_row))
            .select("doc_id", "row_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
                    F.col("first.row_key").alias("component_key")))


def meetings(sets: DataFrame, least: int) -> DataFrame:
    """Sets that agree in ``least`` coordinates or more, as ``group`` of connected ones.

    Only posts that several sets have count.  In an order that all sets share,
    here by frequency, two sets with ``least`` common posts have one among all but
    their last ``least - 1``.  Under each such post, coordinates are counted by one byte
    of each, which misses no agreement.  A post that very many sets have is dealt to
    blocks, and every two of them meet in a task.
    """
    exploded = sets.select("f1", F.explode("posts").alias("group"))
    common = exploded.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (exploded.join(common, "group").groupBy("f1")
               .agg(F.array_sort(F.collect_list(F.struct("n", "group"))).alias("shared"))
               .where(F.size("shared") >= least))
    digest = F.transform("posts", lambda p: F.shiftright(p, 56).cast("tinyint"))
    met = materialize(
        ordered.join(sets.select("f1", digest.alias("digest")), "f1")
        .select("f1", "digest", F.explode(F.slice("shared", F.lit(1), F.size("shared") - (least - 1))).alias("p"))
        .select("f1", "digest", "p.group", F.ceil(F.col("p.n") / MEETING_SETS).alias("blocks")))
    small = met.where("blocks = 1").count() // TASK_SETS + 1
    block = F.pmod(F.xxhash64("f1"), F.col("blocks"))
    pair = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    dealt = (met.withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .where("blocks = 1 or other != own")
             .select("f1", "digest", "group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(small)))
                     .otherwise(pair).alias("task")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("group", ignore_index=True)
        first = agreeing(rows["group"].to_numpy(), np.stack(rows["digest"]), least)
        several = np.bincount(first, minlength=len(first))[first] > 1
        return pd.DataFrame({"f1": rows["f1"], "group": rows["f1"].to_numpy()[first]})[several].drop_duplicates()

    return dealt.groupBy("task").applyInPandas(link, "f1 bigint, group bigint").distinct()


def compare(keyed: DataFrame, sets: DataFrame, families: DataFrame, words: int, percent: int,
            least: int) -> DataFrame:
    """Links within families, as groups of sets that are connected.

    Small families are compared many at a time.  A large one is dealt to blocks by
    hash and every two of its blocks meet in a task of their own, so that no task
    holds more than two; what comes out is a component for each set, not pairs.
    """
    def blocks(n_sets: Column, n_shingles: Column) -> Column:
        return F.greatest(F.ceil(n_sets / BLOCK_SETS), F.ceil(n_shingles / BLOCK_SHINGLES))

    known = families.join(sets.select("f1", "n_shingles", F.col("label.row_key").alias("shown")), "f1")
    sizes = (known.groupBy(F.col("family").alias("counted"))
             .agg(blocks(F.count("*"), F.sum("n_shingles")).alias("blocks")))
    tasks = materialize(known.join(sizes, F.col("family") == F.col("counted")).drop("counted")
                        .withColumn("own", F.pmod(F.xxhash64("f1"), F.col("blocks")))
                        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
                        .where("blocks = 1 or other != own"))
    small = tasks.where("blocks = 1").agg(blocks(F.count("*"), F.sum("n_shingles"))).first()[0] or 1
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(small))).otherwise(
        F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))

    def cut(texts: Iterable[bytes]) -> Iterator[tuple]:
        return ((shingles(text, words).tobytes(),) for text in texts)

    full = keyed.join(tasks.withColumn("task", task), keyed["row_key"] == F.col("shown"))
    cut_up = annotate(full, cut, "shingles binary", ["task", "family", "f1"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.drop_duplicates("f1").groupby("family", dropna=False):
            first = connected(similar([np.frombuffer(s, np.uint64) for s in family["shingles"]], percent, least))
            several = np.bincount(first, minlength=len(first))[first] > 1
            root = family["f1"].to_numpy()[first] ^ family["task"].to_numpy()
            found.append(family.assign(group=root)[several])
        return pd.concat(found)[["f1", "group"]]

    return cut_up.select("row.*", "shingles").groupBy("task").applyInPandas(link, "f1 bigint, group bigint")
