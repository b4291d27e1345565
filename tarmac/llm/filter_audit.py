"""How filters on documents interact, whatever order they are applied in.

Which filters a document fails decides at which step every possible order removes
it.  All these outcomes are written into one large integer, a field for each order
and step; the sum of the documents' integers then holds all removal counts at once,
and every other figure follows from them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import annotate
from tarmac.session import materialize

FILTERS = "ABCDE"
ORDERS = list(permutations(range(len(FILTERS))))
#: The filter applied by order and step.
APPLIED = np.array(ORDERS)
#: Bits of a field; it holds any count of documents, so sums never run over.
FIELD = 64
#: What the filters look for: words, distinct words and capitals in percent, and marks.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS, MARKS = 100, 80, 10, b"#$%&*|"

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Removing these leaves a byte for each code point.
FOLLOWING = bytes(range(0x80, 0xC0))
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS)


def packed(mask: int) -> int:
    """A 1 in the field of each order's first step whose filter is in ``mask``."""
    steps = ((o, next((s for s, f in enumerate(order) if mask >> f & 1), None)) for o, order in enumerate(ORDERS))
    return sum(1 << FIELD * (o * len(FILTERS) + s) for o, s in steps if s is not None)


OUTCOMES = [packed(mask) for mask in range(1 << len(FILTERS))]


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum by order and step."""
    return np.frombuffer(total.to_bytes(APPLIED.size * FIELD // 8, "little"), "<i8").reshape(APPLIED.shape)


def own_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    letters = len(text.translate(None, FOLLOWING))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS * letters) << 2 | any(m in text for m in MARKS) << 3)


def report(part: str, masks: pd.DataFrame) -> pd.DataFrame:
    """Figures of one part from its number of documents by failed filters."""
    removed, good, toxic = (unpacked(sum(int(n) * OUTCOMES[m] for m, n in zip(masks["failed"], masks[c])))
                            for c in ("n", "good", "toxic"))
    by_filter = [APPLIED == f for f in range(len(FILTERS))]
    at_first, at_last = (np.array([removed[own[:, step], step][0] for own in by_filter]) for step in (0, -1))
    over_all = np.array([removed[own].sum() for own in by_filter])
    figures = (masks["n"].sum() - removed.cumsum(1), removed, at_first[APPLIED] - removed, at_last[APPLIED],
               good, toxic, over_all[APPLIED])
    names = ["".join(FILTERS[f] for f in order) for order in ORDERS]
    return pd.DataFrame({"part": part, "filter_order": np.repeat(names, len(FILTERS)),
                         "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)),
                         **{c: f.ravel() for c, f in zip(COUNTS, figures)}})


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each step of every order, by ``part`` of the documents.

    A text fails A with under 100 words, B if under 80 % of its words are distinct, C
    with over 10 % capitals, D with a character of ``#$%&*|``, and E if a smaller
    doc_id has the same text.  ``kept`` and ``removed`` count documents after and at
    the step; ``redundant`` fail its filter but went before, ``unique_fails`` fail it
    alone, ``good_lost`` and ``toxic_lost`` are labelled so and removed here, and
    ``shapley`` is what the filter removes over all orders.

    A null text is empty and a null part the empty one.  A document without id never
    fails E nor makes others fail it.  Repeated rows count each time, and an id with
    several labels has each of them.  Without documents there are no rows.
    """
    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        return ((own_failures(text), blake2b(text, digest_size=16).digest()) for text in texts)

    judged = materialize(annotate(docs, judge, "failed int, same binary", dict.fromkeys(["doc_id", part]))
                         .select("row.doc_id", F.coalesce(F.col("row")[part].cast("string"), F.lit("")).alias("part"),
                                 "failed", "same"))
    # joined on text and id together, so a text that very many documents have is no hot key
    first = (judged.groupBy("same").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
             .withColumn("first", F.lit(True)))
    marks = (labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << FILTERS.index("E")).otherwise(0)
    masks = (judged.join(first, ["same", "doc_id"], "left").join(marks, "doc_id", "left")
             .groupBy("part", (F.col("failed") + copy).alias("failed"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("good"),
                  F.count_if(F.col("toxic") == 1).alias("toxic")))
    return masks.groupBy("part").applyInPandas(lambda key, rows: report(key[0], rows), REPORT)
