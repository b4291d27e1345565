"""Toxicity of documents by a factorization machine over hashed terms.

A linear model adds up what each term says.  The machine also has a short vector
for each term, whose products tell what two terms say together: a word that is
harmless alone can be an insult beside the name of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import FOLDED, annotate, bounded_sample

BUCKETS = 1 << 22
#: Bytes of the beginnings of longer words that are terms too.
STEMS = (5, 6, 7, 8)
#: Labelled documents the model is fitted to, at most; and terms it has weights for
#: because of what they say alone, and as many again because of what they say in pairs.
TRAINING_DOCUMENTS, TERMS = 10_000, 1024
#: Standard errors by which a term's share among toxic documents has to differ.
MIN_SIGNAL = 4.0
#: Terms and documents whose pairs are counted at once.
BLOCK = 256
FACTORS, STEPS, RATE, DECAY = 4, 250, 0.05, 2e-4


def hashed_terms(text: bytes) -> set[int]:
    """Buckets of a text's words and of their beginnings, which inflected forms
    of a word share."""
    words = set(text.translate(FOLDED).split())
    stems = {w[:n] for w in words if len(w) > STEMS[0] for n in STEMS}
    return {crc32(w) % BUCKETS for w in words | stems}


@dataclass
class FactorizationMachine:
    terms: dict[int, int]   # hashed term: row of the weights
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, text: bytes) -> float:
        """Probability between 0 and 1 that the text is toxic."""
        at = sorted(map(self.terms.__getitem__, hashed_terms(text) & self.terms.keys()))
        v = self.factors[at]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.linear[at].sum() + pairs, -30, 30))))


def paired_terms(documents: list[np.ndarray], terms: np.ndarray, df: np.ndarray, df1: np.ndarray,
                 toxic: np.ndarray) -> np.ndarray:
    """Terms of pairs that say more than either term alone, the most telling first.

    A pair counts by the logarithm of how much less likely the labels of its documents
    are at the share of toxic ones that each of its terms has.  The more terms there
    are, the more pairs would stand out by chance, so the more it takes.
    """
    share = (df1 + toxic.mean()) / (df + 1)
    least = MIN_SIGNAL ** 2 / 2 + np.log(max(len(terms), 1))
    # No pair of a term can say more than one with all its toxic or all its clean documents.
    able = np.flatnonzero(np.maximum(-df1 * np.log(share), -(df - df1) * np.log1p(-share)) >= least)
    share, column = share[able].astype(np.float32), np.full(BUCKETS, -1, np.int32)
    column[terms[able]] = np.arange(len(able))
    columns = [c[c >= 0] for c in (column[d] for d in documents)]
    most = np.zeros(len(able))
    for first in range(0, len(able), BLOCK):
        joint = np.zeros((2, len(able[first:first + BLOCK]), len(able)), np.float32)
        for start in range(0, len(toxic), BLOCK):
            x = np.zeros((len(toxic[start:start + BLOCK]), len(able)), np.float32)
            for i, own in enumerate(columns[start:start + BLOCK]):
                x[i, own] = 1
            for label in (0, 1):
                own = x[toxic[start:start + BLOCK] == label]
                joint[label] += own[:, first:first + BLOCK].T @ own
        clean, bad = joint
        both = np.maximum(clean + bad, 1)
        entropy = bad * np.log(np.maximum(bad, 1) / both) + clean * np.log(np.maximum(clean, 1) / both)
        against = [entropy - bad * np.log(q) - clean * np.log1p(-q)
                   for q in (share[first:first + BLOCK, None], share)]
        most[first:first + BLOCK] = np.minimum(*against).max(1)
    order = np.argsort(-most, kind="stable")
    return able[order[most[order] >= least]]


def fit(documents: list[np.ndarray], toxic: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """Fit to documents given as hashed terms, by Adam on the logistic loss."""
    n1, n = float(toxic.sum()), len(toxic)
    every = np.concatenate([*documents, np.empty(0, np.int32)])
    label = np.repeat(toxic.astype(np.float32), [len(d) for d in documents]) if n else np.empty(0, np.float32)
    terms, inverse = np.unique(every, return_inverse=True)
    df, df1 = np.bincount(inverse, minlength=len(terms)), np.bincount(inverse, label, len(terms))
    n0, share = max(n - n1, 1), (df + 1) / (n + 2)
    signal = (df1 / max(n1, 1) - (df - df1) / n0) / np.sqrt(share * (1 - share) * (1 / max(n1, 1) + 1 / n0))
    chosen = np.argsort(-np.abs(signal), kind="stable")[:TERMS]
    chosen = chosen[(np.abs(signal[chosen]) >= MIN_SIGNAL) & (df[chosen] >= 3)]
    del every, label, inverse
    paired = paired_terms(documents, terms, df, df1, toxic) if 0 < n1 < n else chosen[:0]
    chosen = np.concatenate([chosen, paired[~np.isin(paired, chosen)][:TERMS]])
    row = {int(terms[t]): i for i, t in enumerate(chosen)}
    x = np.zeros((n, len(row)), np.float32)
    for i, d in enumerate(documents):
        x[i, [row[t] for t in d.tolist() if t in row]] = 1
    weights = [np.array([np.log((n1 + 1) / (n - n1 + 1))]), np.zeros(len(row)),
               np.random.default_rng(seed).normal(0, 0.01, (len(row), FACTORS))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, STEPS + 1):
        bias, linear, v = (w.astype(np.float32) for w in weights)
        xv = x @ v
        score = bias + x @ linear + 0.5 * (xv ** 2 - x @ v ** 2).sum(1)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic).astype(np.float32) / max(n, 1)
        gradients = [error.sum(keepdims=True), x.T @ error + DECAY * linear,
                     x.T @ (error[:, None] * xv) - (x.T @ error)[:, None] * v + DECAY * v]
        for w, g, m in zip(weights, gradients, moments):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.999 * m[1] + 0.001 * g ** 2
            w -= RATE * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)
    return FactorizationMachine(row, float(weights[0][0]), weights[1], weights[2])


def train(docs: DataFrame, labels: DataFrame,
          training_documents: int = TRAINING_DOCUMENTS) -> FactorizationMachine:
    """Fit to a bounded sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are left
    out, and of several labels the highest counts.  The sample of labels is small
    enough to broadcast, so the documents are not shuffled.  Without labelled
    documents the model gives every text the same score.
    """
    known = (labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
             .agg(F.max("toxic").cast("double").alias("toxic")))
    known = F.broadcast(bounded_sample(known, training_documents))
    chosen = docs.select("doc_id", "text").join(known, "doc_id")

    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        return ((np.array(sorted(hashed_terms(text)), np.int32).tobytes(),) for text in texts)

    rows = annotate(chosen, judge, "terms binary", ["doc_id", "toxic"]).select("row.*", "terms").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["terms"]))
    return fit([np.frombuffer(r["terms"], np.int32) for r in rows], np.array([r["toxic"] for r in rows]))


def score_toxicity(docs: DataFrame, model: FactorizationMachine,
                   keep: Iterable[str] | None = None) -> DataFrame:
    """``score``, from 0 to 1, of each whole text, beside ``row``.

    A null or empty text has no terms and gets the score of the share of toxic
    documents alone; repeated rows score alike.
    """
    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        return ((model.score(text),) for text in texts)

    return annotate(docs, judge, "score double", keep)
