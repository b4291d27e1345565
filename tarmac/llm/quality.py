"""Document quality by weak supervision.

Simple rules on a text's form each vote good or bad, or abstain.  No rule is
trusted outright: expectation-maximisation over all documents' votes estimates
how often each rule is right, and a document is kept if it is more probably
good than bad.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.documents import WHITE_SPACE, annotate

SYMBOLS = b"#*$%&|<>"
#: Removing these leaves one byte for each code point that is part of a word.
NOT_WORD_CHARS = WHITE_SPACE + bytes(range(0x80, 0xC0))
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
#: What running text is made of, apart from non-ASCII letters.
PLAIN = WHITE_SPACE + UPPER + LOWER + bytes(range(0x80, 0x100)) + b".,;:'-"

BAD, ABSTAIN, GOOD = 0, 1, 2
#: (measure, votes good up to, votes bad from); between the two a rule abstains.
#: That one defect is missing says little, so most rules never vote good.
RULES = (
    ("symbols_per_word", -1, 0.1),
    ("duplicate_line_share", -1, 0.6),
    ("repeated_word_share", -1, 0.4),
    ("capital_share", -1, 0.5),
    ("exclamations_per_word", -1, 0.2),
    ("odd_char_share", 0.04, 0.15),
)
MIN_WORDS = 50

RESULTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, base_failed boolean, votes int")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    end = count = 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            count += i + 3 - max(i, end)
            end = i + 3
    return count


def measure(texts: Iterable[bytes]) -> Iterator[tuple]:
    for text in texts:
        words = text.split()
        n = len(words)
        chars = len(text.translate(None, NOT_WORD_CHARS))
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        lines = [line for line in text.split(b"\n") if line.strip()]
        again = len(lines) - len(set(lines))
        repeated = repeated_words(words)
        capitals = len(text) - len(text.translate(None, UPPER))
        letters = capitals + len(text) - len(text.translate(None, LOWER))
        measures = (symbols / max(n, 1), again / max(len(lines), 1), repeated / max(n, 1),
                    capitals / max(letters, 1), text.count(b"!") / max(n, 1),
                    len(text.translate(None, PLAIN)) / max(len(text), 1))
        votes = 0
        for value, (_, good, bad) in zip(measures, RULES):
            votes = votes * 3 + (GOOD if value <= good else BAD if value >= bad else ABSTAIN)
        failed = n < MIN_WORDS or 100 * repeated > 50 * n
        yield n, chars, symbols, again, repeated, failed, votes


def good_votes(counts: dict[int, int], rounds: int = 50) -> list[int]:
    """Vote patterns that are more probably of good documents than of bad ones.

    ``counts`` has how many documents gave each pattern, the votes as digits of
    base 3; its size is bounded by 3 to the number of rules.  The starting point
    takes good documents to have hardly any bad vote and bad ones to have one or
    two; it weighs as much as a hundredth of the documents, so that the two
    classes keep their meaning.
    """
    if not counts:
        return []
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    powers = 3 ** np.arange(len(RULES))[::-1]
    votes = (patterns[:, None] // powers) % 3
    shown = np.eye(3)[votes]                                     # pattern, rule, vote
    prior = np.array([[0.3, 0.5, 0.2], [0.003, 0.5, 0.497]])     # class, vote
    strength = 10 + 0.01 * weight.sum()
    rates, good = np.repeat(prior[:, None], len(RULES), 1), 0.8  # class, rule, vote
    for _ in range(rounds):
        log = np.einsum("prv,crv->pc", shown, np.log(rates)) + np.log([1 - good, good])
        p = np.exp(log - log.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        seen = np.einsum("p,pc,prv->crv", weight, p, shown) + strength * prior[:, None]
        rates = seen / seen.sum(2, keepdims=True)
        good = (weight @ p[:, 1] + 0.8 * strength) / (weight.sum() + strength)
    return [int(x) for x in patterns[p[:, 1] >= 0.5]]


def judge_quality(docs: DataFrame, keep: Iterable[str] | None = None) -> DataFrame:
    """Measures, votes and the verdict ``kept`` of each document beside ``row``.

    ``kept`` is false if the text has under 50 words or lies by more than half in
    repeated three-word windows, else what the weighed votes say.  A null or
    empty text has no words and is not kept; repeated rows are judged alike; an
    empty table gives an empty result.  The votes are counted in one pass and
    the texts measured again for the result, so nothing of them is stored; to
    measure once, checkpoint the small columns (see ``verdicts``).
    """
    return verdicts(annotate(docs, measure, RESULTS, keep))


def verdicts(measured: DataFrame) -> DataFrame:
    counts = {r["votes"]: r["count"] for r in measured.groupBy("votes").count().collect()}
    return measured.withColumn("kept", ~F.col("base_failed") & F.col("votes").isin(good_votes(counts)))
