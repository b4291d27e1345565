"""Personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find the clear cases.  Loose generators then propose further,
overlapping spans, and boosted trees decide from a span's form and the text
around it which of those to redact too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from tarmac.llm.boosting import BoostedTrees
from tarmac.llm.documents import annotate, bounded_sample
from tarmac.llm.spans import Span, Taken, digest, written

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Anything that might be an address or number, however it is written.
GENERATORS = (
    ("email", re.compile(r"(?<!\S)[^\s@]{1,64}@[^\s@]{1,255}")),
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}"
                         r"(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{1,63}){1,4}", re.I)),
    ("ip", re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}(?![0-9.])")),
    ("card", re.compile(r"(?<![0-9A-Za-z])[0-9]{4}(?:[ ./-]{0,2}[0-9]{3,6}){2,4}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9A-Za-z])\+?[0-9(][0-9 ()./-]{7,20}[0-9](?![0-9])")),
)
CONTEXT = 24
HINTS = re.compile(r"mail|contact|call|phone|tel|fax|mobile|card|visa|host|server|\bip\b|address", re.I)
#: Documents whose candidates the trees learn from, at most.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.9


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """From each @ back over the local part, so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield "email", start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def clear_cases(text: str) -> list[Span]:
    spans = list(emails(text))
    if DIGIT.search(text) is None:
        return spans
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def candidates(text: str) -> list[Span]:
    if "@" not in text and DIGIT.search(text) is None and "at)" not in text and "at]" not in text:
        return []
    return [(kind, *m.span()) for kind, pattern in GENERATORS for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Form and context; what makes a clear case (check digits, ranges) is left out
    for the trees to find other ways of telling."""
    kind, start, end = span
    found = text[start:end]
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = sum(map(str.isdigit, found))
    groups = re.findall(r"[0-9]+", found)
    return [KINDS.index(kind), len(found), digits, digits / len(found), len(groups),
            max(map(len, groups), default=0), found.count("."), found.count("-"), found.count(" "),
            found.count("@"), found.startswith("+"), "(" in found, found[-4:].isalpha(),
            sum(map(str.isalpha, found)) / len(found), bool(HINTS.search(before)),
            before[-1:].isspace() or not before, after[:1].isalnum(), before[-1:].isalnum(),
            sum(map(str.isdigit, before + after)), min(map(len, groups), default=0),
            sum(len(g) == 4 and g[:2] in ("19", "20") for g in groups), len(groups[0]) if groups else 0,
            len(groups[-1]) if groups else 0, len({c for c in found if c in " .-/"}), groups[:1] in (["978"], ["979"])]


def disguises(kind: str, found: str) -> list[str]:
    """Other ways of writing a clear case, which the strict patterns miss."""
    if kind == "email":
        name, host = found.split("@")
        return [f"{name} (at) {host}", f"{name}[at]{host}", f"{name} (at) {host.replace('.', ' (dot) ')}"]
    if kind == "ip":
        return [found.replace(".", " . ")]
    groups = re.findall(r"[0-9]+", found)
    if kind == "card":
        digits = "".join(groups)
        return [mark.join(digits[i:i + 4] for i in range(0, len(digits), 4)) for mark in "./"]
    copies = {found[1:], *(mark.join(groups) for mark in " .-/")}
    if len(groups) > 2 and len(groups[0]) <= 3:   # without the country's code
        copies |= {found[1 + len(groups[0]):].lstrip(" .-"), *(mark.join(groups[1:]) for mark in " .-/")}
    return sorted(copies)


def form(text: str, span: Span) -> int:
    """A hash of how a span is written, whatever its digits and names are.  A number
    without marks between its digits has another form after a word such as "call"."""
    kind, start, end = span
    found = text[start:end]
    if kind in ("email", "ip"):
        return crc32(f"{kind} {'@' in found} {' ' in found and kind == 'ip'}".encode())
    hinted = found.isdigit() and HINTS.search(text[max(0, start - CONTEXT):start]) is not None
    return crc32(f"{kind} {DIGIT.sub('0', found)} {hinted}".encode())


def disguised_copies(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """Candidates that a clear case would give if it were written otherwise, each
    with the text around it.  Digits alone need a word before them that tells."""
    kind, start, end = span
    before, after = text[max(0, start - 2 * CONTEXT):start], text[end:end + 2 * CONTEXT]
    for copy in disguises(kind, text[start:end]):
        if copy.isdigit() and not HINTS.search(before[-CONTEXT:]):
            continue
        changed, stop = before + copy + after, len(before) + len(copy)
        for k, s, e in candidates(changed):
            if k == kind and 2 * (min(e, stop) - max(s, len(before))) > e - s:
                yield changed, (k, s, e)


def harmless_numbers(draw: random.Random) -> list[str]:
    """Dates, times, spans of years and book numbers, which people also write in groups."""
    year, month, day, hour, minute = (draw.randint(*r) for r in ((1900, 2060), (1, 12), (1, 31), (0, 23), (0, 59)))
    later, digits = year + draw.randint(1, 30), f"{draw.randrange(10 ** 10):010}"
    dates = [f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{day:02}/{month:02}/{year}"]
    years = [f"{year}-{later}", f"{year}/{later}"]
    return [*dates, *years, *(f"{d} {hour:02}" for d in dates), *(f"{d} {hour:02}.{minute:02}" for d in dates),
            *(f"{y} {later + 1}{y[4]}{later + 9}" for y in years), f"{later} {dates[0]}", " ".join(dates[:2]),
            f"97{8 + day % 2}-{digits[0]}-{digits[1:3]}-{digits[3:9]}-{digits[9]}", f"97{8 + day % 2}{digits}",
            f"{digits[0]}-{digits[1:4]}-{digits[4:9]}-{digits[9]}"]


def harmless_copies(text: str, span: Span) -> Iterator[tuple[str, Span]]:
    """Candidates that the text would give with a harmless number in a clear case's place."""
    kind, start, end = span
    if kind not in ("card", "phone"):
        return
    before, after = text[max(0, start - 2 * CONTEXT):start], text[end:end + 2 * CONTEXT]
    for number in harmless_numbers(random.Random(crc32(text[start:end].encode()))):
        changed, stop = before + number + after, len(before) + len(number)
        yield from ((changed, c) for c in candidates(changed) if c[1] < stop and len(before) < c[2])


def train(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> BoostedTrees | None:
    """Trees fitted to the candidates of a bounded sample of documents.

    A candidate counts as personal data if clear cases of its kind cover most of it.  So
    do copies of the clear cases that are written in ways the patterns miss; other
    candidates written like these may be either and are left out.  Dates and other
    harmless numbers in the clear cases' places count as none.  A third of the documents
    only serves to turn scores into probabilities.  None if the sample, or that third,
    lacks candidates of either sort.
    """
    sample = bounded_sample(docs.select("text"), training_documents)

    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in texts:
            aside, text = crc32(text) % 3 == 0, text.decode()
            clear = clear_cases(text)
            taken = {kind: Taken(s for s in clear if s[0] == kind) for kind in KINDS}
            own = [(text, s) for s in candidates(text)]
            copies = [c for span in clear for c in disguised_copies(text, span)]
            harmless = [c for span in clear for c in harmless_copies(text, span)]
            found = own + copies + harmless
            yield ([features(*f) for f in found],
                   [float(2 * taken[s[0]].covered(s) > s[2] - s[1]) for _, s in own]
                   + [1.0] * len(copies) + [0.0] * len(harmless),
                   [form(*f) for f in found], [len(own), len(copies)], aside)

    rows = annotate(sample, judge, "x array<array<double>>, y array<double>, form array<bigint>, parts array<int>, "
                                   "aside boolean", []).drop("row").where("size(x) > 0").collect()
    x = np.array([v for r in rows for v in r["x"]], float)
    y = np.array([v for r in rows for v in r["y"]], float)
    forms = np.array([v for r in rows for v in r["form"]], np.int64)
    own = np.array([k < r["parts"][0] for r in rows for k in range(len(r["x"]))], bool)
    disguised = {v for r in rows for v in r["form"][r["parts"][0]:sum(r["parts"])]}
    known = (y > 0) | ~own | ~np.isin(forms, list(disguised))
    x, y, aside = x[known], y[known], np.array([r["aside"] for r in rows for _ in r["x"]], bool)[known]
    both = all(0 < side.sum() < len(side) for side in (y[aside], y[~aside]))
    return BoostedTrees(x, y, aside) if both else None


def find_private_data(docs: DataFrame, trees: BoostedTrees | None, threshold: float = THRESHOLD,
                      keep: Iterable[str] | None = None) -> DataFrame:
    """Counts of clear cases by kind and all spans of each text, beside ``row``.

    ``spans`` holds the clear cases and what the trees add with a calibrated
    probability of ``threshold`` or more; added spans overlap no other span.
    ``base_sha256`` is the digest of the clear cases alone.  A null or empty text
    has no spans; repeated rows get the same ones.
    """
    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        clear, taken, maybe, rows = [], [], [], []
        for i, text in enumerate(map(bytes.decode, texts)):
            clear.append(clear_cases(text))
            taken.append(Taken(clear[i]))
            for span in candidates(text):
                if not taken[i].overlaps(span):
                    maybe.append((i, span))
                    rows.append(features(text, span))
        spans = [list(c) for c in clear]
        if trees and rows:
            p = trees.probability(np.array(rows, float))
            for k in np.argsort(-p, kind="stable"):
                if p[k] < threshold:
                    break
                i, span = maybe[k]
                if not taken[i].overlaps(span):
                    taken[i].add(span)
                    spans[i].append(span)
        for base, full in zip(clear, spans):
            kinds = [s[0] for s in base]
            yield (*map(kinds.count, KINDS), digest(written(base, KINDS)), written(full, KINDS))

    return annotate(docs, judge, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                                 "base_sha256 string, spans string", keep)
