"""Credentials in documents.

Strict patterns find the usual forms.  Further tokens are reported if they stand
in a sensitive context and are new to it: compressing one with the surrounding
text and common identifiers as the dictionary costs few bytes for anything that
reads like its surroundings, and nearly its length for random key material.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import zstandard
from pyspark.sql import DataFrame

from tarmac.llm.documents import annotate
from tarmac.llm.spans import Span, Taken, digest, written

KINDS = ("assign", "access", "hex", "novel")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")

#: Tokens long and varied enough to be key material: they hold a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}+")
SENSITIVE = re.compile(r"(?ai:pass|pwd|secret|token|key|auth|credential|bearer|private|signature|salt)")
#: Names that code around credentials is full of.
IDENTIFIERS = (b"access_key_id secret_access_key api_key client_secret private_key public_key "
               b"authorization bearer token password username certificate signature version "
               b"0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz")
#: Characters of text on either side that serve as dictionary, and that may
#: hold a word which makes the context sensitive.
SURROUNDINGS, CONTEXT = 512, 48
#: Compressed bytes for each byte of a token from which it counts as new.
NOVELTY = 0.6


def clear_cases(text: str) -> list[Span]:
    spans: list[Span] = []
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return spans + [("hex", *m.span()) for m in HEX.finditer(text)]


def marginal_bytes(token: bytes, dictionary: bytes) -> int:
    """What the token adds to a compressed text that has the dictionary already."""
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    make = lambda data: len(zstandard.ZstdCompressor(
        level=6, dict_data=known, write_content_size=False, write_dict_id=False).compress(data))
    return make(token) - make(b"")


def novel_tokens(text: str, threshold: float = NOVELTY) -> Iterator[Span]:
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if SENSITIVE.search(text, max(0, start - CONTEXT), end + CONTEXT) is None:
            continue
        around = text[max(0, start - SURROUNDINGS):start] + " " + text[end:end + SURROUNDINGS]
        if marginal_bytes(m[0].encode(), IDENTIFIERS + around.encode()) >= threshold * len(m[0]):
            yield "novel", start, end


def find_secrets(docs: DataFrame, threshold: float = NOVELTY,
                 keep: Iterable[str] | None = None) -> DataFrame:
    """Counts of clear cases by kind and all spans of each text, beside ``row``.

    ``spans`` holds the clear cases and the novel tokens that none of them
    overlaps; ``base_sha256`` is the digest of the clear cases alone.  A null or
    empty text has no spans; repeated rows get the same ones.
    """
    def judge(texts: Iterable[bytes]) -> Iterator[tuple]:
        for text in map(bytes.decode, texts):
            base = clear_cases(text)
            taken = Taken(base)
            novel = [s for s in novel_tokens(text, threshold) if not taken.overlaps(s)]
            kinds = [s[0] for s in base]
            yield (*map(kinds.count, KINDS[:3]), digest(written(base, KINDS)),
                   written(base + novel, KINDS))

    return annotate(docs, judge, "n_assign bigint, n_access bigint, n_hex bigint, "
                                 "base_sha256 string, spans string", keep)


def redact(text: str | None, spans: str, mask: str = "[REDACTED]") -> str | None:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    if not spans:
        return text
    bounds = sorted(tuple(map(int, s.split(":")[1:])) for s in spans.split(","))
    kept, done = [], 0
    for start, end in bounds:
        if start >= done:
            kept += [text[done:start], mask]
        done = max(done, end)
    return "".join(kept) + text[done:]
