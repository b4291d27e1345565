"""Spans of a text: counting and writing them."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable

Span = tuple[str, int, int]  # kind, start and exclusive end in code points


def written(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then in the order of ``kinds``, comma-joined."""
    ordered = sorted(set(spans), key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(spans: str) -> str:
    return hashlib.sha256(spans.encode()).hexdigest()


class Taken:
    """The stretches of a text that spans cover, for asking whether others overlap them.

    They are kept apart and in order, so that a question takes a search by bisection.
    """

    def __init__(self, spans: Iterable[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, span: Span) -> bool:
        at = bisect_right(self.ends, span[1])
        return at < len(self.starts) and self.starts[at] < span[2]

    def add(self, span: Span) -> None:
        """Takes up a span that overlaps none."""
        at = bisect_right(self.ends, span[1])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])

    def covered(self, span: Span) -> int:
        """How much of a span they cover."""
        at, total = bisect_right(self.ends, span[1]), 0
        while at < len(self.starts) and self.starts[at] < span[2]:
            total += min(self.ends[at], span[2]) - max(self.starts[at], span[1])
            at += 1
        return total
