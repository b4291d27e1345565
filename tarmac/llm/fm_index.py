"""A full-text index of word numbers: counts and finds phrases by backward search."""

from __future__ import annotations

import numpy as np

#: One suffix position in so many is stored; others are found by stepping back.
SAMPLED = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorts suffixes by doubling the length that is compared."""
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros_like(rank)
        later[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + later
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


class FMIndex:
    """Over numbers from 1; each search works on all phrases at once."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)                        # ends the text and sorts first
        order = suffix_array(text)
        last = text[order - 1]                           # the Burrows-Wheeler transform
        self.bits = max(1, int(text.max()).bit_length())
        self.first = np.searchsorted(np.sort(text), np.arange((1 << self.bits) + 1))
        self.levels = []                                 # a wavelet tree, one row of bits a level
        for b in reversed(range(self.bits)):
            ones = (last >> b) & 1
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]), len(last) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        at = np.flatnonzero(order % SAMPLED == 0)
        self.sampled = np.full(len(text), -1)
        self.sampled[at] = order[at]

    def step(self, number: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the suffixes above ``row`` go when ``number`` is put before them."""
        start, end = np.zeros_like(row), row
        for b, (ones, zeros) in zip(reversed(range(self.bits)), self.levels):
            up = (number >> b) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return self.first[number] + end - start

    def before(self, row: np.ndarray) -> np.ndarray:
        """The number that stands before the suffix in each row."""
        number = np.zeros_like(row)
        for ones, zeros in self.levels:
            up = ones[row + 1] - ones[row]
            row = np.where(up == 1, zeros + ones[row], row - ones[row])
            number = 2 * number + up
        return number

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of phrases of one length: which phrase, and where."""
        top = np.zeros(len(phrases), np.int64)
        end = np.full(len(phrases), len(self.sampled))
        for column in phrases.T[::-1]:
            column = np.minimum(column, (1 << self.bits) - 1)
            top, end = self.step(column, top), self.step(column, end)
        which = np.repeat(np.arange(len(phrases)), np.maximum(end - top, 0))
        first = np.concatenate([[0], np.cumsum(np.maximum(end - top, 0))])
        row = top[which] + np.arange(len(which)) - first[which]
        position, steps = self.sampled[row], np.zeros_like(row)
        while len(todo := np.flatnonzero(position < 0)):
            row[todo] = self.step(self.before(row[todo]), row[todo])
            steps[todo] += 1
            position[todo] = self.sampled[row[todo]]
        return which, position + steps
