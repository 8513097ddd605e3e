"""A compressed full-text index over a sequence of word numbers.

Backward search finds all places of many phrases at once: the rows of the
sorted suffixes that begin with a phrase are narrowed word by word, from the
last to the first, by ranks in a wavelet matrix of the words that precede the
suffixes.  Positions are kept for every ``STEP``-th word only; from any other
row, steps back through the text lead to one.
"""

from __future__ import annotations

import numpy as np

STEP = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in order, by doubling the compared length.

    0 separates runs.  Each 0 differs from all others, so no comparison goes
    past the end of a run.
    """
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text + int(gaps.sum())).astype(np.int64)
    length = 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (max(len(text), int(rank.max()) + 1) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.empty(len(text), np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if new[order[-1]] == len(text) - 1 or length * 2 >= len(text):
            return order
        rank, length = new, length * 2


class FMIndex:
    """Index of runs of word numbers from 1 to ``largest``, each run followed by a 0."""

    def __init__(self, text: np.ndarray, largest: int):
        n = len(text)
        order = suffix_order(text)
        self.before = text[order - 1]
        self.bits = max(1, largest.bit_length())
        #: Row at which suffixes that begin with each word start.
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << self.bits) + 1))])
        #: For each bit, the ones before each row, and how many rows have a zero.
        self.ones, self.zeros, level = [], [], self.before
        for bit in range(self.bits - 1, -1, -1):
            one = level >> bit & 1
            self.ones.append(np.concatenate([[0], np.cumsum(one)]).astype(np.int32))
            self.zeros.append(n - int(one.sum()))
            level = np.concatenate([level[one == 0], level[one == 1]])
        self.position = np.where((order % STEP == 0) | (self.before == 0), order, -1)

    def rank(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each word precedes a suffix in the rows above ``row``."""
        start = np.zeros_like(row)
        for k in range(self.bits):
            ones, bit = self.ones[k], (word >> (self.bits - 1 - k)) & 1
            row = np.where(bit, self.zeros[k] + ones[row], row - ones[row])
            start = np.where(bit, self.zeros[k] + ones[start], start - ones[start])
        return row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and the row after the last one for each phrase, whose words stand at the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            open_ = np.flatnonzero((lengths >= back) & (low < high))
            if not len(open_):
                break
            word = phrases[open_, -back]
            low[open_] = self.first[word] + self.rank(word, low[open_])
            high[open_] = self.first[word] + self.rank(word, high[open_])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the text of the suffix in each row."""
        found, steps = self.position[rows].copy(), np.zeros(len(rows), np.int64)
        left = np.flatnonzero(found < 0)
        rows = rows[left]
        while len(left):
            word = self.before[rows]
            rows = self.first[word] + self.rank(word, rows)
            steps[left] += 1
            found[left] = self.position[rows]
            more = found[left] < 0
            left, rows = left[more], rows[more]
        return found + steps
