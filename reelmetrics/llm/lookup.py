"""Find many 64-bit keys at once in a fixed set of keys."""

from __future__ import annotations

import numpy as np

from reelmetrics.llm.words import mixed_bits


class KeyIndex:
    """Maps each distinct key to its place in ``keys``, by open addressing over numpy arrays."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.ascontiguousarray(keys, dtype=np.uint64)
        self.shift = np.uint64(64 - max(4, int(np.ceil(np.log2(max(1, len(keys)) * 3)))))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        mask = len(self.slots) - 1
        left = np.arange(len(keys), dtype=np.int32)
        at = self._home(self.keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], (at[lost] + 1) & mask
        self.stored = np.where(self.slots >= 0, self.keys[np.maximum(self.slots, 0)] if len(keys) else 0, 0).astype(np.uint64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mixed_bits(keys) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key, or -1."""
        at = self._home(keys)
        found = self.slots[at]
        wrong = np.flatnonzero((found >= 0) & (self.stored[at] != keys))
        at = at[wrong]
        while len(wrong):
            at = (at + 1) & (len(self.slots) - 1)
            found[wrong] = self.slots[at]
            more = (self.slots[at] >= 0) & (self.stored[at] != keys[wrong])
            wrong, at = wrong[more], at[more]
        return found
