"""Words of whole texts as numpy arrays, for operators that work on Arrow batches.

Texts are read in place from Arrow's buffer, so the cost is a few passes over
the bytes.  A word is known by a 64-bit hash of its bytes, A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15


def _lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower()
#: Bytes of words between white space, and of words of letters, digits and anything beyond ASCII.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
LETTERS_DIGITS = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
EXACT_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
CODES = EXACT_CODES[LOWER]


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.up) < n:
        n = max(n, PIECE_BYTES)
        inverse = pow(BASE, -1, 1 << 64)
        for name, factor in (("up", BASE), ("down", inverse)):
            powers = np.full(n, factor, dtype=np.uint64)
            powers[0] = 1
            setattr(_powers, name, np.multiply.accumulate(powers))
    return _powers.up, _powers.down


_powers.up = _powers.down = np.ones(0, dtype=np.uint64)


@dataclass
class Words:
    """Words of several texts: those of text i are at bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, codes: np.ndarray = CODES) -> Words:
    """Find and hash the words of every text; ``inside`` tells which bytes belong to words.

    With ``codes=EXACT_CODES``, words that differ in case have different hashes.
    """
    data, offsets = text_bytes(texts)
    is_word = inside[data]
    first, last = is_word.copy(), is_word.copy()
    first[1:] &= ~is_word[:-1]
    last[:-1] &= ~is_word[1:]
    full = offsets[1:] > offsets[:-1]
    for flags, at in ((first, offsets[:-1][full]), (last, offsets[1:][full] - 1)):
        flags[at] = is_word[at]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # Whole words of about PIECE_BYTES at a time, so that long texts need little memory.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE_BYTES, "right")))
        begin, end = int(starts[at]), int(ends[to - 1])
        up, down = _powers(end - begin)
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(codes[data[begin:end]] * up[:end - begin], out=sums[1:])
        s, e = starts[at:to] - begin, ends[at:to] - begin
        hashes[at:to] = mixed_bits((sums[e] - sums[s]) * down[s])
        at = to
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = 2 * PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0))
        ends = np.cumsum(lengths)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each ``n`` consecutive words; for fewer words, one for all of them."""
    n = min(n, len(hashes))
    if not n:
        return hashes
    found = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        found = found * np.uint64(BASE | 1) + hashes[k:len(hashes) - n + 1 + k]
    return mixed_bits(found + np.uint64(n))
