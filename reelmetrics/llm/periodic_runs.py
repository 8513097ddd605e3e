"""Find passages in which a text repeats itself at a fixed distance, and collapse them.

A run of period p is a stretch of words that are identical p words apart, at
least three periods long.  Periods of up to 8 words are found by comparing the
text with itself at each distance.  Longer periods are searched by scales of
nearly equal periods.  At each scale, the windows of a text choose the position
with the smallest hash (a minimizer) of as many words as the longest period has.
Inside a run the windows one period apart choose positions one period apart, and
no two positions closer than that have equal hashes.  So neighbours among the
chosen positions with equal hashes give the period and a place to start from,
and the run is extended from there word by word.

The work is in proportion to the length of a text times the number of scales,
which is logarithmic.  Texts are processed whole, several short ones at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmetrics.llm.words import EXACT_CODES, NOT_SPACE, mixed_bits, pieces, words

SHORT_PERIODS = 8
PERIODS = 3
LEAST_WORDS = 24
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _alike(seq: np.ndarray, lag: int, at: int, step: int) -> int:
    """How many words from ``at`` on, going right (step 1) or left (-1), equal those ``lag`` later."""
    done, size = 0, 64
    most = len(seq) - lag - at if step > 0 else at + 1
    while done < most:
        size = min(size, most - done)
        a = at + done if step > 0 else at - done - size + 1
        wrong = np.flatnonzero(seq[a:a + size] != seq[a + lag:a + lag + size])
        if len(wrong):
            return done + int(wrong[0] if step > 0 else size - 1 - wrong[-1])
        done += size
        size *= 2
    return done


def _has_shorter_period(seq: np.ndarray, start: int, length: int, period: int) -> bool:
    """A stretch of several periods has a shorter one only if that divides ``period``."""
    return any(period % q == 0 and _alike(seq[start:start + length], q, 0, 1) == length - q
               for q in range(1, period // 2 + 1))


def _short(seq: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of periods up to SHORT_PERIODS, by comparing the whole sequence with itself."""
    found = []
    for lag in range(1, min(SHORT_PERIODS, len(seq) - 1) + 1):
        least = max(LEAST_WORDS, PERIODS * lag) - lag
        same = seq[lag:] == seq[:-lag]
        long = same
        for step in (1, 2, 4, 8):  # true where 16 words follow that are all the same
            long = long[:-step] & long[step:]
        if not long.any():
            continue
        ends = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]])
        for k in np.flatnonzero(np.diff(ends) > least):
            start, length = int(ends[k]) + 1, int(ends[k + 1] - ends[k] - 1) + lag
            if not _has_shorter_period(seq, start, length, lag):
                found.append((start, length, lag))
    return found


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that have the smallest hash of some window; of equal ones, the first."""
    bits = np.uint64(max(1, len(hashes).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    changed = np.ones(len(least), bool)
    changed[1:] = least[1:] != least[:-1]
    return (least[changed] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _long(seq: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of periods above SHORT_PERIODS in ``seq``, which holds texts of ``sizes`` words one after another."""
    found = []
    places = None  # of the words in the whole sequence, once short texts are left out
    part, lengths = seq, sizes
    grams, width = part, 1
    least = SHORT_PERIODS + 1
    while len(lengths) and lengths.max() >= PERIODS * least:
        enough = lengths >= PERIODS * least
        if lengths[enough].sum() * 2 < len(part):
            # Only texts long enough for this scale stay.
            own = np.repeat(enough, lengths)
            places = np.flatnonzero(own) if places is None else places[own]
            part, lengths = part[own], lengths[enough]
            grams, width = part, 1
        most = max(least, least * 5 // 4)
        while width * 2 <= most:
            grams = mixed_bits(grams[:-width] * SPREAD + grams[width:])
            width *= 2
        rest = most - width
        hashes = mixed_bits(grams[:len(grams) - rest] * SPREAD + grams[rest:]) if rest else grams
        window = 2 * least + 1 - most
        if len(hashes) >= window:
            chosen = _minimizers(hashes, window)
            order = np.argsort(hashes[chosen], kind="stable")
            a, b = chosen[order[:-1]], chosen[order[1:]]
            pair = (hashes[a] == hashes[b]) & (b - a >= least) & (b - a <= most)
            a, lag = a[pair], (b - a)[pair]
            order = np.lexsort((a, lag))
            known = (0, -1)  # the lag and the end of the stretch extended last
            for at, period in zip(a[order].tolist(), lag[order].tolist()):
                if period == known[0] and at < known[1]:
                    continue
                right = _alike(part, period, at, 1)
                left = _alike(part, period, at - 1, -1) if at else 0
                known = period, at + right
                start, length = at - left, left + right + period
                if right and length >= max(LEAST_WORDS, PERIODS * period) and not _has_shorter_period(part, start, length, period):
                    found.append((start if places is None else int(places[start]), length, period))
        least = most + 1
    return found


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Runs of several texts as rows (text, first word, length, period), in that order but by period last.

    Words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.  Each text is closed by
    a word of its own, so that no run crosses from one to the next.
    """
    texts = len(bounds) - 1
    sizes = np.diff(bounds) + 1
    seq = np.insert(hashes, bounds[1:], mixed_bits(np.arange(1, texts + 1, dtype=np.uint64) * SPREAD))
    runs = np.array(_short(seq) + _long(seq, sizes), np.int64).reshape(-1, 3)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    runs = np.column_stack([text, runs[:, 0] - starts[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    found = words(texts, NOT_SPACE, EXACT_CODES)
    runs = find_runs(found.hashes, found.bounds)
    change = np.zeros(len(found.starts) + 1, np.int64)
    first = found.bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    kept = np.cumsum(change[:-1]) == 0
    inside = NOT_SPACE[found.data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]])))
    for a, b in zip(edges[::2], edges[1::2]):
        inside[found.starts[a]:found.ends[b - 1]] = False
    # Every kept word but a text's first one takes the white space before it along, as a space.  A run's
    # first period stays, so the first word of a text is always kept.
    kept[found.bounds[:-1][found.bounds[1:] > found.bounds[:-1]]] = False
    spaces = found.starts[kept] - 1
    inside[spaces] = True
    data = found.data.copy()
    data[spaces] = ord(" ")
    before = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    collapsed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(before[found.offsets]), pa.py_buffer(data[inside]))
    return np.diff(found.bounds), runs, collapsed


def runs(text: Column) -> Column:
    """Runs of every text: struct of n_words, runs (array of start, length, period) and collapsed.

    Words are separated by white space and numbered from 0; they are identical only
    if every character is.  A run is as long as its period allows, at least three
    periods and 24 words, and its period is its smallest one.  ``runs`` are in order
    of start, then period.  ``collapsed`` has the words joined by one space, without
    those that lie in a run after its first period.  A null text is an empty one:
    no words, no runs, empty ``collapsed``.  Equal texts have equal results.
    """
    @F.arrow_udf("struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        done = []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", 1 << 20):
            n_words, found, collapsed = _collapse(piece.column(0))
            offsets = np.searchsorted(found[:, 0], np.arange(len(n_words) + 1)).astype(np.int32)
            each = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            done.append(pa.StructArray.from_arrays(
                [pa.array(n_words), pa.ListArray.from_arrays(offsets, each), collapsed.cast(pa.string())], ["n_words", "runs", "collapsed"]))
        return pa.concat_arrays(done) if done else pa.array([], pa.struct([
            ("n_words", pa.int64()), ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
            ("collapsed", pa.string())]))

    return find(text)
