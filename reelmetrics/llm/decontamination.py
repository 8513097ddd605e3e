"""Find and cut benchmark passages in training texts.

A passage is a window of consecutive words of a benchmark item.  Each batch of
texts gets an FM-index, and all windows are looked up in it together.  Words
that no item has can't be part of a match, so the index holds only runs of
words that items have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelmetrics.llm.fm_index import FMIndex
from reelmetrics.llm.lookup import KeyIndex
from reelmetrics.llm.words import LETTERS_DIGITS, pieces, text_bytes, words

WINDOW = 10
#: Bytes of benchmark text that one lookup holds in memory; more text takes several lookups.
BLOCK_BYTES = 8 << 20
#: Bytes of documents that one FM-index holds; a longer text has one of its own.
INDEX_BYTES = 4 << 20


@dataclass
class Windows:
    """Distinct windows of words, right-aligned, and the items that have them."""

    vocabulary: KeyIndex
    phrases: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, items: list[tuple], window: int) -> Windows:
        found = words(pa.array([text for _, text in items], pa.large_string()), LETTERS_DIGITS)
        vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
        rows, owners = [], []
        for i, (begin, end) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
            own = numbers[begin:end] + 1
            if len(own) >= window:
                rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
            elif len(own):
                rows.append(np.concatenate([np.zeros(window - len(own), np.int64), own])[None])
            owners += [i] * (max(1, len(own) - window + 1) if len(own) else 0)
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        phrases, which = np.unique(every, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.array(owners, np.int64)], 1), axis=0)
        return cls(KeyIndex(vocabulary), phrases, (phrases > 0).sum(1), np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)),
                   pairs[:, 1], [None if name is None else str(name) for name, _ in items])

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[list[str]]]:
        """Of each text: number of words, places of the words in any match, and matched items."""
        found = words(texts, LETTERS_DIGITS)
        counts = np.diff(found.bounds)
        hits, items = [np.zeros(0, np.int32)] * len(texts), [[] for _ in range(len(texts))]
        if not len(self.phrases) or not len(found.hashes):
            return counts, hits, items
        known = self.vocabulary.find(found.hashes) + 1
        # Runs of known words within a text that a window fits in.
        breaks = known == 0
        starts = breaks.copy()
        starts[1:] |= breaks[:-1]
        starts[found.bounds[:-1][counts > 0]] = True
        run = np.cumsum(starts)
        long = np.bincount(run)[run] >= self.lengths.min()
        kept = np.flatnonzero(long & ~breaks)
        if not len(kept):
            return counts, hits, items
        ends = np.flatnonzero(np.diff(run[kept], append=-1))
        text = np.insert(known[kept], ends + 1, 0)
        place = np.insert(kept, ends + 1, -1)
        index = FMIndex(text.astype(np.int64), len(self.vocabulary.keys))
        low, high = index.search(self.phrases, self.lengths)
        number = high - low
        if not number.sum():
            return counts, hits, items
        phrase = np.repeat(np.arange(len(low)), number)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(number) - number, number) + low[phrase]
        at = place[index.locate(rows)]
        # Overlapping matches merge: a word is hit if more matches begin up to it than end before it.
        change = np.zeros(len(known) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.lengths[phrase], -1)
        hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        owner = np.searchsorted(found.bounds, at, "right") - 1
        cuts = np.searchsorted(hit, found.bounds)
        by_owner = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[by_owner], np.arange(len(texts) + 1))
        for i in np.unique(owner):
            hits[i] = (hit[cuts[i]:cuts[i + 1]] - found.bounds[i]).astype(np.int32)
            own = np.unique(phrase[by_owner[bounds[i]:bounds[i + 1]]])
            of = np.unique(np.concatenate([self.items[self.item_bounds[p]:self.item_bounds[p + 1]] for p in own]))
            items[i] = sorted({self.names[k] for k in of} - {None})
        return counts, hits, items


def _search(shared: Broadcast):
    @F.arrow_udf("struct<n_words: bigint, hits: array<int>, items: array<string>>")
    def search(texts: pa.Array) -> pa.Array:
        counts, hits, items = [], [], []
        for piece in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", INDEX_BYTES):
            for every, found in zip((counts, hits, items), shared.value.search(piece.column("text"))):
                every.extend(found)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hits", "items"])

    # Spark repeats a deterministic function below each filter on its result, and so would search every text twice.
    return search.asNondeterministic()


def contamination(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Struct (n_words, hits, items) for a text: its words, the places of those in any match, matched item ids.

    ``benchmark`` has item_id and text.  An item with fewer than ``window``
    words is one window; one without words matches nothing.  Null texts have no
    words.  Items without an id mark words but aren't listed; an id on several
    rows counts once.
    """
    spark = benchmark.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    result = None
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text")
        shared = spark.sparkContext.broadcast(Windows.of([tuple(r) for r in part.collect()], window))

        found = _search(shared)(text)
        result = found if result is None else F.struct(
            found["n_words"].alias("n_words"), F.array_union(result["hits"], found["hits"]).alias("hits"),
            F.array_union(result["items"], found["items"]).alias("items"))
    return result


@F.arrow_udf(StringType())
def without_words(texts: pa.Array, hits: pa.Array) -> pa.Array:
    """Texts without the words at the given places; neighbouring ones go with what stands between them."""
    found = words(texts, LETTERS_DIGITS)
    data, _ = text_bytes(texts)
    kept = []
    for i, places in enumerate(hits.to_pylist()):
        if not places:
            kept.append(texts[i].as_py())
            continue
        at = np.sort(np.array(places, np.int64)) + found.bounds[i]
        first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        last = np.append(first[1:], len(at)) - 1
        cuts = np.concatenate([[found.offsets[i]], np.stack([found.starts[at[first]], found.ends[at[last]]], 1).ravel(),
                               [found.offsets[i + 1]]])
        kept.append(b"".join(data[a:b].tobytes() for a, b in cuts.reshape(-1, 2)).decode())
    return pa.array(kept, pa.string())


def decontaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents with all benchmark passages cut from their text; those with no word left are dropped.

    Documents without a passage stay as they are, also empty and null ones.
    ``n_chars``, if there is such a column, follows the text.
    """
    found = documents.select(F.struct("*").alias("row"), contamination(F.col("text"), benchmark, window).alias("found"))
    dirty = F.size("found.hits") > 0
    cut = without_words(F.when(dirty, F.col("row.text")), F.when(dirty, F.col("found.hits")))
    found = found.where(F.size("found.hits") < F.greatest(F.col("found.n_words"), F.lit(1))).withColumn("cut", cut)
    text = F.when(dirty, F.col("cut")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(dirty, F.char_length("cut")).otherwise(F.col("row.n_chars"))
           if "n_chars" in documents.columns else None}
    return found.select(*[new[c].cast(documents.schema[c].dataType).alias(c) if new.get(c) is not None else F.col("row")[c].alias(c)
                          for c in documents.columns])
