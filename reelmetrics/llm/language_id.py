"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, from the last ``ORDER`` bytes down
to none.  A byte that was seen after the longest context costs its share of
what followed there; one that wasn't costs an escape and is looked up after the
next shorter context, and in the end costs 8 bits.  The statistics don't change
while texts are scored, so the exact code length of a text is a sum of looked-up
costs.  The language with the shortest code wins.

The trees are learned from a bounded sample of labelled texts; every text is
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.lookup import KeyIndex
from reelmetrics.llm.words import LOWER, text_bytes

ORDER = 4
UNDETERMINED = "und"
PIECE = 1 << 20


def grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Each byte with the ``order`` bytes before it; before a text stand spaces."""
    low = LOWER[data]
    begins = offsets[:-1]
    found = low.astype(np.uint64)
    for back in range(1, order + 1):
        before = np.full(len(low), 32, np.uint64)
        before[back:] = low[:-back]
        for k in range(back):
            at = begins + k
            before[at[at < offsets[1:]]] = 32
        found |= before << np.uint64(8 * back)
    return found


@dataclass
class ContextTrees:
    """Costs in bits by language: ``costs[k]`` of grams with k bytes of context, ``escapes[k]`` of those contexts."""

    languages: list[str]
    index: list[KeyIndex]
    costs: list[np.ndarray]
    contexts: list[KeyIndex]
    escapes: list[np.ndarray]

    @classmethod
    def learn(cls, texts: dict[str, list[str]], order: int = ORDER) -> ContextTrees:
        languages = sorted(texts)
        seen = [grams(*text_bytes(pa.array(texts[name], pa.large_string())), order) for name in languages]
        trees = cls(languages, [], [], [], [])
        for k in range(order + 1):
            mask = np.uint64((1 << 8 * (k + 1)) - 1)
            counted = [np.unique(g & mask, return_counts=True) for g in seen]
            keys = np.unique(np.concatenate([c[0] for c in counted])) if counted else np.zeros(0, np.uint64)
            contexts = np.unique(keys >> np.uint64(8))
            costs = np.empty((len(languages), len(keys)), np.float32)
            escapes = np.zeros((len(languages), len(contexts)), np.float32)
            for i, (own, counts) in enumerate(counted):
                at = np.searchsorted(contexts, own >> np.uint64(8))
                total = np.bincount(at, counts, len(contexts))
                kinds = np.bincount(at, minlength=len(contexts))
                known = total > 0
                escapes[i, known] = np.log2((total[known] + kinds[known]) / kinds[known])
                costs[i] = escapes[i, np.searchsorted(contexts, keys >> np.uint64(8))]
                costs[i] += trees.costs[k - 1][i, trees.index[k - 1].find(keys & (mask >> np.uint64(8)))] if k else 8
                costs[i, np.searchsorted(keys, own)] = np.log2((total + kinds)[at] / counts)
            trees.index.append(KeyIndex(keys))
            trees.contexts.append(KeyIndex(contexts))
            trees.costs.append(costs)
            trees.escapes.append(escapes)
        return trees

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each whole text by language, one row for each language."""
        data, offsets = text_bytes(texts)
        bits = np.zeros((len(self.languages), len(texts)))
        if not len(data):
            return bits
        for begin in range(0, len(data), PIECE):
            # A long text is read in pieces that overlap by the longest context.
            order = len(self.index) - 1
            first = max(0, begin - order)
            cuts = np.clip(offsets, first, begin + PIECE) - first
            part = grams(data[first:begin + PIECE], cuts, order)[begin - first:]
            starts = np.unique(np.clip(offsets[:-1], begin, begin + len(part))) - begin
            starts = starts[starts < len(part)]
            owners = np.searchsorted(offsets, starts + begin, "right") - 1
            cost = self._costs(part)
            for i in range(len(self.languages)):
                bits[i, owners] += np.add.reduceat(cost[i], starts, dtype=np.float64)
        return bits

    def _costs(self, found: np.ndarray) -> np.ndarray:
        cost = np.zeros((len(self.languages), len(found)), np.float32)
        left = np.arange(len(found))
        for k in range(len(self.index) - 1, -1, -1):
            keys = found[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            at = self.index[k].find(keys)
            hit = at >= 0
            for i in range(len(self.languages)):
                cost[i, left[hit]] += self.costs[k][i, at[hit]]
            left, keys = left[~hit], keys[~hit]
            if not len(left):
                return cost
            context = self.contexts[k].find(keys >> np.uint64(8))
            known = context >= 0
            cost[:, left[known]] += self.escapes[k][:, context[known]]
        cost[:, left] += 8
        return cost


def sample(labelled: DataFrame, rows: int = 300, chars: int = 20_000) -> dict[str, list[str]]:
    """By language, up to ``rows`` different texts of (text, lang).

    The sample is the same on each run: the texts with the smallest hashes.  Of
    a text with more than ``chars`` characters, a passage of that length is
    taken, at a place that its hash gives.  Copies count as one text, and rows
    without text or language teach nothing.
    """
    usable = labelled.where("text != '' and lang is not null").select("lang", "text", F.xxhash64("text").alias("h"))
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("h").alias("n")).collect()}
    # Hashes are spread evenly, so the smallest ones lie below this bound, which leaves few rows to rank.
    share = F.lit(1.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, 1.5 * rows / max(1, n))).otherwise(share)
    start = F.pmod("h", F.greatest(F.char_length("text") - chars + 1, F.lit(1))).cast("int") + 1
    near = usable.where(F.shiftrightunsigned("h", 11) < share * float(1 << 53)).withColumn("text", F.substring("text", start, F.lit(chars)))
    smallest = near.groupBy("lang", F.pmod("h", F.lit(16))).agg(
        F.slice(F.array_sort(F.collect_set(F.struct("h", "text"))), 1, rows).alias("texts"))
    found: dict[str, list[tuple[int, str]]] = {}
    for row in smallest.collect():
        found.setdefault(row["lang"], []).extend((x["h"], x["text"]) for x in row["texts"])
    return {lang: [text for _, text in sorted(texts)[:rows]] for lang, texts in found.items()}


def learn(labelled: DataFrame, rows: int = 300, chars: int = 20_000, order: int = ORDER) -> ContextTrees:
    """Trees from a sample of (text, lang)."""
    return ContextTrees.learn(sample(labelled, rows, chars), order)


def learn_checked(labelled: DataFrame) -> tuple[ContextTrees, dict[str, float]]:
    """Trees from three quarters of a sample, and by language the most bits a byte that a text of it may need.

    Without a model a byte costs 8 bits, so a text that needs more isn't in the
    language.  Where the sample is too small to learn a language well, its other
    texts need more as well; half as much again as their median is allowed then.
    """
    texts = sample(labelled)
    trees = ContextTrees.learn({lang: [t for k, t in enumerate(own) if k % 4 != 3] for lang, own in texts.items()})
    limits = dict.fromkeys(trees.languages, 8.0)
    for i, lang in enumerate(trees.languages):
        held_out = texts[lang][3::4]
        if held_out:
            needed = trees.code_lengths(pa.array(held_out, pa.large_string()))[i] / [len(t.encode()) for t in held_out]
            limits[lang] = max(8.0, 1.5 * float(np.median(needed)))
    return trees, limits


def recognised(text: Column, trees: ContextTrees, limits: dict[str, float], spark) -> Column:
    """Whether a text has letters and is in a language of the trees; without trees, letters are enough."""
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    if not trees.languages:
        return letters
    shared = spark.sparkContext.broadcast((trees, np.array([limits[lang] for lang in trees.languages])))

    @F.arrow_udf("boolean")
    def within(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, most = shared.value
        for texts in batches:
            bits = model.code_lengths(texts)
            yield pa.array(bits.min(axis=0) <= most[bits.argmin(axis=0)] * np.diff(text_bytes(texts)[1]))

    return letters & within(text)


def identify(text: Column, trees: ContextTrees, spark) -> Column:
    """Struct (lang, score): the language with the shortest code, and its probability among all languages.

    Null texts and texts without a letter are ``und`` with score 0; equal
    lengths go to the first language by name.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for texts in batches:
            if not model.languages:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                bits = model.code_lengths(texts)
                best = bits.argmin(axis=0)
                score = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
