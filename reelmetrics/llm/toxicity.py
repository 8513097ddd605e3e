"""Predict several labels of texts with a chain of linear models.

The categories are predicted one after another.  Each model sees the words of a
text, the beginnings of its longer words (so that other endings of a known word
count) and the probabilities of the categories before.  For training, those come
from models that didn't see the text (out of fold), as they will be for new texts.

Models are fitted on a bounded sample of labelled texts; all texts are scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.lookup import KeyIndex
from reelmetrics.llm.words import BASE, CODES, LETTERS_DIGITS, mixed_bits, pieces, words

SAMPLE = 12_000
#: Texts of the sample that must have a word for it to count.
LEAST_TEXTS = 5
FOLDS = 3
#: Bytes of the beginnings that longer words are known by as well.
BEGINNINGS = (5, 7)
#: Standard deviations by which a word's texts must differ from all texts in how many have a label.
TELLING = 2.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings of words of all texts as hashes, and the text that each stands in."""
    found = words(texts, LETTERS_DIGITS)
    owner, hashes = [np.repeat(np.arange(len(texts)), np.diff(found.bounds))], [found.hashes]
    for size in BEGINNINGS:
        longer = found.ends - found.starts > size
        start, value = found.starts[longer], np.full(int(longer.sum()), size, np.uint64)
        for k in range(size):
            value = value * np.uint64(BASE) + CODES[found.data[start + k]]
        owner.append(owner[0][longer])
        hashes.append(mixed_bits(value))
    return np.concatenate(owner), np.concatenate(hashes)


@dataclass
class Chain:
    """Weights of known words by category, and of the categories before.

    From its threshold on, a probability counts as a yes.
    """

    categories: list[str]
    vocabulary: KeyIndex
    weights: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray
    thresholds: list[float]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities, one row for each category."""
        owner, hashes = features(texts)
        place = self.vocabulary.find(hashes)
        pairs = np.unique(owner[place >= 0] * len(self.vocabulary.keys) + place[place >= 0])
        text, word = np.divmod(pairs, max(1, len(self.vocabulary.keys)))
        return self.scores(text, word, len(texts))

    def scores(self, text: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
        out = np.zeros((len(self.categories), n))
        for c in range(len(self.categories)):
            z = np.bincount(text, self.weights[c][word], n) + self.bias[c] + self.earlier[c, :c] @ out[:c]
            out[c] = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        return out


def _fit(text: np.ndarray, word: np.ndarray, extra: np.ndarray, y: np.ndarray, words_: int, steps: int = 150):
    """Logistic regression with a ridge penalty by accelerated gradient steps; ``extra`` has dense columns.

    Words that are about as frequent with the label as without it get no weight.
    """
    n = len(y)
    texts = np.bincount(word, minlength=words_)
    share = y.mean() if n else 0.0
    surprise = np.abs(np.bincount(word, y[text], words_) - texts * share) / np.sqrt(texts * share * (1 - share) + 1e-9)
    telling = surprise >= TELLING
    own, beta = telling[word], np.zeros(words_ + extra.shape[1] + 1)
    beta[np.append(telling, np.ones(extra.shape[1] + 1, bool))] = _descend(
        text[own], (np.cumsum(telling) - 1)[word[own]], extra, y, int(telling.sum()), steps)
    return beta


def _descend(text: np.ndarray, word: np.ndarray, extra: np.ndarray, y: np.ndarray, words_: int, steps: int) -> np.ndarray:
    n = len(y)
    beta, before = np.zeros(words_ + extra.shape[1] + 1), np.zeros(words_ + extra.shape[1] + 1)
    penalty = np.concatenate([np.full(words_, 0.3), np.full(extra.shape[1], 0.3), [0.0]])
    # Steps by column: frequent words get smaller ones.
    scale = 1 / (np.concatenate([np.bincount(word, minlength=words_), (extra ** 2).sum(0), [n]]) * 0.25 * 8 + penalty + 1e-9)
    for step in range(steps):
        at = beta + step / (step + 3) * (beta - before)
        z = np.bincount(text, at[:words_][word], n) + extra @ at[words_:-1] + at[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -40, 40))) - y
        gradient = np.concatenate([np.bincount(word, error[text], words_), extra.T @ error, [error.sum()]]) + penalty * at
        before, beta = beta, at - scale * gradient
    return beta


def _threshold(probability: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on a yes agrees best with the labels, by precision and recall (F1)."""
    if not y.any():
        return 0.5
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(y[order])
    agreement = right / (np.arange(1, len(y) + 1) + y.sum())
    return float(probability[order][agreement.argmax()])


def fit_chain(texts: pa.Array, labels: np.ndarray, categories: list[str]) -> Chain:
    """Fit the chain; ``labels`` has a row of 0 and 1 for each text and a column for each category."""
    rows, hashes = [], []
    at = 0
    for batch in pieces(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
        owner, found = features(batch.column("text"))
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
        rows.append(owner[new] + at)
        hashes.append(found[new])
        at += batch.num_rows
    text = np.concatenate(rows) if rows else np.zeros(0, int)
    values, word, counts = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
                                     return_inverse=True, return_counts=True)
    common = counts >= LEAST_TEXTS
    kept = common[word]
    text, word = text[kept], (np.cumsum(common) - 1)[word[kept]]
    size, n = int(common.sum()), len(texts)
    fold = np.arange(n) % FOLDS
    weights, earlier, bias = np.zeros((len(categories), size)), np.zeros((len(categories), len(categories))), np.zeros(len(categories))
    before, thresholds = np.zeros((n, 0)), []
    for c in range(len(categories)):
        y = labels[:, c].astype(float)
        beta = _fit(text, word, before, y, size)
        weights[c], earlier[c, :c], bias[c] = beta[:size], beta[size:-1], beta[-1]
        out = np.zeros(n)
        for k in range(FOLDS):
            train = fold != k
            renumbered, own = np.cumsum(train) - 1, train[text]
            beta = _fit(renumbered[text[own]], word[own], before[train], y[train], size)
            z = np.bincount(text, beta[:size][word], n) + before @ beta[size:-1] + beta[-1]
            out[~train] = 1 / (1 + np.exp(-np.clip(z[~train], -40, 40)))
        thresholds.append(_threshold(out, y))
        before = np.column_stack([before, out])
    return Chain(categories, KeyIndex(values[common]), weights, earlier, bias, thresholds)


def learn(labelled: DataFrame, categories: list[str], rows: int = SAMPLE) -> Chain:
    """Fit on up to about ``rows`` of (doc_id, text, one column for each category), chosen by hash of doc_id.

    So copies of a text are chosen one by one, and a large group of them can't
    fill the sample.  Rows that lack the text or a label teach nothing.
    """
    usable = labelled.dropna(subset=["text", *categories]).select("doc_id", "text", *categories)
    share = min(1.0, rows / max(1, usable.count()))
    at = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    found = usable.where(at < share).orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).toArrow()
    labels = np.column_stack([np.asarray(found.column(c)).astype(float) for c in categories])
    return fit_chain(found.column("text").combine_chunks(), labels, categories)


def probabilities(text: Column, chain: Chain, spark) -> Column:
    """Struct with a probability for each category; a null text is scored as one without words."""
    shared = spark.sparkContext.broadcast(chain)

    @F.arrow_udf("struct<" + ", ".join(f"`{c}`: double" for c in chain.categories) + ">")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(p) for p in shared.value.predict(texts)], shared.value.categories)

    return predict(text)
