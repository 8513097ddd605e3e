"""Score the quality of texts by how they are written, with an additive model.

A text is described by a few figures that don't depend on its language: how long
its words and lines are, how many letters, capitals, digits and other signs it
has, and how much it repeats itself.  The figures are taken from the whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelmetrics.llm.additive_model import AdditiveModel, fit
from reelmetrics.llm.tables import labelled_sample
from reelmetrics.llm.words import EXACT_CODES, LETTERS_DIGITS, NOT_SPACE, pieces, windows, words

#: Labelled texts that the model is fitted on, at most.
SAMPLE = 20_000

_BYTES = np.arange(256)
_CAPITAL = (65 <= _BYTES) & (_BYTES <= 90)
_DIGIT = (48 <= _BYTES) & (_BYTES <= 57)
_STOP = np.isin(_BYTES, list(b".,;:!?'\"()-"))
_SIGN = ~LETTERS_DIGITS & NOT_SPACE & ~_STOP & (_BYTES > 32)
_LINE = _BYTES == 10
_FIRST = (_BYTES & 0xC0) != 0x80  # first bytes of characters

FEATURES = ("words", "word_length", "capitals", "digits", "stops", "signs", "lines", "bare_words", "shouted_words",
            "signed_words", "repeated_words", "distinct_words", "top_word", "distinct_windows")


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct hashes of each text, and how often its most frequent one occurs."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    of = (keys[start] >> np.uint64(40)).astype(np.int64)
    top = np.zeros(texts)
    np.maximum.at(top, of, np.diff(np.append(start, len(keys))))
    return np.bincount(of, minlength=texts), top


def features(texts: pa.Array) -> np.ndarray:
    """FEATURES of each text as a row; a null text is an empty one, of which most figures are 0."""
    found = words(texts, NOT_SPACE, EXACT_CODES)
    n = len(found.bounds) - 1

    def by_text(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many bytes of each text, and of each word, ``table`` marks."""
        total = np.concatenate([[0], np.cumsum(table[found.data], dtype=np.int64)])
        return np.diff(total[found.offsets]), total[found.ends] - total[found.starts]

    count = np.diff(found.bounds)
    owner = np.repeat(np.arange(n), count)
    of_words = np.maximum(count, 1)
    characters, lengths = by_text(_FIRST)
    size = np.maximum(characters, 1)
    capitals, shouted = by_text(_CAPITAL)
    signs, signed = by_text(_SIGN)
    letters = by_text(LETTERS_DIGITS)[1]

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner, flags, n) / of_words

    again = np.zeros(len(owner), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct, top = _distinct(owner, found.hashes, n)
    threes = windows(found.hashes, 3)
    inside = np.flatnonzero(owner[:len(threes)] == owner[len(owner) - len(threes):])
    of_threes = np.maximum(np.bincount(owner[inside], minlength=n), 1)
    return np.column_stack([
        np.log1p(count), share(lengths), capitals / size, by_text(_DIGIT)[0] / size, by_text(_STOP)[0] / size, signs / size,
        by_text(_LINE)[0] / of_words, share(letters == 0), share((shouted > 1) & (shouted == letters)), share(signed > 0),
        share(again), distinct / of_words, top / of_words, _distinct(owner[inside], threes[inside], n)[0] / of_threes])


def _by_piece(texts: pa.Array, result) -> np.ndarray:
    rows = pa.RecordBatch.from_arrays([texts], ["text"])
    return np.concatenate([result(piece.column(0)) for piece in pieces(iter([rows]), "text")] or [np.zeros((0, len(FEATURES)))])


@F.arrow_udf(ArrayType(DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    rows = _by_piece(texts, features)
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, len(FEATURES), dtype=np.int32), rows.reshape(-1))


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE) -> AdditiveModel:
    """Fit the model on the texts of ``documents`` that ``labels`` (doc_id and ``label``) marks 1 or 0.

    At most ``rows`` labels are used, chosen by hash of doc_id.  Only the figures of
    their texts reach the driver.  Labels that are null or have no document teach
    nothing; without any label every text scores 0.5.
    """
    chosen = labelled_sample(documents.select("doc_id", "text"), labels.select("doc_id", F.col(label).alias("_label")), rows)
    found = chosen.select("doc_id", "_label", _features("text").alias("features")).toArrow().sort_by([("doc_id", "ascending")])
    x = np.asarray(found.column("features").combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(x, np.asarray(found.column("_label")) == 1)


def score(text: Column, model: AdditiveModel, spark) -> Column:
    """Probability from 0 to 1 that a text is labelled 1; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(_by_piece(texts, lambda piece: shared.value.predict(features(piece))).reshape(-1))

    return predict(text)
