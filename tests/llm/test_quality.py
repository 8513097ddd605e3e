"""The additive model on labels that need a pair of features, and quality scores on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelmetrics.llm import additive_model, quality

SCHEMA = "doc_id long, text string, score string"
LABELS = "doc_id long, quality int"
WORDS = "the of and river stone cloud market under blue seven engine window paper garden signal forest".split()


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(1)
    x = rng.uniform(-1, 1, (6000, 3))
    y = (x[:, 0] > 0) != (x[:, 1] > 0)
    model = additive_model.fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    right = (model.predict(x[4000:]) > 0.5) == y[4000:]
    assert right.mean() > 0.9


def test_single_features_follow_steps_and_constants_do_nothing():
    x = np.column_stack([np.arange(3000) % 100, np.ones(3000)])
    y = (x[:, 0] > 30) & (x[:, 0] < 60)
    model = additive_model.fit(x[::2], y[::2])
    assert ((model.predict(x[1::2]) > 0.5) == y[1::2]).mean() > 0.95
    assert (additive_model.fit(np.zeros((0, 2)), np.zeros(0)).predict(x[:3]) == 0.5).all()
    assert (additive_model.fit(x, np.ones(3000)).predict(x[:3]) > 0.99).all()


def made_text(k: int, good: bool) -> str:
    """Made-up prose, or the same spoilt by signs, capitals or repeated words."""
    rng = random.Random(k)
    words = [rng.choice(WORDS) for _ in range(rng.randint(20, 300))]
    if not good:
        words = [[w + "%%%" for w in words], [w.upper() + "!!" for w in words], [w for w in words[:9] for _ in range(30)]][k % 3]
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(k, made_text(k, k % 4 > 0), None) for k in range(600)]
    odd = [(9000, None, "x"), (9001, "", "x"), (9002, " \n", "x"), (9003, "word " * 500_000, "x"), (1, made_text(1, True), "x")]
    documents = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(9000, None), (77777, 1)], LABELS)
    model = quality.learn(documents, labels)
    found = {r["doc_id"]: r["p"] for r in documents.select("doc_id", quality.score(F.col("text"), model, spark).alias("p")).collect()}
    assert all(0 <= p <= 1 for p in found.values()) and found[9000] == found[9001]
    right = [(found[k] >= 0.5) == (k % 4 > 0) for k in range(400, 600)]
    assert sum(right) / len(right) >= 0.95


def test_without_labels_or_rows(spark):
    documents, labels = spark.createDataFrame([(1, "some words", None)], SCHEMA), spark.createDataFrame([], LABELS)
    model = quality.learn(documents, labels)
    assert documents.select(quality.score(F.col("text"), model, spark)).first()[0] == 0.5
    assert documents.limit(0).select(quality.score(F.col("text"), model, spark)).count() == 0


def test_figures_count_whole_texts():
    rows = dict(zip(quality.FEATURES, quality.features(pa.array(["AB cd cd 12 %%\nend. é", None])).T))
    assert np.isclose(rows["words"][0], np.log1p(7)) and rows["words"][1] == 0
    assert np.isclose(rows["repeated_words"][0], 1 / 7) and np.isclose(rows["shouted_words"][0], 1 / 7)
    assert np.isclose(rows["top_word"][0], 2 / 7) and np.isclose(rows["bare_words"][0], 1 / 7) and np.isclose(rows["lines"][0], 1 / 7)
