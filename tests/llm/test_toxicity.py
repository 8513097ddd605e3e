"""Labels predicted for held-out texts.  All texts, insults and labels are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelmetrics.llm import toxicity
from reelmetrics.llm.tables import labelled_sample

WORDS = "the of and river stone cloud market under blue seven engine window paper garden signal forest".split()


def made_text(k: int) -> str:
    rng = random.Random(k)
    words = [rng.choice(WORDS) for _ in range(rng.randint(20, 120))]
    if k % 5 == 0:  # a made-up insult with one of many endings
        words.insert(rng.randrange(len(words)), f"grumbolt{rng.choice('abcdefghijklmnop')}{rng.choice('xyz')}")
    return " ".join(words)


def test_held_out_insults_are_found(spark):
    documents = spark.createDataFrame([(k, made_text(k)) for k in range(900)] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1, int(k % 5 == 0)) for k in range(600)] + [(5000, None, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.learn(labelled_sample(documents, labels, 10_000), ["quality", "toxic"])
    found = documents.select("doc_id", toxicity.probabilities(F.col("text"), chain, spark).alias("p")).collect()
    toxic = {r["doc_id"] for r in found if r["p"]["toxic"] >= chain.thresholds[1]}
    want = set(range(600, 900, 5))
    held_out = {k for k in toxic if k >= 600}
    assert len(held_out & want) >= 0.95 * len(want) and len(held_out - want) <= 3


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    chain = toxicity.learn(labelled_sample(documents, labels, 10), ["toxic"])
    assert documents.select(toxicity.probabilities(F.col("text"), chain, spark).alias("p")).first()["p"]["toxic"] <= chain.thresholds[0]
    assert documents.limit(0).select(toxicity.probabilities(F.col("text"), chain, spark)).count() == 0


def test_sample_holds_at_most_the_given_number_of_labels(spark):
    documents = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") < 90, 1).alias("toxic"))
    assert labelled_sample(documents, labels, 20).count() == 20 and labelled_sample(documents, labels, 1000).count() == 90
