"""Periodic runs against a plain search that tries every period at every word."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for p in range(1, n // 3 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            run = words[i:j + p]
            if len(run) >= max(24, 3 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with passages repeated at many periods, some overlapping, and odd ones."""
    rng = random.Random(11)
    made = [None, "", " \t\n", "one", "Aa aa " * 20, "é " * 23, "é " * 24, "a b " * 12 + "\x0b a b", "x y " * 30]
    for k in range(160):
        n, kinds = rng.choice([24, 70, 200, 600]), rng.choice([1, 2, 5, 40])
        words = [f"w{rng.randrange(kinds)}" for _ in range(n)]
        for _ in range(rng.randrange(4)):
            a = rng.randrange(n - 8)
            p = rng.randint(1, max(1, (n - a) // 3))
            for i in range(a, min(n, a + int(p * rng.uniform(2.5, 7)))):
                words[i] = words[a + (i - a) % p]
        made.append(rng.choice([" ", "\n", " \t "]).join(words))
    return made + made[-5:]


def test_runs_and_collapsed_texts_are_those_of_the_plain_search(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r["found"] for r in rows.select("doc_id", periodic_runs.runs(F.col("text")).alias("found")).collect()}
    several = 0
    for k, text in enumerate(texts):
        for space in "\t\n\x0b\x0c\r":
            text = (text or "").replace(space, " ")
        words = [w for w in text.split(" ") if w]
        assert found[k]["n_words"] == len(words)
        want = plain_runs(words)
        assert [tuple(r) for r in found[k]["runs"]] == want, k
        assert found[k]["collapsed"] == plain_collapse(words, want), k
        several += len(found[k]["runs"]) > 1
    assert several > 5


def test_long_text_is_searched_whole(spark):
    """A passage of 5,000 words three and a half times at the end of 200,000 others."""
    rng = random.Random(3)
    head = [str(rng.randrange(10**6)) for _ in range(200_000)]
    passage = [str(rng.randrange(10**6)) for _ in range(5_000)]
    text = " ".join(head + passage * 3 + passage[:2_500])
    found = spark.createDataFrame([(text,)], "text string").select(periodic_runs.runs(F.col("text")).alias("r")).first()["r"]
    assert [tuple(r) for r in found["runs"]] == [(200_000, 17_500, 5_000)]
    assert found["collapsed"] == " ".join(head + passage)


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(periodic_runs.runs(F.col("text"))).count() == 0
