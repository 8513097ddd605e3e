"""Fingerprints give the same differing paragraphs as a comparison of the paragraphs themselves."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reelmetrics.llm import paragraph_sketch

PICK = random.Random(3)
WORDS = [f"{a}{b}" for a in "river stone cloud market under blue seven engine".split() for b in range(40)]


def prose(n: int) -> str:
    return " ".join(PICK.choice(WORDS) for _ in range(n))


LONG = prose(4000)
PAIRS = [
    ("a\nb\nc", "a\nb\nd"), ("\n".join(map(str, range(300))), "\n".join(map(str, range(100, 500)))), (None, ""), ("same", "same"), ("", "x"),
    (prose(900), prose(1000)), (prose(5000), prose(20)), (LONG, f"inserted words {LONG}"), ("a\n" * 50, "a"), ("文字。" * 500, "文字"),
    ("\n".join(map(str, range(20_000))), "\n".join(map(str, range(5, 20_020)))),
]


@pytest.fixture(scope="module")
def compared(spark):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(PAIRS)], "k int, a string, b string")
    rows = rows.withColumns({f"of_{c}": paragraph_sketch.digests(F.col(c)) for c in "ab"})
    rows = rows.withColumns({f"print_{c}": paragraph_sketch.fingerprint(F.col(f"of_{c}")) for c in "ab"})
    sides = [F.col(c) for c in ("of_a", "of_b", "print_a", "print_b")]
    found = rows.select("k", "of_a", "of_b", *[paragraph_sketch.written(F.col(f"print_{c}")).alias(f"written_{c}") for c in "ab"],
                        paragraph_sketch.differing(*sides).alias("apart"), paragraph_sketch.likeness(*sides).alias("near"))
    return sorted(found.collect())


def test_differing_paragraphs_are_those_of_a_plain_comparison(compared):
    for r in compared:
        a, b = set(r["of_a"]), set(r["of_b"])
        assert sorted(r["apart"]) == sorted(a ^ b)
        assert r["near"] == (len(a & b) / len(a | b) if a | b else 1.0)


def test_lines_are_paragraphs_and_an_insertion_changes_one(compared):
    assert [r["near"] for r in compared[:5]] == [0.5, 0.4, 1.0, 1.0, 0.0]
    assert len(compared[7]["apart"]) <= 3 and len(compared[7]["of_a"]) > 100


def test_only_equal_texts_have_equal_fingerprints(compared):
    assert [r["written_a"] == r["written_b"] for r in compared] == [k in (2, 3, 8) for k in range(len(PAIRS))]
