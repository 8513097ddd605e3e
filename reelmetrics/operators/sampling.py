"""Repeatable fixed-size sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_fixed_size(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of ``key``.

    Each row gets the score xxhash64(seed, key); the n lowest scores win, with
    the key breaking ties.  The choice depends only on the seed and the rows,
    never on partitioning, and any row can be chosen.  The top-n runs as a
    per-partition top-n followed by one merge of at most n rows per partition.
    """
    score = F.xxhash64(F.lit(seed), F.col(key))
    return df.orderBy(score, F.col(key)).limit(n)
