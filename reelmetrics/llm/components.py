"""Connected components of a graph that is given by its links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.llm.tables import stored

#: Links that one task joins by itself, about 16 MB; more are joined in turns by all tasks.
TASK_LINKS = 1_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links from ``a`` to ``b``, and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[root]


def _joined_at_once(edges: DataFrame) -> DataFrame:
    def join(batches):
        ends = [(np.asarray(x.column("a")), np.asarray(x.column("b"))) for x in batches]
        if ends:
            found = smallest_reachable(*(np.concatenate(x) for x in zip(*ends)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "component"])

    return stored(edges.coalesce(1).mapInArrow(join, "node long, component long"))


def components(links: DataFrame) -> DataFrame:
    """(a, b) links of long ids to (node, component), the smallest id reachable from each node.

    Every node with a link gets a row.  Links move to smaller neighbours in
    turns: first those to larger nodes, then those to smaller ones, until all
    nodes of a component are linked to its smallest one.  Only minima are
    gathered by node, so a node may have any number of links.  Up to
    ``TASK_LINKS`` links are joined in one task without these turns.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    if edges.count() <= TASK_LINKS:
        return _joined_at_once(edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = larger.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
            F.struct(F.col("a"), F.col("least").alias("b")))).alias("e")).select("e.*")
        edges = stored(smaller.where("a <> b").distinct())
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            own = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return own.union(edges.select("b", "b")).distinct()
        state = new
