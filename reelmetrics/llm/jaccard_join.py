"""Exact similarity join of documents on their word n-grams, by distances to pivots.

The distance of two n-gram sets is the number of n-grams that only one of them
has.  Sets that are similar enough to be linked differ in few n-grams, at most
``differences`` for their size.

1. The empty set is the first pivot.  A set's distance to it is its size, so by
   the triangle inequality linked sets have nearly equal sizes.  Sizes are cut
   into regions, and sets near a boundary also go to the region below.
2. Within a region the n-grams are dealt into more parts than linked sets can
   differ in, so linked sets have several whole parts in common.  All but one of
   these may be left out, so each set leaves out its most frequent parts, such as
   those of a passage that many texts share.  Up to ``LEAF`` sets
   with the same part are compared in one task by parity sketches, which never
   show more differences than there are: a tree of the nearest pairs is checked
   exactly, and after that all pairs that it leaves open.  Of more sets, the one
   that has most in common with others is the next pivot.  All are compared with
   it, and near ones are linked to it.
3. What is left are pairs of which one is far from the pivot.  Each set is now
   known by its differences from the pivot, which is exact: two sets differ
   where their differences differ.  A far set has more differences than a link
   allows, so it shares one of its rarest with any set it links to.  The region
   is split by these, with a new pivot for each large part, until all parts are
   small enough to compare.  Sets that links already join to the pivot, be it
   through others, needn't look for more, so a region is small if few are left
   to be compared with all.  Sets without a common difference can
   only be linked if both are close to the pivot; then they are also linked to
   the set of the region that leaves the most room, so all are compared with it.

Links join documents into components.  Pairs that are linked to one pivot are
never listed, so thousands of near copies give thousands of rows, not millions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.components import components
from reelmetrics.llm.tables import keyed, stored
from reelmetrics.llm.words import mixed_bits, pieces, windows, words

#: Sets in a region that one task compares.
LEAF = 400
#: Rows of (two longs) that may be broadcast, about 100 MB; more are joined by a shuffle.
BROADCAST_ROWS = 4_000_000
#: Bits of a part's key that hold its size region.
REGION_BITS = 6


def size_regions() -> np.ndarray:
    """Lower bounds of the size regions: each is about half as wide as its lower bound."""
    bounds = [1]
    while len(bounds) <= 1 << REGION_BITS:
        bounds.append(bounds[-1] + max(1, bounds[-1] // 2))
    return np.array(bounds)


REGIONS = size_regions()


def differences(size: int, percent: int) -> int:
    """The most n-grams in which a set of this size and a larger or equal one can differ if they are linked."""
    return size * (100 - percent) // percent


def parts_in_common(most: int) -> int:
    """Parts that sets with at most ``most`` differences have in common, if there are so many more than ``most``."""
    return 3 + most // 8


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which linked, unequal sets have :func:`parts_in_common` or more in common."""
    size = len(grams)
    own = int(np.searchsorted(REGIONS, size, "right")) - 1
    found = []
    for region in range(own, -1, -1):
        last = int(REGIONS[region + 1]) - 1
        if region < own and last * 100 < size * percent:
            break
        most = differences(last, percent)
        if not most:
            continue
        parts = most + parts_in_common(most)
        part = (grams % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        # Two sets may also have empty parts in common.
        sums = np.zeros(parts, np.uint64)
        sums[part[order[starts]]] = np.add.reduceat(mixed_bits(grams[order]), starts)
        label = np.arange(parts, dtype=np.uint64) + np.uint64(region << 40)
        key = mixed_bits(sums ^ mixed_bits(label + np.uint64(1)))
        found.append(key << np.uint64(REGION_BITS) | np.uint64(region))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that say whether an odd number of n-grams fell on them; at least one bit for each n-gram.

    The sketches of two sets differ in no more bits than the sets in n-grams.
    """
    bits = 1 << max(6, int(len(grams) - 1).bit_length())
    odd = np.bincount((mixed_bits(grams + np.uint64(5)) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch with half the bits, or a quarter and so on: bits that now fall together cancel out."""
    while len(sketch) > size:
        sketch = sketch[:len(sketch) // 2] ^ sketch[len(sketch) // 2:]
    return sketch


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct ``n``-word windows of each text, as hashes in order."""
    found = words(texts)
    return [np.unique(windows(found.hashes[a:b], n)) for a, b in zip(found.bounds[:-1], found.bounds[1:])]


def _described(rows: DataFrame, n: int, percent: int) -> DataFrame:
    """(row_file, row_no, text) to (row_file, row_no, node, size, sketch, keys); equal sets are one node."""
    def describe(batches):
        for batch in pieces(batches, "text"):
            sets = gram_sets(batch.column("text"), n)
            node = [int(mixed_bits(s).sum(dtype=np.uint64) ^ np.uint64(len(s))) for s in sets]
            keys = [part_keys(s, percent).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_file"), batch.column("row_no"), pa.array(np.array(node, np.uint64).view(np.int64)),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))],
                ["row_file", "row_no", "node", "size", "sketch", "keys"])

    return rows.mapInArrow(describe, "row_file long, row_no long, node long, size long, sketch binary, keys array<long>")


def _gram_column(text: Column, n: int) -> Column:
    @F.arrow_udf("array<long>")
    def grams(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in gram_sets(texts, n)], pa.list_(pa.int64()))

    return grams(text)


def _small(table: DataFrame) -> DataFrame:
    """A stored table of a few narrow columns, to be broadcast if it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _linked(size, other, apart, percent: int):
    """Whether intersection / union reaches the limit, from both sizes and the number of differences."""
    return (100 - percent) * (size + other) >= (100 + percent) * apart


def _apart(a: str, b: str) -> Column:
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _leaf_links(regions: DataFrame, percent: int) -> DataFrame:
    """Links within regions of (region, node, size, apart, near, sets, far), without pairs of which both are near.

    A region has at most ``LEAF`` sets that aren't near. They are compared with
    all others, of which each task takes about ``LEAF``.
    """
    tasks = F.ceil((F.col("sets") - F.col("far")) / LEAF).cast("int")
    every = F.sequence(F.lit(0), F.greatest(tasks, F.lit(1)) - 1)
    own = F.array(F.pmod(F.xxhash64("node"), tasks).cast("int"))
    dealt = regions.withColumn("task", F.explode(F.when(F.col("near"), own).otherwise(every)))
    gathered = dealt.groupBy("region", "task").agg(F.collect_list(F.struct("node", "size", "near", "apart")).alias("sets"))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(groups: pa.Array) -> pa.Array:
        out = []
        for sets in groups:
            sets = sets.values
            node, size, near = (np.asarray(sets.field(c)) for c in ("node", "size", "near"))
            lengths = np.diff(np.asarray(sets.field("apart").offsets))
            values, column = np.unique(np.asarray(sets.field("apart").flatten()), return_inverse=True)
            row = np.repeat(np.arange(len(sets)), lengths)
            shared = np.bincount(column, minlength=len(values)) > 1
            row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
            common = np.zeros((len(sets), len(sets)), np.float32)
            for begin in range(0, int(shared.sum()), 4096):
                at = (column >= begin) & (column < begin + 4096)
                block = np.zeros((len(sets), 4096), np.float32)
                block[row[at], column[at] - begin] = 1
                common += block @ block.T
            apart = lengths[:, None] + lengths[None] - 2 * common.astype(np.int64)
            link = _linked(size[:, None], size[None], apart, percent) & ~(near[:, None] & near[None])
            out.append([{"a": node[i], "b": node[j]} for i, j in np.argwhere(np.triu(link, 1))])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return gathered.select(F.explode(compare("sets")).alias("link")).select("link.*")


def _joined(regions: DataFrame, links: DataFrame) -> DataFrame:
    """``regions`` with near: whether the links join a set to its pivot, be it through others."""
    known = components(links)
    own = known.select("node", F.col("component").alias("own"))
    theirs = known.select(F.col("node").alias("pivot"), F.col("component").alias("theirs"))
    near = F.coalesce("own", "node") == F.coalesce("theirs", "pivot")
    return regions.join(own, "node", "left").join(theirs, "pivot", "left").select(
        "region", "pivot", "node", "size", "apart", near.alias("near"))


def _region_links(regions: DataFrame, links: list[DataFrame], percent: int) -> list[DataFrame]:
    """``links`` with those that regions of sets around a pivot still lack.

    ``regions`` has region, pivot, node, size and apart (differences from the pivot).
    Sets that links already join to the pivot look for no others: a set that
    isn't joined to it and is linked to them finds them.
    """
    while True:
        regions = _joined(regions, reduce(DataFrame.union, links))
        counts = regions.groupBy("region").agg(F.count("*").alias("sets"), F.count_if(~F.col("near")).alias("far"))
        counted = stored(regions.join(counts.where("sets > 1 and far > 0"), "region"))
        links.append(stored(_leaf_links(counted.where(F.col("far") <= LEAF), percent)))
        large = counted.where(F.col("far") > LEAF).drop("sets", "far")
        if large.isEmpty():
            return links
        room = (100 - percent) * F.col("size") - (100 + percent) * F.size("apart")
        hubs = large.groupBy("region").agg(F.max_by(F.struct("node", "size", "apart"), F.struct(room, "node")).alias("hub"))
        to_hub = large.join(hubs, "region").where("node <> hub.node")
        links.append(stored(to_hub.where(_linked(F.col("size"), F.col("hub.size"), F.size(_apart("apart", "hub.apart")), percent))
                            .select(F.col("node").alias("a"), F.col("hub.node").alias("b"))))
        elements = large.select("region", "node", "near", "size", F.size("apart").alias("differences"), F.explode("apart").alias("gram"))
        frequency = elements.groupBy("region", "gram").agg(F.count("*").alias("n"))
        # One more of the rarest differences than a link allows: a linked set has at least one of them.
        rarest = Window.partitionBy("region", "node").orderBy("n", "gram")
        allowed = F.floor(F.col("size") * (100 - percent) / percent)
        asked = (elements.where("not near").join(frequency, ["region", "gram"])
                 .withColumn("k", F.row_number().over(rarest)).where(F.col("k") <= allowed + 1)
                 .where("n > 1").select("region", "gram").distinct())
        # A set is in many parts, so its differences are added only where they are compared.
        split = stored(elements.join(asked, ["region", "gram"]).select(
            F.col("region").alias("of"), F.xxhash64("region", "gram").alias("region"), "node", "differences"))
        parts = split.groupBy("of", "region").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("which"), F.min_by(
            "node", F.struct("differences", "node")).alias("hub"))
        # Differences that the same sets have would give the same part again.
        parts = stored(parts.where("sets > 1").groupBy("of", "sets", "which").agg(
            F.min_by(F.struct("region", "hub"), "region").alias("part")).select("of", "sets", "part.*"))
        sets = large.select(F.col("region").alias("of"), "pivot", "node", "size", "apart")
        small = split.join(parts.where(F.col("sets") <= LEAF).select("region"), "region").join(sets, ["of", "node"])
        hubs = parts.where(F.col("sets") > LEAF).join(sets.withColumnRenamed("node", "hub"), ["of", "hub"]).select(
            "region", F.struct(F.col("hub").alias("node"), "size", "apart").alias("hub"))
        moved = split.join(hubs, "region").where("node <> hub.node").join(sets, ["of", "node"])
        moved = stored(moved.select("region", F.col("hub.node").alias("pivot"), "node", "size", _apart("apart", "hub.apart").alias("apart"),
                                    F.col("hub.size").alias("hub_size")))
        links.append(moved.where(_linked(F.col("size"), F.col("hub_size"), F.size("apart"), percent)).select(
            F.col("node").alias("a"), F.col("pivot").alias("b")))
        regions = small.select("region", "pivot", "node", "size", "apart").unionByName(moved.drop("hub_size"))


def _candidates(groups: DataFrame, percent: int, tree: bool) -> DataFrame:
    """(part, a, b): pairs of sets with a part in common whose sketches don't rule out a link.

    ``groups`` has part, node, size, sketch and label.  With ``tree``, a pair is
    given only if it joins sets that nearer pairs of the part don't; else, if the
    labels differ.
    """
    gathered = groups.groupBy("part").agg(F.collect_list(F.struct("node", "size", "sketch", "label")).alias("sets"))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def compare(parts: pa.Array) -> pa.Array:
        out = []
        for sets in parts:
            sets = sets.values
            node, size, label = (np.asarray(sets.field(c)) for c in ("node", "size", "label"))
            sketches = [np.frombuffer(x, np.uint8) for x in sets.field("sketch").to_pylist()]
            least = min(map(len, sketches))
            bits = np.stack([folded(x, least) for x in sketches]).view(np.uint64)
            apart = np.stack([np.bitwise_count(bits ^ x).sum(1, dtype=np.int64) for x in bits])
            open_ = np.triu(_linked(size[:, None], size[None], apart, percent) & (label[:, None] != label[None]), 1)
            i, j = np.nonzero(open_)
            if tree:
                order = np.argsort(apart[i, j], kind="stable")
                group, kept = np.arange(len(size)), []
                for k in order:
                    x, y = group[i[k]], group[j[k]]
                    if x != y:
                        group[group == y] = x
                        kept.append(k)
                        if len(kept) == len(size) - 1:
                            break
                i, j = i[kept], j[kept]
            out.append([{"a": a, "b": b} for a, b in zip(node[i].tolist(), node[j].tolist())])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return gathered.select("part", F.explode(compare("sets")).alias("pair")).select(
        "part", F.least("pair.a", "pair.b").alias("a"), F.greatest("pair.a", "pair.b").alias("b"))


class _Sets:
    """The n-gram sets of nodes, made from their texts when they are to be compared."""

    def __init__(self, rows: DataFrame, nodes: DataFrame, n: int):
        self.rows, self.nodes, self.n = rows, nodes, n

    def compared(self, pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) with size_a, size_b, grams_a and grams_b."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = stored(self.nodes.join(wanted, "node").select(
            "node", "size", F.col("place.row_file").alias("f"), F.col("place.row_no").alias("r")))
        texts = self.rows.join(_small(wanted), (F.col("row_file") == F.col("f")) & (F.col("row_no") == F.col("r")))
        sets = stored(texts.select("node", "size", _gram_column(F.col("text"), self.n).alias("grams")))
        for side in "ab":
            pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                                           F.col("grams").alias(f"grams_{side}")), side)
        return pairs

    def linked(self, pairs: DataFrame, percent: int) -> DataFrame:
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        apart = F.col("size_a") + F.col("size_b") - 2 * common
        return stored(self.compared(pairs).where(_linked(F.col("size_a"), F.col("size_b"), apart, percent)).select("a", "b"))


def _without_frequent(members: DataFrame, percent: int) -> DataFrame:
    """(part, node) of (part, node, n) without the most frequent parts of each set.

    Linked sets have ``k`` parts in common.  If both leave out their ``k - 1``
    most frequent ones, by one order of all parts, the rarest that they share stays.
    """
    region = F.col("part").bitwiseAND((1 << REGION_BITS) - 1)
    shared = F.array(*[F.lit(parts_in_common(differences(int(end) - 1, percent))) for end in REGIONS[1:]])
    often = Window.partitionBy("node", "region").orderBy(F.desc("n"), "part")
    frequent = members.where(F.col("n") > LEAF // 8).withColumn("region", region).withColumn("k", F.row_number().over(often))
    kept = frequent.where(F.col("k") >= F.element_at(shared, (F.col("region") + 1).cast("int")))
    return stored(kept.select("part", "node").union(members.where(F.col("n") <= LEAF // 8).select("part", "node")))


def _links(rows: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b) between nodes, enough of all links to join every component."""
    nodes = stored(described.where("size > 0").groupBy("node").agg(
        F.min(F.struct("row_file", "row_no")).alias("place"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    sets = _Sets(rows, nodes, n)
    # Each set's keys once, from one of the documents that have it.
    place = F.struct("row_file", "row_no")
    copies = stored(described.select("row_file", "row_no", "node").join(nodes.select("node", "place"), "node")
                    .where(place != F.col("place")).select("row_file", "row_no"))
    keys = described.join(_small(copies), ["row_file", "row_no"], "left_anti").where("size > 0").select(
        "node", F.explode("keys").alias("part"))
    parts = stored(keys.groupBy("part").agg(F.count("*").alias("n")).where("n > 1"))
    members = _without_frequent(stored(keys.join(_small(parts), "part")), percent)
    parts = members.groupBy("part").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("which")).where("n > 1")
    # Of parts that the same sets have in common, one is enough.
    parts = stored(parts.groupBy("n", "which").agg(F.min("part").alias("part")).select("part", "n"))
    members = stored(members.join(_small(parts), "part"))

    small = members.where(F.col("n") <= LEAF).select("part", "node")
    sketches = nodes.select("node", "size", "sketch")
    tree = stored(_candidates(small.join(sketches, "node").withColumn("label", F.col("node")), percent, tree=True))
    links = sets.linked(tree.select("a", "b").distinct(), percent)
    failed = tree.join(links, ["a", "b"], "left_anti").select("part").distinct()
    label = components(links).select("node", F.col("component").alias("label"))
    again = small.join(failed, "part").join(sketches, "node").join(label, "node", "left").withColumn("label", F.coalesce("label", "node"))
    rest = _candidates(again, percent, tree=False).select("a", "b").distinct().join(tree, ["a", "b"], "left_anti")
    links = links.union(sets.linked(stored(rest), percent))

    large = members.where(F.col("n") > LEAF)
    if large.isEmpty():
        return links
    popular = members.groupBy("node").agg(F.sum("n").alias("common"))
    large = large.join(popular, "node")
    pivots = large.groupBy("part").agg(F.max_by("node", F.struct("common", "node")).alias("b"))
    pairs = stored(large.join(pivots, "part").where("node <> b").select(F.col("node").alias("a"), "b").distinct())
    compared = sets.compared(pairs).withColumn("apart", _apart("grams_a", "grams_b"))
    near = _linked(F.col("size_a"), F.col("size_b"), F.size("apart"), percent)
    regions = stored(compared.select(F.col("b").alias("region"), F.col("b").alias("pivot"), F.col("a").alias("node"),
                                     F.col("size_a").alias("size"), "apart", near.alias("near")))
    first = regions.where("near").select(F.col("node").alias("a"), F.col("pivot").alias("b"))
    return reduce(DataFrame.union, _region_links(regions.drop("near"), [links, first], percent))


def similar_groups(rows: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(row_file, row_no, n_shingles, component) for rows of (row_file, row_no, text).

    Two texts are linked if their sets of ``n``-word windows have a Jaccard
    similarity of ``percent`` or more; texts of one component are joined by
    links.  A text of fewer words is one window; a null text or one without
    words is linked with nothing and has a null component.  Equal texts are one
    set, however many there are.
    """
    described = stored(_described(rows, n, percent))
    found = components(_links(rows, described, n, percent)).withColumnRenamed("node", "linked")
    return (described.join(found, F.col("node") == F.col("linked"), "left")
            .select("row_file", "row_no", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component")))


def grouped(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id of each document's component.

    A document that is linked with nothing is its own component.
    """
    rows = keyed(documents.select("doc_id", "text")).select("row_file", "row_no", "row.*")
    groups = similar_groups(rows.select("row_file", "row_no", "text"), n, percent)
    named = stored(groups.join(rows.select("row_file", "row_no", "doc_id"), ["row_file", "row_no"]))
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, the first by doc_id, with its columns; those without words all stay."""
    rows = keyed(documents)
    groups = similar_groups(rows.select("row_file", "row_no", F.col("row")["text"].alias("text")), n, percent)
    named = stored(groups.where("component is not null").join(
        rows.select("row_file", "row_no", F.col("row")["doc_id"].alias("doc_id")), ["row_file", "row_no"]))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_file", "row_no")
    first = named.groupBy("component").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(named.join(first, "component").where(place != F.col("first")).select("row_file", "row_no"))
    return rows.join(_small(copies), ["row_file", "row_no"], "left_anti").select("row.*")
