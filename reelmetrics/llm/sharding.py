"""Cut a corpus into shards that all have its mixture of sources.

Rows are shuffled within their source by a seeded hash.  A row's fractional
rank is its place in that order divided by the source's size, so rows of every
source are spread evenly over 0 to 1.  All rows in the order of the fractional
rank are cut into shards of equal counts, and each cut holds every source in
proportion.

No order over all rows is made in one task: ranks are counted within buckets
of the hash range, and then of the fractional rank, and start from the summed
counts of the buckets before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.tables import keyed, stored, with_columns

BUCKET_BITS = 12


def _numbered(rows: DataFrame, group: list[str], order: list[str], of: str, number: str) -> DataFrame:
    """Add ``number``, from 0 within ``group`` by (bucket, order), and ``of``, the group's size."""
    counts = rows.groupBy(*group, "bucket").agg(F.count("*").alias("in_bucket"))
    before = Window.partitionBy(*group).orderBy("bucket")
    counts = counts.select(*[F.col(c).alias(f"{c}_") for c in group], F.col("bucket").alias("bucket_"),
                           (F.sum("in_bucket").over(before) - F.col("in_bucket")).alias("start"),
                           F.sum("in_bucket").over(Window.partitionBy(*group)).alias(of))
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order)) - 1
    same = F.col("bucket") == F.col("bucket_")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_"))
    return (rows.withColumn("inside", inside).join(counts, same)
            .withColumn(number, F.col("start") + F.col("inside"))
            .drop("inside", "start", "bucket", "bucket_", *[f"{c}_" for c in group]))


def shard_slots(rows: DataFrame, shards: int = 24, seed: int = 29) -> DataFrame:
    """Add shard (0 to ``shards`` - 1) and slot (from 0 in each shard) to narrow rows.

    ``rows`` has source and columns whose values, together, differ between rows
    (equal rows get places of their own, in any order).  Shard sizes differ by
    one row at most.  The result depends on the rows and the seed alone.  A
    null source is a source.  With fewer rows than shards, some stay empty.
    """
    own = rows.columns
    scattered = rows.withColumn("scatter", F.xxhash64(F.lit(seed), *own))
    scattered = scattered.withColumn("bucket", F.shiftrightunsigned("scatter", 64 - BUCKET_BITS))
    ranked = _numbered(scattered, ["source"], ["scatter", *own], "source_rows", "rank")
    fraction = (2 * F.col("rank") + 1) / (2 * F.col("source_rows"))
    ranked = ranked.withColumn("fraction", fraction)
    ranked = stored(ranked.withColumn("bucket", F.floor(F.col("fraction") * (1 << BUCKET_BITS))))
    ordered = _numbered(ranked, [], ["fraction", "scatter", *own], "all_rows", "position")
    exact = F.expr(f"position * {shards} div all_rows")
    start = F.expr(f"(shard * all_rows + {shards - 1}) div {shards}")
    return (ordered.withColumn("shard", exact.cast("int")).withColumn("slot", F.col("position") - start)
            .select(*own, "shard", "slot"))


def sharded(documents: DataFrame, shards: int = 24, seed: int = 29) -> DataFrame:
    """Documents with their shard and slot; the new columns replace those of the same name.

    Any column may be null, and equal rows each get a slot of their own.
    """
    rows = keyed(documents)
    narrow = rows.select(F.col("row")["source"].alias("source"), "row_file", "row_no")
    slots = shard_slots(narrow, shards, seed).select(
        F.col("row_file").alias("slot_file"), F.col("row_no").alias("slot_no"), "shard", "slot")
    joined = rows.join(slots, (F.col("row_file") == F.col("slot_file")) & (F.col("row_no") == F.col("slot_no")))
    return joined.select(*with_columns("row", documents.columns, shard=F.col("shard"), slot=F.col("slot")))
