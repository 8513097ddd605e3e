"""Mix sources to target weights, without sorting any rows.

Every row has a fixed random place in the hash range.  A source that should
give a fraction of its size gives the rows below a threshold in that range.
The threshold comes from a histogram of sizes by source and hash bucket: the
bucket in which the budget runs out is split into finer buckets, level by
level, and no other bucket is looked at again.  A source whose target is above
its size gives all its rows once or more, and the rest by threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.tables import stored, with_columns

BITS = 10
LEVELS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(seed: int, *columns: Column) -> Column:
    """A row's fixed random place in the hash range, from its key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size) to the same with ``target``: shares of the summed size by weight.

    Sources take the weights in turn, in code point order with null last.  No
    target exceeds ``most`` times its source's size; what is above is shared
    again by weight.  In the order of size per weight, the level at which all
    budget is used is the highest one that any cut between capped and free
    sources gives.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"))
    weighted = weighted.withColumn("cap", F.col("source_size") * float(most))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    free = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(everything)
    return (weighted.withColumn("level", left / free)
            .withColumn("target", F.least("cap", level * F.col("weight")))
            .select("source", "source_size", "target"))


def thresholds(rows: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, size, place) to (source, source_size, target, copies, below).

    A row of the source is taken ``copies`` times, and once more if its place
    is under ``below``.
    """
    def histogram(part: DataFrame, level: int) -> DataFrame:
        bucket = F.shiftright("place", BITS * (LEVELS - 1 - level)).alias("bucket")
        return part.groupBy("source", bucket).agg(F.sum("size").alias("size"))

    first = stored(histogram(rows, 0))
    plan = source_targets(first.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    plan = plan.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("int"))
    plan = stored(plan.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")))
    found = plan.select("source", F.lit(None).cast("long").alias("edge"), F.col("budget").alias("left"))
    for level in range(LEVELS):
        at = found.alias("f")
        if level:
            part = rows.alias("r").join(at, F.col("r.source").eqNullSafe(F.col("f.source"))
                                        & (F.shiftright("r.place", BITS * (LEVELS - level)) == F.col("f.edge")))
            cells = histogram(part.select("r.*"), level)
        else:
            cells = first
        up_to = Window.partitionBy("source").orderBy("bucket")
        cells = cells.withColumn("sum", F.sum("size").over(up_to)).alias("c")
        # The edge is the first bucket whose sum goes over what is left of the budget.
        over = cells.join(at, F.col("c.source").eqNullSafe(F.col("f.source"))).where(F.col("c.sum") > F.col("f.left"))
        found = stored(over.groupBy("c.source").agg(F.min_by(F.struct(
            F.col("c.bucket").alias("edge"), (F.col("f.left") - F.col("c.sum") + F.col("c.size")).alias("left"),
            F.col("c.size").alias("size")), "c.bucket").alias("edge")).select("source", "edge.*"))
    # The last bucket holds one row as a rule; it is taken if that comes nearer to the target.
    nearer = (F.col("f.size") < 2 * F.col("f.left")).cast("long")
    return plan.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left").select(
        "p.source", "p.source_size", "p.target", "p.copies",
        F.coalesce(F.col("f.edge") + nearer, F.lit(1 << BITS * LEVELS)).alias("below"))


def mixture(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 17) -> DataFrame:
    """How often a mix by weight takes each document: documents + size, source_size, target, copies, taken.

    ``documents`` has doc_id, text and source.  The budget is the words of all
    documents.  Sources may be null and count as one source; null and empty
    texts have size 0, and their copies cost nothing.  Rows with the same
    doc_id are taken alike.  Other columns stay, except that the new ones
    replace those of the same name.  An empty table gives an empty result.
    """
    at = place(seed, F.col("doc_id"))
    sized = stored(documents.select("source", word_count(F.col("text")).alias("size"), at.alias("place")))
    plan = thresholds(sized, weights, most)
    every = documents.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"), at.alias("place"))
    copies = F.col("p.copies") + (F.col("d.place") < F.col("p.below")).cast("int")
    new = {"size": F.col("d.size"), "source_size": F.col("p.source_size"), "target": F.col("p.target"),
           "copies": copies, "taken": F.col("d.size") * copies}
    joined = every.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    return joined.select(*with_columns("d.row", documents.columns, **new))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as :func:`mixture` takes it, with its own columns."""
    planned = mixture(documents.select(F.struct("*").alias("row"), "doc_id", "text", "source"), **options)
    repeated = planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
