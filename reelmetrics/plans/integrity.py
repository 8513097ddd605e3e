"""Key checks on the raw tables and the quarantine summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.text import trim_ws
from reelmetrics.operators.quality import by_key

# Key of each raw table; the plan key is compared after trimming.
PRIMARY_KEYS = {
    "plans": lambda: trim_ws("plan_id"),
    "movies": lambda: F.col("movie_id"),
    "members": lambda: F.col("member_id"),
    "subscription": lambda: F.col("subscription_id"),
    "viewing_history": lambda: F.col("view_id"),
}


def check_primary_key(df: DataFrame, table_name: str, key: Column) -> DataFrame:
    """Key values that are NULL or on two or more rows: (table_name, key_value, rows)."""
    keys = df.select(key.alias("key_value"))
    # Most keys have one row; those without a key are counted apart, as they would all meet in one task.
    counts = by_key(keys.filter("key_value is not null"), ["key_value"], df.count()).groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
    missing = keys.filter("key_value is null").groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter("rows >= 2").unionByName(missing).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("string").alias("key_value"), "rows"
    )


def primary_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Primary-key violations of all five raw tables."""
    parts = [check_primary_key(raw[t], t, key()) for t, key in PRIMARY_KEYS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(
    child: DataFrame, relation: str, fk: Column, parent: DataFrame, pk: Column, null_fails: bool = False
) -> DataFrame:
    """Child references with no parent: (relation, key_value, rows).

    Child rows are counted per reference first (map-side combine), so the
    anti-join runs on distinct values.  A NULL reference passes unless
    ``null_fails``.
    """
    refs = child.groupBy(fk.alias("_ref")).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(pk.alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = refs.filter(F.col("_ref").isNotNull()).join(keys, "_ref", "left_anti")
    if null_fails:
        missing = missing.unionByName(refs.filter(F.col("_ref").isNull()))
    return missing.select(
        F.lit(relation).alias("relation"), F.col("_ref").cast("string").alias("key_value"), "rows"
    )


def foreign_key_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key violations of the raw tables, per relation and missing value."""
    members, plans, movies = raw["members"], raw["plans"], raw["movies"]
    sub, views = raw["subscription"], raw["viewing_history"]
    parts = [
        check_foreign_key(sub, "subscription.member_id", F.col("member_id"), members, F.col("member_id")),
        check_foreign_key(sub, "subscription.plan_id", trim_ws("plan_id"), plans, trim_ws("plan_id")),
        check_foreign_key(views, "viewing_history.member_id", F.col("member_id"), members, F.col("member_id")),
        check_foreign_key(
            views, "viewing_history.movie_id", F.col("movie_id"), movies, F.col("movie_id"), null_fails=True
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined input rows per table, reason and offending value."""
    return (
        quarantine.groupBy("table_name", "reason", "value")
        .agg(F.sum("rows").cast("long").alias("rows"))
        .orderBy("table_name", "reason", "value")
    )
