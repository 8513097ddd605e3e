"""Estimates: distinct viewers per title and per day, quantiles of views per
member, and titles holding a large share of views.

Distinct counts use HyperLogLog sketches with 2**14 registers, which are exact
for a few members and within about 1% for many; sketches merge map-side, so a hot title or day
never gathers its members in one task.  Quantiles use Spark's
Greenwald-Khanna summary at rank error 1/10000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000
HEAVY_SHARE = 0.01


def _distinct(column: str, bits: int) -> Column:
    """Estimated number of distinct values; 0 for a group without any."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, bits)), F.lit(0)).cast("double")


def approx_distinct_viewers_by_title(views: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct viewers per title."""
    return views.groupBy("movie_id").agg(
        _distinct("member_id", bits).alias("viewers_estimate")
    )


def approx_daily_distinct_viewers(views: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct viewers per day."""
    return (
        views.filter(F.col("watch_date").isNotNull())
        .groupBy("watch_date")
        .agg(_distinct("member_id", bits).alias("viewers_estimate"))
        .orderBy("watch_date")
    )


def views_per_member_quantiles(
    views: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of views per member (members with a view)."""
    per_member = views.filter(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_views")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = per_member.agg(F.percentile_approx("_views", qs, accuracy).alias("_values"))
    return agg.select(
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("views"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.views").cast("long").alias("views"))


def heavy_hitter_titles(views: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Titles with at least ``share`` of all views, with their view counts.

    Counts per title are exact: a partial aggregate per task keeps one counter
    per title, so the cost is a scan plus a shuffle of at most (tasks x titles)
    rows; the share is taken over that aggregated table.
    """
    per_title = views.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_views"))
    total = F.sum("_views").over(Window.partitionBy())
    return (
        per_title.withColumn("_total", total)
        .filter(F.col("_views") >= F.col("_total") * F.lit(share))
        .select("movie_id", F.col("_views").cast("double").alias("views_estimate"))
        .orderBy(F.desc("views_estimate"))
    )
