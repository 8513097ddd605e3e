"""Retention: paid tenure, paid streaks, monthly viewing rate, engagement tiers
and retention by engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.dates import exact_view_rate, view_rate_terms
from reelmetrics.functions.numbers import percent_text, ratio_half_up
from reelmetrics.operators.exact import mean_rounded, quotient18
from reelmetrics.operators.months import paid_months, paid_runs
from reelmetrics.operators.ranking import equal_tiles

TIER_LABELS = ("Low", "Medium", "High")


def paid_tenure(subscription: DataFrame) -> DataFrame:
    """Distinct paid months per member, consecutive or not: (member_id, kept_months)."""
    return (
        paid_months(subscription)
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).cast("int").alias("kept_months"))
    )


def paid_streaks(subscription: DataFrame) -> DataFrame:
    """Runs of consecutive paid months: (member_id, streak_start, months)."""
    return paid_runs(subscription).select("member_id", "streak_start", "months")


def streak_retention(subscription: DataFrame, min_months: int = 3, first_run_only: bool = False) -> DataFrame:
    """Share of paying members whose run reaches ``min_months``, as percent text.

    By default a member counts when their longest run reaches the
    threshold.  ``first_run_only=True`` tests only the run starting with the
    member's earliest paid month.
    """
    runs = paid_runs(subscription)
    if first_run_only:
        per_member = runs.groupBy("member_id").agg(
            F.min(F.struct("streak_start", "months")).getField("months").alias("_len")
        )
    else:
        per_member = runs.groupBy("member_id").agg(F.max("months").alias("_len"))
    agg = per_member.agg(
        F.count_if(F.col("_len") >= min_months).alias("_kept"), F.count(F.lit(1)).alias("_payers")
    )
    return agg.select(percent_text(ratio_half_up(F.col("_kept"), F.col("_payers"))).alias("rate"))


def _dated_views(views: DataFrame) -> DataFrame:
    return views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull())


def view_rate_stats(views: DataFrame) -> DataFrame:
    """Per viewer: views, first_view, last_view and the exact rate terms."""
    stats = _dated_views(views).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("watch_date").alias("first_view"),
        F.max("watch_date").alias("last_view"),
    )
    num, den = view_rate_terms(F.col("views"), F.col("first_view"), F.col("last_view"))
    return stats.withColumn("_rate_num", num).withColumn("_rate_den", den)


def monthly_view_rate(views: DataFrame) -> DataFrame:
    """Average monthly views per viewer over the span from first to last view."""
    stats = _dated_views(views).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("watch_date").alias("first_view"),
        F.max("watch_date").alias("last_view"),
    )
    return stats.select(
        "member_id",
        "views",
        "first_view",
        "last_view",
        exact_view_rate(F.col("views"), F.col("first_view"), F.col("last_view")).alias("avg_monthly_views"),
    )


def engagement_tiers(views: DataFrame, labels: tuple[str, ...] = TIER_LABELS) -> DataFrame:
    """Thirds of viewers by rising monthly view rate, ties by member_id: (member_id, view_group)."""
    rates = monthly_view_rate(views).select("member_id", "avg_monthly_views")
    tiles = equal_tiles(rates, [F.col("avg_monthly_views"), F.col("member_id")], len(labels), "_tile")
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_tile"))
    return tiles.select("member_id", label.alias("view_group"), "avg_monthly_views")


def retention_by_engagement(subscription: DataFrame, views: DataFrame) -> DataFrame:
    """Mean paid tenure and mean monthly view rate per engagement tier.

    Tiers are cut over every member with a dated view; members who never paid
    are dropped afterwards, so tiers keep uneven sizes.
    """
    tiers = engagement_tiers(views).select("member_id", "view_group")
    stats = view_rate_stats(views).select("member_id", "_rate_num", "_rate_den")
    joined = tiers.join(paid_tenure(subscription), "member_id").join(stats, "member_id")
    agg = joined.groupBy("view_group").agg(
        F.sum("kept_months").alias("_kept"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(quotient18(F.col("_rate_num"), F.col("_rate_den"))).alias("_rate_sum"),
    )
    out = agg.select(
        "view_group",
        ratio_half_up(F.col("_kept"), F.col("_n"), scale=1).cast("decimal(12,2)").alias("avg_kept_months"),
        mean_rounded(F.col("_rate_sum"), F.col("_n")).cast("decimal(12,2)").alias("avg_monthly_views"),
        (F.col("_rate_sum") / F.col("_n")).alias("_exact"),
    )
    return out.orderBy("avg_monthly_views", "_exact").drop("_exact")
