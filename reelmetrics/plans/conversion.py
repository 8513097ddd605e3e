"""Free-to-paid conversion: the free sign-up cohort, next-month conversion,
time to upgrade and viewing around the first upgrade.

Functions take curated tables (see ``reelmetrics.plans.warehouse``) and return
lazy DataFrames.  Codes compare exactly; paid means plan B or P.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.dates import month_index
from reelmetrics.functions.numbers import percent_text, ratio_half_up
from reelmetrics.operators.exact import mean_rounded, quotient18
from reelmetrics.operators.months import paid_months
from reelmetrics.sources.specs import FREE_PLAN

CUTOFF = dt.date(2024, 12, 1)


def free_signup_cohort(members: DataFrame, subscription: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Members who joined on the free plan before ``cutoff``: (member_id, join_month).

    A member belongs when some subscription row of theirs has is_new Y and
    plan_id F and their join_date is before the cutoff.
    """
    signed_free = subscription.filter(
        (F.col("is_new") == "Y") & (F.col("plan_id") == FREE_PLAN) & F.col("member_id").isNotNull()
    ).select("member_id")
    joined = members.filter(F.col("join_date").isNotNull() & (F.col("join_date") < F.lit(cutoff)))
    return joined.join(signed_free, "member_id", "left_semi").select(
        "member_id", F.trunc("join_date", "month").alias("join_month")
    )


def first_paid_month(subscription: DataFrame) -> DataFrame:
    """Each member's earliest paid period: (member_id, first_paid_month)."""
    return (
        subscription.filter(
            F.col("plan_id").isin("B", "P") & F.col("member_id").isNotNull() & F.col("period").isNotNull()
        )
        .groupBy("member_id")
        .agg(F.min("period").alias("first_paid_month"))
    )


def _next_month_flags(members: DataFrame, subscription: DataFrame, cutoff: dt.date) -> DataFrame:
    """Cohort rows with ``upgraded`` = 1 when the member pays in the month after joining."""
    cohort = free_signup_cohort(members, subscription, cutoff).withColumn(
        "_next", F.add_months("join_month", 1)
    )
    paid = paid_months(subscription).select(
        "member_id", F.col("period").alias("_next"), F.lit(1).alias("upgraded")
    )
    return cohort.join(paid, ["member_id", "_next"], "left").select(
        "member_id", "join_month", F.coalesce("upgraded", F.lit(0)).alias("upgraded")
    )


def next_month_conversion(members: DataFrame, subscription: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Per free sign-up month (yyyy-MM): cohort size, next-month payers and their share."""
    flags = _next_month_flags(members, subscription, cutoff)
    agg = flags.groupBy("join_month").agg(
        F.count(F.lit(1)).alias("free_join_members"), F.sum("upgraded").cast("long").alias("upgrade_members")
    )
    return agg.orderBy("join_month").select(
        F.date_format("join_month", "yyyy-MM").alias("join_month"),
        "free_join_members",
        "upgrade_members",
        ratio_half_up(F.col("upgrade_members"), F.col("free_join_members")).cast("decimal(7,2)").alias("upgrade_pct"),
    )


def time_to_upgrade(members: DataFrame, subscription: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Histogram of whole months from sign-up to the first later paid month.

    ``rate`` is each bucket's share of all upgraders; the share is taken over
    the aggregated histogram, a handful of rows.
    """
    cohort = free_signup_cohort(members, subscription, cutoff)
    paid = paid_months(subscription)
    firsts = (
        cohort.join(paid, "member_id")
        .filter(F.col("period") > F.col("join_month"))
        .groupBy("member_id", "join_month")
        .agg(F.min("period").alias("first_upgrade_month"))
    )
    hist = firsts.groupBy(
        (month_index("first_upgrade_month") - month_index("join_month")).cast("int").alias("months_to_upgrade")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    total = F.sum("cnt").over(Window.partitionBy())
    return hist.select(
        "months_to_upgrade", "cnt", ratio_half_up(F.col("cnt"), total).cast("decimal(7,2)").alias("rate")
    ).orderBy("months_to_upgrade")


def upgrade_view_counts(
    members: DataFrame,
    subscription: DataFrame,
    views: DataFrame,
    movies: DataFrame,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Per free sign-up who paid and watched: (member_id, b, a, r).

    fum is the earliest paid period.  b counts views dated in [join_month, fum),
    a views in [fum, fum + 1 month) and r those of a on paid-only titles
    (is_not_free Y).  Views are reduced to one row per member before anything
    else touches them.
    """
    cohort = free_signup_cohort(members, subscription, cutoff)
    fum = first_paid_month(subscription)
    people = cohort.join(fum, "member_id")
    titles = movies.select("movie_id", (F.col("is_not_free") == "Y").alias("_recent"))
    v = views.filter(F.col("member_id").isNotNull()).select("member_id", "movie_id", "watch_date")
    # Narrow the views to the cohort's upgraders before looking up titles.
    joined = v.join(people, "member_id").join(titles, "movie_id", "left")
    in_before = (F.col("watch_date") >= F.col("join_month")) & (F.col("watch_date") < F.col("first_paid_month"))
    in_after = (F.col("watch_date") >= F.col("first_paid_month")) & (
        F.col("watch_date") < F.add_months("first_paid_month", 1)
    )
    return joined.groupBy("member_id").agg(
        F.count_if(F.coalesce(in_before, F.lit(False))).alias("b"),
        F.count_if(F.coalesce(in_after, F.lit(False))).alias("a"),
        F.count_if(F.coalesce(in_after & F.coalesce(F.col("_recent"), F.lit(False)), F.lit(False))).alias("r"),
    )


def upgrade_viewing_shift(
    members: DataFrame,
    subscription: DataFrame,
    views: DataFrame,
    movies: DataFrame,
    cutoff: dt.date = CUTOFF,
    corrected: bool = False,
) -> DataFrame:
    """Viewing before the first upgrade against the first paid month, one row.

    By default the first-month figure is a + r, so recent views are
    counted twice; pct_increase is before / after; pct_recent_view averages
    r / (a + r).  ``corrected=True`` uses a for the first month, reports growth
    100 (avg a - avg b) / avg b and averages r / a.  Percentages are text.
    """
    counts = upgrade_view_counts(members, subscription, views, movies, cutoff)
    after = F.col("a") if corrected else F.col("a") + F.col("r")
    share = quotient18(F.col("r"), after)
    agg = counts.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("b").alias("sb"),
        F.sum(after).alias("sa"),
        F.sum("r").alias("sr"),
        F.sum(F.when(after > 0, share)).alias("share_sum"),
        F.count_if(after > 0).alias("share_n"),
    )
    if corrected:
        pct_increase = ratio_half_up(F.col("sa") - F.col("sb"), F.col("sb"))
    else:
        pct_increase = ratio_half_up(F.col("sb"), F.col("sa"))
    return agg.select(
        ratio_half_up(F.col("sb"), F.col("n"), scale=1).cast("decimal(12,2)").alias("avg_free_view_cnt"),
        ratio_half_up(F.col("sa"), F.col("n"), scale=1).cast("decimal(12,2)").alias("avg_first_upgrade_view"),
        ratio_half_up(F.col("sr"), F.col("n"), scale=1).cast("decimal(12,2)").alias("avg_first_upgrade_recent_view"),
        percent_text(pct_increase).alias("pct_increase"),
        percent_text(mean_rounded(F.col("share_sum"), F.col("share_n"), scale=100)).alias("pct_recent_view"),
    )


# Bands of join-month viewing used to split conversion.
VIEW_BANDS = (("0", 0, 0), ("1-2", 1, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("over 10", 11, None))


def conversion_by_viewing_volume(
    members: DataFrame, subscription: DataFrame, views: DataFrame, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Next-month conversion of the free cohort, split by views in the join month."""
    flags = _next_month_flags(members, subscription, cutoff)
    monthly = (
        views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull())
        .groupBy("member_id", F.trunc("watch_date", "month").alias("join_month"))
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    joined = flags.join(monthly, ["member_id", "join_month"], "left").withColumn(
        "_views", F.coalesce("_views", F.lit(0))
    )
    band = None
    for label, lo, hi in VIEW_BANDS:
        cond = F.col("_views") >= lo if hi is None else F.col("_views").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    agg = joined.groupBy(band.alias("views_band")).agg(
        F.count(F.lit(1)).alias("members"), F.sum("upgraded").cast("long").alias("upgraded")
    )
    order = F.expr(
        "case views_band when '0' then 0 when '1-2' then 1 when '3-5' then 2 when '6-10' then 3 else 4 end"
    )
    return agg.select(
        "views_band",
        "members",
        "upgraded",
        ratio_half_up(F.col("upgraded"), F.col("members")).cast("decimal(7,2)").alias("upgrade_pct"),
    ).orderBy(order)
