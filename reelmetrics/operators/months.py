"""Member-month operators: held plans, paid months, paid runs and the month spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.dates import month_index
from reelmetrics.sources.specs import FREE_PLAN, PAID_PLANS

CALENDAR_FIRST = dt.date(2024, 1, 1)
CALENDAR_LAST = dt.date(2024, 12, 1)


def held_plans(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """The plan each member holds in each month: (member_id, period, plan_id, price).

    A member-month may carry several rows; their non-NULL plans decide, and when
    they differ the highest-priced plan wins.  Rows with a NULL member, period
    or plan are ignored.  The price list is a few fixed rows, so it is broadcast.
    """
    rows = subscription.filter(
        F.col("member_id").isNotNull() & F.col("period").isNotNull() & F.col("plan_id").isNotNull()
    ).select("member_id", "period", "plan_id")
    priced = rows.join(F.broadcast(plans.select("plan_id", "price")), "plan_id")
    best = F.max(F.struct(F.col("price"), F.col("plan_id"))).alias("_best")
    return priced.groupBy("member_id", "period").agg(best).select(
        "member_id", "period", F.col("_best.plan_id").alias("plan_id"), F.col("_best.price").alias("price")
    )


def is_paid(col: str = "plan_id"):
    return F.col(col).isin(*PAID_PLANS)


def is_free(col: str = "plan_id"):
    return F.col(col) == F.lit(FREE_PLAN)


def paid_months(subscription: DataFrame) -> DataFrame:
    """Distinct (member_id, period) pairs with a paid row; member and period non-NULL."""
    return (
        subscription.filter(is_paid() & F.col("member_id").isNotNull() & F.col("period").isNotNull())
        .select("member_id", "period")
        .distinct()
    )


def paid_runs(subscription: DataFrame) -> DataFrame:
    """Maximal runs of consecutive paid months: (member_id, streak_start, months).

    B and P alike continue a run; a free or missing month ends it.  Months of a
    run share ``month_index - row_number``.  The window is per member and holds
    at most one row per distinct paid month, so no task sees more than one
    member's calendar.
    """
    pm = paid_months(subscription)
    w = Window.partitionBy("member_id").orderBy("period")
    grouped = pm.withColumn("_run", month_index("period") - F.row_number().over(w))
    return grouped.groupBy("member_id", "_run").agg(
        F.min("period").alias("streak_start"), F.count(F.lit(1)).cast("int").alias("months")
    ).drop("_run")


def month_spine(
    members: DataFrame, first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST
) -> DataFrame:
    """Calendar months each member should have a row for: (member_id, period, is_new).

    From the later of the join month and ``first`` through ``last``.  is_new is
    Y in the join month when the member joined inside the calendar.  Members
    with no join date or joining after ``last``'s month have no rows.
    """
    join_month = F.trunc("join_date", "month")
    eligible = members.filter(
        F.col("join_date").isNotNull() & (join_month <= F.lit(last))
    ).select("member_id", "join_date", join_month.alias("_join_month"))
    start = F.greatest(F.col("_join_month"), F.lit(first))
    spine = eligible.select(
        "member_id",
        "_join_month",
        F.explode(F.sequence(start, F.lit(last), F.expr("interval 1 month"))).alias("period"),
    )
    in_calendar = F.col("_join_month") >= F.lit(first)
    return spine.select(
        "member_id",
        "period",
        F.when(in_calendar & (F.col("period") == F.col("_join_month")), F.lit("Y"))
        .otherwise(F.lit("N"))
        .alias("is_new"),
    )
