"""Subscription state over the calendar: expected months, gaps, plan mix,
transitions, churn, cohort retention and current-plan checks.

"The plan held in a month" is :func:`reelmetrics.operators.months.held_plans`:
the highest-priced non-NULL plan among the member's rows for that month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.dates import month_index
from reelmetrics.functions.numbers import ratio_half_up
from reelmetrics.operators.months import (
    CALENDAR_FIRST,
    CALENDAR_LAST,
    held_plans,
    is_free,
    is_paid,
    month_spine,
    paid_runs,
)


def member_month_spine(members: DataFrame) -> DataFrame:
    """Months each member should have a subscription row for in the calendar."""
    return month_spine(members)


def subscription_gaps(members: DataFrame, subscription: DataFrame) -> DataFrame:
    """Member-months that are missing, repeated, or outside the expected calendar.

    issue is ``missing`` (on the spine, no row; rows 0), ``repeated`` (on the
    spine, two or more rows) or ``outside`` (rows for a pair not on the spine).
    """
    spine = month_spine(members).select("member_id", "period", F.lit(True).alias("_expected"))
    counts = (
        subscription.filter(F.col("member_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("member_id", "period")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    both = spine.join(counts, ["member_id", "period"], "full_outer")
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("long")
    issue = (
        F.when(F.col("_expected").isNull(), F.lit("outside"))
        .when(F.col("_rows").isNull(), F.lit("missing"))
        .when(F.col("_rows") >= 2, F.lit("repeated"))
    )
    return both.select("member_id", "period", issue.alias("issue"), rows.alias("rows")).filter(
        F.col("issue").isNotNull()
    )


def monthly_plan_mix(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Members holding each plan per month."""
    held = held_plans(subscription, plans)
    return (
        held.groupBy("period", "plan_id")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy("period", "plan_id")
    )


def _consecutive(held: DataFrame) -> DataFrame:
    """Pairs of a member's held plans in month m and m + 1: (member_id, period, from_plan, to_plan)."""
    cur = held.select(
        "member_id", "period", F.col("plan_id").alias("from_plan"), month_index("period").alias("_idx")
    )
    nxt = held.select(
        "member_id", F.col("plan_id").alias("to_plan"), (month_index("period") - 1).alias("_idx")
    )
    return cur.join(nxt, ["member_id", "_idx"]).drop("_idx")


def plan_transition_matrix(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Members moving from each plan to each plan between consecutive months (stays included)."""
    pairs = _consecutive(held_plans(subscription, plans))
    return (
        pairs.groupBy("period", "from_plan", "to_plan")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy("period", "from_plan", "to_plan")
    )


def paid_churn_by_month(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of members paying in month m who hold the free plan in m + 1."""
    pairs = _consecutive(held_plans(subscription, plans)).filter(is_paid("from_plan"))
    agg = pairs.groupBy("period").agg(
        F.count(F.lit(1)).alias("paid_members"), F.count_if(is_free("to_plan")).alias("churned_members")
    )
    return agg.select(
        "period",
        "paid_members",
        "churned_members",
        ratio_half_up(F.col("churned_members"), F.col("paid_members")).cast("decimal(7,2)").alias("churn_pct"),
    ).orderBy("period")


def cohort_paid_retention(members: DataFrame, subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """For each 2024 join-month cohort, the share paying k months after joining.

    One row per cohort and k = 0, 1, ... while join month + k is in the
    calendar; months with no payer show 0.  The grid is built from cohort
    sizes (at most twelve rows), never from member-level data.
    """
    cohort = members.filter(
        (F.col("join_date") >= F.lit(CALENDAR_FIRST)) & (F.trunc("join_date", "month") <= F.lit(CALENDAR_LAST))
    ).select("member_id", F.trunc("join_date", "month").alias("join_month"))
    sizes = cohort.groupBy("join_month").agg(F.count(F.lit(1)).alias("cohort_members"))
    grid = sizes.select(
        "join_month",
        "cohort_members",
        F.explode(F.sequence(F.col("join_month"), F.lit(CALENDAR_LAST), F.expr("interval 1 month"))).alias(
            "period"
        ),
    )
    paid = held_plans(subscription, plans).filter(is_paid()).select("member_id", "period")
    payers = cohort.join(paid, "member_id").groupBy("join_month", "period").agg(
        F.count(F.lit(1)).alias("paid_members")
    )
    joined = grid.join(payers, ["join_month", "period"], "left")
    paid_n = F.coalesce(F.col("paid_members"), F.lit(0)).cast("long")
    return joined.select(
        "join_month",
        (month_index("period") - month_index("join_month")).cast("int").alias("months_since_join"),
        "cohort_members",
        paid_n.alias("paid_members"),
        ratio_half_up(paid_n, F.col("cohort_members")).cast("decimal(7,2)").alias("paid_pct"),
    ).orderBy("join_month", "months_since_join")


def current_plan_mismatch(members: DataFrame, subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Members whose recorded current plan (a plan name) disagrees with their latest held plan."""
    held = held_plans(subscription, plans)
    latest = held.groupBy("member_id").agg(F.max(F.struct("period", "plan_id")).alias("_l")).select(
        "member_id", F.col("_l.period").alias("latest_period"), F.col("_l.plan_id").alias("latest_plan_id")
    )
    names = F.broadcast(
        plans.select(F.lower("plan_type").alias("_name"), F.col("plan_id").alias("_named_plan"))
    )
    m = members.select("member_id", "current_plan").join(
        names, F.lower(F.col("current_plan")) == F.col("_name"), "left"
    )
    joined = m.join(latest, "member_id")
    differs = F.col("_named_plan").isNull() | (F.col("_named_plan") != F.col("latest_plan_id"))
    return joined.filter(differs).select("member_id", "current_plan", "latest_period", "latest_plan_id")


def member_reactivation(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Returns to a paid plan after at least one month on the free one.

    One row per return: the month, the last paid month before it, the calendar
    months between them (those without a plan included) and the plan taken.
    """
    months = Window.partitionBy("member_id").orderBy("period")
    before = months.rowsBetween(Window.unboundedPreceding, -1)
    carried = held_plans(subscription, plans).select(
        "member_id", "period", "plan_id",
        F.last(F.when(is_paid(), F.col("period")), ignorenulls=True).over(before).alias("last_paid_period"),
        F.last(F.when(is_free(), F.col("period")), ignorenulls=True).over(before).alias("_last_free"))
    return carried.filter(is_paid() & (F.col("_last_free") > F.col("last_paid_period"))).select(
        "member_id", F.col("period").alias("returned_period"), "last_paid_period",
        (month_index("period") - month_index("last_paid_period") - 1).cast("int").alias("gap_months"), "plan_id")


def paid_run_survival(subscription: DataFrame, plans: DataFrame, last_month: dt.date = CALENDAR_LAST) -> DataFrame:
    """Estimated share of paid runs that go on for longer than each number of months, by the plan they began on.

    A run that reaches ``last_month`` may go on: it counts as at risk for as long as
    it was seen, and never as ended (a product-limit estimate).
    """
    held = held_plans(subscription, plans).select("member_id", F.col("period").alias("streak_start"), "plan_id")
    runs = paid_runs(subscription).join(held, ["member_id", "streak_start"])
    ended = F.add_months("streak_start", F.col("months") - 1) < F.lit(last_month)
    lengths = runs.groupBy("plan_id", "months").agg(F.count(F.lit(1)).alias("runs"), F.count_if(ended).alias("ended"))
    grid = lengths.groupBy("plan_id").agg(F.max("months").alias("_longest")).select("plan_id", F.explode(F.sequence(F.lit(1), "_longest")).alias("months"))
    # From here on there is a row per plan and number of months.
    filled = grid.join(lengths, ["plan_id", "months"], "left").fillna(0, ["runs", "ended"])
    longer = Window.partitionBy("plan_id").orderBy(F.desc("months"))
    at_risk = filled.select("plan_id", "months", F.sum("runs").over(longer).alias("at_risk"), "ended")
    so_far = F.collect_list(1 - F.col("ended") / F.col("at_risk")).over(Window.partitionBy("plan_id").orderBy("months"))
    return at_risk.select("plan_id", "months", "at_risk", "ended", F.reduce(so_far, F.lit(1.0), lambda a, b: a * b).alias("survival"))
