"""Revenue: value by plan and by age decade, monthly recurring revenue and
lifetime fees.

Value is fee plus a tenth per view.  The default measures pair every
subscription row of a member with every view of that member; that pairing is
never materialised.  Views are counted per member first and the count is
joined to subscription rows, which gives the same sums with a join at
subscription size (eager aggregation).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.numbers import decade_label, ratio_half_up
from reelmetrics.functions.dates import month_index
from reelmetrics.operators.months import held_plans, is_paid
from reelmetrics.plans.subscriptions import plan_transition_matrix

VIEW_WEIGHT = Decimal("0.1")


def _weight(view_weight: Decimal):
    return F.lit(view_weight).cast("decimal(10,4)")


def _known_rows(subscription: DataFrame, members: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscription rows of curated members with a known plan, with plan_type and price."""
    rows = subscription.filter(F.col("member_id").isNotNull() & F.col("plan_id").isNotNull())
    rows = rows.join(members.select("member_id"), "member_id", "left_semi")
    return rows.join(F.broadcast(plans.select("plan_id", "plan_type", "price")), "plan_id")


def _views_per_member(views: DataFrame) -> DataFrame:
    return (
        views.filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count("movie_id").alias("_views"))
    )


def _whole(value) -> F.Column:
    return F.round(value, 0).cast("long")


def value_by_plan(
    plans: DataFrame,
    members: DataFrame,
    subscription: DataFrame,
    views: DataFrame,
    view_weight: Decimal = VIEW_WEIGHT,
    corrected: bool = False,
) -> DataFrame:
    """Per plan_type: plan_value = fees + weight x views, rounded to a whole number.

    By default each subscription row pairs with every view of its
    member: fees count once per view and views once per month, and members
    without views add nothing.  ``corrected=True`` counts each fee once and
    credits each view to the plan its member held in the view's month.
    """
    rows = _known_rows(subscription, members, plans)
    if not corrected:
        per_member_plan = rows.groupBy("member_id", "plan_type", "price").agg(F.count(F.lit(1)).alias("_rows"))
        paired = per_member_plan.join(_views_per_member(views), "member_id")
        pairs = F.col("_rows") * F.col("_views")
        agg = paired.groupBy("plan_type").agg(
            F.sum(F.col("price") * pairs).alias("_fees"), F.sum(pairs).alias("_pairs")
        )
        value = F.col("_fees") + _weight(view_weight) * F.col("_pairs")
        return agg.select("plan_type", _whole(value).alias("plan_value")).orderBy(F.desc("plan_value"))

    fees = rows.groupBy("plan_type").agg(F.sum("price").alias("_fees"))
    month_plans = rows.filter(F.col("period").isNotNull()).select("member_id", "period", "plan_type").distinct()
    monthly_views = (
        views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull())
        .groupBy("member_id", F.trunc("watch_date", "month").alias("period"))
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    credits = (
        month_plans.join(monthly_views, ["member_id", "period"])
        .groupBy("plan_type")
        .agg(F.sum("_views").alias("_credited"))
    )
    joined = fees.join(credits, "plan_type", "left")
    value = F.col("_fees") + _weight(view_weight) * F.coalesce(F.col("_credited"), F.lit(0))
    return joined.select("plan_type", _whole(value).alias("plan_value")).orderBy(F.desc("plan_value"))


def value_by_age_group(
    plans: DataFrame,
    members: DataFrame,
    subscription: DataFrame,
    views: DataFrame,
    view_weight: Decimal = VIEW_WEIGHT,
    corrected: bool = False,
) -> DataFrame:
    """Per age decade (``20대``): age_value, age_per_value and a rank by value.

    By default value and its divisor come from the row-by-view
    pairing; ``corrected=True`` counts each fee and each view once, keeps
    members without views, and divides by distinct subscribed members.  The
    rank and the per-unit value use the unrounded value.
    """
    rows = _known_rows(subscription, members, plans)
    per_member = rows.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_fees")
    )
    counts = _views_per_member(views)
    ages = members.select("member_id", decade_label("age").alias("age_group"))
    if corrected:
        joined = per_member.join(counts, "member_id", "left").join(ages, "member_id")
        views_n = F.coalesce(F.col("_views"), F.lit(0))
        agg = joined.groupBy("age_group").agg(
            F.sum("_fees").alias("_fee_sum"),
            F.sum(views_n).alias("_view_sum"),
            F.count(F.lit(1)).alias("_divisor"),
        )
    else:
        joined = per_member.join(counts, "member_id").join(ages, "member_id")
        agg = joined.groupBy("age_group").agg(
            F.sum(F.col("_fees") * F.col("_views")).alias("_fee_sum"),
            F.sum(F.col("_rows") * F.col("_views")).alias("_view_sum"),
            F.sum(F.col("_rows") * F.col("_views")).alias("_divisor"),
        )
    value = (F.col("_fee_sum") + _weight(view_weight) * F.col("_view_sum")).cast("decimal(38,4)")
    scaled = (value * F.lit(10000)).cast("decimal(38,0)")
    rank = F.rank().over(Window.orderBy(F.desc("_value")))
    return (
        agg.withColumn("_value", value)
        .select(
            "age_group",
            _whole(F.col("_value")).alias("age_value"),
            ratio_half_up(scaled, F.col("_divisor") * F.lit(10000), scale=1)
            .cast("decimal(12,2)")
            .alias("age_per_value"),
            rank.cast("int").alias("rnk"),
        )
        .orderBy("rnk", "age_group")
    )


def monthly_recurring_revenue(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month: members with a held plan, paying members, fee revenue and revenue per member."""
    held = held_plans(subscription, plans)
    agg = held.groupBy("period").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(is_paid()).alias("paid_members"),
        F.sum("price").alias("_revenue"),
    )
    revenue = F.col("_revenue").cast("decimal(18,2)")
    cents = (F.col("_revenue") * F.lit(100)).cast("decimal(38,0)")
    return agg.select(
        "period",
        "members",
        "paid_members",
        revenue.alias("revenue"),
        ratio_half_up(cents, F.col("members") * F.lit(100), scale=1).cast("decimal(12,2)").alias("arpu"),
    ).orderBy("period")


def member_lifetime_fees(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Per member with a held plan: months, paid months and total fees, each month once."""
    held = held_plans(subscription, plans)
    return held.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.count_if(is_paid()).cast("int").alias("paid_months"),
        F.sum("price").cast("decimal(12,2)").alias("total_fees"),
    )


def revenue_forecast(subscription: DataFrame, plans: DataFrame, months: int = 12) -> DataFrame:
    """Expected members and fees per plan in the months after the latest one, if members go on moving as they did.

    The share that moves from one plan to another is taken over all months; a plan
    that nobody was seen to leave or keep holds its members.  Only the table of moves
    between plans, which has a few rows, is multiplied on the driver.
    """
    spark = subscription.sparkSession
    held = held_plans(subscription, plans)
    latest = held.groupBy("period", "plan_id").agg(F.count(F.lit(1)).alias("members"))
    latest = latest.join(latest.agg(F.max("period").alias("period")), "period").collect()
    moves = plan_transition_matrix(subscription, plans).groupBy("from_plan", "to_plan").agg(F.sum("members").alias("members")).collect()
    prices = plans.select("plan_id", "price").collect()
    leaving: dict[str, int] = {}
    for r in moves:
        leaving[r["from_plan"]] = leaving.get(r["from_plan"], 0) + r["members"]
    rates = {(r["from_plan"], r["to_plan"]): r["members"] / leaving[r["from_plan"]] for r in moves}
    rates |= {(p["plan_id"], p["plan_id"]): 1.0 for p in prices if p["plan_id"] not in leaving}
    expected = {r["plan_id"]: float(r["members"]) for r in latest}
    rows = []
    for k in range(1, months + 1 if latest else 1):
        expected = {p["plan_id"]: sum(n * rates.get((a, p["plan_id"]), 0.0) for a, n in expected.items()) for p in prices}
        rows += [(k, p["plan_id"], expected[p["plan_id"]], expected[p["plan_id"]] * float(p["price"] or 0)) for p in prices]
    start = latest[0]["period"] if latest else None
    found = spark.createDataFrame(rows, "k int, plan_id string, expected_members double, expected_revenue double")
    return found.select(F.add_months(F.lit(start).cast("date"), F.col("k")).alias("period"), "plan_id", "expected_members", "expected_revenue")


def revenue_movements(subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Fee revenue of each month and what changed it: new, returned, upgraded, downgraded and lapsed members.

    Each member's fee is compared with the one of the month before.  A member whose
    fee ends gets a row of 0 for the next month, so a lapse counts in the month it shows.
    """
    fees = held_plans(subscription, plans).select("member_id", month_index("period").alias("m"), F.col("price").cast("decimal(18,2)").alias("fee"))
    ends = fees.agg(F.min("m").alias("first"), F.max("m").alias("last")).first()
    first, last = (ends["first"], ends["last"]) if ends["first"] is not None else (0, -1)
    by_month = Window.partitionBy("member_id").orderBy("m")
    followed = fees.withColumn("_next", F.lead("m").over(by_month))
    gone = (F.col("m") < last) & (F.coalesce("_next", F.lit(last + 2)) > F.col("m") + 1)
    nothing = F.lit(0).cast("decimal(18,2)")
    months = followed.select("member_id", F.explode(F.array_compact(F.array(
        F.struct("m", "fee"), F.when(gone, F.struct((F.col("m") + 1).alias("m"), nothing.alias("fee")))))).alias("at")).select("member_id", "at.*")
    before = F.when(F.lag("m").over(by_month) == F.col("m") - 1, F.lag("fee").over(by_month)).otherwise(nothing)
    paid = F.max(F.when(F.col("fee") > 0, 1).otherwise(0)).over(by_month.rowsBetween(Window.unboundedPreceding, -1)) == 1
    moved = months.select("m", "fee", F.coalesce(before, nothing).alias("before"), F.coalesce(paid, F.lit(False)).alias("paid"))
    change, starts = F.col("fee") - F.col("before"), (F.col("before") == 0) & (F.col("fee") > 0)
    kinds = {
        "new_revenue": starts & ~F.col("paid"), "returned_revenue": starts & F.col("paid"),
        "upgraded_revenue": (F.col("before") > 0) & (F.col("fee") > F.col("before")),
        "downgraded_revenue": (F.col("fee") > 0) & (F.col("fee") < F.col("before")),
        "lapsed_revenue": (F.col("before") > 0) & (F.col("fee") == 0),
    }
    sums = moved.groupBy("m").agg(F.sum("before").alias("opening_revenue"), *[F.sum(F.when(k, change)).alias(n) for n, k in kinds.items()],
                                  F.sum("fee").alias("closing_revenue"))
    every = subscription.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("m"))
    period = F.make_date((F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1))
    columns = ["opening_revenue", *kinds, "closing_revenue"]
    return every.join(sums, "m", "left").select(period.alias("period"), *[F.coalesce(c, nothing).cast("decimal(18,2)").alias(c) for c in columns])


def monthly_title_fee_shares(subscription: DataFrame, plans: DataFrame, views: DataFrame) -> DataFrame:
    """Each month's fees shared among the titles that their members watched, evenly by view.

    Fees of members without a view in the month stand in one row without movie_id.
    """
    fees = held_plans(subscription, plans).filter("price > 0").select("member_id", "period", "price")
    watched = views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull()).groupBy(
        "member_id", F.trunc("watch_date", "month").alias("period"), "movie_id").agg(F.count(F.lit(1)).alias("views"))
    all_views = watched.groupBy("member_id", "period").agg(F.sum("views").alias("_all"))
    parts = fees.join(all_views, ["member_id", "period"], "left").join(watched, ["member_id", "period"], "left")
    share = F.coalesce(F.col("price").cast("double") * F.col("views") / F.col("_all"), F.col("price").cast("double"))
    return parts.groupBy("period", "movie_id").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("long").alias("views"), F.count(F.lit(1)).alias("members"), F.sum(share).alias("fee_share"))
