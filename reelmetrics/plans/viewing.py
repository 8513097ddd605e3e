"""Viewing reports: activity by day and month, titles, genres, devices, ages
and per-member profiles.

Views are the largest table.  Every report reduces them with a partial
(map-side) aggregate to the grain it needs (member-month, title, day) before
joining anything, so joins run at that grain rather than at view grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.numbers import decade, ratio_half_up
from reelmetrics.operators.months import held_plans, is_free, is_paid, paid_months, paid_runs


def _status_is(value: str) -> Column:
    return F.coalesce(F.lower(F.col("watch_status")) == value.lower(), F.lit(False))


def _dated(views: DataFrame) -> DataFrame:
    return views.filter(F.col("watch_date").isNotNull())


def _member_dated(views: DataFrame) -> DataFrame:
    return views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull())


def daily_viewing_activity(views: DataFrame) -> DataFrame:
    """Per day: views, distinct viewers and completed views."""
    return (
        _dated(views)
        .groupBy("watch_date")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("member_id").alias("viewers"),
            F.count_if(_status_is("Completed")).alias("completed_views"),
        )
        .orderBy("watch_date")
    )


def _member_month_views(views: DataFrame, *extra: str) -> DataFrame:
    """Views reduced to (member_id, period, *extra) with a count ``_views``."""
    return (
        _member_dated(views)
        .groupBy("member_id", F.trunc("watch_date", "month").alias("period"), *extra)
        .agg(F.count(F.lit(1)).alias("_views"))
    )


def monthly_active_viewers(views: DataFrame, subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Per month and plan held that month (NULL when none): distinct viewers and views."""
    mm = _member_month_views(views)
    held = held_plans(subscription, plans).select("member_id", "period", "plan_id")
    joined = mm.join(held, ["member_id", "period"], "left")
    return (
        joined.groupBy("period", "plan_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.sum("_views").cast("long").alias("views"))
        .orderBy("period", "plan_id")
    )


def device_mix_by_plan(views: DataFrame, subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Views per device (lower case) for each plan held at viewing time, with the plan's share."""
    mm = (
        _member_dated(views)
        .groupBy(
            "member_id",
            F.trunc("watch_date", "month").alias("period"),
            F.lower("main_device_type").alias("device"),
        )
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    held = held_plans(subscription, plans).select("member_id", "period", "plan_id")
    agg = mm.join(held, ["member_id", "period"], "left").groupBy("plan_id", "device").agg(
        F.sum("_views").cast("long").alias("views")
    )
    plan_total = F.sum("views").over(Window.partitionBy("plan_id"))
    return agg.select(
        "plan_id", "device", "views", ratio_half_up(F.col("views"), plan_total).cast("decimal(7,2)").alias("share_pct")
    ).orderBy("plan_id", "device")


def free_members_paid_title_views(
    views: DataFrame, subscription: DataFrame, plans: DataFrame, movies: DataFrame
) -> DataFrame:
    """Per month: views of paid-only titles by members holding the free plan that month."""
    recent = movies.filter(F.col("is_not_free") == "Y").select("movie_id")
    v = _member_dated(views).join(recent, "movie_id", "left_semi")
    mm = v.groupBy("member_id", F.trunc("watch_date", "month").alias("period"), "movie_id").agg(
        F.count(F.lit(1)).alias("_views")
    )
    free = held_plans(subscription, plans).filter(is_free()).select("member_id", "period")
    joined = mm.join(free, ["member_id", "period"])
    return (
        joined.groupBy("period")
        .agg(
            F.sum("_views").cast("long").alias("views"),
            F.count_distinct("member_id").alias("viewers"),
            F.count_distinct("movie_id").alias("titles"),
        )
        .orderBy("period")
    )


def title_popularity(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title with a view: views, distinct viewers and completed share."""
    agg = views.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("member_id").alias("viewers"),
        F.count_if(_status_is("Completed")).alias("_completed"),
    )
    return agg.join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id",
        "title",
        "views",
        "viewers",
        ratio_half_up(F.col("_completed"), F.col("views")).cast("decimal(7,2)").alias("completed_pct"),
    )


def top_titles_by_month(views: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most viewed titles of each month; ties share a rank, so a month may list more."""
    per = _dated(views).groupBy(F.trunc("watch_date", "month").alias("period"), "movie_id").agg(
        F.count(F.lit(1)).alias("views")
    )
    rnk = F.rank().over(Window.partitionBy("period").orderBy(F.desc("views")))
    return (
        per.withColumn("rnk", rnk.cast("int"))
        .filter(F.col("rnk") <= top)
        .orderBy("period", "rnk", "movie_id")
    )


def genre_view_share_by_month(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Each genre's share of a month's views (NULL genre is its own group)."""
    per_title = _dated(views).groupBy(F.trunc("watch_date", "month").alias("period"), "movie_id").agg(
        F.count(F.lit(1)).alias("_views")
    )
    per = per_title.join(movies.select("movie_id", "genre"), "movie_id", "left").groupBy("period", "genre").agg(
        F.sum("_views").cast("long").alias("views")
    )
    month_total = F.sum("views").over(Window.partitionBy("period"))
    return per.select(
        "period", "genre", "views", ratio_half_up(F.col("views"), month_total).cast("decimal(7,2)").alias("share_pct")
    ).orderBy("period", "genre")


def completion_rate_by_genre(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: views, completed, partial and completed share."""
    per_title = views.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_views"),
        F.count_if(_status_is("Completed")).alias("_completed"),
        F.count_if(_status_is("Partial")).alias("_partial"),
    )
    per = per_title.join(movies.select("movie_id", "genre"), "movie_id", "left").groupBy("genre").agg(
        F.sum("_views").cast("long").alias("views"),
        F.sum("_completed").cast("long").alias("completed"),
        F.sum("_partial").cast("long").alias("partial"),
    )
    return per.select(
        "genre",
        "views",
        "completed",
        "partial",
        ratio_half_up(F.col("completed"), F.col("views")).cast("decimal(7,2)").alias("completed_pct"),
    ).orderBy("genre")


def _views_per_member(views: DataFrame) -> DataFrame:
    return views.filter(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("_views"))


def age_group_viewing(members: DataFrame, views: DataFrame) -> DataFrame:
    """Per age decade: members, viewers among them, their views and views per member."""
    m = members.select("member_id", decade("age").alias("age_decade"))
    joined = m.join(_views_per_member(views), "member_id", "left")
    agg = joined.groupBy("age_decade").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("_views").alias("viewers"),
        F.coalesce(F.sum("_views"), F.lit(0)).cast("long").alias("views"),
    )
    return agg.select(
        "age_decade",
        "members",
        "viewers",
        "views",
        ratio_half_up(F.col("views"), F.col("members"), scale=1).cast("decimal(12,2)").alias("views_per_member"),
    ).orderBy("age_decade")


def member_activity_profile(
    members: DataFrame, subscription: DataFrame, plans: DataFrame, views: DataFrame
) -> DataFrame:
    """One wide row per member: subscription history and viewing activity together."""
    held = held_plans(subscription, plans)
    sub = held.groupBy("member_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.count_if(is_paid()).cast("int").alias("paid_months"),
        F.min(F.when(is_paid(), F.col("period"))).alias("first_paid_month"),
        F.max(F.struct("period", "plan_id")).getField("plan_id").alias("latest_plan_id"),
    )
    runs = paid_runs(subscription).groupBy("member_id").agg(F.max("months").alias("longest_run"))
    watched = (
        views.filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("movie_id").alias("titles"),
            F.min("watch_date").alias("first_view"),
            F.max("watch_date").alias("last_view"),
        )
    )
    joined = (
        members.select("member_id", "join_date")
        .join(sub, "member_id", "left")
        .join(runs, "member_id", "left")
        .join(watched, "member_id", "left")
    )
    return joined.select(
        "member_id",
        "join_date",
        F.coalesce("months", F.lit(0)).cast("int").alias("months"),
        F.coalesce("paid_months", F.lit(0)).cast("int").alias("paid_months"),
        F.coalesce("longest_run", F.lit(0)).cast("int").alias("longest_run"),
        "first_paid_month",
        "latest_plan_id",
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
        "first_view",
        "last_view",
    )


def inactive_members(members: DataFrame, subscription: DataFrame, views: DataFrame) -> DataFrame:
    """Members who never watched anything, with their distinct paid months."""
    viewers = views.filter(F.col("member_id").isNotNull()).select("member_id")
    idle = members.select("member_id", "join_date").join(viewers, "member_id", "left_anti")
    paid = paid_months(subscription).groupBy("member_id").agg(F.count(F.lit(1)).alias("_paid"))
    return idle.join(paid, "member_id", "left").select(
        "member_id", "join_date", F.coalesce("_paid", F.lit(0)).cast("int").alias("paid_months")
    )


def days_to_first_view(members: DataFrame, views: DataFrame) -> DataFrame:
    """Days from joining to the first dated view (negative when the view came first)."""
    firsts = _member_dated(views).groupBy("member_id").agg(F.min("watch_date").alias("first_view"))
    m = members.filter(F.col("join_date").isNotNull()).select("member_id", "join_date")
    return m.join(firsts, "member_id").select(
        "member_id", "join_date", "first_view", F.datediff("first_view", "join_date").cast("int").alias("days")
    )


def repeat_viewing(views: DataFrame) -> DataFrame:
    """Member and title pairs watched two or more times."""
    return (
        views.filter(F.col("member_id").isNotNull())
        .groupBy("member_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min("watch_date").alias("first_watch"),
            F.max("watch_date").alias("last_watch"),
        )
        .filter(F.col("views") >= 2)
    )


def views_before_join(members: DataFrame, views: DataFrame) -> DataFrame:
    """Views dated before their member joined."""
    m = members.filter(F.col("join_date").isNotNull()).select("member_id", "join_date")
    return (
        _member_dated(views)
        .select("view_id", "member_id", "watch_date")
        .join(m, "member_id")
        .filter(F.col("watch_date") < F.col("join_date"))
        .select("view_id", "member_id", "watch_date", "join_date")
    )


def prerelease_views(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Views dated before the watched title's release date (release day is fine)."""
    released = movies.filter(F.col("open_dt").isNotNull()).select("movie_id", "open_dt")
    return (
        _dated(views)
        .select("view_id", "member_id", "movie_id", "watch_date")
        .join(released, "movie_id")
        .filter(F.col("watch_date") < F.col("open_dt"))
        .select("view_id", "member_id", "movie_id", "watch_date", "open_dt")
    )


def released_views(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Views on or after the title's release date; views and titles without a date are left out."""
    released = movies.select(F.col("movie_id").alias("_mid"), F.col("open_dt").alias("_open"))
    return views.join(released, (F.col("movie_id") == F.col("_mid")) & (F.col("watch_date") >= F.col("_open"))).select(*views.columns)


def drop_prerelease_views(views: DataFrame, movies: DataFrame) -> DataFrame:
    """Views without a dated release before them: release-day views stay.

    A view is kept unless both dates are known and it precedes the release.
    The release dates are looked up with an outer join on movie_id, which
    Spark broadcasts when the catalogue is small enough.
    """
    released = movies.select(F.col("movie_id").alias("_mid"), F.col("open_dt").alias("_open"))
    joined = views.join(released, views["movie_id"] == released["_mid"], "left")
    early = F.coalesce(F.col("watch_date") < F.col("_open"), F.lit(False))
    return joined.filter(~early).select(*views.columns)


# Delay bands in days from the watch day to the arrival day.
DELAY_BANDS = (("negative", None, -1), ("0", 0, 0), ("1", 1, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("over 30", 31, None))


def arrival_date(col: str = "logged_at") -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / 86400).cast("int"))


def late_arriving_views(views: DataFrame) -> DataFrame:
    """Views per watch month and delay band (days from watch day to the UTC arrival day)."""
    delay = F.datediff(arrival_date(), F.col("watch_date"))
    band = None
    for label, lo, hi in DELAY_BANDS:
        if lo is None:
            cond = delay <= hi
        elif hi is None:
            cond = delay >= lo
        else:
            cond = delay.between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return (
        _dated(views)
        .groupBy(F.trunc("watch_date", "month").alias("period"), band.alias("delay_band"))
        .agg(F.count(F.lit(1)).alias("views"))
        .orderBy("period", "delay_band")
    )


def member_view_conflicts(views: DataFrame, subscription: DataFrame) -> DataFrame:
    """Views in months where the member has no subscription row or conflicting plans."""
    months = (
        subscription.filter(F.col("member_id").isNotNull() & F.col("period").isNotNull())
        .groupBy("member_id", "period")
        .agg(F.count_distinct("plan_id").alias("_plans"))
        .withColumn("_has_row", F.lit(True))
    )
    v = _member_dated(views).select("view_id", "member_id", F.trunc("watch_date", "month").alias("period"))
    joined = v.join(months, ["member_id", "period"], "left")
    issue = F.when(F.col("_has_row").isNull(), F.lit("no_plan")).when(F.col("_plans") > 1, F.lit("conflicting_plans"))
    return joined.select("view_id", "member_id", "period", issue.alias("issue")).filter(F.col("issue").isNotNull())


def shared_emails(members: DataFrame) -> DataFrame:
    """E-mail addresses (lower-cased) used by two or more members."""
    return (
        members.filter(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email"))
        .agg(F.count_distinct("member_id").alias("members"))
        .filter(F.col("members") >= 2)
        .orderBy("email")
    )


def title_release_uptake(movies: DataFrame, views: DataFrame, archive: DataFrame, first: str = "2022-01-01", last: str = "2024-12-31",
                         weeks: int = 4) -> DataFrame:
    """Views of each title in its first weeks after release, with the mean of titles of the same paid-only status.

    Views of both stores are counted per title and day before they meet the release
    dates.  Weeks that end after ``last`` are left out.
    """
    titles = movies.filter(F.col("open_dt").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).select("movie_id", "is_not_free", "open_dt")
    days = views.select("movie_id", "watch_date").unionByName(archive.select("movie_id", "watch_date")).filter(
        F.col("movie_id").isNotNull() & F.col("watch_date").isNotNull()).groupBy("movie_id", "watch_date").agg(F.count(F.lit(1)).alias("views"))
    since = F.datediff("watch_date", "open_dt")
    counts = days.join(titles, "movie_id").filter((since >= 0) & (since < 7 * weeks)).groupBy(
        "movie_id", (F.floor(since / 7) + 1).cast("int").alias("week")).agg(F.sum("views").alias("views"))
    grid = titles.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week")).filter(
        F.date_add("open_dt", F.col("week") * 7 - 1) <= F.lit(last).cast("date"))
    filled = grid.join(counts, ["movie_id", "week"], "left").fillna(0, ["views"])
    means = filled.groupBy(F.col("week").alias("_week"), F.col("is_not_free").alias("_status")).agg(F.avg("views").alias("status_avg_views"))
    return filled.join(means, (F.col("week") == F.col("_week")) & F.col("is_not_free").eqNullSafe(F.col("_status"))).select(
        "movie_id", "week", "is_not_free", "open_dt", "views", "status_avg_views")


def title_upgrade_lift(views: DataFrame, subscription: DataFrame, plans: DataFrame) -> DataFrame:
    """Titles whose free viewers start paying next month more often than other free members who watch as much.

    A case is a member's month on the free plan with views and with a plan the month
    after.  A title's upgrades are compared with those expected from the share of
    upgrades among all cases with about as many views (1-2, 3-5, 6-10, more).
    """
    held = held_plans(subscription, plans).select("member_id", "period", "plan_id")
    following = held.select("member_id", F.add_months("period", -1).alias("period"), is_paid().cast("int").alias("upgrade"))
    free = held.filter(is_free()).join(following, ["member_id", "period"]).select("member_id", "period", "upgrade")
    watched = views.filter(F.col("member_id").isNotNull() & F.col("watch_date").isNotNull()).groupBy(
        "member_id", F.trunc("watch_date", "month").alias("period"), "movie_id").agg(F.count(F.lit(1)).alias("views"))
    n = F.col("views")
    cases = watched.groupBy("member_id", "period").agg(F.sum("views").alias("views")).join(free, ["member_id", "period"]).select(
        "member_id", "period", "upgrade", F.when(n <= 2, 0).when(n <= 5, 1).when(n <= 10, 2).otherwise(3).alias("band"))
    # Cases of a title by band: at most four rows each, to which the shares of the four bands are joined.
    by_band = watched.join(cases, ["member_id", "period"]).groupBy("movie_id", "band").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("upgrade").alias("upgrades"))
    shares = cases.groupBy("band").agg(F.avg("upgrade").alias("share"))
    totals = by_band.join(F.broadcast(shares), "band").groupBy("movie_id").agg(
        F.sum("cases").alias("cases"), F.sum("upgrades").alias("upgrades"), F.sum(F.col("cases") * F.col("share")).alias("expected_upgrades"))
    return totals.withColumn("lift", F.when(F.col("expected_upgrades") != 0, F.col("upgrades") / F.col("expected_upgrades")))
