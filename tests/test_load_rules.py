"""Load rules on small hand-made raw tables, odd rows included.

Names, e-mails and dates below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelmetrics.plans.warehouse import Warehouse

MEMBER_SCHEMA = "member_id bigint, name string, email string, age string, join_date string, current_plan string"
SUB_SCHEMA = "subscription_id bigint, member_id bigint, period string, plan_id string, is_new string"
VIEW_SCHEMA = (
    "view_id bigint, member_id bigint, movie_id bigint, watch_date string, watch_status string, "
    "main_device_type string, logged_at timestamp"
)
MOVIE_SCHEMA = "movie_id bigint, title string, genre string, open_dt string, showtime int, is_not_free string"
PLAN_SCHEMA = (
    "plan_id string, plan_type string, price decimal(12,2), max_resolution string, max_concurrent int, "
    "downloadable string"
)
TS = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def build(spark):
    plans = spark.createDataFrame(
        [(" F ", "Free", Decimal("0"), "480p", 1, "N"), ("B", "Basic", Decimal("8"), "1080p", 2, "Y"),
         ("P", "Premium", Decimal("15"), "4K", 4, "Y")], PLAN_SCHEMA)
    movies = spark.createDataFrame(
        [(1, " Title, with comma ", "드라마", "20230115", 90, "Y"),
         (2, "Other", "액션", "2023-01-15", 90, "Y"),
         (3, "Bad date", "액션", "20230230", 90, "Y"),
         (4, "No date", "", "  ", None, "N"),
         (5, "Dup A", "SF", "20200101", 90, "N"),
         (5, "Dup B", "SF", "20200101", 90, "N")], MOVIE_SCHEMA)
    members = spark.createDataFrame(
        [(10, "가" * 33, "a@example.com", " 30\r\n", "2024-03-01", "Basic"),
         (11, "가" * 34, "b@example.com", "30", "2024-03-01", "Basic"),
         (12, "abc", "c@example.com", "abc", "2024-03-01", "Free"),
         (13, "bad day", "d@example.com", "40", "2024-02-30", "Free"),
         (14, "twice", "e@example.com", "41", "2024-04-01", "Free"),
         (14, "twice", "e@example.com", "41", "2024-04-01", "Free"),
         (15, "changed", "f@example.com", "42", "2024-04-01", "Free"),
         (15, "changed", "new.f@example.com", "42", "2024-04-01", "Free"),
         (16, "   ", None, "", None, None)], MEMBER_SCHEMA)
    subs = spark.createDataFrame(
        [(1, 10, "2024-03", " B ", "Y"), (2, 10, "2024-13", "B", "N"), (3, 99, "2024-04", "B", "N"),
         (4, None, "2024-04", "F", "N"), (5, 10, "2024-05", "X", "N"), (6, 10, "2024-06", None, "N")], SUB_SCHEMA)
    views = spark.createDataFrame(
        [(1, 10, 1, "2024-05-01", "Completed", "TV", TS), (1, 10, 1, "2024-05-01", "Completed", "TV", TS),
         (2, 10, 77, "2024-05-01", "Started", "PC", TS), (3, 10, None, "2024-05-01", "Started", "PC", TS),
         (4, 99, 1, "2024-05-01", "Started", "PC", TS), (5, None, 2, "2024-05-01", "Started", "PC", TS),
         (6, 10, 2, "2024-04-31", "Started", "PC", TS), (7, 10, 2, "20240715", "Started", "PC", TS)], VIEW_SCHEMA)
    return Warehouse(raw={"plans": plans, "movies": movies, "members": members, "subscription": subs,
                          "viewing_history": views})


def outcomes(wh, table):
    return {(r["outcome"], r["rows"]) for r in wh.results[table].report.collect()}


def test_members_rules(spark):
    wh = build(spark)
    got = {r["member_id"]: r for r in wh.members.collect()}
    assert set(got) == {10, 14, 16}
    assert got[10]["age"] == 30 and got[10]["join_date"] == dt.date(2024, 3, 1)
    assert got[16]["name"] is None and got[16]["age"] is None
    assert outcomes(wh, "members") == {("loaded", 4), ("too_long", 1), ("bad_number", 1), ("bad_date", 1),
                                       ("duplicate_key", 2)}


def test_movies_dates_and_keys(spark):
    wh = build(spark)
    got = {r["movie_id"]: r for r in wh.movies.collect()}
    assert got[1]["open_dt"] == dt.date(2023, 1, 15) == got[2]["open_dt"]
    assert got[1]["title"] == "Title, with comma"
    assert got[4]["open_dt"] is None and got[4]["genre"] is None
    assert 3 not in got and 5 not in got


def test_subscription_and_views_references(spark):
    wh = build(spark)
    subs = {r["subscription_id"]: r for r in wh.subscription.collect()}
    assert set(subs) == {1, 4, 6}
    assert subs[1]["plan_id"] == "B" and subs[1]["period"] == dt.date(2024, 3, 1)
    assert outcomes(wh, "subscription") == {("loaded", 3), ("bad_date", 1), ("unknown_member", 1),
                                            ("unknown_plan", 1)}
    views = {r["view_id"] for r in wh.viewing_history.collect()}
    assert views == {1, 5}
    assert outcomes(wh, "viewing_history") == {("loaded", 3), ("orphan_movie", 2), ("unknown_member", 1),
                                               ("bad_date", 2)}


def test_report_adds_up_to_input(spark):
    wh = build(spark)
    totals = {r["table_name"]: r["rows"] for r in wh.report().groupBy("table_name").sum("rows")
              .withColumnRenamed("sum(rows)", "rows").collect()}
    assert totals == {"plans": 3, "movies": 6, "members": 9, "subscription": 6, "viewing_history": 8}


def test_quarantine_values(spark):
    wh = build(spark)
    q = {(r["table_name"], r["reason"], r["value"]): r["rows"] for r in wh.quarantine().collect()}
    assert q[("members", "bad_number", "abc")] == 1
    assert q[("members", "duplicate_key", "15")] == 1
    assert q[("viewing_history", "orphan_movie", None)] == 1
    assert q[("subscription", "unknown_plan", "X")] == 1


def test_repeats_are_judged_after_trimming(spark):
    """Rows that differ only in white space are one row; NULLs in different columns are not."""
    rows = [(1, "Ann", "a@example.com", "30", None, "Free"), (1, " Ann\t", "a@example.com ", "30", " ", "Free"),
            (2, "x", None, "30", None, None), (2, None, "x", "30", None, None),
            (3, "Bo", None, "31", None, None), (3, "Bo", None, "3l", None, None)]
    wh = Warehouse(raw={"members": spark.createDataFrame(rows, MEMBER_SCHEMA)})
    assert sorted(r["member_id"] for r in wh.members.collect()) == [1, 3]
    report = {(r["outcome"], r["rows"]) for r in wh.result("members").report.collect()}
    assert report == {("loaded", 3), ("duplicate_key", 2), ("bad_number", 1)}


def test_drop_prerelease_views_keeps_release_day(spark):
    from reelmetrics.plans.viewing import drop_prerelease_views

    movies = spark.createDataFrame(
        [(1, dt.date(2024, 5, 10)), (2, None)], "movie_id long, open_dt date")
    views = spark.createDataFrame(
        [(1, 1, dt.date(2024, 5, 9)), (2, 1, dt.date(2024, 5, 10)), (3, 2, dt.date(2020, 1, 1)),
         (4, 1, None), (5, 3, dt.date(2024, 1, 1))], "view_id long, movie_id long, watch_date date")
    assert sorted(r[0] for r in drop_prerelease_views(views, movies).collect()) == [2, 3, 4, 5]


def test_few_rejects_are_found_without_shuffling_whole_rows(spark):
    rejected = build(spark).result("viewing_history").quarantine
    plan = rejected._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
