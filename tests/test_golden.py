"""The seven analyses on an eight-member fixture with hand-worked results.

Plans F/B/P at 0/8/15.  Titles 101 (1999-05-01, N), 102 (2022-12-31, N) and
103 (2023-01-01, Y).  Each member has one plan letter per month from the join
month to 2024-12.  The people and views are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from reelmetrics.plans import conversion, retention, revenue
from reelmetrics.plans.warehouse import Warehouse

# member_id, age, join_date, plan letters from the join month, views as MM-DD/title
MEMBERS = [
    (1, 19, "2024-08-15", "FBPBF", "08-20/101 08-31/103 09-01/101 09-30/103 10-01/102"),
    (2, 20, "2024-08-31", "FFBFP", "08-31/101 09-30/102 10-31/103"),
    (3, 29, "2024-08-01", "FFFFF", "08-31/101 09-30/102"),
    (4, 35, "2024-08-10", "BFPPP", "08-10/101 12-10/103"),
    (5, 41, "2024-11-30", "FP", ""),
    (6, 70, "2024-12-01", "F", "12-02/101"),
    (7, 38, "2024-10-05", "FBB", "12-01/101 12-01/102"),
    (8, 55, "2024-11-01", "PP", "11-15/103"),
]


@pytest.fixture(scope="module")
def wh(spark):
    plans = spark.createDataFrame(
        [("F", "Free", Decimal("0"), "480p", 1, "N"), ("B", "Basic", Decimal("8"), "1080p", 2, "Y"),
         ("P", "Premium", Decimal("15"), "4K", 4, "Y")],
        "plan_id string, plan_type string, price decimal(12,2), max_resolution string, max_concurrent int, "
        "downloadable string",
    )
    movies = spark.createDataFrame(
        [(101, "Old", "드라마", "19990501", 100, "N"), (102, "Mid", "드라마", "2022-12-31", 100, "N"),
         (103, "New", "액션", "20230101", 100, "Y")],
        "movie_id bigint, title string, genre string, open_dt string, showtime int, is_not_free string",
    )
    members, subs, views = [], [], []
    sid = vid = 0
    for mid, age, joined, letters, watched in MEMBERS:
        members.append((mid, f"member {mid}", f"m{mid}@example.com", str(age), joined, "Free"))
        first = int(joined[5:7])
        for i, letter in enumerate(letters):
            sid += 1
            subs.append((sid, mid, f"2024-{first + i:02d}", letter, "Y" if i == 0 else "N"))
        for item in watched.split():
            day, movie = item.split("/")
            vid += 1
            views.append((vid, mid, int(movie), f"2024-{day}", "Completed", "TV",
                          dt.datetime(2024, int(day[:2]), int(day[3:]), 12, tzinfo=dt.timezone.utc)))
    raw = {
        "plans": plans,
        "movies": movies,
        "members": spark.createDataFrame(
            members, "member_id bigint, name string, email string, age string, join_date string, current_plan string"
        ),
        "subscription": spark.createDataFrame(
            subs, "subscription_id bigint, member_id bigint, period string, plan_id string, is_new string"
        ),
        "viewing_history": spark.createDataFrame(
            views,
            "view_id bigint, member_id bigint, movie_id bigint, watch_date string, watch_status string, "
            "main_device_type string, logged_at timestamp",
        ),
    }
    return Warehouse(raw=raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(x):
    return Decimal(x)


def test_next_month_conversion(wh):
    assert rows(conversion.next_month_conversion(wh.members, wh.subscription)) == [
        ("2024-08", 3, 1, D("33.33")), ("2024-10", 1, 1, D("100.00")), ("2024-11", 1, 1, D("100.00"))]


def test_time_to_upgrade(wh):
    assert rows(conversion.time_to_upgrade(wh.members, wh.subscription)) == [(1, 3, D("75.00")), (2, 1, D("25.00"))]


def test_streak_retention(wh):
    assert rows(retention.streak_retention(wh.subscription)) == [("33.33%",)]
    assert rows(retention.streak_retention(wh.subscription, first_run_only=True)) == [("16.67%",)]


def test_upgrade_view_counts(wh):
    got = {r[0]: r[1:] for r in rows(conversion.upgrade_view_counts(wh.members, wh.subscription,
                                                                      wh.viewing_history, wh.movies))}
    assert got[1] == (2, 2, 1) and got[2] == (2, 1, 1) and got[7] == (0, 0, 0)


def test_upgrade_viewing_shift(wh):
    args = (wh.members, wh.subscription, wh.viewing_history, wh.movies)
    assert rows(conversion.upgrade_viewing_shift(*args)) == [(D("1.33"), D("1.67"), D("0.67"), "80%", "41.67%")]
    assert rows(conversion.upgrade_viewing_shift(*args, corrected=True)) == [
        (D("1.33"), D("1.00"), D("0.67"), "-25%", "75%")]


def test_engagement_tiers_and_retention(wh):
    tiers = {r[0]: r[1] for r in rows(retention.engagement_tiers(wh.viewing_history).select("member_id", "view_group"))}
    assert tiers == {4: "Low", 2: "Low", 3: "Low", 6: "Medium", 8: "Medium", 7: "High", 1: "High"}
    assert rows(retention.retention_by_engagement(wh.subscription, wh.viewing_history)) == [
        ("Low", D("3.00"), D("0.70")), ("Medium", D("2.00"), D("1.00")), ("High", D("2.50"), D("2.05"))]


def test_value_by_plan(wh):
    args = (wh.plans, wh.members, wh.subscription, wh.viewing_history)
    assert rows(revenue.value_by_plan(*args)) == [("Premium", 242), ("Basic", 154), ("Free", 3)]
    assert rows(revenue.value_by_plan(*args, corrected=True)) == [("Premium", 120), ("Basic", 49), ("Free", 1)]


def test_value_by_age_group(wh):
    args = (wh.plans, wh.members, wh.subscription, wh.viewing_history)
    assert rows(revenue.value_by_age_group(*args)) == [
        ("10대", 158, D("6.30"), 1), ("30대", 140, D("8.73"), 2), ("20대", 72, D("2.86"), 3),
        ("50대", 30, D("15.10"), 4), ("70대", 0, D("0.10"), 5)]
    assert rows(revenue.value_by_age_group(*args, corrected=True)) == [
        ("30대", 69, D("34.70"), 1), ("10대", 32, D("31.50"), 2), ("50대", 30, D("30.10"), 3),
        ("20대", 24, D("11.75"), 4), ("40대", 15, D("15.00"), 5), ("70대", 0, D("0.10"), 6)]
