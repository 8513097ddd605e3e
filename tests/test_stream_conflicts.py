"""A later delivery that conflicts with an earlier one recounts the earlier day.

The events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from reelmetrics.streaming import views as sv

SCHEMA = (
    "view_id long, member_id long, movie_id long, watch_date string, watch_status string, "
    "main_device_type string, logged_at timestamp"
)


def test_conflicting_redelivery_updates_both_days(spark, scratch):
    base = os.path.join(scratch, "conflict")
    landing = os.path.join(base, "landing")
    ts = dt.datetime(2024, 3, 1, 12)
    first = [
        (1, 10, 100, "2024-03-01", "Completed", "TV", ts),
        (2, 11, 100, "2024-03-01", "Started", "TV", ts),
    ]
    # View 1 arrives again with a different watch day: both versions become duplicate_key.
    second = [(1, 10, 100, "2024-03-02", "Completed", "TV", ts + dt.timedelta(days=1))]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "a"))
    members = spark.createDataFrame([(10,), (11,)], "member_id long")
    movies = spark.createDataFrame([(100,)], "movie_id long")
    out, chk = os.path.join(base, "out"), os.path.join(base, "chk")
    events = sv.view_event_stream(spark, landing, 1)
    sv.start_view_ingest(events, members, movies, out, chk, daily=True).awaitTermination()
    day1 = {(r["watch_date"], r["device"]): (r["views"], r["viewers"]) for r in sv.read_daily_counts(spark, out).collect()}
    assert day1 == {(dt.date(2024, 3, 1), "tv"): (2, 2)}

    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, "b"))
    events = sv.view_event_stream(spark, landing, 1)
    sv.start_view_ingest(events, members, movies, out, chk, daily=True).awaitTermination()
    got = {(r["watch_date"], r["device"]): (r["views"], r["viewers"]) for r in sv.read_daily_counts(spark, out).collect()}
    assert got == {(dt.date(2024, 3, 1), "tv"): (1, 1)}
    table, quarantine = sv.stored_views(spark, out), sv.stored_quarantine(spark, out)
    assert [r["view_id"] for r in table.collect()] == [2]
    assert sorted(r["reason"] for r in quarantine.collect()) == ["duplicate_key", "duplicate_key"]


def test_raw_rows_are_kept_only_where_they_differ(spark, scratch):
    ts = dt.datetime(2024, 3, 1, 12)
    rows = [(1, 10, 100, "2024-03-01", "Completed", "TV", ts), (2, 99, 100, "2024-03-01", "Completed", "TV", ts),
            (3, 99, 100, " 2024-03-01", "Completed", "TV", ts)]
    events = spark.createDataFrame([(*r, "a") for r in rows], f"{SCHEMA}, batch string")
    members, movies = spark.createDataFrame([(10,)], "member_id long"), spark.createDataFrame([(100,)], "movie_id long")
    out = os.path.join(scratch, "records")
    sv.merge_views(events, members, movies, out)
    assert {r["view_id"]: r["record"] is None for r in sv._parts(spark, out).collect()} == {1: True, 2: True, 3: False}
    records = sorted(r["record"] for r in sv.stored_quarantine(spark, out).collect())
    assert [('"view_id":2' in r, '"watch_date":"2024-03-01"' in r) for r in records] == [(True, True), (False, False)]
    assert '"watch_date":" 2024-03-01"' in records[1]


def test_a_merge_stores_only_its_own_rows(spark, scratch):
    """Earlier rows aren't written again, and a batch that is applied again replaces its own."""
    ts = dt.datetime(2024, 3, 1, 12)
    members, movies = spark.createDataFrame([(10,)], "member_id long"), spark.createDataFrame([(100,)], "movie_id long")
    out = os.path.join(scratch, "appended")
    for k, views in (("a", range(50)), ("b", range(50, 60)), (None, range(60, 63)), ("b", range(55, 65)), (None, range(60, 63))):
        rows = [(v, 10, 100, "2024-03-01", "Completed", "TV", ts, k) for v in views]
        sv.merge_views(spark.createDataFrame(rows, f"{SCHEMA}, batch string"), members, movies, out, daily=True)
    assert spark.read.parquet(*[os.path.join(out, "merges", d) for d in os.listdir(os.path.join(out, "merges")) if "-" not in d]).count() == 76
    assert sorted(r["view_id"] for r in sv.stored_views(spark, out).collect()) == [*range(50), *range(55, 65)]
    assert [(r["views"], r["viewers"]) for r in sv.read_daily_counts(spark, out).collect()] == [(60, 1)]


def _shuffle_bytes(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    found = [files.apply(i) for i in range(files.size())]
    return sum(f.length() for f in found if f.getName().startswith("shuffle_"))


def test_a_merge_leaves_no_shuffled_views_on_local_disks(spark, scratch, monkeypatch):
    ts, left = dt.datetime(2024, 3, 1, 12), []
    members, movies = spark.range(20_000).selectExpr("id as member_id"), spark.createDataFrame([(100,)], "movie_id long")
    events = spark.range(20_000).selectExpr("id as view_id", "id as member_id", "100L as movie_id", "concat('2024-03-0', 1 + id % 9) as watch_date",
                                            "'Completed' as watch_status", "'TV' as main_device_type", "'a' as batch").withColumn("logged_at", F.lit(ts))
    before = _shuffle_bytes(spark)
    monkeypatch.setattr(sv, "release", lambda *_: left.append(_shuffle_bytes(spark) - before))
    sv.merge_views(events, members, movies, os.path.join(scratch, "shuffled"), daily=True)
    assert left[0] < 50_000
