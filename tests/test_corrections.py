"""Results that must hold on inputs that earlier went wrong: reloads, small groups, large ids, late moments."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from reelmetrics.plans import sketches, viewing
from reelmetrics.plans.warehouse import Warehouse, load_plans, store_tables, stored_quarantine
from reelmetrics.streaming.views import late_events


def test_clean_reload_leaves_no_old_rejects(spark, tmp_path):
    schema = "plan_id string, plan_type string, price decimal(12,2), max_resolution string, max_concurrent int, downloadable string"
    good, bad = ("F", "Free", Decimal(0), "480p", 1, "N"), [("B", "Basic", Decimal(8), "1080p", 2, "Y"), ("B", "Basic", Decimal(9), "1080p", 2, "Y")]
    for rows, rejected in (([good, *bad], 2), ([good], 0)):
        store_tables({"plans": load_plans(spark.createDataFrame(rows, schema))}, str(tmp_path))
        assert [r["plan_id"] for r in Warehouse.from_curated(spark, str(tmp_path)).plans.collect()] == ["F"]
        assert stored_quarantine(spark, str(tmp_path)).count() == rejected


def test_small_groups_are_counted_well(spark):
    views = spark.range(3000 * 15).select(F.floor(F.col("id") / 15).alias("movie_id"), F.xxhash64("id").alias("member_id"))
    views = views.union(spark.createDataFrame([(-1, None)], "movie_id long, member_id long"))
    found = {r[0]: r[1] for r in sketches.approx_distinct_viewers_by_title(views).collect()}
    assert found.pop(-1) == 0 and all(abs(n - 15) <= 0.75 for n in found.values())


def test_half_a_second_too_late_is_late(spark):
    events = spark.sql("""select 1L as view_id, '2024-01-01' as watch_date, timestamp'2024-01-09 00:00:00.5' as logged_at
                          union all select 2L, '2024-01-01', timestamp'2024-01-09 00:00:00'""")
    assert [r["view_id"] for r in late_events(events).collect()] == [1]


def test_released_views(spark):
    views = spark.sql("select * from values (1L, 7L, date'2024-01-02'), (2L, 7L, date'2024-01-03'), (3L, 7L, null), (4L, 8L, date'2024-01-03') "
                      "as t(view_id, movie_id, watch_date)")
    movies = spark.sql("select * from values (7L, date'2024-01-03'), (8L, null) as t(movie_id, open_dt)")
    assert [r["view_id"] for r in viewing.released_views(views, movies).collect()] == [2]
