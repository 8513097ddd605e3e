"""Work on large tables: rows a task compares, and rows that are shuffled more than once."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmetrics.operators import quality
from reelmetrics.plans.integrity import check_primary_key
from reelmetrics.plans.warehouse import Warehouse, load_members, load_viewing_history

VIEWS = "view_id long, member_id long, movie_id long, watch_date string, watch_status string, main_device_type string, logged_at timestamp"


def _members(spark, n):
    return spark.range(n).select(F.col("id").alias("member_id"), F.lit("A").alias("name"), F.lit("a@example.com").alias("email"),
                                 F.lit("30").alias("age"), F.lit("2024-01-05").alias("join_date"), F.lit("F").alias("current_plan"))


def _most_in_a_task(rows):
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_tasks_compare_few_keys_however_large_the_table_is(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    table = load_members(_members(spark, 5000)).table
    assert table.count() == 5000
    assert _most_in_a_task(table) < 250


def test_key_checks_deal_rows_by_key(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    keys = spark.range(5000).select(F.explode(F.array("id", "id")).alias("k")).union(spark.sql("select cast(null as long) from range(2)"))
    found = check_primary_key(keys, "t", F.col("k"))
    assert _most_in_a_task(found) < 250
    assert found.filter("rows = 2").count() == 5001
    assert found.filter("key_value is null").first()["rows"] == 2


def test_stored_views_are_not_shuffled_for_each_parent(spark):
    views = spark.createDataFrame(
        [(1, 1, 1, "2024-01-01", None, None, None), (2, None, 1, "2024-01-01", None, None, None), (3, 9999, 1, "2024-01-01", None, None, None),
         (4, 1, None, "2024-01-01", None, None, None), (5, 1, 77, "2024-01-01", None, None, None), (6, 2, 1, "x", None, None, None)], VIEWS)
    members = spark.range(5000).withColumnRenamed("id", "member_id")
    movies = spark.range(50).withColumnRenamed("id", "movie_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        result = load_viewing_history(views, members, movies)
        assert "SortMergeJoin" not in result.settled._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["view_id"] for r in result.settled.collect()) == sorted(r["view_id"] for r in result.table.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_stored_warehouse_curates_each_table_once(spark, data_dir):
    wh = Warehouse.from_source(spark, f"{data_dir}/sf0.001", materialize=True)
    plan = wh.viewing_history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and wh.viewing_history is wh.viewing_history
    assert wh.viewing_history.exceptAll(Warehouse.from_source(spark, f"{data_dir}/sf0.001").viewing_history).isEmpty()
