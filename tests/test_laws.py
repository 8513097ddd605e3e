"""Laws that tie results together and must hold on any input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelmetrics.plans import conversion, retention
from reelmetrics.plans.warehouse import Warehouse
from reelmetrics.sources.raw import WAREHOUSE_INPUTS, read_raw


def test_streak_months_sum_to_tenure(spark, data_dir):
    wh = Warehouse.from_source(spark, os.path.join(data_dir, "odd"))
    sums = retention.paid_streaks(wh.subscription).groupBy("member_id").agg(F.sum("months").alias("m"))
    tenure = retention.paid_tenure(wh.subscription)
    diff = sums.join(tenure, "member_id", "full_outer").filter(
        F.col("m").isNull() | F.col("kept_months").isNull() | (F.col("m") != F.col("kept_months")))
    assert diff.count() == 0


def test_next_month_upgrades_equal_one_month_bucket(spark, data_dir):
    wh = Warehouse.from_source(spark, os.path.join(data_dir, "odd"))
    upgrades = conversion.next_month_conversion(wh.members, wh.subscription).agg(F.sum("upgrade_members")).first()[0]
    hist = {r[0]: r[1] for r in conversion.time_to_upgrade(wh.members, wh.subscription).collect()}
    assert upgrades == hist.get(1, 0)


def test_results_ignore_input_partitioning(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")

    def build(parts):
        raw = {n: read_raw(spark, src, n).repartition(parts) for n in WAREHOUSE_INPUTS}
        wh = Warehouse(raw=raw)
        return (
            sorted(tuple(r) for r in conversion.next_month_conversion(wh.members, wh.subscription).collect()),
            sorted(tuple(r) for r in retention.engagement_tiers(wh.viewing_history).collect()),
        )

    assert build(1) == build(7)
