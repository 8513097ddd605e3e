"""Physical plans: no Python UDF, no Cartesian product, scans read only needed columns."""

from __future__ import annotations

import os

import pytest

from reelmetrics import jobs

JOBS = [
    "next_month_conversion", "time_to_upgrade", "streak_retention", "upgrade_viewing_shift",
    "value_by_plan", "value_by_age_group", "monthly_active_viewers", "title_popularity",
    "device_mix_by_plan", "subscription_gaps", "member_activity_profile",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_key_check_reads_only_key_columns(spark, data_dir):
    df = jobs.primary_key_violations_job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "viewing_history.parquet" in line]
    assert schemas, plan
    for line in schemas:
        read = line.split("ReadSchema: ")[1]
        assert read.startswith("struct<view_id:bigint>"), read


def test_views_are_shuffled_without_unused_columns(spark, data_dir):
    plan = _plan(jobs.value_by_plan_job(spark, os.path.join(data_dir, "sf0.001")))
    lines = [line for line in plan.splitlines() if "HashAggregate(keys=[view_id" in line]
    assert lines and "SortAggregate(keys=[view_id" not in plan
    for line in lines:
        assert not any(c in line for c in ("watch_status", "main_device_type", "logged_at", "watch_date"))
