"""The revenue forecast on a few made-up members, and its law on real tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from reelmetrics import jobs
from reelmetrics.plans.revenue import revenue_forecast


def test_forecast_repeats_the_moves_seen(spark):
    plans = spark.createDataFrame([("F", Decimal(0)), ("B", Decimal(8)), ("P", Decimal(15))], "plan_id string, price decimal(12,2)")
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    held = [(m, jan, "F") for m in range(4)] + [(0, feb, "B"), (1, feb, "F"), (2, feb, "F"), (3, feb, "F"), (4, jan, "B"), (4, feb, "B"), (5, feb, "P")]
    months = spark.createDataFrame(held, "member_id long, period date, plan_id string")
    found = {(r["period"], r["plan_id"]): (r["expected_members"], r["expected_revenue"]) for r in revenue_forecast(months, plans, 2).collect()}
    # A quarter of the free members moves to B each month; nobody was seen to leave or keep P, so its member stays.
    assert found == {(dt.date(2024, 3, 1), "F"): (2.25, 0), (dt.date(2024, 3, 1), "B"): (2.75, 22), (dt.date(2024, 3, 1), "P"): (1, 15),
                     (dt.date(2024, 4, 1), "F"): (1.6875, 0), (dt.date(2024, 4, 1), "B"): (3.3125, 26.5), (dt.date(2024, 4, 1), "P"): (1, 15)}
    assert revenue_forecast(months.limit(0), plans).count() == 0


def test_members_stay_the_same_in_number(spark, data_dir):
    totals = {}
    for r in jobs.revenue_forecast_job(spark, os.path.join(data_dir, "odd")).collect():
        totals[r["period"]] = totals.get(r["period"], 0) + r["expected_members"]
    assert len(totals) == 12 and all(math.isclose(t, next(iter(totals.values()))) for t in totals.values())
