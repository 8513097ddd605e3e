"""Estimates stay within their stated error of exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reelmetrics.plans import sketches
from reelmetrics.plans.warehouse import Warehouse


def views(spark, data_dir):
    return Warehouse.from_source(spark, os.path.join(data_dir, "sf0.01")).viewing_history


def test_distinct_viewers_within_five_percent(spark, data_dir):
    v = views(spark, data_dir)
    exact = {r[0]: r[1] for r in v.groupBy("movie_id").agg(F.count_distinct("member_id")).collect()}
    est = {r[0]: r[1] for r in sketches.approx_distinct_viewers_by_title(v).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    exact_d = {r[0]: r[1] for r in v.filter("watch_date is not null").groupBy("watch_date")
               .agg(F.count_distinct("member_id")).collect()}
    est_d = {r[0]: r[1] for r in sketches.approx_daily_distinct_viewers(v).collect()}
    assert set(est_d) == set(exact_d)
    assert all(abs(est_d[k] - exact_d[k]) <= 0.05 * exact_d[k] for k in exact_d)


def test_quantile_ranks_within_one_percent(spark, data_dir):
    v = views(spark, data_dir)
    counts = sorted(r[0] for r in v.filter("member_id is not null").groupBy("member_id").count().select("count").collect())
    n = len(counts)
    for q, value in sketches.views_per_member_quantiles(v).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_heavy_hitters_are_the_exact_set(spark, data_dir):
    v = views(spark, data_dir)
    total = v.count()
    per = {r[0]: r[1] for r in v.groupBy("movie_id").count().collect()}
    got = {r[0]: r[1] for r in sketches.heavy_hitter_titles(v).collect()}
    assert {k for k, c in per.items() if c >= 0.01 * total} <= set(got)
    assert all(per[k] >= 0.009 * total and abs(got[k] - per[k]) <= 0.001 * total for k in got)
