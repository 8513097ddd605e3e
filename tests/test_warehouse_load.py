"""The stored load: rerun gives the same tables and counts; the accounts add up."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import pytest

from reelmetrics.plans import warehouse
from reelmetrics.plans.warehouse import CURATED_TABLES, Warehouse, load_report, load_warehouse, stored_quarantine
from reelmetrics.sources.raw import read_raw


def snapshot(spark, wdir):
    wh = Warehouse.from_curated(spark, wdir)
    tables = {t: Counter(tuple(r) for r in wh.table(t).collect()) for t in CURATED_TABLES}
    report = Counter(tuple(r) for r in load_report(spark, wdir).collect())
    return tables, report


def test_load_is_rerunnable_and_adds_up(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    wdir = os.path.join(scratch, "warehouse_rerun")
    load_warehouse(spark, src, wdir)
    first = snapshot(spark, wdir)
    load_warehouse(spark, src, wdir)
    assert snapshot(spark, wdir) == first

    report = load_report(spark, wdir)
    per_table = {r["table_name"]: r["rows"] for r in report.groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()}
    assert per_table == {t: read_raw(spark, src, t).count() for t in CURATED_TABLES}

    rejected = {
        (r["table_name"], r["outcome"]): r["rows"] for r in report.filter(F.col("outcome") != "loaded").collect()
    }
    quarantine = stored_quarantine(spark, wdir)
    held = {
        (r["table_name"], r["reason"]): r["rows"]
        for r in quarantine.groupBy("table_name", "reason").agg(F.sum("rows").alias("rows")).collect()
    }
    assert held == rejected

    lazy = Warehouse.from_source(spark, src)
    for t in CURATED_TABLES:
        assert first[0][t] == Counter(tuple(r) for r in lazy.table(t).collect()), t


def test_stop_halfway_leaves_the_old_tables(spark, data_dir, scratch, monkeypatch):
    wdir = os.path.join(scratch, "warehouse_stopped")
    load_warehouse(spark, os.path.join(data_dir, "odd"), wdir)
    before = snapshot(spark, wdir)
    store, done = warehouse.store_load, []

    def stopping(result, folder):
        if len(done) == 3:
            raise KeyboardInterrupt
        done.append(result.name)
        return store(result, folder)

    monkeypatch.setattr(warehouse, "store_load", stopping)
    with pytest.raises(KeyboardInterrupt):
        load_warehouse(spark, os.path.join(data_dir, "sf0.001"), wdir)
    assert snapshot(spark, wdir) == before
