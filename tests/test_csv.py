"""CSV sources: positional binding, dirty rows, and the same curated tables as Parquet.

The CSV rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from reelmetrics.plans.warehouse import Warehouse
from reelmetrics.sources.csv import read_raw_csv, write_csv
from reelmetrics.sources.specs import MEMBERS
from reelmetrics.sources.raw import WAREHOUSE_INPUTS, read_raw


def test_dirty_member_csv(spark, scratch):
    path = os.path.join(scratch, "members_dirty.csv")
    lines = [
        "member_id,name,email,age,join_date,current_plan",
        '1,"Kim, Ana",a@example.com,30,2024-03-01,Basic\r',
        "2,Short,b@example.com",
        "3,Extra,c@example.com,31,2024-03-02,Free,unexpected,fields",
        "abc,Bad id,d@example.com,32,2024-03-03,Free",
        '5,"Says ""hi""",e@example.com,33,2024-02-30,Free',
    ]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_raw_csv(spark, path, MEMBERS)
    assert raw.count() == 5
    wh = Warehouse(raw={"members": raw})
    got = {r["member_id"]: r for r in wh.members.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["name"] == "Kim, Ana" and got[1]["current_plan"] == "Basic"
    assert got[2]["age"] is None and got[2]["join_date"] is None
    assert got[3]["join_date"] == dt.date(2024, 3, 2)
    report = {(r["outcome"], r["rows"]) for r in wh.result("members").report.collect()}
    assert report == {("loaded", 3), ("bad_number", 1), ("bad_date", 1)}


def test_csv_source_loads_like_parquet(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    csv_dir = os.path.join(scratch, "csv_source")
    for name in WAREHOUSE_INPUTS:
        write_csv(read_raw(spark, src, name), os.path.join(csv_dir, f"{name}.csv"))
    from_csv = Warehouse.from_source(spark, csv_dir, fmt="csv")
    from_parquet = Warehouse.from_source(spark, src)
    for name in WAREHOUSE_INPUTS:
        a = Counter(tuple(r) for r in from_csv.table(name).collect())
        b = Counter(tuple(r) for r in from_parquet.table(name).collect())
        assert a == b, name
