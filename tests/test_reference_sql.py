"""Every job with reference SQL returns exactly the rows DuckDB returns for it."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from reelmetrics import jobs
from reelmetrics.plans.reference_sql import available, reference_sql
from reelmetrics.sources.raw import RAW_TABLES


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*RAW_TABLES, "viewing_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, folder, name):
    con = _duck(folder)
    expected = Counter(tuple(_norm(x) for x in r) for r in con.execute(reference_sql(name)).fetchall())
    df = getattr(jobs, f"{name}_job")(spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == expected, (list((got - expected).elements())[:5], list((expected - got).elements())[:5])
