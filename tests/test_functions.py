"""Column expressions: exact rounding, percent text, strict dates and view rates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelmetrics.functions import (
    decade_label,
    exact_view_rate,
    parse_day,
    parse_day_either,
    parse_month,
    percent_text,
    ratio_half_up,
)


def test_ratio_half_up_is_exact(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (201, 200), (-1, 8), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("14.38"), Decimal("12.50"), Decimal("100.50"), Decimal("-12.50"), None]
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), scale=1)).collect()]
    assert got[:3] == [Decimal("0.14"), Decimal("0.13"), Decimal("1.01")]


def test_percent_text(spark):
    df = spark.createDataFrame(
        [(Decimal("50.00"),), (Decimal("41.67"),), (Decimal("0.50"),), (Decimal("-25.00"),), (None,),
         (Decimal("0.00"),), (Decimal("100.00"),), (Decimal("-0.50"),)], "x decimal(12,2)")
    got = [r[0] for r in df.select(percent_text("x")).collect()]
    assert got == ["50%", "41.67%", ".5%", "-25%", "%", "0%", "100%", "-.5%"]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024-5-7",), ("2024-05-07",), ("20240507",), ("unknown",)], "s string")
    got = df.select(parse_day("s"), parse_day_either("s")).collect()
    assert [tuple(r) for r in got] == [
        (None, None), (None, None), (dt.date(2024, 5, 7), dt.date(2024, 5, 7)), (None, dt.date(2024, 5, 7)),
        (None, None)]
    months = spark.createDataFrame([("2024-13",), ("2024-01",), ("",)], "s string").select(parse_month("s")).collect()
    assert [r[0] for r in months] == [None, dt.date(2024, 1, 1), None]


def test_view_rate_ties_compare_equal(spark):
    df = spark.createDataFrame(
        [(2, dt.date(2024, 1, 31), dt.date(2024, 2, 29)), (1, dt.date(2024, 3, 5), dt.date(2024, 3, 5)),
         (3, dt.date(2024, 1, 10), dt.date(2024, 3, 10)), (6, dt.date(2024, 1, 1), dt.date(2024, 6, 1))],
        "v long, f date, l date")
    got = [r[0] for r in df.select(exact_view_rate(F.col("v"), F.col("f"), F.col("l"))).collect()]
    assert got[0] == 1.0 and got[1] == 1.0 and got[2] == 1.0 and got[3] == 1.0


def test_decade_label(spark):
    df = spark.createDataFrame([(19,), (70,), (None,)], "a int")
    assert [r[0] for r in df.select(decade_label("a")).collect()] == ["10대", "70대", "대"]
