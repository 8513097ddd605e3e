"""CSV export reads back to the same rows; published analyses are stored whole.

The titles below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from reelmetrics.plans.publish import analyses, export_curated_csv, publish_analysis_results
from reelmetrics.plans.warehouse import Warehouse
from reelmetrics.sources.csv import read_csv, write_csv


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    rows = [
        (1, "Comma, inside", Decimal("8.00"), dt.date(2024, 1, 31), dt.datetime(2024, 5, 1, 12, 30, 15, 123456)),
        (2, 'He said "hi"', Decimal("0.00"), None, None),
        (3, "first line\nsecond line", None, dt.date(2023, 12, 1), dt.datetime(2024, 1, 1)),
        (4, "한글 제목", Decimal("15.00"), dt.date(2024, 2, 29), None),
        (5, None, Decimal("1.50"), None, dt.datetime(2024, 12, 31, 23, 59, 59)),
    ]
    df = spark.createDataFrame(rows, "id long, title string, price decimal(12,2), day date, at timestamp")
    path = os.path.join(scratch, "roundtrip_csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


def test_export_and_publish_counts(spark, data_dir, scratch):
    wh = Warehouse.from_source(spark, os.path.join(data_dir, "sf0.001"))
    exported = {r["table_name"]: r["rows"] for r in export_curated_csv(wh, os.path.join(scratch, "export")).collect()}
    assert exported == {t: wh.table(t).count() for t in exported}
    published = {r["analysis"]: r["rows"] for r in publish_analysis_results(wh, os.path.join(scratch, "pub")).collect()}
    assert published == {name: df.count() for name, df in analyses(wh).items()}
