"""Publishing: the seven analyses as stored tables, and curated tables as CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.plans import conversion, retention, revenue
from reelmetrics.plans.warehouse import CURATED_TABLES, Warehouse
from reelmetrics.sources.csv import read_csv, write_csv


def analyses(wh: Warehouse) -> dict[str, DataFrame]:
    """The seven analyses, with their default formulas, over curated tables."""
    return {
        "next_month_conversion": conversion.next_month_conversion(wh.members, wh.subscription),
        "time_to_upgrade": conversion.time_to_upgrade(wh.members, wh.subscription),
        "streak_retention": retention.streak_retention(wh.subscription),
        "upgrade_viewing_shift": conversion.upgrade_viewing_shift(
            wh.members, wh.subscription, wh.viewing_history, wh.movies
        ),
        "retention_by_engagement": retention.retention_by_engagement(wh.subscription, wh.viewing_history),
        "value_by_plan": revenue.value_by_plan(wh.plans, wh.members, wh.subscription, wh.viewing_history),
        "value_by_age_group": revenue.value_by_age_group(
            wh.plans, wh.members, wh.subscription, wh.viewing_history
        ),
    }


def publish_analysis_results(wh: Warehouse, out_dir: str) -> DataFrame:
    """Store each analysis as a Parquet table below ``out_dir``; rows stored per analysis.

    Each table is replaced on rerun.  The returned counts are read back from
    storage, so they describe what was written.
    """
    spark = wh.members.sparkSession
    counts = []
    for name, df in analyses(wh).items():
        path = os.path.join(out_dir, name)
        df.coalesce(1).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "analysis string, rows long")


def export_curated_csv(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write each curated table as a headered CSV folder; rows read back per table."""
    spark = wh.members.sparkSession
    counts = []
    for name in CURATED_TABLES:
        table = wh.table(name)
        path = os.path.join(out_dir, name)
        write_csv(table, path)
        counts.append((name, read_csv(spark, path, table.schema).count()))
    return spark.createDataFrame(counts, "table_name string, rows long").select(
        "table_name", F.col("rows").cast("long")
    )
