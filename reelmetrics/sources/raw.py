"""Raw input tables, read as stored (Parquet, one folder or file per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("plans", "catalog_pages", "movies", "members", "subscription", "viewing_history")


def table_path(source_dir: str, name: str) -> str:
    """Location of a raw table below ``source_dir`` (``name.parquet``)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


WAREHOUSE_INPUTS = ("plans", "movies", "members", "subscription", "viewing_history")


def read_raw_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The five warehouse inputs, keyed by table name.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``csv`` (headered
    ``<name>.csv`` files or folders, fields bound by position).
    """
    if fmt == "csv":
        from reelmetrics.sources.csv import read_raw_csv
        from reelmetrics.sources.specs import SPECS

        return {n: read_raw_csv(spark, os.path.join(source_dir, f"{n}.csv"), SPECS[n]) for n in WAREHOUSE_INPUTS}
    return {name: read_raw(spark, source_dir, name) for name in WAREHOUSE_INPUTS}
