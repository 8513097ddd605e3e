"""Which stored folder of a table is the current one.

A job writes new folders beside the old ones and releases them at its end.  One
release replaces several tables at once: it is a single small file, which is
there or isn't.  So readers never see half of a job's tables, and a job that
stops halfway leaves the old ones in place.  One job at a time may release below
a root.  Folders of earlier releases stay, for readers that still use them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "number long, name string, folder string"


def _releases(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_SCHEMA).parquet(f"{root}/releases")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _SCHEMA)


def release(spark: SparkSession, root: str, folders: dict[str, str | None]) -> None:
    """Make ``folders`` (by name, relative to ``root``) the current ones; None leaves a name without any."""
    last = _releases(spark, root).agg(F.max("number")).first()[0] or 0
    rows = [(last + 1, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def released(spark: SparkSession, root: str) -> dict[str, str]:
    """The current folder of every name ever released below ``root``."""
    latest = _releases(spark, root).groupBy("name").agg(F.max(F.struct("number", "folder")).alias("last"))
    return {r["name"]: f"{root}/{r['last']['folder']}" for r in latest.collect() if r["last"]["folder"]}
