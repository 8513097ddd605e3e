"""Session settings and storage locations taken from the session.

Jobs that write (the load, published results, CSV exports, streaming sinks)
put their output below one root directory.  The root comes from the session:
``spark.reelmetrics.output.dir`` when set, otherwise ``spark.sql.warehouse.dir``,
the location a cluster shares for tables.  Lineage is cut with reliable
checkpoints in the session's checkpoint directory.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.reelmetrics.output.dir"
#: Spark's setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "reelmetrics", **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC time, for command-line runs and tests."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Root folder for job output, read from the session."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "reelmetrics")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder below :func:`output_root`."""
    return os.path.join(output_root(spark), *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory; if none is set, one below the output root.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    always honoured.  Only a session without one (a local run) gets a folder of
    its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints", uuid.uuid4().hex)
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def write_compact(table: DataFrame, path: str, *partitions: str) -> None:
    """Write the table as compressed Parquet, in a folder for each value of the ``partitions`` columns.

    The shuffle files behind it go once it is written, so a job of many steps needs the disk of one.
    """
    conf = table.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        table.write.option("compression", "zstd").parquet(path, partitionBy=list(partitions) or None)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def written(table: DataFrame) -> DataFrame:
    """The table, written once to the checkpoint directory and read back: later uses don't compute it again."""
    path = f"{checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    write_compact(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
