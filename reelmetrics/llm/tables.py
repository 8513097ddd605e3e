"""Helpers that several corpus operators share: stored intermediate tables and row keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import written


def stored(table: DataFrame) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps read the files, so an executor that is lost takes no results
    with it, and work above this point runs once.  The shuffle files behind the
    table go once it is written, so a job of many steps needs the disk of one.
    """
    return written(table)


def keyed(rows: DataFrame) -> DataFrame:
    """``rows`` as (row: all columns, row_file, row_no), a key that even equal rows don't share.

    The key is a row's place in its Parquet file, so it stays the same each
    time the table is read.  A table that isn't read from files is stored first.
    """
    try:
        place = rows.metadataColumn("_metadata")
        found = rows.select(F.struct("*").alias("row"), F.xxhash64(place["file_path"]).alias("row_file"),
                            place["row_index"].alias("row_no"))
        found.schema
        return found
    except AnalysisException:
        return keyed(stored(rows))


def with_columns(row: str, columns: list[str], **new: Column) -> list[Column]:
    """The fields of struct column ``row`` without those that ``new`` replaces, then the new ones."""
    kept = [F.col(row)[c].alias(c) for c in columns if c.lower() not in {n.lower() for n in new}]
    return kept + [value.alias(name) for name, value in new.items()]


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """``documents`` with the columns of at most ``rows`` of their ``labels``, chosen by hash of ``key``.

    The labels are chosen first, and only they are sent to all executors, so
    texts without a chosen label are never shuffled.  Rows without a key or with a
    null label are left out.
    """
    chosen = labels.dropna().withColumnRenamed(key, "_key").orderBy(F.xxhash64("_key"), "_key").limit(rows)
    return documents.join(F.broadcast(chosen), documents[key] == F.col("_key")).drop("_key")
