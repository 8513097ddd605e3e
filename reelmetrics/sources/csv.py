"""Headered CSV folders: writing curated tables and reading them back.

Fields holding commas, quotes or line breaks are quoted with doubled inner
quotes; NULL is written as an empty field and empty text as ``""``, so both
survive a round trip.  White space is kept as it is on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reelmetrics.sources.specs import TableSpec

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the table's schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").schema(
        schema
    ).csv(path)


def read_raw_csv(spark: SparkSession, path: str, spec: TableSpec, header: bool = True) -> DataFrame:
    """Read a headered CSV source table, every field as text, bound by position.

    Fields bind to the spec's columns in file order whatever the header says.
    Short rows are padded with NULL and extra fields are ignored; no row is
    dropped here.  Staging trims the text (including a trailing CR) and
    converts typed columns, sending values that do not convert to
    ``bad_number`` (or ``bad_date`` for timestamps).
    """
    schema = StructType([StructField(c, StringType()) for c in spec.columns])
    return (
        spark.read.option("header", str(header).lower())
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "true")
        .schema(schema)
        .csv(path)
    )
