"""Viewing events that arrive over time, kept as a stored table.

A batch of events (a Structured Streaming micro-batch, or one applied by
:func:`merge_views`) is checked row by row with the rules of the batch load and
stored beside the earlier ones, which stay as they are.  What follows from all
deliveries of a view is found when the table is read: which is the curated view,
which repeat it, and which are set aside with a reason.  So a later delivery may
change the outcome of an earlier one, and the views are those that the batch load
gives for the same events, in any order of arrival.

The table knows which folder holds the rows of a batch.  A batch that is applied
again replaces its own rows, so a restart or a replay changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelmetrics.functions.dates import parse_day
from reelmetrics.functions.text import blank_to_null
from reelmetrics.operators.quality import REASON, VALUE, check_rows, content_hash
from reelmetrics.plans.viewing import arrival_date
from reelmetrics.session import write_compact, written
from reelmetrics.sources.releases import release, released
from reelmetrics.sources.specs import VIEWING_HISTORY

RAW_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("watch_date", T.StringType()),
        T.StructField("watch_status", T.StringType()),
        T.StructField("main_device_type", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
COLUMNS = list(VIEWING_HISTORY.columns)
LATE_AFTER_DAYS = 7

# A stored row: clean columns, the raw row as JSON where it differs from them, and the outcomes of the row checks and of the reference checks.
_DELIVERED = [*COLUMNS, "record", "batch", REASON, VALUE, "missing", "missing_value"]


def _checked(events: DataFrame, members: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows of a batch after the row and reference checks."""
    rows = check_rows(events, VIEWING_HISTORY, ["batch"])
    known_members = members.select(F.col("member_id").alias("_m"), F.lit(True).alias("_m_found"))
    known_titles = movies.select(F.col("movie_id").alias("_t"), F.lit(True).alias("_t_found"))
    joined = rows.join(known_members, F.col("member_id") == F.col("_m"), "left").join(known_titles, F.col("movie_id") == F.col("_t"), "left")
    stranger = F.col("member_id").isNotNull() & F.col("_m_found").isNull()
    orphan = F.col("_t_found").isNull()
    clean = [F.col(f"{c}__clean").alias(c) for c in COLUMNS]
    record = F.to_json(F.struct(*COLUMNS))
    return joined.select(
        *clean, F.when(record != F.to_json(F.struct(*clean)), record).alias("record"), "batch", REASON, VALUE,
        F.when(stranger, "unknown_member").when(orphan, "orphan_movie").alias("missing"),
        F.when(stranger, F.col("member_id")).when(orphan, F.col("movie_id")).cast("string").alias("missing_value"))


def _resolved(rows: DataFrame) -> DataFrame:
    """The outcome of each stored row, from all deliveries of its view."""
    # A row without view_id is always set aside, so such rows needn't meet.
    view = ["view_id", F.when(F.col("view_id").isNull(), F.xxhash64("record", *COLUMNS))]
    every = Window.partitionBy(*view)
    sound = F.col(REASON).isNull()
    content = F.when(sound, content_hash([F.col(c) for c in COLUMNS]))
    clash = sound & (F.col("view_id").isNull() | (F.min(content).over(every) != F.max(content).over(every)))
    reason = F.coalesce(F.col(REASON), F.when(clash, F.lit("duplicate_key")), F.col("missing"))
    value = F.when(~sound, F.col(VALUE)).when(clash, F.col("view_id").cast("string")).otherwise(F.col("missing_value"))
    found = rows.select(*_DELIVERED, reason.alias("reason"), value.alias("value"))
    first = F.row_number().over(Window.partitionBy(*view, F.col("reason").isNull()).orderBy("batch", "record"))
    return found.withColumn("current", F.col("reason").isNull() & (first == 1))


def _read(spark: SparkSession, folders: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


_CLEAN = "view_id long, member_id long, movie_id long, watch_date date, watch_status string, main_device_type string, logged_at timestamp"
_SCHEMA = f"{_CLEAN}, record string, batch string, {REASON} string, {VALUE} string, missing string, missing_value string, merge string"
_DAY_SCHEMA = "day date, device string, member_id long, views long"


def _name(batch: str | None) -> str:
    """The name under which the table knows a batch."""
    return "batch" if batch is None else f"batch={batch}"


def _delivered(spark: SparkSession, current: dict[str, str]) -> DataFrame:
    """The stored rows of all batches, each from the merge that applied it last."""
    merges = {name.partition("=")[2] if "=" in name else None: folder for name, folder in current.items() if name.split("=")[0] == "batch"}
    last = spark.createDataFrame([(b, f.rpartition("/")[2]) for b, f in merges.items()], "of string, last string")
    rows = _read(spark, sorted(set(merges.values())), _SCHEMA)
    return rows.join(F.broadcast(last), F.col("batch").eqNullSafe(F.col("of")) & (F.col("merge") == F.col("last")), "left_semi").select(*_DELIVERED)


def merge_views(batches: DataFrame, members: DataFrame, movies: DataFrame, table_dir: str, daily: bool = False) -> None:
    """Merge raw events into the views stored at ``table_dir``, by view_id.

    ``batches`` has the raw columns and ``batch``, the name of the batch that a row
    came with.  Rows of a batch applied earlier are replaced.  With ``daily``, the
    views of each member, day and device are kept as well, for
    :func:`read_daily_counts`; it must then be set for every batch.
    """
    spark = batches.sparkSession
    merge = uuid.uuid4().hex
    folder = f"merges/{merge}"
    write_compact(_checked(batches, members, movies).withColumn("merge", F.lit(merge)), f"{table_dir}/{folder}")
    new = _read(spark, [f"{table_dir}/{folder}"], _SCHEMA)
    changes: dict[str, str | None] = {_name(r["batch"]): folder for r in new.select("batch").distinct().collect()}
    if not changes:
        return
    if daily:
        current = released(spark, table_dir)
        kept = _delivered(spark, {name: at for name, at in current.items() if name not in changes})
        replaced = _delivered(spark, {name: at for name, at in current.items() if name in changes})
        # Few views are delivered again; only their earlier rows matter.
        views = new.select("view_id").unionByName(replaced.select("view_id"))
        again = written(kept.select("view_id").join(views, "view_id", "left_semi").distinct())
        earlier = kept.join(again, "view_id", "left_semi").select(*_DELIVERED)
        before, after = _resolved(earlier.unionByName(replaced)), _resolved(earlier.unionByName(new.select(*_DELIVERED)))
        changes |= _count_days(spark, before, after, current, table_dir, f"{folder}-days")
    release(spark, table_dir, changes)


def _count_days(spark: SparkSession, before: DataFrame, after: DataFrame, current: dict[str, str], table_dir: str, folder: str) -> dict[str, str | None]:
    """Carry the difference between two states of some views over to the days that it changes."""
    def views(rows: DataFrame, sign: int) -> DataFrame:
        kept = rows.filter(F.col("current") & F.col("watch_date").isNotNull())
        return kept.select(F.col("watch_date").alias("day"), F.lower("main_device_type").alias("device"), "member_id", F.lit(sign).cast("long").alias("views"))

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "device", "member_id").agg(F.sum("views").alias("views")).filter("views <> 0")

    change = written(total(views(before, -1).unionByName(views(after, 1))))
    days = [str(r["day"]) for r in change.select("day").distinct().collect()]
    stored = _read(spark, [current[f"day={d}"] for d in days if f"day={d}" in current], _DAY_SCHEMA)
    write_compact(total(stored.unionByName(change)).withColumn("of", F.col("day")).repartition("of"), f"{table_dir}/{folder}", "of")
    left = {str(r["day"]) for r in _read(spark, [f"{table_dir}/{folder}"], _DAY_SCHEMA).select("day").distinct().collect()}
    return {f"day={d}": f"{folder}/of={d}" if d in left else None for d in days}


def _parts(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stored rows with their outcomes."""
    return _resolved(_delivered(spark, released(spark, table_dir)))


def stored_views(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated views stored at ``table_dir``, one row for each view_id."""
    return _parts(spark, table_dir).filter("current").select(*COLUMNS)


def stored_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events set aside: table_name, reason, value, record (the raw row as JSON), rows, and the batch they came with."""
    record = F.coalesce("record", F.to_json(F.struct(*COLUMNS))).alias("record")
    rejected = _parts(spark, table_dir).filter(F.col("reason").isNotNull())
    return rejected.groupBy(F.lit("viewing_history").alias("table_name"), "reason", "value", record, "batch").agg(
        F.count(F.lit(1)).alias("rows")).select("table_name", "reason", "value", "record", "rows", "batch")


def read_daily_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Views and distinct viewers per watch day and device (lower case), as kept by merges with ``daily``."""
    days = _read(spark, [folder for name, folder in released(spark, table_dir).items() if name.startswith("day=")], _DAY_SCHEMA)
    return days.groupBy(F.col("day").alias("watch_date"), "device").agg(F.sum("views").alias("views"), F.count("member_id").alias("viewers"))


def daily_counts(views: DataFrame) -> DataFrame:
    """Views and distinct viewers per watch day and device (lower case)."""
    return (
        views.filter(F.col("watch_date").isNotNull())
        .groupBy("watch_date", F.lower("main_device_type").alias("device"))
        .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("member_id").alias("viewers"))
    )


def view_event_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 16) -> DataFrame:
    """Raw viewing events arriving as Parquet files below ``landing_dir``."""
    return (
        spark.readStream.schema(RAW_VIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _started(events: DataFrame, write_batch, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_view_ingest(
    events: DataFrame,
    members: DataFrame,
    movies: DataFrame,
    table_dir: str,
    checkpoint: str,
    daily: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge a stream of raw events into the views stored at ``table_dir``.

    Progress is kept in ``checkpoint``; after a stop the query resumes at the
    first unfinished micro-batch, which replaces what it may have left, so
    nothing is lost or repeated.
    """
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_views(batch.withColumn("batch", F.lit(f"{checkpoint}#{epoch_id}")), members, movies, table_dir, daily=daily)

    return _started(events, write_batch, checkpoint, available_now)


def late_events(events: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Events logged more than ``days`` days after the end of their watch day (UTC).

    The watch date is read as the load reads it (trimmed, strict yyyy-MM-dd);
    events without a usable date are never late.
    """
    watch = parse_day(blank_to_null("watch_date"))
    # Microseconds since the epoch at which the allowed delay ends: 24:00 UTC of the
    # watch day plus ``days`` days.
    limit = (F.unix_date(watch).cast("long") + F.lit(days + 1)) * F.lit(86_400_000_000)
    late = watch.isNotNull() & (F.unix_micros(F.col("logged_at")) > limit)
    return events.filter(late).select(
        "view_id",
        watch.alias("watch_date"),
        "logged_at",
        F.datediff(arrival_date(), watch).cast("int").alias("delay_days"),
    )


def start_late_quarantine(events: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write late events to a side table (``<out_dir>/late``), one partition per epoch."""
    side = f"{out_dir}/late"

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        late_events(batch).write.mode("overwrite").parquet(f"{side}/epoch={epoch_id}")

    return _started(events, write_batch, checkpoint, available_now)


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per late view_id from the side table (re-deliveries count once)."""
    side = spark.read.parquet(f"{out_dir}/late")
    first = F.min(F.struct("watch_date", "logged_at", "delay_days")).alias("_f")
    return side.groupBy("view_id").agg(first).select(
        "view_id", F.col("_f.watch_date").alias("watch_date"), F.col("_f.logged_at").alias("logged_at"),
        F.col("_f.delay_days").alias("delay_days"),
    )
