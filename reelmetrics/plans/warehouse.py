"""The load pipeline: raw tables in, curated tables, quarantine and load report out.

Tables load in dependency order.  Plans, movies and members are checked on
their own; subscription rows must refer to a loaded member and a known plan;
views must refer to a loaded member and a loaded title (views of unknown or
missing titles are purged as ``orphan_movie``).

``Warehouse`` builds every curated table lazily from the raw inputs, so an
analysis composed on top of it is one optimized plan.  ``load_warehouse``
stores the curated tables, the quarantine and the report as Parquet, beside the
tables of the load before, and makes them the current ones at its end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.operators.quality import LoadResult, Reference, counted, load
from reelmetrics.session import written
from reelmetrics.sources.raw import read_raw_tables
from reelmetrics.sources.releases import release, released
from reelmetrics.sources.specs import MEMBERS, MOVIES, PLANS, SUBSCRIPTION, VIEWING_HISTORY

CURATED_TABLES = ("plans", "movies", "members", "subscription", "viewing_history")

# Each load takes ``within``: columns such as a delivery number that keep rows, keys and references apart.


def load_plans(raw: DataFrame, within: tuple[str, ...] = ()) -> LoadResult:
    """Trim the price list and require a unique, non-NULL plan_id."""
    return load("plans", raw, PLANS, within=within)


def load_movies(raw: DataFrame, within: tuple[str, ...] = ()) -> LoadResult:
    """Trim, parse release dates (yyyyMMdd or yyyy-MM-dd), check widths and the key."""
    return load("movies", raw, MOVIES, within=within)


def load_members(raw: DataFrame, within: tuple[str, ...] = ()) -> LoadResult:
    """Trim, parse age and join date, check widths and keep one row per member."""
    return load("members", raw, MEMBERS, within=within)


def load_subscription(raw: DataFrame, members: DataFrame, plans: DataFrame, within: tuple[str, ...] = ()) -> LoadResult:
    """Trim, parse the month, check the key, the member and the plan."""
    # The plan list is a fixed price list of a few rows, so broadcasting it is safe.
    return load("subscription", raw, SUBSCRIPTION, [
        Reference("member_id", members.select(*within, "member_id"), "unknown_member"),
        Reference("plan_id", F.broadcast(plans.select(*within, "plan_id")), "unknown_plan"),
    ], within)


def load_viewing_history(raw: DataFrame, members: DataFrame, movies: DataFrame, within: tuple[str, ...] = ()) -> LoadResult:
    """Trim, parse dates, drop re-deliveries, check the member and purge orphan views."""
    return load("viewing_history", raw, VIEWING_HISTORY, [
        Reference("member_id", members.select(*within, "member_id"), "unknown_member"),
        Reference("movie_id", movies.select(*within, "movie_id"), "orphan_movie", null_fails=True),
    ], within)


def load_table(name: str, raw: dict[str, DataFrame], loaded, within: tuple[str, ...] = ()) -> LoadResult:
    """Load table ``name`` of ``raw``; ``loaded(table)`` gives the curated tables that it refers to."""
    if name == "subscription":
        return load_subscription(raw[name], loaded("members"), loaded("plans"), within)
    if name == "viewing_history":
        return load_viewing_history(raw[name], loaded("members"), loaded("movies"), within)
    return {"plans": load_plans, "movies": load_movies, "members": load_members}[name](raw[name], within)


class Warehouse:
    """Curated tables, built from raw inputs or read from a stored load.

    Attribute access (``wh.members``) returns a DataFrame.  Built from raw
    inputs, tables are lazy plans by default.  With ``materialize=True`` each
    curated table is computed once, on first use, and written as Parquet below
    the session's checkpoint directory; later uses read it back.  That cuts
    lineage, keeps a table used several times in one query from being
    recomputed, and lets later scans prune columns.  ``results`` exposes the
    per-table LoadResult (curated rows, quarantine and report).
    """

    def __init__(
        self,
        raw: dict[str, DataFrame] | None = None,
        curated: dict[str, DataFrame] | None = None,
        materialize: bool = False,
    ):
        if raw is None and curated is None:
            raise ValueError("give raw inputs or curated tables")
        self._raw = raw
        self._curated = curated
        self._materialize = materialize
        self._results: dict[str, LoadResult] = {}
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def from_source(
        cls, spark: SparkSession, source_dir: str, materialize: bool = False, fmt: str = "parquet"
    ) -> Warehouse:
        """Curate the raw tables found in ``source_dir`` (``<name>.parquet``, or ``<name>.csv``)."""
        return cls(raw=read_raw_tables(spark, source_dir, fmt), materialize=materialize)

    @classmethod
    def from_curated(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        """Read the current tables of :func:`load_warehouse`."""
        return cls(curated={t: spark.read.parquet(f"{folder}/{t}") for t, folder in released(spark, warehouse_dir).items()})

    def result(self, name: str) -> LoadResult:
        """Load outcome of one table; references resolve through :meth:`table`."""
        if self._raw is None:
            raise ValueError("load results exist only for a warehouse built from raw inputs")
        if name not in self._results:
            self._results[name] = load_table(name, self._raw, self.table)
        return self._results[name]

    @property
    def results(self) -> dict[str, LoadResult]:
        return {t: self.result(t) for t in CURATED_TABLES}

    def table(self, name: str) -> DataFrame:
        if self._curated is not None:
            return self._curated[name]
        if not self._materialize:
            return self.result(name).table
        if name not in self._stored:
            self._stored[name] = written(self.result(name).settled)
        return self._stored[name]

    @property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def subscription(self) -> DataFrame:
        return self.table("subscription")

    @property
    def viewing_history(self) -> DataFrame:
        return self.table("viewing_history")

    def quarantine(self) -> DataFrame:
        """All quarantined rows of the five tables (one row per distinct raw row)."""
        parts = [self.result(t).quarantine for t in CURATED_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self) -> DataFrame:
        """Input rows per table and outcome (loaded or a quarantine reason)."""
        parts = [self.result(t).report for t in CURATED_TABLES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def store_load(result: LoadResult, folder: str) -> DataFrame:
    """Write one table with its quarantine and its counts below ``folder``, and read the table back."""
    spark = result.raw.sparkSession

    def beside(rows: DataFrame, kind: str) -> DataFrame:
        rows.drop("table_name").write.parquet(f"{folder}/{kind}/table_name={result.name}")
        return spark.read.parquet(f"{folder}/{kind}/table_name={result.name}")

    result.settled.write.parquet(f"{folder}/{result.name}")
    rejected = beside(result.quarantine, "quarantine")
    beside(counted(result.name, result.raw, rejected, result.within).coalesce(1), "load_report")
    return spark.read.parquet(f"{folder}/{result.name}")


def store_tables(results: dict[str, LoadResult], warehouse_dir: str) -> None:
    """Write single tables with their quarantine and counts, and make them the current ones."""
    for name, result in results.items():
        folder = f"loads/{uuid.uuid4().hex}"
        store_load(result, f"{warehouse_dir}/{folder}")
        release(result.raw.sparkSession, warehouse_dir, {name: folder})


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load all five tables in dependency order and make them the current ones of ``warehouse_dir``.

    Everything is written to a new folder: the curated tables, the quarantine and
    the load report (both by table_name).  Only when all of it is there does it
    replace the load before, so a stop halfway leaves the old tables readable and a
    rerun never appends.  Returns the load report: table_name, outcome, rows.

    Tables that later loads refer to (plans, members, movies) are read back from
    storage, which also cuts their lineage.
    """
    raw = read_raw_tables(spark, source_dir, fmt)
    folder = f"loads/{uuid.uuid4().hex}"
    stored: dict[str, DataFrame] = {}
    for name in CURATED_TABLES:
        stored[name] = store_load(load_table(name, raw, stored.__getitem__), f"{warehouse_dir}/{folder}")
    release(spark, warehouse_dir, {name: folder for name in CURATED_TABLES})
    return load_report(spark, warehouse_dir)


def _of_current(spark: SparkSession, warehouse_dir: str, kind: str) -> DataFrame:
    """Rows kept beside the current tables, each with its table_name."""
    parts = [spark.read.parquet(f"{folder}/{kind}/table_name={name}").withColumn("table_name", F.lit(name))
             for name, folder in released(spark, warehouse_dir).items()]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def load_report(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Input rows of the current tables by outcome."""
    return _of_current(spark, warehouse_dir, "load_report").select("table_name", "outcome", "rows")


def stored_quarantine(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Rows set aside when the current tables were loaded: table_name, reason, value, record, rows."""
    return _of_current(spark, warehouse_dir, "quarantine").select("table_name", "reason", "value", "record", "rows")
