"""Row quality operators: row checks, key checks, reference checks and their outcomes.

Every input row ends in exactly one outcome: ``loaded`` or the first quarantine
reason it fails.  Checks run in a fixed order (see ``REASONS``); a row rejected
by one check is not seen by later ones.  Repeated rows are judged after
trimming: rows of a key that hold the same clean values count once, and a key
whose rows differ is a ``duplicate_key``.

Rows of a key are compared by a 64-bit hash of their clean values.  So the
curated table is one aggregation by key that shuffles the key, that hash and the
columns a query needs, and no others.  Rows are dealt by key before they are
compared, in parts that follow the number of rows, so a task's memory doesn't grow
with the table.  Parent tables are joined by key; their join strategy (broadcast or
sort-merge, skew splitting) is left to the optimizer and to adaptive execution.

``within`` names columns that keep rows apart, such as a delivery number: keys
and references then only count among rows that are equal in them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.functions.dates import parse_day, parse_day_either, parse_month
from reelmetrics.functions.text import blank_to_null, octet_length_over
from reelmetrics.session import written
from reelmetrics.sources.specs import TableSpec

_PARSERS = {"day": parse_day, "day_either": parse_day_either, "month": parse_month}

# Internal column names used while checking.
REASON = "_reason"
VALUE = "_value"
CONTENT = "_content"

#: Rows whose keys one task compares, and as many as are worth a task of their own.
TASK_ROWS, LEAST_ROWS = 500_000, 50_000


@dataclass(frozen=True)
class Reference:
    """A column whose value must be among ``parent``'s keys (its last column, after the ``within`` columns)."""

    column: str
    parent: DataFrame
    reason: str
    null_fails: bool = False


@dataclass(frozen=True)
class LoadResult:
    """Outcome of loading one table, as plans over its raw rows.

    ``table`` has the curated rows, and so has ``settled``, which finds the values
    without a parent first: whole rows of a large table are then shuffled once, by
    key, and not for each parent as well.  ``quarantine`` has the rejected ones:
    table_name, reason, value (the offending raw value as text), record (the raw
    row as JSON) and rows (how many input rows are equal).  It is planned on first
    use, as the values that fail are looked for first.
    """

    name: str
    raw: DataFrame
    table: DataFrame
    rejected: Callable[[], DataFrame]
    kept: Callable[[], DataFrame]
    within: tuple[str, ...] = ()

    @cached_property
    def settled(self) -> DataFrame:
        return self.kept()

    @cached_property
    def quarantine(self) -> DataFrame:
        return self.rejected()

    @property
    def report(self) -> DataFrame:
        return counted(self.name, self.raw, self.quarantine, self.within)


def _from_text(t: Column, spark_type: str) -> Column:
    """Convert trimmed text to a typed value; NULL when the text does not fit the type."""
    if spark_type in ("bigint", "int"):
        return F.when(t.rlike(r"^[0-9]+$"), t.try_cast(spark_type))
    if spark_type.startswith("decimal"):
        return F.when(t.rlike(r"^[0-9]+(\.[0-9]+)?$"), t.try_cast(spark_type))
    return t.try_cast(spark_type)


def content_hash(values: Sequence[Column]) -> Column:
    """A hash of a row's values.  Spark's hash skips NULLs, so which values are NULL is hashed as well."""
    nulls = sum((F.when(v.isNull(), 1 << i).otherwise(0) for i, v in enumerate(values)), F.lit(0))
    return F.xxhash64(*values, nulls)


def check_rows(raw: DataFrame, spec: TableSpec, within: Sequence[str] = ()) -> DataFrame:
    """Clean every column and apply the checks that need only the row itself.

    Output: the raw columns, ``c__clean`` for every column, ``_reason``
    (bad_number, bad_date, too_long or NULL), ``_value`` (the offending raw value
    as text) and ``_content`` (a hash of the clean values, NULL without a key).  No shuffle.

    The work is layered so each expression is evaluated once per row: text is
    trimmed once, parsed once, and the checks read those columns.
    """
    cols, extra = list(spec.columns), list(within)
    types = {f.name: f.dataType for f in raw.schema.fields}
    text_cols = [n for n in cols if isinstance(types[n], T.StringType)]
    trimmed = raw.select(*cols, *extra, *[blank_to_null(n).alias(f"{n}__trim") for n in text_cols])

    clean: list[Column] = []
    checks: dict[str, list[tuple[str, Column]]] = {"bad_number": [], "bad_date": [], "too_long": []}
    for name in cols:
        value = F.col(name)
        if name in text_cols:
            t = F.col(f"{name}__trim")
            unfit = t.isNotNull() & F.col(f"{name}__clean").isNull()
            if name in spec.typed:
                value = _from_text(t, spec.typed[name])
                checks["bad_date" if spec.typed[name] == "timestamp" else "bad_number"].append((name, unfit))
            elif name in spec.numbers:
                value = _from_text(t, "int")
                checks["bad_number"].append((name, unfit))
            elif name in spec.dates:
                value = _PARSERS[spec.dates[name]](t)
                checks["bad_date"].append((name, unfit))
            else:
                value = t
            if name in spec.widths:
                checks["too_long"].append((name, F.coalesce(octet_length_over(t, spec.widths[name]), F.lit(False))))
        clean.append(value.alias(f"{name}__clean"))
    parsed = trimmed.select("*", *clean)

    # The first failing check in reason order, then column order, names the reason.
    ordered = [(label, name, failed) for label, found in checks.items() for name, failed in found]
    nothing = F.lit(None).cast("string")
    reason = F.coalesce(*[F.when(failed, F.lit(label)) for label, _, failed in ordered], nothing)
    value = F.coalesce(*[F.when(failed, F.col(name).cast("string")) for _, name, failed in ordered], nothing)
    values = [F.col(f"{n}__clean") for n in cols]
    content = F.when(F.col(f"{spec.key}__clean").isNotNull(), content_hash(values))
    return parsed.select(*cols, *extra, *values, reason.alias(REASON), value.alias(VALUE), content.alias(CONTENT))


def by_key(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """``size`` rows dealt by key.  Most keys have one row, so combining them before the shuffle would only take memory."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(1 + max(size // TASK_ROWS, min(size // LEAST_ROWS, cores - 1)), *keys)


def _if_sound(column: str) -> Column:
    """The column's value, NULL in rejected rows.  A filter instead would be evaluated again on the raw text."""
    return F.when(F.col(REASON).isNull(), F.col(column))


def _keyed(checked: DataFrame, spec: TableSpec, within: Sequence[str], size: int | None) -> DataFrame:
    """The key and the sound values of each row that has a key, dealt by key if the number of rows is known."""
    others = [_if_sound(f"{c}__clean").alias(c) for c in spec.columns if c != spec.key]
    rows = checked.select(*within, F.col(f"{spec.key}__clean").alias(spec.key), _if_sound(CONTENT).alias(CONTENT), *others)
    # Rows without a key would all meet in one task, and none of them is compared.
    rows = rows.filter(F.col(spec.key).isNotNull())
    return rows if size is None else by_key(rows, [*within, spec.key], size)


def _limits() -> list[Column]:
    """Lowest and highest content among a key's sound rows: equal if all of them are."""
    return [F.min(CONTENT).alias("_least"), F.max(CONTENT).alias("_most")]


def one_per_key(checked: DataFrame, spec: TableSpec, within: Sequence[str] = (), size: int | None = None) -> DataFrame:
    """Curated rows by key: those of each non-NULL key whose sound rows all hold the same values, once."""
    others = [F.first(c, ignorenulls=True).alias(c) for c in spec.columns if c != spec.key]
    found = _keyed(checked, spec, within, size).groupBy(*within, spec.key).agg(*_limits(), *others)
    return found.filter(F.col("_least") == F.col("_most")).select(*within, *spec.curated_columns)


def _parents(reference: Reference, within: Sequence[str]) -> DataFrame:
    """Keys of the parent table under names that clash with no column."""
    key = [c for c in reference.parent.columns if c not in within][-1]
    return reference.parent.select(*[F.col(c).alias(f"_of_{c}") for c in within], F.col(key).alias("_parent"), F.lit(True).alias("_found"))


def _with_parent(rows: DataFrame, reference: Reference, column: str, within: Sequence[str]) -> tuple[DataFrame, Column]:
    """Rows joined to their parent key, and whether they lack it."""
    parents = _parents(reference, within)
    on = rows[column] == parents["_parent"]
    for c in within:
        on = on & (rows[c] == parents[f"_of_{c}"])
    missing = F.col("_found").isNull()
    return rows.join(parents, on, "left"), missing if reference.null_fails else missing & F.col(column).isNotNull()


def _unknown(checked: DataFrame, reference: Reference, within: Sequence[str]) -> Reference:
    """The values of a column that have no parent, stored."""
    value = f"{reference.column}__clean"
    used = checked.filter(F.col(value).isNotNull()).select(*within, value).distinct()
    joined, missing = _with_parent(used, reference, value, within)
    return Reference(value, written(joined.filter(missing).select(*within, value)), reference.reason)


def _rejected(name: str, checked: DataFrame, spec: TableSpec, references: Sequence[Reference], unknown: Sequence[Reference], within: Sequence[str],
              size: int | None) -> DataFrame:
    """Input rows that fail a check, with the first reason.

    Keys on differing rows, and references without a parent, are found from
    those columns alone and stored.  So their number is known when whole rows are
    joined to them, and a few are broadcast instead of shuffling every row.
    """
    key = f"{spec.key}__clean"
    compared = _keyed(checked, spec, within, size).groupBy(*within, spec.key).agg(*_limits())
    clashes = written(compared.filter("_least <> _most").select(*within, F.col(spec.key).alias(key)))

    def failing(rows: DataFrame, failed: Column, reason: str, value: Column) -> DataFrame:
        failed = F.col(REASON).isNull() & failed
        changed = {REASON: F.when(failed, F.lit(reason)).otherwise(F.col(REASON)),
                   VALUE: F.when(failed, value.cast("string")).otherwise(F.col(VALUE))}
        return rows.select(*[changed[c].alias(c) if c in changed else c for c in checked.columns])

    rows, sole = _with_parent(checked, Reference(spec.key, clashes, "duplicate_key", null_fails=True), key, within)
    rows = failing(rows, F.col(key).isNull() | ~sole, "duplicate_key", F.col(key))
    for r, missing in zip(references, unknown):
        rows, _ = _with_parent(rows, missing, missing.column, within)
        failed = F.col("_found").isNotNull()
        rows = failing(rows, failed | F.col(missing.column).isNull() if r.null_fails else failed, r.reason, F.col(r.column))
    return (
        rows.filter(F.col(REASON).isNotNull())
        .groupBy(*within, F.lit(name).alias("table_name"), F.col(REASON).alias("reason"), F.col(VALUE).alias("value"),
                 F.to_json(F.struct(*spec.columns)).alias("record"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def load(name: str, raw: DataFrame, spec: TableSpec, references: Sequence[Reference] = (), within: Sequence[str] = ()) -> LoadResult:
    """Check one table's raw rows, its keys and its references."""
    checked = check_rows(raw, spec, within)
    # Rows of several deliveries are parsed from text, which counting would do once more.
    size = None if within else raw.count()
    alone = table = one_per_key(checked, spec, within, size)
    for r in references:
        joined, missing = _with_parent(table, r, r.column, within)
        table = joined.filter(~missing).select(*table.columns)

    @cache
    def unknown() -> list[Reference]:
        return [_unknown(checked, r, within) for r in references]

    def kept() -> DataFrame:
        rows = alone
        for r, missing in zip(references, unknown()):
            rows = rows.filter(F.col(r.column).isNotNull()) if r.null_fails else rows
            rows = _with_parent(rows, missing, r.column, within)[0].filter(F.col("_found").isNull()).select(*alone.columns)
        return rows

    return LoadResult(name, raw, table, lambda: _rejected(name, checked, spec, references, unknown(), within, size), kept, tuple(within))


def counted(name: str, raw: DataFrame, quarantine: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Input rows by outcome: table_name, outcome (loaded or a reason), rows.  What isn't rejected is loaded."""
    rejected = quarantine.groupBy(*within, F.col("reason").alias("outcome")).agg(F.sum("rows").alias("rows"))
    sizes = raw.groupBy(*within).agg(F.count(F.lit(1)).alias("rows"))
    loaded = sizes.unionByName(rejected.select(*within, (-F.col("rows")).alias("rows"))).groupBy(*within).agg(F.sum("rows").alias("rows"))
    both = loaded.filter("rows > 0").withColumn("outcome", F.lit("loaded")).unionByName(rejected)
    return both.select(*within, F.lit(name).alias("table_name"), "outcome", F.col("rows").cast("long").alias("rows"))
