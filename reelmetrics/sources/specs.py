"""Table specifications: keys, text widths and date formats drive loading and checks.

Widths are in UTF-8 bytes.  A spec is plain data; the loader in
``reelmetrics.plans.warehouse`` interprets it.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    columns: tuple[str, ...]
    # Text columns and their maximum width in bytes.
    widths: dict[str, int] = field(default_factory=dict)
    # Text columns that must hold a whole number (digits only) when present.
    numbers: tuple[str, ...] = ()
    # Text columns holding dates, and the parser that reads them:
    # "day" (yyyy-MM-dd), "day_either" (yyyyMMdd or yyyy-MM-dd), "month" (yyyy-MM).
    dates: dict[str, str] = field(default_factory=dict)
    # Key compared after trimming white space (text keys).
    trim_key: bool = False
    # Column order of the curated table, when it differs from the raw order.
    curated_order: tuple[str, ...] = ()
    # Non-text columns and their Spark types.  Typed sources (Parquet) deliver
    # them typed; text sources (CSV) deliver text that staging must convert.
    typed: dict[str, str] = field(default_factory=dict)

    @property
    def curated_columns(self) -> tuple[str, ...]:
        return self.curated_order or self.columns


PLANS = TableSpec(
    name="plans",
    key="plan_id",
    columns=("plan_id", "plan_type", "price", "max_resolution", "max_concurrent", "downloadable"),
    trim_key=True,
    typed={"price": "decimal(12,2)", "max_concurrent": "int"},
)

MOVIES = TableSpec(
    name="movies",
    key="movie_id",
    columns=("movie_id", "title", "genre", "open_dt", "showtime", "is_not_free"),
    widths={"title": 400, "genre": 200, "open_dt": 50, "is_not_free": 10},
    dates={"open_dt": "day_either"},
    typed={"movie_id": "bigint", "showtime": "int"},
)

MEMBERS = TableSpec(
    name="members",
    key="member_id",
    columns=("member_id", "name", "email", "age", "join_date", "current_plan"),
    widths={"name": 100, "email": 200, "current_plan": 20},
    numbers=("age",),
    dates={"join_date": "day"},
    typed={"member_id": "bigint"},
)

SUBSCRIPTION = TableSpec(
    name="subscription",
    key="subscription_id",
    columns=("subscription_id", "member_id", "period", "plan_id", "is_new"),
    widths={"plan_id": 20, "is_new": 20},
    dates={"period": "month"},
    curated_order=("subscription_id", "member_id", "plan_id", "period", "is_new"),
    typed={"subscription_id": "bigint", "member_id": "bigint"},
)

VIEWING_HISTORY = TableSpec(
    name="viewing_history",
    key="view_id",
    columns=(
        "view_id",
        "member_id",
        "movie_id",
        "watch_date",
        "watch_status",
        "main_device_type",
        "logged_at",
    ),
    widths={"watch_status": 50, "main_device_type": 50},
    dates={"watch_date": "day"},
    typed={"view_id": "bigint", "member_id": "bigint", "movie_id": "bigint", "logged_at": "timestamp"},
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (PLANS, MOVIES, MEMBERS, SUBSCRIPTION, VIEWING_HISTORY)
}

# Quarantine reasons, in the order rows are checked; a row carries the first it fails.
REASONS = (
    "bad_number",
    "bad_date",
    "too_long",
    "duplicate_key",
    "unknown_member",
    "unknown_plan",
    "orphan_movie",
)

# Plans that count as paid, and the free plan.
PAID_PLANS = ("B", "P")
FREE_PLAN = "F"
