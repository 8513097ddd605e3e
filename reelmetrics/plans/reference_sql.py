"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``<query>.sql`` file beside the job's module states what the job returns
in plain SQL (no eager aggregation, plain window functions), with the curated
tables of ``curated_tables.sql`` available as ``c_<table>``.  Tests run both
and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
CURATED_MARK = "-- uses curated tables"


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what job ``name`` returns."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    if text.lstrip().startswith(CURATED_MARK):
        body = text.lstrip()[len(CURATED_MARK):].strip()
        curated = (_HERE / "curated_tables.sql").read_text(encoding="utf-8").strip()
        if body.upper().startswith("WITH "):
            return f"WITH {curated},\n{body[5:]}"
        return f"WITH {curated}\n{body}"
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "curated_tables")
