"""CSV deliveries against a plain reading of the same files, row by row."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reelmetrics import jobs
from reelmetrics.plans.warehouse import CURATED_TABLES
from reelmetrics.sources.specs import SPECS

FILES = "file_id long, load_no int, table_name string, body string"


def lines_of(body):
    lines = body.replace("\r\n", "\n").split("\n")
    return lines[0], [line for line in lines[1:] if line]


def fields_of(line):
    return next(csv.reader(io.StringIO(line), doublequote=True), [""])


def day(text, forms):
    for form, pattern in forms:
        if re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.datetime.strptime(text, form).date()
            except ValueError:
                return None


DAY = [("%Y-%m-%d", r"\d{4}-\d\d-\d\d")]
FORMS = {"day": DAY, "day_either": [("%Y%m%d", r"\d{8}"), *DAY], "month": [("%Y-%m", r"\d{4}-\d\d")]}


def clean(spec, fields):
    """Clean values of a row by column, and the first fault that it has by itself."""
    faults, row = set(), {}
    for c, text in zip(spec.columns, [*fields, *[""] * 9]):
        text = value = text.strip(" \t\r\n") or None
        kind = spec.typed.get(c, "int" if c in spec.numbers else "")
        if text and kind in ("int", "bigint"):
            value = int(text) if re.fullmatch(r"[0-9]+", text) and int(text) < 2 ** (31 if kind == "int" else 63) else None
        elif text and kind.startswith("decimal"):
            value = Decimal(text).quantize(Decimal("0.01")) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text) else None
        elif text and c in spec.dates:
            value = day(text, FORMS[spec.dates[c]])
        if text and value is None:
            faults.add("bad_date" if c in spec.dates else "bad_number")
        if text and len(text.encode()) > spec.widths.get(c, 10**9):
            faults.add("too_long")
        row[c] = value
    if "logged_at" in row:
        row["logged_at"] = None
    return row, next((f for f in ("bad_number", "bad_date", "too_long") if f in faults), None)


def plain_load(files):
    """{load_no: {table: curated rows by key}} and the counts of rows by (load_no, table, outcome)."""
    loads, report = {}, Counter()
    for load in sorted({f[1] for f in files}):
        tables = loads[load] = {}
        for name in CURATED_TABLES:
            spec = SPECS[name]
            rows = [clean(spec, fields_of(line)) for f in files if f[1:3] == (load, name) for line in lines_of(f[3])[1]]
            by_key = defaultdict(set)
            for row, fault in rows:
                if not fault:
                    by_key[row[spec.key]].add(tuple(row.values()))
            tables[name] = {}
            for row, fault in rows:
                if not fault and (row[spec.key] is None or len(by_key[row[spec.key]]) > 1):
                    fault = "duplicate_key"
                if not fault and row.get("member_id") is not None and name != "members" and row["member_id"] not in tables["members"]:
                    fault = "unknown_member"
                if not fault and name == "subscription" and row["plan_id"] is not None and row["plan_id"] not in tables["plans"]:
                    fault = "unknown_plan"
                if not fault and name == "viewing_history" and row["movie_id"] not in tables["movies"]:
                    fault = "orphan_movie"
                report[load, name, fault or "loaded"] += 1
                if not fault:
                    tables[name][row[spec.key]] = row
    return loads, report


def versions(loads):
    """Members with their details and the first and last delivery of each stretch."""
    numbers, found = sorted(loads), []
    for member in {m for tables in loads.values() for m in tables["members"]}:
        open_ = None
        for n in numbers:
            row = loads[n]["members"].get(member)
            if open_ and row != open_[0]:
                found.append(open_)
                open_ = None
            if row:
                open_ = [row, open_[1] if open_ else n, n]
        if open_:
            found.append(open_)
    return Counter((*row.values(), first, None if last == numbers[-1] else last) for row, first, last in found)


def changes(loads):
    found, numbers = Counter(), sorted(loads)
    for before, now in zip(numbers, numbers[1:]):
        for name in CURATED_TABLES:
            a, b = loads[before][name], loads[now][name]
            for key in a.keys() | b.keys():
                differing = ",".join(sorted(c for c in a[key] if a[key][c] != b[key][c])) if key in a and key in b else None
                if differing != "":
                    found[now, name, str(key), "changed" if differing else "added" if key in b else "dropped", differing] += 1
    return found


#: Made-up files: a member who leaves and returns, one who changes, quoted and missing fields, and all faults.
MADE = [
    (1, 1, "plans", 'plan_id,x\r\nF,Free,0,480p,1,N\r\n B ,Basic,8.5,"1080p",2,Y\r\n'),
    (2, 1, "members", 'id,name,email,age,date,plan\r\n1,"Lee, ""Jo""",j@example.com,30,2024-01-02,Free\r\n2,Kim\r\n3,Al,,4O,,\r\n,No,,,,\r\n\r\n'),
    (3, 1, "movies", "h\n7,Film,Drama,20240105,90,Y,,,\n8,Film,Drama,2024-02-30,90,Y\n-9,x,,,,\n"),
    (4, 1, "subscription", "h\n1,1,2024-01,B,Y\n2,9,2024-01,B,Y\n3,1,2024-01,X,Y\n4,,2024-13,F,N\n"),
    (5, 1, "viewing_history", "h\n1,1,7,2024-01-05,Started,TV\n1,1, 7,2024-01-05,Started ,TV\n2,1,8,2024-01-05,,\n3,5,7,,,\n4,1,7,,,\n4,1,7,,PC,\n"),
    (6, 3, "members", "id,name\n2,Kim,new@example.com\n5,Once,,,,\n"),
    (7, 4, "members", 'id,name,email,age,date,plan\n1,"Lee, ""Jo""",j@example.com,30,2024-01-02,Free\n2,Kim,new@example.com\n99999999999999999999,Big\n'),
    (8, 4, "plans", "only a header"),
]


@pytest.fixture(scope="module", params=["made", "odd"])
def files(request, spark, data_dir):
    if request.param == "made":
        return spark.createDataFrame(MADE, FILES)
    return spark.read.parquet(os.path.join(data_dir, request.param, "csv_files.parquet")).select("file_id", "load_no", "table_name", "body")


def test_history_job_stores_its_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    once, again = (jobs.member_dimension_history_job(spark, folder).count() for _ in range(2))
    assert once == again > 0
