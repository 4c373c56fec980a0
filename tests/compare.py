"""Run a reference SQL file with DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from ledgerlake import schema

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ledgerlake", "sql")


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in schema.TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v).normalize()
    return v


def _key(v):
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, data_dir: str, name: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(data_dir, reference_sql(name))
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: sql {cols} vs spark {got_cols}"
    got = [tuple(r) for r in spark_df.collect()]
    e, g = normalise(expected), normalise(got)
    if e == g:
        return True, f"{len(got)} rows match"
    missing = list((e - g).elements())[:3]
    extra = list((g - e).elements())[:3]
    return False, f"sql {len(expected)} rows vs spark {len(got)}; missing {missing}; extra {extra}"
