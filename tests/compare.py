"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["access_lines", "flight_legs", "carrier_ref", "airport_ref"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if v is None:
        return ("n", "")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def normalized(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, con, sql: str) -> None:
    expected_rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_rel.columns], (
        df.columns,
        expected_rel.columns,
    )
    got = normalized(spark_rows(df))
    expected = normalized(expected_rel.fetchall())
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
