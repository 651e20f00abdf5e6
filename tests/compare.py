"""Helpers that compare Spark results with the DuckDB statements of expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "user_visit_action",
    "user_info",
    "product_info",
    "city_info",
    "ads_log",
    "blacklist",
    "socket_lines",
]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str, where: dict[str, str] | None = None) -> list[tuple]:
    """Run ``sql`` over views of the tables; ``where`` restricts a view's rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        condition = f" WHERE {where[name]}" if where and name in where else ""
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet'){condition}")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows, columns=None):
    got = normalise(spark_df.collect())
    want = normalise(expected_rows)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}"
        )
