"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

PROJECT_TABLES = ("ride_mart", "ride_landing", "landing_files", "load_journal", "panel_requests")
LIBRARY_DIR = Path(__file__).resolve().parent.parent / "ridelens"
SQL_DIRS = (LIBRARY_DIR / "plans", LIBRARY_DIR / "streaming")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def oracle_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def oracle_sql(name: str) -> str:
    for d in SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise LookupError(name)


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    return value


def row_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = row_multiset(spark_df.collect())
    want = row_multiset(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
