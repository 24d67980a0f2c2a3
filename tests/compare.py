"""Order-insensitive comparison of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "corpus_lines", "staff_lines", "trip_lines", "movie_lines", "video_lines", "products",
    "code_names", "matrix_cells", "link_lines", "points",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value.asDict().values())
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalise(rows, digits: int = 9) -> list:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def differences(spark_result: list, duck_result: list, digits: int = 9, show: int = 5) -> str:
    a, b = normalise(spark_result, digits), normalise(duck_result, digits)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; only in Spark: {only_a}; only in DuckDB: {only_b}"
