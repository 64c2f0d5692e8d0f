"""Compare a Spark result with DuckDB SQL over the same tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("yellow_trips", "weather_docs", "weather_landing", "loaded_weather")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(x):
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (int, float, decimal.Decimal, np.integer, np.floating)):
        f = float(x)
        return None if math.isnan(f) else f
    if isinstance(x, (pd.Timestamp, dt.date)):
        return pd.Timestamp(x).isoformat()
    return x


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row: tuple):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else (str(v) if v is not None else "")) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches(result: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    expected = con.execute(sql).df()
    actual = result.select(*list(expected.columns)).toPandas()
    exp, act = _rows(expected), _rows(actual)
    assert len(act) == len(exp), f"row count {len(act)} != expected {len(exp)}"
    if not ordered:
        exp, act = sorted(exp, key=_key), sorted(act, key=_key)
    for i, (a, e) in enumerate(zip(act, exp)):
        ok = len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e))
        assert ok, f"row {i} differs:\n  spark  {a}\n  duckdb {e}"
    return len(exp)
