"""Compare a Spark job with SQL stating its expected result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["account_snapshots", "run_log", "model_metrics", "metric_points", "backtest_scores"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return None
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if value is pd.NaT:
        return None
    return value


def rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v,
                               digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns).astype(object)
    return list(df.columns), rows(pdf, digits)


def duck_rows(base_dir: str, sql: str, digits: int = 9) -> tuple[list[str], list[tuple]]:
    con = duck(base_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    pdf = pd.DataFrame.from_records(cur.fetchall(), columns=cols, coerce_float=False)
    pdf = pdf.astype(object)
    return cols, rows(pdf, digits)


def assert_same(df, base_dir: str, sql: str, digits: int = 9) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(base_dir, sql, digits)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
