"""Run the DuckDB statements of expected results over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "ratings", "movies", "trips", "log_lines"]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def rows_of(df) -> list[tuple]:
    if isinstance(df, pd.DataFrame):
        recs = df.astype(object).where(pd.notna(df), None).itertuples(index=False, name=None)
    else:
        recs = (tuple(r) for r in df.collect())
    return [tuple(_norm(v) for v in r) for r in recs]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    got_cols = list(spark_df.columns)
    assert got_cols == list(expected.columns), (got_cols, list(expected.columns))
    got = rows_of(spark_df)
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
