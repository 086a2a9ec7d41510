"""Compare a Spark result with the DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from districtlens.plans.reference_sql import RAW_TABLES, composed_sql


def duck_result(data_dir: str, stage: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(composed_sql(stage)).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), round(v, 4) if isinstance(v, float) else (v if v is not None else 0)) for v in r))


def assert_same(spark_df, data_dir: str, stage: str, rel_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    want = duck_result(data_dir, stage)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(want.columns))
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            elif hasattr(x, "year") and hasattr(y, "year"):
                width = 19 if hasattr(x, "hour") and hasattr(y, "hour") else 10
                assert str(x)[:width] == str(y)[:width], (a, b)
            else:
                assert x == y, (a, b)
