"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from .conftest import SOURCE_TABLES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("ts", dt.datetime(v.year, v.month, v.day))
    if hasattr(v, "item"):
        return _norm(v.item())
    return ("val", v)


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if v[0] == "num" else str(v[1])) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-6, unique=True):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    cols = list(got.columns)
    key_idx = [cols.index(k) for k in keys]
    order = key_idx + [i for i in range(len(cols)) if i not in key_idx]
    g = sorted(_rows(got, cols), key=lambda r: _key([r[i] for i in order]))
    e = sorted(_rows(expected, cols), key=lambda r: _key([r[i] for i in order]))
    if unique:
        gk = [tuple(r[i] for i in key_idx) for r in g]
        assert len(set(gk)) == len(gk), "result is not unique at its key"
    bad = []
    for rg, re_ in zip(g, e):
        for c, a, b in zip(cols, rg, re_):
            if not _close(a, b, rel, abs_tol):
                bad.append((c, [rg[i] for i in key_idx], a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
