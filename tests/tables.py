"""Helpers of the tests: the delivered tables, DuckDB over them, and comparison of rows."""

from __future__ import annotations

import math
import os
from pathlib import Path

from supplymart.schemas import TABLES


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duckdb_query(source_dir: str, sql: str):
    """Run DuckDB SQL with each delivered table registered as a view under its name."""
    import duckdb

    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in [t.name for t in TABLES]:
        con.execute(f"create view {name} as select * from read_parquet('{source_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def canon(v):
    """A comparable form of a value from Spark or from pandas: dates and times as text, numbers as floats."""
    import datetime as dt
    from decimal import Decimal

    import pandas as pd

    if v is None:
        return None
    if isinstance(v, (str, bool)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, pd.Timestamp):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    return v


def assert_same_rows(spark_rows, expected_df, key, float_tol=1e-9):
    """Compare Spark rows with a pandas frame by key, column by column."""
    got = {tuple(canon(r[k]) for k in key): {c: canon(v) for c, v in r.asDict().items()} for r in spark_rows}
    exp = {tuple(canon(r[k]) for k in key): {c: canon(v) for c, v in r.items()} for r in expected_df.to_dict("records")}
    assert len(got) == len(spark_rows), "duplicate keys in the Spark result"
    assert set(got) == set(exp), (sorted(set(got) - set(exp), key=str)[:5], sorted(set(exp) - set(got), key=str)[:5])
    bad = []
    for k, row in got.items():
        assert list(row) == list(exp[k]), (list(row), list(exp[k]))
        for c, v in row.items():
            e = exp[k][c]
            if isinstance(v, float) and isinstance(e, float):
                ok = math.isclose(v, e, rel_tol=0, abs_tol=float_tol)
            else:
                ok = v == e
            if not ok:
                bad.append((k, c, v, e))
    assert not bad, bad[:10]


def assert_same_multiset(spark_rows, expected_df, digits=9):
    """Compare all rows as multisets, for results whose rows may repeat."""

    def row_key(values):
        out = []
        for v in values:
            v = canon(v)
            out.append(round(v, digits) if isinstance(v, float) else v)
        return tuple(out)

    got = sorted((row_key(r) for r in spark_rows), key=repr)
    exp = sorted((row_key(r) for r in expected_df.itertuples(index=False)), key=repr)
    assert got == exp, [g for g in got if g not in exp][:5]
