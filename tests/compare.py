"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["gene_expression", "phenotype", "survival", "survival_updates", "gene_map", "contacts", "treatments"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


class Result:
    """Column names and raw rows of a DuckDB result (NULL stays None, NaN stays NaN)."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return ("num", float(v))
    except Exception:
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, int):
        return ("num", float(v))
    if v is pd.NaT:
        return ("null",)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    return ("str", v)


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _key(row):
    return tuple((t[0], str(t[1]) if len(t) > 1 else "") for t in row)


def _same(a, b, rel=1e-9, abs_=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected, rel=1e-9, abs_=1e-9, round_for_sort=6):
    """Compare as multisets; numbers within tolerance."""
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected.columns), (got_cols, list(expected.columns))
    got = _rows([tuple(r) for r in spark_df.collect()])
    exp = _rows([tuple(r) for r in expected.rows])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def sort_key(row):
        return tuple(
            (t[0], round(t[1], round_for_sort) if t[0] == "num" else (str(t[1]) if len(t) > 1 else ""))
            for t in row
        )

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert all(_same(x, y, rel, abs_) for x, y in zip(g, e)), f"\n got {g}\n exp {e}"
