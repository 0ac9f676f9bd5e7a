"""Helpers shared by the tests: result comparison against DuckDB reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW = ("boletim", "caso", "caso_full", "obito_cartorio")


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_same_rows(spark_df, con, sql, rel=1e-9):
    """Spark result equals the DuckDB result as a multiset, column names included."""
    assert spark_df.columns == duck_columns(con, sql)
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    # Fall back to a tolerant comparison for floating sums whose order differs.
    got_sorted = sorted(got, key=repr)
    want_sorted = sorted(want, key=repr)
    for g, w in zip(got_sorted, want_sorted):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
