"""Shared test helpers: data folders and DuckDB comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

CREDIT_TABLES = ["application_train", "application_test", "bureau", "bureau_balance",
                 "previous_application", "pos_cash_balance", "credit_card_balance",
                 "installments_payments", "column_dictionary"]


def data_dir(name: str) -> str:
    """A data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under
    the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in CREDIT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, int) or hasattr(v, "item"):
        try:
            return v.item()
        except AttributeError:
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x))
                 for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, sql: str, base_dir: str, rel=1e-6, abs_=1e-9,
                     sort_cols=None):
    """The Spark result and the DuckDB result hold the same multiset of rows."""
    got = spark_df.toPandas()
    con = duck(base_dir)
    exp = con.execute(sql).df()
    assert list(got.columns) == list(exp.columns) or set(got.columns) == set(exp.columns), (
        f"columns differ: {list(got.columns)} vs {list(exp.columns)}")
    cols = list(exp.columns)
    g = rows_of(got, cols)
    e = rows_of(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if sort_cols:
        idx = [cols.index(c) for c in sort_cols]

        def keyf(r):
            return _key([r[i] for i in idx])
    else:
        keyf = _key
    g.sort(key=keyf)
    e.sort(key=keyf)
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
