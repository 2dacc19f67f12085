"""Shared fixtures: one local Spark session, the stored tables, DuckDB over them."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from venuespark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="venuespark-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, f)}')")
    return con


def rows(df: pd.DataFrame, digits: int = 7) -> list[tuple]:
    """Rows as sorted tuples, doubles rounded, missing values as None."""
    out = df.copy()
    for c in out.columns:
        if out[c].dtype.kind == "f":
            out[c] = out[c].round(digits)
    out = out.astype(object).where(pd.notnull(out), None)
    return sorted((tuple(r) for r in out.itertuples(index=False)), key=_order)


def _order(t: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in t)


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-7) -> None:
    """Equal as multisets of rows; doubles equal within a relative (or tiny absolute) tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    floats = [c for c in got.columns if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f"]
    a, b = _sorted(got, floats), _sorted(expected, floats)
    for ra, rb in zip(a, b):
        for c, x, y in zip(got.columns, ra, rb):
            if c in floats and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)


def _sorted(df: pd.DataFrame, floats: list[str]) -> list[tuple]:
    out = df.astype(object).where(pd.notnull(df), None)
    cols = list(df.columns)

    def key(t):
        return tuple((x is None, str(round(x, 4)) if c in floats and x is not None else str(x))
                     for c, x in zip(cols, t))

    return sorted((tuple(r) for r in out.itertuples(index=False)), key=key)


def close(a: float | None, b: float | None, tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
