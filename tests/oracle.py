"""Helpers that compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["ratings", "rating_lines", "movie_lines", "text_lines", "text_files",
               "feature_points", "target_users"]


def data_dir(name: str) -> str:
    """A folder of test tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dict):
        if all(isinstance(k, str) for k in v):
            return tuple(_norm_value(x) for x in v.values())
        return tuple(sorted((_norm_value(k), _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    """Order values with doubles cut to 6 significant digits, so tiny differences keep rows aligned."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    return (3, str(type(v)), v)


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def same_value(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql: str) -> None:
    """Spark rows and DuckDB rows agree as multisets; doubles agree to a relative 1e-9."""
    got = normalise(spark_rows(spark_df))
    want = normalise(duck_rows(con, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for i, (g, w) in enumerate(zip(got, want)):
        assert same_value(g, w), f"row {i}: spark {g} != duckdb {w}"
