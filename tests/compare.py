"""Order-insensitive comparison of a Spark result with the result of DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("churn_labels", "members", "transactions", "user_logs", "score_requests", "prediction_log",
          "model_trees", "model_features")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v, digits: int = 15):
    """A hashable, type-blind value: NULL/NaN -> None, numbers rounded, dates as text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v == int(v) and abs(v) < 1e15:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(canon(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(x) for x in r) for r in cur.fetchall()]


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.5g}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """Same columns, same row count, and rows equal up to float tolerance, in any order."""
    cols, ref = duck_rows(con, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = spark_rows(spark_df)
    assert len(got) == len(ref), (len(got), len(ref))
    got_sorted, ref_sorted = sorted(got, key=_key), sorted(ref, key=_key)
    for a, b in zip(got_sorted, ref_sorted):
        assert close(a, b, rel), f"\nspark: {a}\nref:   {b}"
