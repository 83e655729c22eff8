"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("meter_readings", "building_meta", "weather_hourly", "forecast_requests",
          "submission_template", "model_predictions", "known_readings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row, digits: int = 4):
    out = []
    for x in row:
        if isinstance(x, float):
            x = float(f"{x:.{digits}g}")
        out.append((x is None, "" if x is None else (str(type(x)), x)))
    return tuple(out)


def rows_of_spark(df, digits: int):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str, digits: int):
    res = con.sql(sql)
    return res.columns, sorted((tuple(_norm(v, digits) for v in r) for r in res.fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 4, check_names: bool = True):
    got = rows_of_spark(df, digits)
    names, want = rows_of_duck(con, sql, digits)
    if check_names:
        assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
