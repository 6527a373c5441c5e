"""Run reference SQL on DuckDB over the raw Parquet tables and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["pitches", "players", "outcome_codes", "pitch_codes", "pitch_files"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    if value is pd.NaT:
        return None
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    def part(v):
        if isinstance(v, float):
            return (v is None, "num", round(v, 6))
        if isinstance(v, int) and not isinstance(v, bool):
            return (False, "num", float(v))
        if hasattr(v, "isoformat"):
            return (False, "time", str(v)[:10])
        return (v is None, type(v).__name__, v)

    return tuple(part(v) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if type(a).__name__ == "date" or type(b).__name__ == "date":
            return str(a)[:10] == str(b)[:10]
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, as messages."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    missing = [c for c in columns if c not in expected.columns]
    if missing:
        return [f"expected result lacks columns {missing}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} != {len(expected)}"]
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    problems = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != expected {rb}")
            if len(problems) >= 5:
                break
    return problems
