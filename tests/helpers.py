"""Shared test helpers: DuckDB reference runs and order-insensitive row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "movies", "users", "ratings", "feed_events", "requests", "model_replies", "vector_updates", "goals",
    "experiment_runs", "agent_steps", "swarm_rounds", "ranker_params",
]


def data_dir(name: str) -> str:
    """Folder of one size of the test tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), places)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return int(dt.datetime(v.year, v.month, v.day, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and all(isinstance(i, tuple) for i in items):
            return tuple(sorted((k, _norm(x, places)) for k, x in items))
        return tuple(_norm(x, places) for x in items)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(pdf: pd.DataFrame, places: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, places) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same_rows(spark_df, expected: pd.DataFrame, places: int = 6) -> None:
    got = spark_rows(spark_df)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = normalized_rows(got, places), normalized_rows(expected, places)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"
