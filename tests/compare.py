"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from decimal import Decimal

TABLES = ("topic_messages", "reading_lines", "wiki_edits", "edit_messages", "word_freqs", "recordings", "rollup_docs",
          "events", "documents")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else round(float(v), digits)
    if isinstance(v, (np.floating, float)):
        return round(float(v), digits)
    return v


def rows(records, digits: int = 5) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(_norm(x, digits) for x in rec)] += 1
    return out


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 5) -> tuple[int, int, list, list]:
    """(spark rows, sql rows, rows only in Spark, rows only in SQL)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert spark_df.columns == names, (spark_df.columns, names)
    a, b = rows(spark_df.collect(), digits), rows(cur.fetchall(), digits)
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return sum(a.values()), sum(b.values()), only_a, only_b
