"""Comparing a job's result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def compare(df: DataFrame, sql: str, data_dir: str, digits: int = 9) -> tuple[bool, str]:
    """Compare a DataFrame with the SQL result as multisets of rows, floats to ``digits``."""
    cols, expected = duckdb_rows(sql, data_dir)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    exp = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if got == exp:
        return True, f"{sum(got.values())} rows match"
    missing = list((exp - got).elements())[:3]
    extra = list((got - exp).elements())[:3]
    return False, (f"spark {sum(got.values())} rows, sql {sum(exp.values())} rows; "
                   f"missing {missing}; extra {extra}")
