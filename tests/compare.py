"""Comparing a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from crashlens.schema import CRASH_TABLES


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in (*CRASH_TABLES, "citations", "vehicle_ids"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)):
        return int(v)
    return v


def norm_rows(rows):
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = norm_rows(r for r in spark_df.collect())
    exp = norm_rows(expected)
    if ordered:
        assert got == exp
    else:
        diff_missing = Counter(exp) - Counter(got)
        diff_extra = Counter(got) - Counter(exp)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
