"""Comparing a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["collab_assignments", "conferred_assignments", "manager_aliases", "source_files", "model_responses"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("o", v)


def normalized(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(c, int) else r[c]) for c in range(len(cols))) for r in rows)


def assert_same(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()):
    cols, ref = duckdb_rows(folder, sql)
    mine_cols = spark_df.columns
    assert mine_cols == cols, f"columns differ: {mine_cols} vs {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    mine = [tuple(r[i] for i in keep) for r in spark_df.collect()]
    theirs = [tuple(r[i] for i in keep) for r in ref]
    a, b = normalized(mine, keep), normalized(theirs, keep)
    if a != b:
        only_mine = list((a - b).elements())[:5]
        only_ref = list((b - a).elements())[:5]
        raise AssertionError(f"{len(mine)} vs {len(theirs)} rows; only in job: {only_mine}; only in SQL: {only_ref}")
