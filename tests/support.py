"""Helpers shared by the tests: a local session, the test tables and result comparison."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["census_zones", "addresses", "postal_directory", "municipalities", "region_projections"]


def data_dir(sf: str) -> str:
    """Folder of one test scale; the root comes from TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, sf)


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df, columns: list[str], digits: int = 6) -> Counter:
    """Multiset of rows of a Spark DataFrame, floats rounded."""
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def duckdb_rows(sql: str, folder: str, columns: list[str], digits: int = 6) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q").fetchall()
    con.close()
    return Counter(tuple(_norm(v, digits) for v in r) for r in rel)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
