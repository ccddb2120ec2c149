"""Helpers shared by the tests: table folders, DuckDB views and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["page_snapshots", "saved_searches", "osm_nodes", "osm_ways", "gazetteer", "location_queries"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def sql_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for row in rel.fetchall():
        rec = dict(zip(names, row))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=repr)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    diff_a = [r for r in actual if r not in set(expected)]
    diff_e = [r for r in expected if r not in set(actual)]
    assert not diff_a and not diff_e, f"unexpected {diff_a[:5]} missing {diff_e[:5]}"
