"""Runs DuckDB oracle SQL over the same Parquet tables the Spark jobs read."""

from __future__ import annotations

import os

import duckdb

TABLES = (
    "receipt_lines", "card_activity", "item_master", "family_master", "dept_history", "store_master",
    "saved_vectors", "anchor_pairs", "report_periods",
)


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    if missing:
        raise AssertionError(f"oracle SQL lacks columns {missing}")
    return con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
