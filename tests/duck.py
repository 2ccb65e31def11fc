"""DuckDB views over a table folder, for reference results."""

from __future__ import annotations

import os

import duckdb

TABLES = ["curated_matches", "competitions", "teams", "fixtures", "api_responses", "match_snapshots"]


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run(con, sql: str):
    return con.execute(sql).fetchall()
