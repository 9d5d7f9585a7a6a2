"""Helpers that read the test tables and compare results with DuckDB.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = ("report_lines", "store_list_lines", "fcl_export", "lcl_export", "metro_export",
                "product_master", "discount_banners", "retail_weeks", "supplier", "pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, places)
    if hasattr(value, "item"):
        return _norm(value.item(), places)
    return value


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same_rows(spark_df, con, sql: str, places: int = 6) -> None:
    """Multiset equality of a Spark result and a DuckDB statement."""
    a = rows_of_spark(spark_df, places)
    b = rows_of_duck(con, sql, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
