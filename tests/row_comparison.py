"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import math

import duckdb

TABLES = ["comment_train", "comment_test", "heart_cohort", "census_train", "census_test"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def rows_of(records, digits: int = 9) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(spark_df, con, sql: str, digits: int = 9) -> None:
    """Order-insensitive equality of a Spark result and a DuckDB query, column by column."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    want = rows_of(rel.fetchall(), digits)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in rel.columns]
    assert len(got) == len(want)
    assert got == want
