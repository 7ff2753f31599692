"""Helpers shared by the tests: DuckDB over a table folder and multiset comparison."""

import os
from collections import Counter
from pathlib import Path

import duckdb

DATA_ROOT = Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB with every Parquet table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_multiset(actual: list[tuple], expected: list[tuple]) -> None:
    ca, ce = Counter(actual), Counter(expected)
    if ca != ce:
        missing = list((ce - ca).items())[:5]
        extra = list((ca - ce).items())[:5]
        raise AssertionError(f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}")
