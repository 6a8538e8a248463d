"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

INPUT_TABLES = ["tweetvolumeshours", "ticker_dictionary", "listing_pages", "quote_batches", "paired_quotes"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(value):
    """Sort key: floats coarsened so values equal within tolerance sort together."""
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "NaN")
        return (1, round(value, 3))
    if value is None:
        return (0, "")
    if isinstance(value, (list, tuple)):
        return (2, str(value))
    return (3, str(value))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def assert_same_rows(spark_df, data_dir: str, sql: str, show: int = 3) -> int:
    """Assert equal row multisets, doubles equal within 1e-9. Returns the row count."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = _sorted(spark_df.collect())
    want = _sorted(expected)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:show]}"
    return len(want)
