"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["rental_listings", "listing_records", "listing_feed", "price_bands", "documents",
               "country_currencies", "exchange_rates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of a value: floats to 9 significant digits, structs to tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def assert_same(spark_df, con, sql: str, ordered: bool = False) -> None:
    got, want = spark_rows(spark_df), duck_rows(con, sql)
    assert spark_df.columns == duck_columns(con, sql)
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), (
            f"only in spark: {list((Counter(got) - Counter(want)).elements())[:5]}; "
            f"only in duckdb: {list((Counter(want) - Counter(got)).elements())[:5]}"
        )
