"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from relgraph.reference_sql import reference_sql

TABLES = ("register_info", "loan_order", "contact_info", "call_detail", "node_store")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, root: str, name: str) -> int:
    """Asserts the DataFrame equals the reference SQL for ``name`` over ``root``; returns the row count."""
    cols, expected = duckdb_rows(root, reference_sql(name))
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    b_got, b_exp = bag(got), bag(expected)
    if b_got != b_exp:
        missing = list((b_exp - b_got).elements())[:5]
        extra = list((b_got - b_exp).elements())[:5]
        raise AssertionError(f"{name}: {len(got)} rows vs {len(expected)} expected; "
                             f"missing {missing}; extra {extra}")
    return len(got)
