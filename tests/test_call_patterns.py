"""Made-up calls, registrations and orders with known overlaps, holders, groups and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from relgraph.operators import call_patterns as CP
from relgraph.operators.coordination import coordinated_orders
from relgraph.operators.graph import RELATIONSHIP_COLUMNS, pseudonymous_graph
from relgraph.sources.tables import CALL_DETAIL, LOAN_ORDER, REGISTER_INFO

A, B, C = "13800000001", "13800000002", "13800000003"


def call_rows(spark, rows):
    """Calls from (user_id, people_id, other_mobile, call_start, call_seconds)."""
    frame = spark.createDataFrame(rows, "user_id long, people_id string, other_mobile string, call_start string, call_seconds string")
    kinds = {f.name: f.dataType for f in spark.createDataFrame([], CALL_DETAIL.ddl).schema}
    return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(kinds[c]).alias(c) for c in kinds])


def test_overlaps_are_counted_across_hours(spark):
    calls = call_rows(spark, [
        (1, A, B, "2024-03-01 08:59:00", "120"), (1, A, C, "2024-03-01 09:00:30", "60"),   # 30 seconds together
        (1, A, B, "2024-03-01 09:01:30", "10"),                                              # starts as another ends
        (1, A, C, "2024-03-01 12:00:00", "0"), (1, A, C, "no time", "50"),                   # neither counts
        (1, A, B, "2024-03-01 08:59:00", "120"),                                             # repeated record
        (None, B, A, "2024-03-01 10:00:00", "20000"), (None, B, C, "2024-03-01 13:00:00", "5"),
        (None, B, C, "2024-03-01T13:00:00+08:00", "5"),
        (2, C, A, "2024-03-01 10:00:00", "1.5"), (2, "junk", A, "2024-03-01 10:00:00", "9")])
    got = {(r.user_id, r.phone): tuple(r)[2:] for r in CP.overlapping_calls(calls).collect()}
    assert got == {(1, A): (3, 2, 2, 30.0), (None, B): (3, 3, 3, 5.0), (2, C): (1, 0, 1, 0.0)}


def test_calls_go_to_the_holder_of_their_time(spark):
    start = 1_709_251_200  # 2024-03-01 08:00:00 in China
    held = [(1, 10, B, str(start)), (2, 20, B, str(start + 86_400 * 3)), (3, 30, B, str(start + 86_400 * 3)), (4, None, B, str(start + 5))]
    registered = spark.createDataFrame(held, "id long, user_id long, mobile string, cre_dt string")
    assert set(registered.columns) <= set(REGISTER_INFO.names)
    calls = call_rows(spark, [
        (1, A, B, "2024-03-01 07:59:59", "5"),                                               # nobody has it yet
        (1, A, B, "2024-03-01 08:00:00", "5"), (1, A, B, "2024-03-02 20:00:00", "?"), (1, A, B, "2024-03-04 07:59:59", "7"),
        (1, A, B, "2024-03-04 08:00:00", "?"), (30, C, B, "2024-03-05 08:00:00", "5"), (30, C, B, "2024-03-02 08:00:00", "5"),
        (1, A, C, "2024-03-02 08:00:00", "5")])
    got = {tuple(r) for r in CP.user_call_network(registered, calls).collect()}
    assert got == {(1, 10, 3, 12.0, start + 86_400 * 3 - 1), (1, 30, 1, None, start + 86_400 * 3), (30, 10, 1, 5.0, start + 86_400)}


def test_orders_chain_through_acquaintances(spark):
    day = 86_400
    orders = [(1, 1, 0, "10"), (2, 2, day, "x"), (3, 3, 2 * day, "5.50"), (4, 1, 3 * day + 1, "1"), (5, 4, 0, "1"), (6, 2, day, "1"),
              (6, 2, day, "1"), (7, None, 0, "1")]
    loan_order = spark.createDataFrame([(i, u, str(t), a) for i, u, t, a in orders], "id long, user_id long, create_at string, amount string")
    assert set(loan_order.columns) <= set(LOAN_ORDER.names)
    own = spark.createDataFrame([(1, A), (2, B), (3, C)], "userid long, phone string")
    listed = spark.createDataFrame([(1, B), (1, A)], "user_id long, contact_phone string")
    called = spark.createDataFrame([(3, B)], "user_id long, other_mobile string")
    got = {tuple(r) for r in coordinated_orders(loan_order, own, listed, called).collect()}
    assert {(r[0], r[2], r[3], r[4], float(r[5])) for r in got} == {(i, 1, 4, 3, 16.5) for i in (1, 2, 3, 6)}


def test_pseudonyms_are_keyed_hashes(spark):
    key = b"made up for this test"
    rows = spark.createDataFrame([("USERID:1", f"PHONE:{A}", "Lee"), ("USERID:1", "ORDERID:1", None)], "src string, dst string, contact_name string")
    full = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in RELATIONSHIP_COLUMNS])

    def expected(node: str, secret: bytes = key) -> str:
        return f"{node.split(':')[0]}:{hmac.new(secret, node.encode(), hashlib.sha256).hexdigest()}"

    got = {(r.src, r.dst) for r in pseudonymous_graph(full, key).collect()}
    assert got == {(expected("USERID:1"), expected(f"PHONE:{A}")), (expected("USERID:1"), expected("ORDERID:1"))}
    long_key = key * 5
    assert pseudonymous_graph(full, long_key).first().src == expected("USERID:1", long_key)
    assert "contact_name" not in pseudonymous_graph(full, key).columns
    with pytest.raises(ValueError):
        pseudonymous_graph(full, b"short")
