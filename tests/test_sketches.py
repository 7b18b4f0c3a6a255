"""Sketch estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from relgraph.functions.numbers import read_decimal_number
from relgraph.operators.calls import distinct_valid_calls
from relgraph.plans import catalog


def test_distinct_contacts(spark, sf001):
    exact = {r.user_id: r.n for r in catalog.edge_contact(spark, sf001).groupBy("user_id")
             .agg(F.countDistinct("contact_phone").alias("n")).collect()}
    approx = {r.user_id: r.approx_contacts for r in catalog.approx_distinct_contacts(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    within5 = sum(1 for u in exact if abs(approx[u] - exact[u]) <= 0.05 * exact[u])
    assert within5 >= 0.99 * len(exact)
    assert all(abs(approx[u] - exact[u]) <= 0.2 * exact[u] for u in exact)
    assert all(approx[u] == exact[u] for u in exact if exact[u] <= 100)


def test_call_seconds_quantiles(spark, sf001):
    calls = catalog.call_detail(spark, sf001)
    durations = defaultdict(list)
    for r in (distinct_valid_calls(calls).select("user_id", read_decimal_number("call_seconds").alias("s"))
              .where("s is not null").collect()):
        durations[r.user_id].append(r.s)
    got = {r.user_id: r for r in catalog.approx_call_seconds_quantiles(spark, sf001).collect()}
    assert got.keys() == durations.keys()
    for user, values in durations.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[user][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (user, col)
            slack = max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= slack, (user, col)


def test_heavy_callees(spark, sf001):
    kept = distinct_valid_calls(catalog.call_detail(spark, sf001))
    total = kept.count()
    exact = {r.other_mobile: r["count"] for r in kept.groupBy("other_mobile").count().collect()}
    got = {r.other_mobile: r.approx_calls for r in catalog.approx_heavy_callees(spark, sf001).collect()}
    for x, c in exact.items():
        if c >= 0.01 * total:
            assert x in got
    for x, est in got.items():
        assert exact[x] >= 0.005 * total
        assert abs(est - exact[x]) <= 0.001 * total
