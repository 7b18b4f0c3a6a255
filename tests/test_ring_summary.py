"""ring_summary against a plain-Python computation, and the registered query on the tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from relgraph.operators import insights as I
from relgraph.plans import catalog


def test_ring_summary_matches_plain_python(spark):
    # Made-up communities, links, broker numbers and orders.  User 1 reaches
    # community A through two phones and community B through a third; user 3
    # has no orders; community C has no users; a null user, a null amount
    # and a broker number outside every community are included.
    communities = [("p1", "A", 2), ("p2", "A", 2), ("p3", "B", 1), ("p4", "C", 1)]
    links = [(1, "p1"), (1, "p2"), (1, "p3"), (2, "p1"), (3, "p3"), (4, "p9")]
    brokers = [("p2",), ("p4",), ("p4",), ("p8",)]
    orders = [(10, 1, "100.00"), (11, 1, " 50.50"), (12, 2, None), (13, None, "7.00"), (14, 4, "1.00")]
    got = I.ring_summary(
        spark.createDataFrame(communities, "phone string, community string, size bigint"),
        spark.createDataFrame(links, "user_id bigint, phone string"),
        spark.createDataFrame(brokers, "phone string"),
        spark.createDataFrame(orders, "id bigint, user_id bigint, amount string"))
    members = {p: c for p, c, _ in communities}
    sizes = {c: s for _, c, s in communities}
    users = defaultdict(set)
    for u, p in links:
        if p in members:
            users[members[p]].add(u)
    per_user = defaultdict(lambda: [0, None])
    for _, u, a in orders:
        if u is None:
            continue
        per_user[u][0] += 1
        if a is not None:
            per_user[u][1] = (per_user[u][1] or Decimal(0)) + Decimal(a.strip())
    expected = set()
    for c in sizes:
        amounts = [per_user[u][1] for u in users[c] if per_user[u][1] is not None]
        expected.add((c, sizes[c], len(users[c]), len({b for (b,) in brokers if members.get(b) == c}),
                      sum(per_user[u][0] for u in users[c]), sum(amounts) if amounts else None))
    assert {tuple(r) for r in got.collect()} == expected


def test_registered_rings_cover_every_community(spark, sf0001):
    summary = catalog.broker_ring_summary(spark, sf0001)
    # Address books and calls have been cleaned once and are not read again.
    assert not [f for f in summary.inputFiles() if "contact_info" in f or "call_detail" in f]
    rings = summary.collect()
    assert len({r.community for r in rings}) == len(rings)
    assert sum(r.phones for r in rings) == catalog.label_propagation_communities(spark, sf0001).count()
    assert all(r.users >= 0 and r.broker_numbers >= 0 and r.orders >= 0 for r in rings)
