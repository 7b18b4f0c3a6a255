"""Users who share contact numbers, against a comparison of all pairs of books."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from relgraph.operators import insights as I


@pytest.mark.parametrize("hub_bits", [63, 3])
def test_pairs_match_a_comparison_of_all_books(spark, monkeypatch, hub_bits):
    # Made-up books: seven numbers are in most of them, others in few.
    monkeypatch.setattr(I, "HUB_USERS", 20)
    monkeypatch.setattr(I, "HUB_BITS", hub_bits)
    draw = random.Random(4)
    books = {u: {f"h{i}" for i in range(7) if draw.random() < 0.6} | {f"r{draw.randrange(60)}" for _ in range(draw.randrange(12))}
             for u in range(80)}
    rows = [(u, n) for u, book in books.items() for n in book] * 2 + [(None, "h1"), (3, None)]
    got = I.users_sharing_contacts(spark.createDataFrame(rows, "user_id long, contact_phone string")).collect()
    want = {(a, b, len(books[a] & books[b])) for a, b in combinations(books, 2) if len(books[a] & books[b]) >= 5}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_users_meet_through_hubs_without_a_row_per_pair_and_number(spark):
    # 150 users who all list the same six numbers: the pairs themselves are the only large table.
    rows = [(u, f"h{i}") for u in range(150) for i in range(6)]
    got = I.users_sharing_contacts(spark.createDataFrame(rows, "user_id long, contact_phone string"))
    assert {r["shared"] for r in got.collect()} == {6} and got.count() == 150 * 149 // 2
