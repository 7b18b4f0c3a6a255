"""The shuffle into shards is exact in size and uniform in order."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from relgraph.llm import sharding


@pytest.mark.parametrize("good, other, taken", [(5, 7, 6), (40, 3, 20), (1000, 9000, 500), (1, 0, 1), (0, 4, 2)])
def test_draws_follow_the_hypergeometric_law(good, other, taken):
    own, known = np.random.default_rng(1), np.random.default_rng(2)
    draws = np.array([sharding.hypergeometric(own, good, other, taken) for _ in range(4000)])
    expected = known.hypergeometric(good, other, taken, 4000)
    assert max(0, taken - other) <= draws.min() and draws.max() <= min(good, taken)
    spread = max(expected.std(), 0.01)
    assert abs(draws.mean() - taken * good / (good + other)) < 5 * spread / 4000 ** 0.5 + 1e-9
    assert abs(draws.std() - expected.std()) < 0.1 * spread


def test_draws_from_billions_stay_in_range():
    rng = np.random.default_rng(3)
    draws = [sharding.hypergeometric(rng, 10**10, 3 * 10**10, 10**9) for _ in range(50)]
    assert abs(np.mean(draws) / 2.5e8 - 1) < 1e-4


def test_every_partition_sends_its_rows_and_every_target_is_filled():
    rows, sizes = np.array([7, 0, 30, 3, 11]), np.array([20, 20, 11])
    matrix = np.array([sharding.dealt_counts(part, rows, sizes, 5) for part in range(5)])
    assert matrix.sum(1).tolist() == rows.tolist()
    assert matrix.sum(0).tolist() == sizes.tolist()


@pytest.mark.parametrize("rows, slots_per_block", [(103, 4), (103, 1000), (3, 4), (0, 4)])
def test_shards_are_exact_and_gapless(spark, rows, slots_per_block):
    texts = [None, "", "same", "x" * 50_000]
    docs = spark.createDataFrame([(i // 2 or None, texts[i % 4], i, "own") for i in range(rows)],
                                 "doc_id long, text string, number long, target string").repartition(3)
    out = sharding.shuffle_into_shards(docs, 10, slots_per_block=slots_per_block)
    assert out.columns == ["doc_id", "text", "number", "target", "shard", "slot"]
    got = out.collect()
    assert sorted(r.number for r in got) == list(range(rows))
    assert all(r.text == texts[r.number % 4] and r.target == "own" for r in got)
    sizes = Counter(r.shard for r in got)
    assert all(sizes[s] == rows // 10 + (s < rows % 10) for s in range(10))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))


def test_every_place_is_equally_likely(spark):
    docs = spark.range(6, numPartitions=2)
    found = Counter()
    for seed in range(60):
        found.update((r.id, r.shard) for r in sharding.shuffle_into_shards(docs, 2, seed, slots_per_block=2).collect())
    # 60 fair draws: more than 12 off the mean of 30 happens about once in 700 times.
    assert all(abs(found[i, 0] - 30) <= 15 for i in range(6))
