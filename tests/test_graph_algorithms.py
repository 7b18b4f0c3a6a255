"""Iterative graph algorithms against plain-Python brute force on small graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from relgraph.plans import catalog


def random_graph(seed: int, n: int, m: int, hub_share: float = 0.3):
    """A random undirected graph with one hub holding a large share of links."""
    rng = random.Random(seed)
    names = [f"n{i:03d}" for i in range(n)]
    links = set()
    while len(links) < m:
        a = names[0] if rng.random() < hub_share else rng.choice(names)
        b = rng.choice(names)
        if a != b:
            links.add((min(a, b), max(a, b)))
    return names, sorted(links)


def links_df(spark, links):
    return spark.createDataFrame(links, "a string, b string")


def components_brute(nodes, links):
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def core_brute(nodes, links):
    adj = defaultdict(set)
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    deg = {x: len(adj[x]) for x in adj}
    core, alive, k = {}, set(adj), 0
    while alive:
        k = max(k, min(deg[x] for x in alive))
        peel = [x for x in alive if deg[x] <= k]
        while peel:
            x = peel.pop()
            if x not in alive:
                continue
            alive.discard(x)
            core[x] = k
            for y in adj[x]:
                if y in alive:
                    deg[y] -= 1
                    if deg[y] <= k:
                        peel.append(y)
    return core


def labels_brute(links):
    """Labels after as many rounds as it takes to repeat a state; of two states that alternate, the smaller label."""
    near = defaultdict(set)
    for a, b in links:
        near[a] |= {a, b}
        near[b] |= {a, b}
    states = [{x: x for x in near}]
    while states[-1] not in states[:-1]:
        votes = {x: Counter(states[-1][y] for y in near[x]) for x in near}
        states.append({x: min(v, key=lambda label, v=v: (-v[label], label)) for x, v in votes.items()})
    return {x: min(states[-1][x], states[-2][x]) for x in near}


def test_components_on_tables(spark, sf0001):
    rows = catalog.user_phone_components(spark, sf0001).collect()
    nodes = [r.id for r in catalog.graph_nodes(spark, sf0001).collect()]
    links = [(min(r.src, r.dst), max(r.src, r.dst)) for r in catalog.graph_relationships(spark, sf0001).collect()]
    want = components_brute(nodes, links)
    assert {r.id: (r.component, r.size) for r in rows} == want
