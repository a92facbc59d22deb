"""Route-network jobs against brute-force Python versions on small hand-built networks."""

from __future__ import annotations

from collections import deque

import numpy as np

from logbook.operators import graph

# Made up for the tests.
# Directed flights (origin, dest), with repeats as weights, a self-loop, a
# dangling code (E has no departures) and a separate pair (X <-> Y).
FLIGHTS = [("A", "B")] * 3 + [("B", "C"), ("C", "A"), ("A", "C"), ("C", "E"), ("D", "D"), ("D", "A"), ("X", "Y")]


def legs(spark):
    return spark.createDataFrame(FLIGHTS, "origin string, dest string")


def brute_pagerank(flights, d=0.85, rounds=2000):
    links = [(o, t) for o, t in flights if o != t]
    nodes = sorted({x for e in links for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, t in links:
        w[idx[o], idx[t]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                flow += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_power_iteration(spark):
    got = {r.iata: r.rank for r in graph.pagerank(graph.route_weights(legs(spark))).collect()}
    expected = brute_pagerank(FLIGHTS)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9, (k, got[k], v)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    got = {r.iata: (r.component, r.component_size) for r in graph.connected_components(graph.route_weights(legs(spark))).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for o, t in FLIGHTS:
        a, b = find(o), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in {x for e in FLIGHTS for x in e}:
        groups.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in groups.values() for v in m}
    assert got == expected


def test_hops_match_breadth_first_search(spark):
    df = legs(spark)
    hub = graph.busiest_origin(graph.route_weights(df))
    assert hub.first().iata == "A"
    got = {r.iata: r.hops for r in graph.hops_from(graph.route_weights(df), hub).collect()}
    adj = {}
    for o, t in FLIGHTS:
        adj.setdefault(o, set()).add(t)
    dist, todo = {"A": 0}, deque(["A"])
    while todo:
        v = todo.popleft()
        for t in adj.get(v, ()):
            if t not in dist:
                dist[t] = dist[v] + 1
                todo.append(t)
    assert got == dist
