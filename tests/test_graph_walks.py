"""PageRank against a direct solution and steps against a plain breadth-first search."""

import random

import numpy as np
import pytest

from tidepool.operators import graph


def solved(ids, edges, damping=0.85):
    at = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    moves = np.zeros((n, n))
    for a, b in edges:
        moves[at[b], at[a]] += 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def tables(spark, ids, edges):
    return spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(edges, "src long, dst long")


def test_pagerank_is_close_to_the_direct_solution(spark):
    """Self loops, repeated edges, a hub, a long chain and vertices that lead nowhere."""
    rng = random.Random(4)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(150)] + [(5, 5), (7, 8), (7, 8), (7, 8)]
    edges += [(i, 3) for i in range(60)] + [(i, i + 1) for i in range(100, 140)]
    ids = sorted({v for e in edges for v in e} | {1000, 1001})
    got = {r["id"]: r["score"] for r in graph.pagerank(*tables(spark, [*ids, 5, 5], edges)).collect()}
    want = solved(ids, edges)
    assert got.keys() == want.keys()
    assert max(abs(got[v] / want[v] - 1) for v in ids) < 1e-3
    assert sum(got.values()) == pytest.approx(1, rel=1e-3)


def test_pagerank_fails_if_not_converged(spark):
    with pytest.raises(graph.ScoresNotConverged):
        graph.pagerank(*tables(spark, [1], [(1, 2), (2, 3), (3, 1), (3, 2)]), max_rounds=2)


def plain_steps(ids, edges):
    near = {v: set() for v in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    start = min(near, key=lambda v: (-len(near[v]), v))
    hops, last = {start: 0}, [start]
    while last:
        last = {w for v in last for w in near[v] if w not in hops}
        hops |= {v: max(hops.values()) + 1 for v in last} if last else {}
    return {v: hops.get(v) for v in ids}


@pytest.mark.parametrize("kind", ["random", "chain", "alone"])
def test_steps_equal_plain_search(spark, kind):
    rng = random.Random(6)
    if kind == "random":
        edges = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(90)] + [(200 + i, 0) for i in range(50)] + [(300, 301)]
    elif kind == "chain":
        edges = [(i + 1, i) for i in range(60)] + [(0, -1), (0, -2)]
    else:
        edges = [(4, 4)]
    ids = sorted({v for e in edges for v in e} | {900, 2})
    rows = graph.steps_from_best_connected(*tables(spark, ids, edges)).collect()
    assert len(rows) == len(ids)
    assert {r["id"]: r["hops"] for r in rows} == plain_steps(ids, edges)
