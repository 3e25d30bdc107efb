"""Graph loading, degrees and components against brute force."""

import random

import pytest

from feeds import write_feed
from tidepool.operators.graph import ComponentsNotConverged, connected_components
from tidepool.plans import graphs


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_lenient_load_counts(spark, scratch):
    vertices = [(1, "1| ANN|3"), (2, "1| ANN|4"), (3, "2| BO, JR.|1"), (4, "3| A|B|2"), (5, "4| X"), (6, "x| Y|1"), (7, "")]
    edges = [(1, "1,2,7"), (2, "1,2,7"), (3, "1,x,7"), (4, " 1,2,3"), (5, "2,2,1"), (6, "9,1,2"), (7, "1,2")]
    folder = write_feed(spark, scratch, "vertex_lines", vertices)
    write_feed(spark, folder, "edge_lines", edges)
    counts = graphs.graph_load_counts(spark, folder).first().asDict()
    assert counts == {"vertex_rows": 3, "distinct_vertex_ids": 2, "vertex_rejects": 4, "edge_rows": 4, "edge_rejects": 3}
    degrees = {r["id"]: (r["out_edges"], r["in_edges"], r["out_weight"]) for r in graphs.graph_vertex_degrees(spark, folder).collect()}
    assert degrees == {1: (2, 1, 14), 2: (1, 3, 1), 9: (1, 0, 2)}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    ids = list(range(1, 120))
    edge_list = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)] + [(i, i + 1) for i in range(200, 230)]
    vertex_df = spark.createDataFrame([(i,) for i in ids], "id long")
    edge_df = spark.createDataFrame([(a, b, 1) for a, b in edge_list], "src long, dst long, weight int")
    got = {r["id"]: r["component"] for r in connected_components(vertex_df, edge_df).collect()}
    all_ids = set(ids) | {a for a, _ in edge_list} | {b for _, b in edge_list}
    assert got == _union_find(sorted(all_ids), edge_list)


def test_long_chain_converges_in_few_rounds_and_small_limit_fails(spark):
    order = list(range(1, 401))
    random.Random(3).shuffle(order)
    chain = list(zip(order, order[1:]))
    vertex_df = spark.createDataFrame([(i,) for i in order], "id long")
    edge_df = spark.createDataFrame([(a, b, 1) for a, b in chain], "src long, dst long, weight int")
    got = {r["id"]: r["component"] for r in connected_components(vertex_df, edge_df, max_rounds=20).collect()}
    assert set(got.values()) == {1} and len(got) == 400
    with pytest.raises(ComponentsNotConverged):
        connected_components(vertex_df, edge_df, max_rounds=1)
